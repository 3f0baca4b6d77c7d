"""Candidate duplicate customers by shared IP address and similar names, for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeshelf.operators import cleaning, history
from lakeshelf.operators.history import KEY
from lakeshelf.plans import inputs
from lakeshelf.session import reliable_checkpoint
from lakeshelf.sources.tables import read_input

#: Two names are similar if they differ by at most one edit for this many characters of the longer one.
CHARS_PER_EDIT = 5


def compared_name(name: Column) -> Column:
    """A name in lower case, with single spaces and none at its ends."""
    return F.btrim(F.regexp_replace(F.lower(name), " +", " "), F.lit(" "))


def _marks(size: int) -> Column:
    """64 bits, of which each run of ``size`` letters in ``name`` sets one."""
    return F.expr(f"aggregate(sequence(1, greatest(n - {size - 1}, 1)), 0L, "
                  f"(bits, at) -> bits | shiftleft(1L, int(xxhash64(substr(name, at, {size})) & 63)))")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of distinct names at one address that few edits apart: ``ip_address``, ``longer``, ``shorter``, ``edits``.

    ``names`` has distinct (``ip_address``, ``name``).  Names of an address meet if their lengths allow it.  One edit
    changes at most two of a name's letters and four of its pairs of letters, so names whose marks differ in more are
    told apart by a few operations on bits; only the others are compared letter by letter.
    """
    marked = reliable_checkpoint(names.withColumn("n", F.length("name")).withColumn("letters", _marks(1)).withColumn("couples", _marks(2)))
    longer = (marked.filter(F.col("n") >= CHARS_PER_EDIT)
              .select("ip_address", F.col("n").alias("length"), F.col("name").alias("longer"), F.expr(f"int(n div {CHARS_PER_EDIT})").alias("allowed"),
                      F.col("letters").alias("letters_l"), F.col("couples").alias("couples_l")))
    # A name of n letters can be similar to names of up to n * 5 / 4.
    shorter = marked.select("ip_address", F.explode(F.expr(f"sequence(n, int(n * {CHARS_PER_EDIT} div {CHARS_PER_EDIT - 1}))")).alias("length"),
                            F.col("name").alias("shorter"), "n", "letters", "couples")
    # The conditions are one filter, as they are checked in this order.
    return (longer.join(shorter, on=["ip_address", "length"])
            .filter("bit_count(couples_l ^ couples) <= 4 * allowed and bit_count(letters_l ^ letters) <= 2 * allowed "
                    "and (length > n or longer > shorter) and levenshtein(longer, shorter) <= allowed")
            .select("ip_address", "longer", "shorter", F.levenshtein("longer", "shorter").alias("edits")))


def merge_candidates(current: DataFrame) -> DataFrame:
    """Pairs of customers with one IP address and similar names, those most alike first in ``review_rank``.

    ``current`` has one row per customer.  Null and blank names and addresses never pair.
    """
    people = reliable_checkpoint(current.select(KEY, "customer_name", "ip_address", compared_name(F.col("customer_name")).alias("name"))
                                 .filter((F.col("name") != "") & (F.btrim("ip_address") != "")))
    names = people.groupBy("ip_address", "name").agg(F.count("*").alias("customers"))
    equal = names.filter("customers > 1").select("ip_address", F.col("name").alias("longer"), F.col("name").alias("shorter"),
                                                 F.lit(0).alias("edits"))
    side = lambda name, mark: people.select("ip_address", F.col("name").alias(name),
                                            F.struct(F.col(KEY).alias("id"), F.col("customer_name").alias("name")).alias(mark))
    alike = reliable_checkpoint(similar_names(names.select("ip_address", "name")).unionByName(equal))
    found = (alike
             .join(side("longer", "p"), on=["ip_address", "longer"]).join(side("shorter", "q"), on=["ip_address", "shorter"])
             .filter("longer != shorter or p.id < q.id")
             .withColumn("similarity", 1 - F.col("edits") / F.length("longer"))
             .withColumn("a", F.when(F.col("p.id") < F.col("q.id"), F.col("p")).otherwise(F.col("q")))
             .withColumn("b", F.when(F.col("p.id") < F.col("q.id"), F.col("q")).otherwise(F.col("p"))))
    # Ranks come from one row per similarity, of which name lengths allow few.
    ranks = found.groupBy("similarity").agg(F.count("*").alias("pairs")).select(
        "similarity", (1 + F.coalesce(F.sum("pairs").over(
            Window.orderBy(F.desc("similarity")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("review_rank"))
    return found.join(ranks, on="similarity").select(
        "review_rank", F.col("a.id").alias("customer_id_a"), F.col("b.id").alias("customer_id_b"),
        F.col("a.name").alias("customer_name_a"), F.col("b.name").alias("customer_name_b"), "ip_address", "similarity")


def customer_merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely duplicates among all current customers, those who signed up in the web shop included."""
    rows = inputs.raw_customers(spark, tables_dir).unionByName(read_input(spark, tables_dir, "signup_rows"))
    return merge_candidates(history.current_attributes(cleaning.clean_customers(rows)))
