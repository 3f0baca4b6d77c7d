"""Co-purchase and identity graphs built from sales and customers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeshelf.operators import graph
from lakeshelf.operators.cleaning import CLEAN_INVOICES_SQL
from lakeshelf.operators.history import KEY
from lakeshelf.plans import inputs
from lakeshelf.plans.customers import normalized_email
from lakeshelf.session import reliable_checkpoint


#: Pairs that a task gathers before it counts them, and distinct pairs that it counts before it passes them on.
GATHERED_PAIRS = 4_000_000
COUNTED_PAIRS = 6_000_000


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key once, in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts[order], starts)


def _count_pairs(baskets: Iterator[pa.RecordBatch], products: int) -> Iterator[pa.RecordBatch]:
    """Count the pairs in baskets of ascending product numbers; the pair of ``a`` and ``b`` is ``a * products + b``."""
    keys, counts, gathered, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

    def counted():
        new = np.sort(np.concatenate(gathered))
        starts = np.flatnonzero(np.r_[True, new[1:] != new[:-1]])
        return _summed(np.r_[keys, new[starts]], np.r_[counts, np.diff(np.r_[starts, len(new)])])

    for batch in baskets:
        lists = batch.column(0)
        lengths, numbers = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy().astype(np.int64)
        after = np.repeat(np.cumsum(lengths), lengths) - 1 - np.arange(len(numbers))  # products that follow in the basket
        at, step = np.flatnonzero(after), 1
        while at.size:  # pairs of products one place apart, then two, and so on
            gathered.append(numbers[at] * products + numbers[at + step])
            size, step = size + at.size, step + 1
            at = at[after[at] >= step]
            if size >= GATHERED_PAIRS:
                (keys, counts), gathered, size = counted(), [], 0
                if len(keys) >= COUNTED_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "invoices"])
                    keys, counts = keys[:0], counts[:0]
    if gathered:
        keys, counts = counted()
    for at in range(0, len(keys), 1_000_000):
        yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 1_000_000]), pa.array(counts[at:at + 1_000_000])], ["pair", "invoices"])


def numbered_products(support: DataFrame) -> DataFrame:
    """Add ``number`` to a table of products: 0, 1, 2 and so on in the order of their codes."""
    placed = reliable_checkpoint(support.orderBy("stock_code").withColumn("_at", F.monotonically_increasing_id())
                                 .withColumn("_part", F.spark_partition_id()))
    parts = placed.groupBy("_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return reliable_checkpoint(placed.join(F.broadcast(parts.withColumn("_before", before)), "_part")
                               .select("stock_code", "support", (F.col("_at") - F.col("_first") + F.col("_before")).cast("int").alias("number")))


def numbered_pairs(lines: DataFrame, min_invoices: int) -> tuple[DataFrame, DataFrame]:
    """Products on at least ``min_invoices`` invoices, and how many invoices hold both of two (if as many).

    The products are ``stock_code``, ``support`` and ``number``; the pairs are the numbers ``a`` and ``b``, ``a`` the
    smaller, and ``invoices``.  A pair can only be that frequent if both products are (the a-priori rule).  There are
    far more pairs on invoices than pairs of products, so each task counts its own before anything is shuffled.
    """
    baskets = (lines.filter(F.col("stock_code").isNotNull())
               .select("invoice_no", "stock_code").distinct())
    products = numbered_products(baskets.groupBy("stock_code").agg(F.count("*").alias("support")).filter(F.col("support") >= min_invoices))
    count = max(products.count(), 1)
    numbers = (baskets.filter(F.col("invoice_no").isNotNull()).join(products.select("stock_code", "number"), on="stock_code")
               .groupBy("invoice_no").agg(F.sort_array(F.collect_list("number")).alias("numbers")).select("numbers"))
    pairs = (numbers.mapInArrow(lambda batches: _count_pairs(batches, count), "pair long, invoices long")
             .groupBy("pair").agg(F.sum("invoices").alias("invoices")).filter(F.col("invoices") >= min_invoices))
    return products, pairs.select(F.expr(f"int(pair div {count})").alias("a"), F.expr(f"int(pair % {count})").alias("b"), "invoices")


def copurchase_pairs(lines: DataFrame, min_invoices: int = 5) -> DataFrame:
    """Unordered product pairs bought together on at least ``min_invoices`` invoices."""
    products, pairs = numbered_pairs(lines, min_invoices)
    side = lambda name: products.select(F.col("number").alias(name), F.col("stock_code").alias(f"stock_code_{name}"),
                                        F.col("support").alias(f"support_{name}"))
    return (pairs.join(side("a"), on="a").join(side("b"), on="b")
            .select("stock_code_a", "stock_code_b", "invoices", "support_a", "support_b",
                    (F.col("invoices") / F.col("support_a")).alias("confidence")))


def basket_pairs(spark: SparkSession, tables_dir: str, min_invoices: int = 5) -> DataFrame:
    """Products often bought on the same invoice, for cross-selling."""
    return copurchase_pairs(inputs.clean_invoice_lines(spark, tables_dir), min_invoices)


def product_copurchase_components(spark: SparkSession, tables_dir: str, min_invoices: int = 5) -> DataFrame:
    """Connected groups of products linked by frequent co-purchase."""
    pairs = basket_pairs(spark, tables_dir, min_invoices)
    labels = graph.connected_components(pairs.select(F.col("stock_code_a").alias("src"),
                                                     F.col("stock_code_b").alias("dst")))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, on="component").select(
        F.col("node").alias("stock_code"), "component", "component_size")


def product_copurchase_rank(spark: SparkSession, tables_dir: str, min_invoices: int = 5) -> DataFrame:
    """PageRank centrality of products in the weighted co-purchase graph."""
    pairs = basket_pairs(spark, tables_dir, min_invoices)
    scores = graph.pagerank(pairs.select(F.col("stock_code_a").alias("src"), F.col("stock_code_b").alias("dst"),
                                         F.col("invoices").cast("double").alias("w")))
    return scores.select(F.col("node").alias("stock_code"), "score")


def identity_clusters(current: DataFrame) -> DataFrame:
    """Clusters of customers linked by shared current emails.

    Each customer has one current email, so two customers are linked exactly
    when their normalized emails are equal, and the links are transitive
    within one email: the connected components are the email groups.  A
    group-by on the email gives them without iterating or pairing.
    """
    keyed = current.select(KEY, normalized_email(F.col("email")).alias("_email"))
    # Checkpointed, so that the customers of one very common email are split over tasks in the join.
    groups = reliable_checkpoint(keyed.filter(F.col("_email").isNotNull()).groupBy("_email")
                                 .agg(F.min(KEY).alias("cluster_id"), F.count("*").alias("cluster_size")))
    return (keyed.join(groups, on="_email", how="left")
            .select(KEY, F.coalesce("cluster_id", F.col(KEY)).alias("cluster_id"),
                    F.coalesce("cluster_size", F.lit(1)).cast("bigint").alias("cluster_size")))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids grouped by shared emails, directly or transitively."""
    return identity_clusters(inputs.current_customers(spark, tables_dir))


BASKET_PAIRS_SQL = f"""
WITH l AS ({CLEAN_INVOICES_SQL}),
b AS (SELECT DISTINCT invoice_no, stock_code FROM l WHERE stock_code IS NOT NULL),
s AS (SELECT stock_code, count(*) AS support FROM b GROUP BY stock_code),
p AS (SELECT x.stock_code AS stock_code_a, y.stock_code AS stock_code_b, count(*) AS invoices
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code
      GROUP BY ALL HAVING count(*) >= 5)
SELECT p.stock_code_a, p.stock_code_b, p.invoices, sa.support AS support_a, sb.support AS support_b,
       p.invoices / sa.support AS confidence
FROM p JOIN s sa ON sa.stock_code = p.stock_code_a JOIN s sb ON sb.stock_code = p.stock_code_b
"""
