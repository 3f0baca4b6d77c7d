"""Customer queries over the cleaned rows and the type-2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.functions.fingerprint import fingerprint
from lakeshelf.operators import history as hist
from lakeshelf.operators.cleaning import CLEAN_CUSTOMERS_SQL, CUSTOMER_ATTRIBUTES
from lakeshelf.operators.history import KEY
from lakeshelf.plans import inputs
from lakeshelf.plans.sales import CURRENT_CUSTOMERS_SQL

SNAPSHOT_COLUMNS = [KEY, *CUSTOMER_ATTRIBUTES, "effective_date", "expiration_date"]


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer rows without null keys or exact duplicates, in snake case."""
    return inputs.clean_customer_rows(spark, tables_dir)


def _latest_load(spark: SparkSession, tables_dir: str) -> Column:
    return inputs.raw_customers(spark, tables_dir).select(F.max("load_time")).scalar()


def snapshot_as_of(history: DataFrame, moment: Column) -> DataFrame:
    return hist.as_of(history, moment).select(*SNAPSHOT_COLUMNS)


def customers_as_of(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Every customer's attributes as they stood at ``as_of``.

    Without ``as_of`` the latest load time is used, which gives the current
    versions.
    """
    moment = F.lit(as_of).cast("timestamp") if as_of else _latest_load(spark, tables_dir)
    return snapshot_as_of(inputs.customer_history(spark, tables_dir), moment)


def customer_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attributes changed in each customer version after the first."""
    return hist.change_log(inputs.clean_customer_rows(spark, tables_dir))


def changes_between(history: DataFrame, t1: Column, t2: Column) -> DataFrame:
    """Customers added or changed between two snapshots of the history."""
    before = (snapshot_as_of(history, t1)
              .select(KEY, *[F.col(a).alias(f"_p_{a}") for a in CUSTOMER_ATTRIBUTES])
              .withColumn("_was", F.lit(True)))
    after = snapshot_as_of(history, t2).select(KEY, *CUSTOMER_ATTRIBUTES)
    both = after.join(before, on=KEY, how="left")
    added = F.col("_was").isNull()
    changed = hist.changed_attributes([F.col(f"_p_{a}") for a in CUSTOMER_ATTRIBUTES],
                                      [F.col(a) for a in CUSTOMER_ATTRIBUTES])
    out = both.select(
        KEY,
        F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"))
    return out.filter((F.col("change") == "added") | (F.size("changed_columns") > 0))


def customer_changes_between(spark: SparkSession, tables_dir: str, t1: str | None = None,
                             t2: str | None = None) -> DataFrame:
    """Customers added or changed between ``t1`` and ``t2``.

    By default ``t2`` is the latest load and ``t1`` four weeks before it.
    """
    end = F.lit(t2).cast("timestamp") if t2 else _latest_load(spark, tables_dir)
    start = F.lit(t1).cast("timestamp") if t1 else end - F.expr("INTERVAL 28 DAYS")
    return changes_between(inputs.customer_history(spark, tables_dir), start, end)


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned customer row with a fingerprint of its five attributes."""
    clean = inputs.clean_customer_rows(spark, tables_dir)
    return clean.withColumn("fingerprint", fingerprint(*CUSTOMER_ATTRIBUTES))


def same_load_conflicts(clean: DataFrame) -> DataFrame:
    """Keys delivered with two or more different versions in one load."""
    fp = fingerprint(*CUSTOMER_ATTRIBUTES)
    return (clean.groupBy(KEY, "load_time")
            .agg(F.count_distinct(fp).alias("versions"),
                 F.count_distinct("source_file").alias("files"))
            .filter(F.col("versions") >= 2))


def same_load_customer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_load_conflicts(inputs.clean_customer_rows(spark, tables_dir))


# Well-formed values: SSN as ddd-dd-dddd; IPv4 as four numbers 0-255 joined by dots.
SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
IPV4_PATTERN = r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}\z"


def format_issues(clean: DataFrame) -> DataFrame:
    """Cleaned rows whose SSN or IP address is not well formed."""
    bad_ssn = F.col("ssn").isNotNull() & ~F.col("ssn").rlike(SSN_PATTERN)
    bad_ip = F.col("ip_address").isNotNull() & ~F.col("ip_address").rlike(IPV4_PATTERN)
    issues = F.filter(F.array(F.when(bad_ssn, F.lit("ssn")), F.when(bad_ip, F.lit("ip_address"))),
                      lambda x: x.isNotNull())
    return (clean.select(KEY, "ssn", "ip_address", "load_time", "source_file", issues.alias("issues"))
            .filter(F.size("issues") > 0))


def customer_format_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_issues(inputs.clean_customer_rows(spark, tables_dir))


def normalized_email(col: Column) -> Column:
    """Email as compared for duplicate accounts: lower case, outer white space removed."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def email_pairs(current: DataFrame) -> DataFrame:
    """Unordered pairs of distinct keys whose current emails match.

    Pairs within one email are inherent to the output, so they are produced by
    a self-join on the normalized email; the join is over distinct
    (email, key) rows, never over raw lines.
    """
    keyed = (current.filter(F.col("email").isNotNull())
             .select(KEY, normalized_email(F.col("email")).alias("email")).distinct())
    a = keyed.select(F.col(KEY).alias("customer_id_a"), "email")
    b = keyed.select(F.col(KEY).alias("customer_id_b"), "email")
    return (a.join(b, on="email")
            .filter(F.col("customer_id_a") < F.col("customer_id_b"))
            .select("customer_id_a", "customer_id_b", "email"))


def shared_email_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customers whose current versions share an email."""
    return email_pairs(inputs.current_customers(spark, tables_dir))


CUSTOMER_FORMAT_ISSUES_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL})
SELECT * FROM (
  SELECT customer_id, ssn, ip_address, load_time, source_file,
         list_filter([CASE WHEN ssn IS NOT NULL AND NOT regexp_full_match(ssn, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'ssn' END,
                      CASE WHEN ip_address IS NOT NULL AND NOT regexp_full_match(ip_address,
                        '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){{3}}')
                      THEN 'ip_address' END], lambda x: x IS NOT NULL) AS issues
  FROM c) WHERE len(issues) > 0
"""

SAME_LOAD_CUSTOMER_CONFLICTS_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL})
SELECT customer_id, load_time,
       count(DISTINCT (customer_name, email, ip_address, gender, ssn)) AS versions,
       count(DISTINCT source_file) AS files
FROM c GROUP BY customer_id, load_time
HAVING count(DISTINCT (customer_name, email, ip_address, gender, ssn)) >= 2
"""

CUSTOMERS_AS_OF_SQL = f"""
SELECT customer_id, customer_name, email, ip_address, gender, ssn, effective_date, expiration_date
FROM ({hist.HISTORY_SQL}) WHERE effective_date <= (SELECT max(load_time) FROM customer_rows)
  AND expiration_date > (SELECT max(load_time) FROM customer_rows)
"""

SHARED_EMAIL_CUSTOMERS_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email
           FROM ({CURRENT_CUSTOMERS_SQL}) WHERE email IS NOT NULL)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.email
FROM c a JOIN c b ON a.email = b.email AND a.customer_id < b.customer_id
"""
