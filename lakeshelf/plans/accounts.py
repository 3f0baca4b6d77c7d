"""Customer accounts: statements with a running balance, and one golden record per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeshelf.functions.money import line_amount, to_money
from lakeshelf.operators import history as hist
from lakeshelf.operators.cleaning import CLEAN_INVOICES_SQL, CUSTOMER_ATTRIBUTES, INVOICE_DATE_SQL, shape_invoice_lines
from lakeshelf.operators.history import HISTORY_SQL, KEY
from lakeshelf.plans import inputs
from lakeshelf.plans.graphs import identity_clusters


def statements(raw: DataFrame) -> DataFrame:
    """Purchases and returns per customer, invoice and date, in order, with the balance so far.

    The order runs over days first and over a day's invoices second, so no task holds all invoices of a customer.
    """
    lines = shape_invoice_lines(raw.filter("InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL"))
    amount = F.coalesce(line_amount("quantity", "unit_price"), F.lit(0))
    invoices = lines.groupBy(KEY, "invoice_no", "invoice_date").agg(
        F.sum(F.when(F.col("quantity") > 0, amount).otherwise(0)).alias("purchases"),
        F.sum(F.when(F.col("quantity") < 0, amount).otherwise(0)).alias("returned")).withColumn("total", F.col("purchases") + F.col("returned"))
    earlier = Window.partitionBy(KEY).orderBy(F.asc_nulls_first("invoice_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = invoices.groupBy(KEY, "invoice_date").agg(F.count("*").alias("n"), F.sum("total").alias("total")) \
        .select(F.col(KEY).alias("_key"), F.col("invoice_date").alias("_date"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    day = Window.partitionBy(KEY, "invoice_date").orderBy("invoice_no")
    return invoices.join(days, (F.col(KEY) == F.col("_key")) & F.col("invoice_date").eqNullSafe(F.col("_date"))) \
        .select(KEY, (F.col("before") + F.row_number().over(day)).alias("position"), "invoice_date", "invoice_no",
                to_money(F.col("purchases")).alias("purchases"), to_money(F.col("returned")).alias("returned"),
                to_money(F.col("carried") + F.sum("total").over(day)).alias("balance"))


def customer_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's account statement over all raw invoice lines, returns included."""
    return statements(inputs.raw_invoices(spark, tables_dir))


def golden_records(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per cluster of duplicate accounts: the latest known value of each attribute, and the sales of all accounts.

    ``versions`` are the current history versions.  A blank value counts as unknown.
    """
    clusters = identity_clusters(versions).select(KEY, "cluster_id")

    def latest(name: str) -> Column:
        known = F.when(F.trim(name) != "", F.struct("effective_date", -F.col(KEY), F.col(name).alias("value")))
        return F.max(known)["value"].alias(name)

    people = versions.join(clusters, KEY).groupBy("cluster_id") \
        .agg(F.array_sort(F.collect_list(KEY)).alias("accounts"), *[latest(a) for a in CUSTOMER_ATTRIBUTES])
    # Lines are summed per invoice and account first, which leaves little of a wholesale account to join.
    sums = lines.filter(F.col(KEY).isNotNull()).groupBy(KEY, "invoice_no").agg(F.sum("quantity").alias("quantity"), F.sum(line_amount("quantity", "unit_price")).alias("amount")) \
        .join(clusters, KEY).groupBy("cluster_id", "invoice_no").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")) \
        .groupBy("cluster_id").agg(F.count("*").alias("invoices"), F.sum("quantity").alias("quantity"), to_money(F.sum("amount")).alias("amount"))
    return people.join(sums, "cluster_id", "left").na.fill(0, ["invoices", "quantity"]) \
        .select("cluster_id", "accounts", *CUSTOMER_ATTRIBUTES, "invoices", "quantity", "amount")


def customer_golden_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate customer accounts merged into one golden record each."""
    versions = hist.current_versions(inputs.customer_history(spark, tables_dir))
    return golden_records(versions, inputs.clean_invoice_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the checks in the tests.
CUSTOMER_STATEMENTS_SQL = f"""
WITH l AS (SELECT CustomerID AS customer_id, InvoiceNo AS invoice_no, {INVOICE_DATE_SQL} AS invoice_date, Quantity AS q,
                  coalesce(Quantity * CAST(UnitPrice AS DECIMAL(18,4)), 0) AS a
           FROM invoice_rows WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL),
i AS (SELECT customer_id, invoice_no, invoice_date, coalesce(sum(a) FILTER (q > 0), 0) AS p, coalesce(sum(a) FILTER (q < 0), 0) AS r
      FROM l GROUP BY ALL)
SELECT customer_id, row_number() OVER w AS position, invoice_date, invoice_no, CAST(round(p, 2) AS DOUBLE) AS purchases,
       CAST(round(r, 2) AS DOUBLE) AS returned, CAST(round(sum(p + r) OVER w, 2) AS DOUBLE) AS balance
FROM i WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date NULLS FIRST, invoice_no)
"""

_LATEST_SQL = ", ".join(f"first({a} ORDER BY effective_date DESC, customer_id) FILTER (trim({a}) <> '') AS {a}" for a in CUSTOMER_ATTRIBUTES)
CUSTOMER_GOLDEN_RECORDS_SQL = f"""
WITH v AS (SELECT * FROM ({HISTORY_SQL}) WHERE is_current),
c AS (SELECT *, CASE WHEN email IS NULL THEN customer_id ELSE
             min(customer_id) OVER (PARTITION BY lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) END AS cluster_id FROM v),
p AS (SELECT cluster_id, list(customer_id ORDER BY customer_id) AS accounts, {_LATEST_SQL} FROM c GROUP BY cluster_id),
s AS (SELECT cluster_id, count(DISTINCT invoice_no) AS invoices, CAST(sum(quantity) AS BIGINT) AS quantity,
             CAST(round(sum(quantity * CAST(unit_price AS DECIMAL(18,4))), 2) AS DOUBLE) AS amount
      FROM ({CLEAN_INVOICES_SQL}) l JOIN c USING (customer_id) GROUP BY cluster_id)
SELECT p.*, coalesce(invoices, 0) AS invoices, coalesce(quantity, 0) AS quantity, amount FROM p LEFT JOIN s USING (cluster_id)
"""
