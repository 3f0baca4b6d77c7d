"""Data-quality reports on raw and cleaned rows.

These never change any table: they count, group and compare so that
rejected lines, unreadable dates, duplicates, re-sent files and late lines
can be reviewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeshelf.functions.dates import utc_date
from lakeshelf.functions.fingerprint import content_sum
from lakeshelf.functions.money import line_amount, to_money
from lakeshelf.operators import cleaning
from lakeshelf.operators.cleaning import INVOICE_LANDING_COLUMNS
from lakeshelf.operators.history import KEY
from lakeshelf.plans import inputs, sales


def clean_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned invoice lines: valid lines renamed, with the parsed date."""
    return inputs.clean_invoice_lines(spark, tables_dir)


def invoice_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines that cleaning drops, with the reason."""
    return cleaning.invoice_rejects(inputs.raw_invoices(spark, tables_dir))


def unparseable_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts of kept lines that cannot be read, with line and file counts."""
    kept = inputs.clean_invoice_lines(spark, tables_dir, keep=["InvoiceDate", "source_file"])
    return (kept.filter(F.col("invoice_date").isNull()).groupBy("InvoiceDate")
            .agg(F.count("*").alias("lines"), F.count_distinct("source_file").alias("files"),
                 F.min("load_time").alias("first_load")))


def orphan_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per customer id that is null or unknown to the customer history.

    Lines are summed per customer first; only those sums meet the anti join.
    """
    per = (inputs.clean_invoice_lines(spark, tables_dir).groupBy(KEY)
           .agg(F.count("*").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
                F.sum(line_amount("quantity", "unit_price")).alias("_amount"),
                F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date")))
    known = inputs.clean_customer_rows(spark, tables_dir).select(KEY).distinct()
    orphans = per.join(known, on=KEY, how="left_anti")
    return orphans.select(KEY, "lines", "quantity", to_money(F.col("_amount")).alias("amount"),
                          "first_date", "last_date")


def duplicate_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of raw lines identical in the eight landing columns."""
    # Two-level count: per (line content, file) first, then per content, so no
    # distinct aggregation has to expand every raw line.  Equal lines are brought
    # together first, which serves both counts, so lines are shuffled only once.
    # The price stays out of it: groups take 0.0 and -0.0 for one value.
    together = [c for c in INVOICE_LANDING_COLUMNS if c != "UnitPrice"]
    per_file = (inputs.raw_invoices(spark, tables_dir).repartition(*together).groupBy(*INVOICE_LANDING_COLUMNS, "source_file")
                .agg(F.count("*").alias("_n")))
    return (per_file.groupBy(*INVOICE_LANDING_COLUMNS)
            .agg(F.sum("_n").alias("copies"), F.count("*").alias("files"))
            .filter(F.col("copies") >= 2))


def _line_hash(seed: int):
    parts = []
    for c in INVOICE_LANDING_COLUMNS:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))]
    return F.xxhash64(F.lit(seed), *parts)


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice files whose content repeats an earlier file.

    A file's content is a multiset of lines, summarised by its line count and
    two independent sums of 64-bit line hashes (order-free, 128 bits).  Files
    with equal summaries are grouped; all but the first in (load_time,
    source_file) order are re-sends of that first file.
    """
    raw = inputs.raw_invoices(spark, tables_dir)
    per_file = (raw.groupBy("source_file")
                .agg(F.count("*").alias("lines"), F.min("load_time").alias("load_time"),
                     content_sum(_line_hash(1)).alias("_h1"), content_sum(_line_hash(2)).alias("_h2")))
    firsts = (per_file.groupBy("lines", "_h1", "_h2")
              .agg(F.min(F.struct("load_time", "source_file")).alias("_first")))
    return (per_file.join(firsts, on=["lines", "_h1", "_h2"])
            .filter(F.col("source_file") != F.col("_first.source_file"))
            .select("source_file", F.col("_first.source_file").alias("original_file"), "lines"))


def late_invoice_lines(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Per loaded file, lines loaded more than ``max_days`` after their date."""
    lines = inputs.clean_invoice_lines(spark, tables_dir, keep=["source_file"]).filter(
        F.col("invoice_date").isNotNull())
    late = F.datediff(utc_date("load_time"), F.col("invoice_date"))
    return (lines.groupBy("source_file")
            .agg(F.min("load_time").alias("load_time"), F.count("*").alias("lines"),
                 F.count(F.when(late > max_days, 1)).alias("late_lines"),
                 F.max(late).cast("int").alias("max_days_late"))
            .filter(F.col("late_lines") > 0)
            .select("source_file", "load_time", "lines", "late_lines", "max_days_late"))


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and totals of the raw, rejected, cleaned and gold layers."""
    raw = inputs.raw_invoices(spark, tables_dir)
    rejected = cleaning.invoice_rejects(raw)
    clean = cleaning.clean_invoices(raw)
    gold = sales.gold_sales(spark, tables_dir)

    def totals(df: DataFrame, layer: str, q: str, price: str) -> DataFrame:
        return df.agg(F.lit(layer).alias("layer"), F.count("*").alias("rows"),
                      F.sum(q).cast("bigint").alias("quantity"),
                      to_money(F.sum(line_amount(q, price))).alias("amount"))

    gold_totals = gold.agg(F.lit("gold").alias("layer"), F.count("*").alias("rows"),
                           F.sum("TotalQuantity").cast("bigint").alias("quantity"),
                           to_money(F.sum(F.col("TotalAmount").cast("decimal(38,4)"))).alias("amount"))
    return (totals(raw, "raw", "Quantity", "UnitPrice")
            .unionByName(totals(rejected, "rejected", "Quantity", "UnitPrice"))
            .unionByName(totals(clean, "clean", "quantity", "unit_price"))
            .unionByName(gold_totals))


def file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each raw file was loaded, its row count and rows lacking a key."""
    def audit(df: DataFrame, entity: str, key: str) -> DataFrame:
        return (df.groupBy("source_file")
                .agg(F.lit(entity).alias("entity"), F.min("load_time").alias("load_time"),
                     F.count("*").alias("rows"), F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
                     F.count_distinct("load_time").alias("loads")))
    return (audit(inputs.raw_customers(spark, tables_dir), "customers", "CustomerID")
            .unionByName(audit(inputs.raw_invoices(spark, tables_dir), "invoices", "InvoiceNo")))


def invoice_date_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose lines carry two or more distinct dates."""
    return (inputs.clean_invoice_lines(spark, tables_dir).groupBy("invoice_no")
            .agg(F.array_sort(F.collect_set("invoice_date")).alias("dates"), F.count("*").alias("lines"))
            .filter(F.size("dates") >= 2))


# Reference SQL (DuckDB dialect) for the checks in the tests.
_AMT = "quantity * CAST(unit_price AS DECIMAL(18,4))"

UNPARSEABLE_INVOICE_DATES_SQL = f"""
SELECT InvoiceDate, count(*) AS lines, count(DISTINCT source_file) AS files, min(load_time) AS first_load
FROM invoice_rows WHERE InvoiceNo IS NOT NULL AND Quantity > 0 AND ({cleaning.INVOICE_DATE_SQL}) IS NULL
GROUP BY InvoiceDate
"""

ORPHAN_INVOICE_LINES_SQL = f"""
SELECT customer_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(round(sum({_AMT}), 2) AS DOUBLE) AS amount, min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM ({cleaning.CLEAN_INVOICES_SQL}) l
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT CustomerID FROM customer_rows WHERE CustomerID IS NOT NULL)
GROUP BY customer_id
"""

DUPLICATE_INVOICE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS copies, count(DISTINCT source_file) AS files
FROM invoice_rows GROUP BY ALL HAVING count(*) >= 2
"""

RESENT_FILES_SQL = """
WITH f AS (SELECT source_file, min(load_time) AS lt, count(*) AS lines,
                  list_sort(list(CAST((InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country) AS VARCHAR))) AS content
           FROM invoice_rows GROUP BY source_file),
r AS (SELECT *, first_value(source_file) OVER (PARTITION BY content ORDER BY lt, source_file) AS original_file FROM f)
SELECT source_file, original_file, lines FROM r WHERE source_file <> original_file
"""

LATE_INVOICE_LINES_SQL = f"""
WITH l AS (SELECT source_file, load_time,
                  CAST(CAST(timezone('UTC', load_time) AS DATE) - ({cleaning.INVOICE_DATE_SQL}) AS INTEGER) AS late
           FROM invoice_rows WHERE InvoiceNo IS NOT NULL AND Quantity > 0 AND ({cleaning.INVOICE_DATE_SQL}) IS NOT NULL)
SELECT source_file, min(load_time) AS load_time, count(*) AS lines, count(*) FILTER (WHERE late > 7) AS late_lines,
       max(late) AS max_days_late
FROM l GROUP BY source_file HAVING count(*) FILTER (WHERE late > 7) > 0
"""

FILE_LOAD_AUDIT_SQL = """
SELECT source_file, 'customers' AS entity, min(load_time) AS load_time, count(*) AS rows,
       count(*) FILTER (WHERE CustomerID IS NULL) AS null_keys, count(DISTINCT load_time) AS loads
FROM customer_rows GROUP BY source_file
UNION ALL
SELECT source_file, 'invoices', min(load_time), count(*), count(*) FILTER (WHERE InvoiceNo IS NULL),
       count(DISTINCT load_time)
FROM invoice_rows GROUP BY source_file
"""

INVOICE_DATE_CONFLICTS_SQL = f"""
SELECT invoice_no, list_sort(list(DISTINCT invoice_date) FILTER (WHERE invoice_date IS NOT NULL)) AS dates,
       count(*) AS lines
FROM ({cleaning.CLEAN_INVOICES_SQL}) GROUP BY invoice_no
HAVING count(DISTINCT invoice_date) >= 2
"""
