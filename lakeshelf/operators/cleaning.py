"""Cleaning raw rows into typed, snake-case silver rows.

Cleaning is narrow work: filters and projections that run inside one scan
stage with the predicates pushed to Parquet.  Only the customer
de-duplication shuffles, and it aggregates map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lakeshelf.functions.dates import parse_day_first

# Raw customer columns and their cleaned names, in output order.
CUSTOMER_RENAMES = [
    ("CustomerID", "customer_id"),
    ("CustomerName", "customer_name"),
    ("email", "email"),
    ("ip_address", "ip_address"),
    ("gender", "gender"),
    ("SSN", "ssn"),
    ("load_time", "load_time"),
    ("source_file", "source_file"),
]

# The five customer attributes that make up a version.
CUSTOMER_ATTRIBUTES = ["customer_name", "email", "ip_address", "gender", "ssn"]

# The eight landing columns of an invoice line.
INVOICE_LANDING_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

CLEAN_INVOICE_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "country", "invoice_year", "invoice_month", "load_time",
]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Drop rows without a key, keep one of each exact duplicate, rename.

    Duplicates are rows equal in all eight raw columns (nulls equal);
    rows differing only in load_time or source_file all stay.
    """
    cols = [raw_name for raw_name, _ in CUSTOMER_RENAMES]
    return (raw.select(*cols)
            .filter(F.col("CustomerID").isNotNull())
            .dropDuplicates(cols)
            .select(*[F.col(a).alias(b) for a, b in CUSTOMER_RENAMES]))


def valid_invoice_line() -> Column:
    """Lines that cleaning keeps: an invoice number and a positive quantity."""
    return F.col("InvoiceNo").isNotNull() & (F.col("Quantity") > 0)


def shape_invoice_lines(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename raw invoice columns and derive the date columns (no filtering).

    ``keep`` names extra raw columns to carry along unchanged, such as
    ``source_file`` or the raw ``InvoiceDate`` text.
    """
    parsed = raw.withColumn("_invoice_date", parse_day_first(F.col("InvoiceDate")))
    extra = [F.col(c) for c in (keep or [])]
    return parsed.select(
        F.col("InvoiceNo").cast("bigint").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("Quantity").cast("int").alias("quantity"),
        F.col("_invoice_date").alias("invoice_date"),
        F.col("UnitPrice").cast("double").alias("unit_price"),
        F.col("CustomerID").cast("bigint").alias("customer_id"),
        F.col("Country").alias("country"),
        F.year("_invoice_date").alias("invoice_year"),
        F.month("_invoice_date").alias("invoice_month"),
        F.col("load_time"),
        *extra,
    )


def clean_invoices(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep valid lines, rename to snake case, parse the day-first date.

    Nothing is de-duplicated: identical lines and re-sent files all stay.
    A date text that does not parse gives a null date and the line stays.
    """
    return shape_invoice_lines(raw.filter(valid_invoice_line()), keep)


def reject_reason() -> Column:
    """Why cleaning drops a raw invoice line (null when it keeps it)."""
    q = F.col("Quantity")
    return (F.when(F.col("InvoiceNo").isNull(), F.lit("missing_invoice_no"))
            .when(q.isNull(), F.lit("missing_quantity"))
            .when(q < 0, F.lit("return"))
            .when(q == 0, F.lit("zero_quantity")))


def invoice_rejects(raw: DataFrame) -> DataFrame:
    """The raw lines cleaning drops, each with the first reason that applies."""
    cols = INVOICE_LANDING_COLUMNS + ["load_time", "source_file"]
    return (raw.select(*cols)
            .filter(~F.coalesce(valid_invoice_line(), F.lit(False)))
            .withColumn("reason", reject_reason()))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the DataFrame plans above.
CLEAN_CUSTOMERS_SQL = """
SELECT DISTINCT CustomerID AS customer_id, CustomerName AS customer_name, email, ip_address,
       gender, SSN AS ssn, load_time, source_file
FROM customer_rows WHERE CustomerID IS NOT NULL
"""

# Day-first date text to a date: strict full match first, then parse.
INVOICE_DATE_SQL = (
    "CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,4} [0-9]{1,2}[.][0-9]{1,2}') "
    "THEN CAST(try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') AS DATE) END")

CLEAN_INVOICES_SQL = f"""
SELECT CAST(InvoiceNo AS BIGINT) AS invoice_no, StockCode AS stock_code, Description AS description,
       CAST(Quantity AS INTEGER) AS quantity, {INVOICE_DATE_SQL} AS invoice_date,
       UnitPrice AS unit_price, CAST(CustomerID AS BIGINT) AS customer_id, Country AS country,
       CAST(year({INVOICE_DATE_SQL}) AS INTEGER) AS invoice_year,
       CAST(month({INVOICE_DATE_SQL}) AS INTEGER) AS invoice_month, load_time
FROM invoice_rows WHERE InvoiceNo IS NOT NULL AND Quantity > 0
"""

INVOICE_REJECTS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       load_time, source_file,
       CASE WHEN InvoiceNo IS NULL THEN 'missing_invoice_no'
            WHEN Quantity IS NULL THEN 'missing_quantity'
            WHEN Quantity < 0 THEN 'return' ELSE 'zero_quantity' END AS reason
FROM invoice_rows WHERE NOT coalesce(InvoiceNo IS NOT NULL AND Quantity > 0, false)
"""
