"""Handing the layers to others: tables that can be queried by name, and CSV exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeshelf.functions.dates import format_millis
from lakeshelf.functions.policies import SSN_MASK
from lakeshelf.operators.cleaning import CUSTOMER_ATTRIBUTES
from lakeshelf.plans import inputs, sales
from lakeshelf.session import new_workspace
from lakeshelf.sources import tables as T

# Quotes are doubled, backslashes are plain text, and an empty text is written as "" to tell it from null.
EXPORT_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": '""',
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Values may hold line breaks, so a file is read by one task; this bounds its size.
EXPORT_FILE_ROWS = 1_000_000


def publish(table: DataFrame, name: str, root: str) -> DataFrame:
    """Store a table below ``root`` and make it readable as ``name``; an earlier one of that name is replaced."""
    spark, path = table.sparkSession, f"{root}/{name}"
    T.overwrite_table(table, path)
    stored = T.read_latest(spark, path)
    stored.createOrReplaceTempView(name)
    return stored


def describe(table: DataFrame, layer: str, name: str) -> DataFrame:
    """One row per column of a table: its type, and how many rows there are and are null."""
    counts = table.agg(F.count("*").alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(table.columns)])
    columns = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"), "rows", (F.col("rows") - F.col(f"c{i}")).alias("nulls"))
               for i, f in enumerate(table.schema.fields)]
    return counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(F.array(*columns)))


def layer_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish every layer's table by name and describe its columns."""
    root = root or new_workspace(spark, "layers")
    layers = [("bronze", "customers_raw", inputs.raw_customers), ("bronze", "invoices_raw", inputs.raw_invoices),
              ("silver", "customers_scd", inputs.customer_history), ("silver", "invoices", inputs.clean_invoice_lines),
              ("gold", "sales", sales.gold_sales)]
    return reduce(DataFrame.unionByName, [describe(publish(make(spark, tables_dir), name, root), layer, name)
                                          for layer, name, make in layers])


def customer_history_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export the customer history as CSV files with the SSN masked for all; return what the files hold.

    Every export is a new numbered folder below ``root``, and readers take the newest finished one.
    """
    root = root or new_workspace(spark, "export")
    rows = inputs.customer_history(spark, tables_dir).select(
        "customer_id", *[F.lit(SSN_MASK).alias(a) if a == "ssn" else a for a in CUSTOMER_ATTRIBUTES],
        format_millis("effective_date").alias("effective_date"), format_millis("expiration_date").alias("expiration_date"),
        "is_current")
    last = T.latest_version(spark, root)
    path = T.version_path(root, 0 if last is None else last + 1)
    rows.write.options(**EXPORT_OPTIONS, maxRecordsPerFile=EXPORT_FILE_ROWS).mode("overwrite").csv(path)
    # Reading takes any value equal to the null mark for null, so the mark must differ from the empty text.
    marks = {"emptyValue": "", "nullValue": "\0"}
    return spark.read.schema(rows.schema).options(**EXPORT_OPTIONS | marks, multiLine=True).csv(path)
