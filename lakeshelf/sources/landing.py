"""Landed CSV deliveries: from text lines to typed raw rows.

A landing folder is seen as a table of lines ``(source_file, line_no, line)``
(and a listing of files).  Parsing happens in the JVM with ``from_csv``:
commas separate, double quotes enclose, a doubled quote is one quote and an
empty field is null.  Columns bind to the header by name, case-insensitively
and in any order, so a reordered or re-cased header never swaps values.  A
value that does not fit its column's type becomes null and the column's name
is recorded in ``bad_columns``, so nothing is lost silently.

Headers are one row per file; the data lines meet them in a join on
``source_file``.  Where a load has few files, the headers go to every task and
the lines stay where they were read: a shuffle would put a whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lakeshelf.sources.tables import spread

# Raw columns of each landing folder, with their types, in table order.
INVOICE_COLUMNS = [
    ("InvoiceNo", "bigint"), ("StockCode", "string"), ("Description", "string"),
    ("Quantity", "int"), ("InvoiceDate", "string"), ("UnitPrice", "double"),
    ("CustomerID", "bigint"), ("Country", "string"), ("Channel", "string"),
]
CUSTOMER_COLUMNS = [
    ("CustomerID", "bigint"), ("CustomerName", "string"), ("email", "string"),
    ("ip_address", "string"), ("gender", "string"), ("SSN", "string"),
]

# What each type accepts: an optional minus and digits for integers, and a
# decimal number with a dot for doubles.
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

#: Files of one load whose headers are small enough to go to every task.
FEW_FILES = 10_000

CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def delivery_files(listing: DataFrame, prefix: str | None = None) -> DataFrame:
    """Delivery files of a listing: paths ending in ``.csv`` (optionally under ``prefix``).

    Partial uploads, checksums and manifests are not deliveries.
    """
    cond = F.col("path").endswith(".csv")
    if prefix:
        cond = cond & F.col("path").startswith(prefix)
    return listing.filter(cond)


def folder_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the ``.csv`` files under ``prefix``, without line ends or empty lines."""
    return (lines.filter(F.col("source_file").startswith(prefix) & F.col("source_file").endswith(".csv"))
            .withColumn("line", F.regexp_replace("line", "\r$", ""))
            .filter(F.col("line") != ""))


def header_width(lines: DataFrame) -> int:
    """Widest header (fields in line 1 of any file); at least one."""
    width = lines.filter(F.col("line_no") == 1).select(
        F.max(F.size(F.split("line", ",")))).first()[0]
    return max(int(width or 1), 1)


def with_fields(lines: DataFrame, width: int) -> DataFrame:
    """Add ``fields``: the CSV fields of ``line`` as an array of ``width`` strings.

    The line is parsed once into a struct in its own projection; the array
    is then built from that struct's members, so each line is parsed once.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = lines.withColumn("_csv", F.from_csv(F.col("line"), schema, CSV_OPTIONS))
    return parsed.withColumn("fields", F.array(*[F.col(f"_csv.c{i}") for i in range(width)])).drop("_csv")


def parsed_lines(lines: DataFrame, width: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split lines into fields; return (headers per file, data lines)."""
    w = width or header_width(lines)
    fields = with_fields(lines, w)
    headers = fields.filter(F.col("line_no") == 1).select(
        "source_file", F.col("fields").alias("header"))
    data = fields.filter(F.col("line_no") > 1).select("source_file", "line_no", "fields")
    return headers, data


def _field_for(name: str) -> Column:
    """The text under header ``name`` (case-insensitive), null when absent."""
    pos = F.array_position(F.col("lower_header"), F.lit(name.lower())).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def _typed(text: Column, data_type: str) -> tuple[Column, Column]:
    """(typed value, failed) for a text under a target type."""
    if data_type in ("bigint", "int"):
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))
    elif data_type == "double":
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    else:
        return text, F.lit(False)
    return value, text.isNotNull() & value.isNull()


def bind_columns(headers: DataFrame, data: DataFrame, columns: list[tuple[str, str]],
                 run_time: Column, few_files: bool = False) -> DataFrame:
    """Typed rows: each target column from the header field of the same name."""
    lowered = headers.select("source_file", F.transform("header", lambda h: F.lower(h)).alias("lower_header"))
    joined = data.join(F.broadcast(lowered) if few_files else lowered, on="source_file")
    values, failed = [], []
    for name, data_type in columns:
        value, bad = _typed(_field_for(name), data_type)
        values.append(value.alias(name))
        failed.append(F.when(bad, F.lit(name)))
    bad_columns = F.array_sort(F.filter(F.array(*failed), lambda x: x.isNotNull()))
    return joined.select(*values, bad_columns.alias("bad_columns"), run_time.cast("timestamp").alias("load_time"),
                         "source_file", F.col("line_no").cast("int").alias("line_no"))


def ingest_lines(lines: DataFrame, prefix: str, columns: list[tuple[str, str]], run_time: Column,
                 hints: dict[str, str] | None = None, few_files: bool = False) -> DataFrame:
    """Raw rows from the landed CSV lines of one folder.

    ``hints`` override column types by name (e.g. read an id as text).  ``few_files`` says that the lines are
    of at most ``FEW_FILES`` files.
    """
    typed = [(n, (hints or {}).get(n, t)) for n, t in columns]
    clean = spread(folder_lines(lines, prefix))
    headers, data = parsed_lines(clean)
    return bind_columns(headers, data, typed, run_time, few_files)


def hint_types(spark, ddl: str) -> dict[str, str]:
    """Type hints from a DDL column list such as ``'InvoiceNo string, CustomerID string'``.

    Spark's own DDL parser reads the list.
    """
    schema = spark.createDataFrame([], ddl).schema
    return {f.name: f.dataType.simpleString() for f in schema.fields}
