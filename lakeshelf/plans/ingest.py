"""Ingestion queries over the landing folder: rows, schemas and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeshelf.session import new_workspace
from lakeshelf.sources import landing, tables as T
from lakeshelf.sources.tables import read_input

INVOICE_PREFIX = "landing/invoices/"
CUSTOMER_PREFIX = "landing/customers/"
# Type hints that read the invoice and customer ids as text.
ID_TEXT_HINTS = "InvoiceNo string, CustomerID string"
# Columns the ingest adds to every raw table; they are not landing columns.
LOAD_COLUMNS = ("load_time", "source_file")


def default_run_time(spark: SparkSession, tables_dir: str) -> Column:
    """The start of the day after the newest file in the landing listing."""
    listing = read_input(spark, tables_dir, "landing_files")
    newest = listing.select(F.max("modified")).scalar()
    return F.timestamp_seconds((F.floor(F.unix_seconds(newest) / 86400) + 1) * 86400)


def _run_time(spark, tables_dir, run_time: str | None) -> Column:
    return F.lit(run_time).cast("timestamp") if run_time else default_run_time(spark, tables_dir)


def apply_schema_hints(spark: SparkSession, tables_dir: str, run_time: str | None = None,
                       hints: str = ID_TEXT_HINTS) -> DataFrame:
    """Landed invoice rows with declared type hints overriding the column types."""
    lines = read_input(spark, tables_dir, "landing_lines")
    return landing.ingest_lines(lines, INVOICE_PREFIX, landing.INVOICE_COLUMNS,
                                _run_time(spark, tables_dir, run_time), landing.hint_types(spark, hints))


def saved_columns(table: DataFrame) -> list[tuple[str, str]]:
    """A raw table's landing columns and types, in table order."""
    return [(f.name, f.dataType.simpleString()) for f in table.schema.fields if f.name not in LOAD_COLUMNS]


def _saved_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(folder, columns) from the raw tables' schemas: one small row per folder."""
    rows = []
    for folder, table in (("customers", "customer_rows"), ("invoices", "invoice_rows")):
        cols = saved_columns(read_input(spark, tables_dir, table))
        rows.append((folder, [c for c, _ in cols], [t for _, t in cols]))
    return spark.createDataFrame(rows, "folder string, saved array<string>, saved_types array<string>")


def _folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)


def added_columns(lines: DataFrame, saved: DataFrame) -> DataFrame:
    """Header columns that ``saved`` lacks, with the narrowest type that holds all their values.

    One row per folder and column: ``folder``, ``column_name`` as first spelled, ``data_type`` (null without
    values), and the file ``_f`` and place ``_p`` where it first appears.
    """
    csv = (lines.filter(F.col("source_file").endswith(".csv"))
           .withColumn("line", F.regexp_replace("line", "\r$", "")).filter(F.col("line") != "")
           .withColumn("folder", _folder_of(F.col("source_file"))))
    width = landing.header_width(csv)
    headers, data = landing.parsed_lines(csv, width)
    headers = headers.withColumn("folder", _folder_of(F.col("source_file"))).join(saved, on="folder")
    named = headers.select(
        "folder", "source_file", "saved",
        F.posexplode("header").alias("pos", "column_name")).filter(F.col("column_name").isNotNull())
    new = named.filter(~F.exists("saved", lambda s: F.lower(s) == F.lower(F.col("column_name"))))
    first_seen = (new.groupBy("folder", F.lower("column_name").alias("lname"))
                  .agg(F.min(F.struct("source_file", "pos", "column_name")).alias("_first")))
    # Values of each new column: the field at that column's header position.
    placed = (new.select("folder", "source_file", "pos", F.lower("column_name").alias("lname"))
              .join(data, on="source_file")
              .select("folder", "lname", F.try_element_at("fields", (F.col("pos") + 1).cast("int")).alias("v"))
              .filter(F.col("v").isNotNull() & (F.col("v") != "")))
    is_int = F.col("v").rlike(landing.INTEGER_TEXT)
    stats = (placed.groupBy("folder", "lname")
             .agg(F.count("*").alias("n"),
                  F.count(F.when(is_int & F.col("v").try_cast("int").isNotNull(), 1)).alias("n_int"),
                  F.count(F.when(is_int & F.col("v").try_cast("bigint").isNotNull(), 1)).alias("n_big"),
                  F.count(F.when(F.col("v").rlike(landing.DECIMAL_TEXT), 1)).alias("n_dec")))
    inferred = F.when(F.col("n").isNull(), None) \
        .when(F.col("n_int") == F.col("n"), "int").when(F.col("n_big") == F.col("n"), "bigint") \
        .when(F.col("n_dec") == F.col("n"), "double").otherwise("string")
    return (first_seen.join(stats, on=["folder", "lname"], how="left")
            .select("folder", F.col("_first.column_name").alias("column_name"), inferred.alias("data_type"),
                    F.col("_first.source_file").alias("_f"), F.col("_first.pos").alias("_p")))


def infer_schema(lines: DataFrame, saved: DataFrame) -> DataFrame:
    """Per folder: saved columns first, then new header columns with inferred types (text without values)."""
    added = added_columns(lines, saved).withColumn("data_type", F.coalesce("data_type", F.lit("string")))
    existing = saved.select("folder", F.posexplode(F.arrays_zip("saved", "saved_types")).alias("pos", "c")) \
        .select("folder", (F.col("pos") + 1).cast("int").alias("position"),
                F.col("c.saved").alias("column_name"), F.col("c.saved_types").alias("data_type"))
    offsets = saved.select("folder", F.size("saved").alias("_n"))
    order = Window.partitionBy("folder").orderBy("_f", "_p")
    added_pos = (added.join(offsets, on="folder")
                 .withColumn("position", (F.col("_n") + F.row_number().over(order)).cast("int"))
                 .select("folder", "position", "column_name", "data_type"))
    return existing.unionByName(added_pos)


# -- column types kept from run to run -----------------------------------------------------------

# From narrow to wide.  Every value of a type fits the types after it.
TYPES = ["int", "bigint", "double", "string"]
Columns = list[tuple[str, str]]


def saved_types(spark: SparkSession, table: str, before: int | None = None) -> dict[str, str | None]:
    """Types of the columns that landed files added to a raw table, as saved with its newest batch.

    With ``before``, as they were before that batch.  A column has no type while it has no value.
    """
    batches = [int(n.split(".")[0]) for n in T.list_names(spark, f"{table}/_types") if n[0].isdigit()]
    batches = [b for b in batches if before is None or b < before]
    return T.read_marker(spark, f"{table}/_types/{max(batches)}.json") if batches else {}


def widen_types(lines: DataFrame, declared: Columns, table: str, batch: int) -> Columns:
    """Merge the headers and values of a batch's files into the saved types; return all columns as stored.

    ``declared`` columns never change.  Any other header name adds a column, whose type widens until it
    holds every value so far.  Such columns are stored as text, so widening rewrites no older batch.
    """
    spark = lines.sparkSession
    headers = lines.filter("line_no = 1").select(F.explode(F.split(F.regexp_replace("line", "\r$", ""), ",")).alias("name"))
    known = [name.lower() for name, _ in declared]
    types = saved_types(spark, table, batch)
    if not headers.filter(~F.lower("name").isin(known)).isEmpty():
        folders = lines.select(_folder_of(F.col("source_file")).alias("folder")).distinct()
        saved = folders.withColumns({"saved": F.array(*[F.lit(n) for n, _ in declared]), "saved_types": F.array(*[F.lit(t) for _, t in declared])})
        before, spelled = dict(types), {name.lower(): name for name in types}
        for row in added_columns(lines, saved).orderBy("_f", "_p").collect():
            name = spelled.get(row["column_name"].lower(), row["column_name"])
            types[name] = max(types.get(name), row["data_type"], key=lambda t: -1 if t is None else TYPES.index(t))
        clash = {n.lower() for n in types} & {*LOAD_COLUMNS, "bad_columns", "line_no"}
        if clash:
            raise ValueError(f"header names {sorted(clash)} are taken by columns that loading adds")
        if types != before:
            T.write_marker(spark, f"{table}/_types/{batch}.json", types)
    return [*declared, *((name, "string") for name in types)]


def with_saved_types(rows: DataFrame, table: str) -> DataFrame:
    """Stored raw rows with the added columns in their saved types."""
    types = saved_types(rows.sparkSession, table)
    return rows.withColumns({name: F.col(f"`{name}`").try_cast(kind) for name, kind in types.items() if kind and name in rows.columns})


def infer_landing_schema(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Raw schema per landing folder: known columns, then inferred new ones.

    The schema is stored below ``root``, where the next run takes it from: it only adds columns and never
    changes a type.  The first run starts from the raw tables' columns.
    """
    path = f"{root or new_workspace(spark, 'schema')}/landing_schema"
    if T.table_exists(spark, path):
        known = T.read_latest(spark, path).groupBy("folder").agg(F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("c")) \
            .select("folder", F.col("c.column_name").alias("saved"), F.col("c.data_type").alias("saved_types"))
    else:
        known = _saved_schemas(spark, tables_dir)
    T.overwrite_table(infer_schema(read_input(spark, tables_dir, "landing_lines"), known), path)
    return T.read_latest(spark, path)


def drift_report(lines: DataFrame, saved: DataFrame) -> DataFrame:
    """Per landed CSV file: header columns added, missing, re-cased or reordered."""
    heads = (lines.filter((F.col("line_no") == 1) & F.col("source_file").endswith(".csv"))
             .select("source_file", F.split(F.regexp_replace("line", "\r$", ""), ",").alias("names"),
                     _folder_of(F.col("source_file")).alias("folder"))
             .join(saved.select("folder", "saved"), on="folder"))

    def matches(arr: str, x: Column) -> Column:
        return F.exists(arr, lambda s: F.lower(s) == F.lower(x))

    added = F.filter("names", lambda n: ~matches("saved", n))
    missing = F.filter("saved", lambda s: ~matches("names", s))
    case_changed = F.filter("names", lambda n: matches("saved", n) & ~F.array_contains("saved", n))
    lower_names = F.transform("names", lambda n: F.lower(n))
    positions = F.transform(F.filter("saved", lambda s: matches("names", s)),
                            lambda s: F.array_position(lower_names, F.lower(s)))
    return heads.select("source_file", F.array_sort(added).alias("added"),
                        F.array_sort(missing).alias("missing"),
                        F.array_sort(case_changed).alias("case_changed"),
                        (positions != F.array_sort(positions)).alias("reordered"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each landed CSV header with its folder's saved raw schema."""
    return drift_report(read_input(spark, tables_dir, "landing_lines"), _saved_schemas(spark, tables_dir))
