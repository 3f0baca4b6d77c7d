"""Following a landing folder of CSV files as a stream, into a raw table that keeps its column types.

Spark's file source finds the new files and remembers those seen in the stream's checkpoint, so each file is
loaded once, however often the job runs.  Every micro-batch saves three things under its number:
the headers of its files, the column types so far if they changed, and last the rows, which commits it.
A batch that is repeated after a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.plans.ingest import LOAD_COLUMNS, Columns, saved_types, widen_types, with_saved_types
from lakeshelf.session import reliable_checkpoint
from lakeshelf.sources import landing, tables as T
from lakeshelf.streaming.runner import run_to_completion

#: Files that one micro-batch reads at most.
BATCH_FILES = landing.FEW_FILES


def folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the folder's ``.csv`` files as they arrive, with file name and position of the block they were read from.

    Names that start with a dot or an underscore are still being written and are left for later.
    Files count as new whatever their age: a late delivery may keep an old modification time.
    """
    return (spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", "*.csv")
            .option("maxFilesPerTrigger", BATCH_FILES).option("maxFileAge", "36500d").load(folder)
            .select("value", "_metadata.file_name", "_metadata.file_block_start"))


def numbered_lines(batch: DataFrame, prefix: str) -> DataFrame:
    """A batch's lines as ``source_file`` (``prefix`` and the file's name), ``line_no`` and ``line``.

    ``line_no`` is 1 for a file's first line and 2 for all others, which is what tells a header from data.
    """
    # Metadata holds names in URL encoding, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("file_name"), F.lit("+"), F.lit("%2B")))
    lines = reliable_checkpoint(batch.select(F.concat(F.lit(prefix), name).alias("source_file"), F.col("value").alias("line"),
                                             "file_block_start", F.monotonically_increasing_id().alias("at")))
    first = lines.filter("file_block_start = 0").groupBy("source_file").agg(F.min("at").alias("header_at"))
    return (lines.join(F.broadcast(first), on="source_file")
            .select("source_file", F.when(F.col("at") == F.col("header_at"), 1).otherwise(2).alias("line_no"), "line"))


def follow_folder(spark: SparkSession, folder: str, prefix: str, declared: Columns, table: str, run_time: Column) -> None:
    """Append the rows of all files not loaded yet to the raw table ``table``, then stop.

    ``declared`` are the table's own columns: values that don't fit become null and are named in ``bad_columns``.
    Other header names add columns (see :func:`lakeshelf.plans.ingest.widen_types`).  ``prefix`` goes before the
    file names in ``source_file`` and ends with a slash.
    """
    def load(batch: DataFrame, number: int) -> None:
        lines = numbered_lines(batch, prefix)
        columns = widen_types(landing.folder_lines(lines, prefix), declared, table, number)
        headers, _ = landing.parsed_lines(landing.folder_lines(lines, prefix).filter("line_no = 1"))
        T.append_batch(headers, f"{table}/_headers", number)
        T.append_batch(landing.ingest_lines(lines, prefix, columns, run_time, few_files=True).drop("line_no"), table, number)

    run_to_completion(folder_stream(spark, folder), load, f"{table}/_stream")


def _stored(spark: SparkSession, table: str, declared: Columns) -> DataFrame:
    rows = T.read_batches(spark, table)
    if rows is not None:
        return rows.drop("batch_id")
    names = ", ".join(f"`{name}` {kind}" for name, kind in declared)
    return spark.createDataFrame([], f"{names}, bad_columns array<string>, load_time timestamp, source_file string")


def read_landed(spark: SparkSession, table: str, declared: Columns) -> DataFrame:
    """The raw table's rows in the saved types; columns that a row's file lacks are null."""
    return with_saved_types(_stored(spark, table, declared), table)


def with_added(spark: SparkSession, table: str, declared: Columns) -> DataFrame:
    """The raw table's rows with all columns beyond ``declared`` gathered in ``added``: the non-null texts there, by name."""
    own, rows = [name for name, _ in declared], _stored(spark, table, declared)
    extra = sorted(c for c in rows.columns if c not in {*own, *LOAD_COLUMNS, "bad_columns"})
    values = [F.struct(F.lit(c).alias("name"), F.col("`" + c.replace("`", "``") + "`").alias("value")) for c in extra]
    added = F.filter(F.array(*values), lambda x: x["value"].isNotNull()) if values else F.array()
    return rows.select(*own, added.cast("array<struct<name: string, value: string>>").alias("added"), "bad_columns", *LOAD_COLUMNS)


def column_report(spark: SparkSession, table: str, declared: Columns) -> DataFrame:
    """What each column received: ``column_name``, ``data_type``, ``first_file``, ``rows``, ``filled`` and ``rejected``.

    ``first_file`` is the first file, by path, whose header names the column; ``rejected`` counts values that did not fit.
    """
    rows, types = _stored(spark, table, declared), saved_types(spark, table)
    columns = [*declared, *((name, kind or "string") for name, kind in types.items())]
    counts = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), F.count("*").alias("rows"),
                       (F.count(F.col(f"`{name}`")) if name in rows.columns else F.lit(0).cast("long")).alias("filled"),
                       F.count_if(F.array_contains("bad_columns", name)).alias("rejected")) for name, kind in columns]
    report = rows.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
    headers = T.read_batches(spark, f"{table}/_headers")
    if headers is None:
        return report.withColumn("first_file", F.lit(None).cast("string"))
    named = headers.select("source_file", F.explode("header").alias("name")).groupBy(F.lower("name").alias("name")).agg(F.min("source_file").alias("first_file"))
    return report.join(named, F.lower("column_name") == F.col("name"), "left") \
        .select("column_name", "data_type", "first_file", "rows", "filled", "rejected")
