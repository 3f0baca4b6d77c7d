"""Tables the pipeline keeps between runs, and how each is committed.

* Raw tables: the historical raw rows (read in place) plus one folder per
  ingest batch, ``batch_id=<n>``.  A batch counts once its file list is
  written to ``_files/batch_id=<n>``; that write is the commit.  A crash
  before it leaves an uncommitted folder that the next run overwrites, so
  a replayed batch never duplicates rows and each file is loaded once.
  The files of the historical rows are listed once, in ``_files_before``, so
  later runs learn what is loaded without reading raw rows.
* Customer history: closed versions are append-only batches, the current
  versions a table in buckets.  Merge ``n`` writes closed batch ``n``, then
  current version ``n``; readers take current version ``v`` and closed
  batches up to ``v``.  Only buckets with an updated customer are rewritten,
  never the growing closed history.
* Cleaned invoices and rejects: one batch per raw batch, same ids.
* Gold sales and current customers: tables in buckets, of which a load
  replaces those of its customers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeshelf.operators import history as hist
from lakeshelf.session import reliable_checkpoint
from lakeshelf.sources import buckets as B, tables as T


@dataclass(frozen=True)
class Layout:
    """Folder of each table below one root."""

    root: str

    @property
    def raw_customers(self) -> str:
        return f"{self.root}/raw/customers"

    @property
    def raw_invoices(self) -> str:
        return f"{self.root}/raw/invoices"

    @property
    def history(self) -> str:
        return f"{self.root}/silver/customer_history"

    @property
    def clean_invoices(self) -> str:
        return f"{self.root}/silver/invoices"

    @property
    def invoice_rejects(self) -> str:
        return f"{self.root}/silver/invoice_rejects"

    @property
    def current_customers(self) -> str:
        return f"{self.root}/silver/customers_current"

    @property
    def gold_sales(self) -> str:
        return f"{self.root}/gold/sales"

    @property
    def gold_changes(self) -> str:
        return f"{self.root}/gold/sales_changes"


# -- raw tables -------------------------------------------------------------------------------

def file_log_path(raw_path: str) -> str:
    return f"{raw_path}/_files"


def committed_batches(spark: SparkSession, raw_path: str) -> list[int]:
    return T.batch_ids(spark, file_log_path(raw_path))


def ingested_files(spark: SparkSession, raw_path: str) -> DataFrame | None:
    """(path, folder, data_rows, load_time, batch_id) of every committed ingest batch."""
    return T.read_batches(spark, file_log_path(raw_path))


def loaded_files(spark: SparkSession, raw_path: str, base: DataFrame | None = None) -> DataFrame | None:
    """(path, load_time) of every file loaded so far, those of the historical rows ``base`` included."""
    logs = [] if (log := ingested_files(spark, raw_path)) is None else [log.select("path", "load_time")]
    if base is not None:
        before = f"{raw_path}/_files_before"
        if not T.path_exists(spark, f"{before}/_SUCCESS"):
            (base.groupBy(F.col("source_file").alias("path")).agg(F.max("load_time").alias("load_time"))
             .write.mode("overwrite").parquet(before))
        logs.append(spark.read.parquet(before))
    return reduce(DataFrame.unionByName, logs) if logs else None


def read_raw(spark: SparkSession, raw_path: str, base: DataFrame | None = None,
             batches: list[int] | None = None) -> DataFrame | None:
    """Raw rows: the base rows plus committed batches (optionally only ``batches``).

    Columns added by later batches read as null in older rows.
    """
    ids = committed_batches(spark, raw_path)
    if batches is not None:
        ids = [i for i in ids if i in batches]
    parts = [] if base is None else [base]
    if ids:
        parts.append(spark.read.option("mergeSchema", "true").option("basePath", raw_path)
                     .parquet(*[f"{raw_path}/batch_id={i}" for i in ids]).drop("batch_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def next_batch(spark: SparkSession, raw_path: str) -> int:
    """The number that the next ingest batch gets."""
    return max(committed_batches(spark, raw_path), default=0) + 1


def commit_ingest(rows: DataFrame, files: DataFrame, raw_path: str) -> int:
    """Write one ingest batch and then its file list, which commits it."""
    spark = rows.sparkSession
    batch = next_batch(spark, raw_path)
    T.append_batch(rows, raw_path, batch)
    written = spark.read.parquet(f"{raw_path}/batch_id={batch}")
    counts = written.groupBy("source_file").agg(F.count("*").alias("data_rows"), F.max("load_time").alias("load_time"))
    log = (files.join(counts, files["path"] == counts["source_file"], "left")
           .select("path", "folder", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
                   "load_time"))
    T.append_batch(log, file_log_path(raw_path), batch)
    return batch


# -- customer history --------------------------------------------------------------------------

def history_versions(spark: SparkSession, path: str) -> list[int]:
    return B.versions(spark, f"{path}/current")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The whole history: closed batches up to the current version, plus current."""
    current = read_current_history(spark, path)
    newest = history_versions(spark, path)[-1]
    closed_ids = [i for i in T.batch_ids(spark, f"{path}/closed") if i <= newest]
    if not closed_ids:
        return current
    closed = (spark.read.option("basePath", f"{path}/closed")
              .parquet(*[f"{path}/closed/batch_id={i}" for i in closed_ids]).drop("batch_id"))
    return closed.unionByName(current)


def read_current_history(spark: SparkSession, path: str) -> DataFrame:
    return B.read(spark, f"{path}/current", B.record(spark, f"{path}/current"))


def merge_stored_history(spark: SparkSession, updates: DataFrame, path: str, version: int | None = None) -> None:
    """Merge cleaned rows into the stored history, or create it from them.

    Only buckets that hold an updated customer are read and written.  The closed versions go first; the current
    ones, with the newest load time merged so far as ``through_us``, commit the merge.  With ``version``, a repeated
    batch follows the version before it.
    """
    state = B.record(spark, f"{path}/current", version)
    if version is None:
        version = state["version"] + 1 if state else 0
    touched = B.touched_buckets(updates, hist.KEY) if state else range(B.BUCKETS)
    if state:
        # Customers without an update only move to the new files; the others are a small part of their buckets.
        stored, keys = B.read(spark, f"{path}/current", state, touched), updates.select(hist.KEY).distinct()
        closed, changed = hist.merge_history(stored.join(keys, hist.KEY, "left_semi"), updates)
        current = stored.join(keys, hist.KEY, "left_anti").unionByName(changed)
    else:
        built = reliable_checkpoint(hist.build_history(updates))
        closed, current = built.filter(~F.col("is_current")), built.filter("is_current")
    newest = updates.agg(F.max(F.unix_micros("load_time"))).first()[0]
    times = [t for t in (newest, state and state["through_us"]) if t is not None]
    T.append_batch(closed, f"{path}/closed", version)
    B.replace(current, f"{path}/current", hist.KEY, touched, state, version, through_us=max(times, default=None))
