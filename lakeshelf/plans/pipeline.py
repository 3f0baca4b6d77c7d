"""The layered pipeline as rerunnable jobs: landing -> raw -> silver -> gold.

Each step reads what earlier steps committed and commits its own output, so
every step can be rerun after a failure and a run with nothing new changes
nothing.  Steps run in order and each waits for the previous one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.functions.money import line_amount, to_money
from lakeshelf.operators import cleaning, history as hist
from lakeshelf.plans import inputs, privacy, sales
from lakeshelf.plans.ingest import CUSTOMER_PREFIX, INVOICE_PREFIX, default_run_time, widen_types
from lakeshelf.plans.storage import (Layout, commit_ingest, committed_batches, history_versions, ingested_files, loaded_files,
                                     merge_stored_history, next_batch, read_current_history, read_history, read_raw)
from lakeshelf.session import reliable_checkpoint, new_workspace
from lakeshelf.sources import buckets as B, landing, tables as T
from lakeshelf.sources.tables import read_input


# -- step 1: ingest new landing files ------------------------------------------------------------

def ingest_new_files(spark: SparkSession, lines: DataFrame, listing: DataFrame, raw_path: str,
                     prefix: str, columns: list[tuple[str, str]], run_time: Column,
                     base: DataFrame | None = None, stored: Column | None = None,
                     change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int | None:
    """Load delivery files not yet ingested into one new raw batch.

    Files already in ``base`` (the raw rows loaded before this table kept
    its own log) or in a committed batch are skipped.  Returns the batch id,
    or None when there was nothing new.  Header names beyond ``columns`` add columns to the raw table.  New files need a run time later than
    ``stored``, the latest load time so far: later steps take only newer rows.  Rows go through ``change``
    before they are written.
    """
    new = landing.delivery_files(listing, prefix).select("path", "folder")
    done = loaded_files(spark, raw_path, base)
    if done is not None:
        new = new.join(done, on="path", how="left_anti")
    if new.isEmpty():
        return None
    if stored is not None and spark.range(1).filter(run_time <= stored).count():
        raise ValueError("the run time must be later than every stored load time")
    new = reliable_checkpoint(new)
    new_lines = lines.join(new.select(F.col("path").alias("source_file")), on="source_file", how="left_semi")
    stored_columns = widen_types(landing.folder_lines(new_lines, prefix), columns, raw_path, next_batch(spark, raw_path))
    rows = landing.ingest_lines(new_lines, prefix, stored_columns, run_time, few_files=new.count() <= landing.FEW_FILES)
    return commit_ingest(change(rows), new, raw_path)


# -- step 2: customer history ------------------------------------------------------------------------

def create_history(spark: SparkSession, clean_rows: DataFrame, path: str) -> None:
    """Store the history of all cleaned customer rows as a new table; fail if there is one already."""
    if history_versions(spark, path):
        raise FileExistsError(f"history {path} already exists")
    with T.creating(spark, path):
        merge_stored_history(spark, clean_rows, path)


def load_history(spark: SparkSession, clean_rows: DataFrame, path: str) -> str:
    """Create the history on the first run; afterwards merge only newer rows.

    Returns "created", "merged" or "unchanged".
    """
    state = B.record(spark, f"{path}/current")
    if state and state["through_us"] is not None:
        clean_rows = clean_rows.filter(F.unix_micros("load_time") > state["through_us"])
    if state and clean_rows.isEmpty():
        return "unchanged"
    merge_stored_history(spark, clean_rows, path)
    return "merged" if state else "created"


# -- step 3: cleaned invoice lines -------------------------------------------------------------

def clean_new_batches(spark: SparkSession, raw_path: str, clean_path: str, rejects_path: str,
                      base: DataFrame | None = None) -> list[int]:
    """Clean every raw batch not yet cleaned; batch 0 is the base raw rows.

    Rejected lines go to a quarantine table beside the cleaned table.
    """
    done = set(T.batch_ids(spark, clean_path))
    todo = ([0] if base is not None else []) + committed_batches(spark, raw_path)
    cleaned = []
    for batch in todo:
        if batch in done:
            continue
        raw = base if batch == 0 else read_raw(spark, raw_path, batches=[batch])
        T.append_batch(cleaning.invoice_rejects(raw), rejects_path, batch)
        append_lines(cleaning.clean_invoices(raw), clean_path, batch)
        cleaned.append(batch)
    return cleaned


def append_lines(lines: DataFrame, path: str, batch: int, files: int | None = None) -> None:
    """Store a batch of cleaned lines so that reads of a period or a customer skip what they don't need.

    Files cover ranges of dates, which Parquet's statistics tell apart; Bloom filters tell which hold a customer.
    """
    order = ["invoice_date", hist.KEY, "invoice_no"]
    ranges = lines.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order)
    T.append_batch(ranges, path, batch, {f"parquet.bloom.filter.enabled#{hist.KEY}": "true"})


def read_clean_invoices(spark: SparkSession, clean_path: str) -> DataFrame:
    return T.read_batches(spark, clean_path).drop("batch_id")


# -- the whole chain ---------------------------------------------------------------------------------

def run_pipeline(spark: SparkSession, tables_dir: str, root: str, run_time: Column | None = None,
                 requests: str | None = None) -> DataFrame:
    """One run: ingest new files, merge history, clean new lines, update gold.

    Customers whose erasure was requested for ``requests`` (by default ``root``) are stored without personal data.
    """
    layout = Layout(root)
    lines = read_input(spark, tables_dir, "landing_lines")
    listing = read_input(spark, tables_dir, "landing_files")
    erased = privacy.erased_customers(spark, requests or root)
    erase = (lambda rows: rows) if erased is None else lambda rows: privacy.erase(rows, erased, "CustomerID", privacy.RAW_PERSONAL)
    base_customers = erase(inputs.raw_customers(spark, tables_dir))
    base_invoices = inputs.raw_invoices(spark, tables_dir)
    loads = (loaded_files(spark, layout.raw_customers, base_customers)
             .unionByName(loaded_files(spark, layout.raw_invoices, base_invoices)))
    stored = F.lit(loads.agg(F.max("load_time")).first()[0]).cast("timestamp")
    when = run_time
    if when is None:  # later than the last run's, also on the same day
        when = F.greatest(default_run_time(spark, tables_dir), stored + F.expr("interval 1 microsecond"))

    ingest_new_files(spark, lines, listing, layout.raw_customers, CUSTOMER_PREFIX,
                     landing.CUSTOMER_COLUMNS, when, base_customers, stored, erase)
    ingest_new_files(spark, lines, listing, layout.raw_invoices, INVOICE_PREFIX,
                     landing.INVOICE_COLUMNS, when, base_invoices, stored)

    raw_customers = read_raw(spark, layout.raw_customers, base_customers)
    load_history(spark, cleaning.clean_customers(raw_customers), layout.history)

    clean_new_batches(spark, layout.raw_invoices, layout.clean_invoices, layout.invoice_rejects,
                      base_invoices)

    refresh_gold(spark, layout)
    return sales.read_gold(spark, layout.gold_sales)


def refresh_gold(spark: SparkSession, layout: Layout) -> None:
    """Add to gold what its last version lacks: new batches of lines, and customers with a newer current version."""
    state = B.record(spark, layout.gold_sales) or {"lines": [], "through_us": None}
    customers = B.record(spark, f"{layout.history}/current")
    batches = T.batch_ids(spark, layout.clean_invoices)
    new = [b for b in batches if b not in state["lines"]]
    if "version" in state and not new and customers["through_us"] == state["through_us"]:
        return
    current = read_current_history(spark, layout.history)
    since = F.lit(True) if state["through_us"] is None else F.unix_micros("load_time") > state["through_us"]
    lines = T.read_batches(spark, layout.clean_invoices, only=new)
    sales.update_gold(spark, layout.gold_sales, sales.day_totals(lines), current.filter(since), current,
                      lines=batches, through_us=customers["through_us"])


def landing_to_gold(spark: SparkSession, tables_dir: str, run_time: str | None = None,
                    root: str | None = None) -> DataFrame:
    """Run the whole chain once into ``root`` (a fresh workspace by default)."""
    when = F.lit(run_time).cast("timestamp") if run_time else None
    return run_pipeline(spark, tables_dir, root or new_workspace(spark, "pipeline"), when)


def channel_sales(spark: SparkSession, tables_dir: str, run_time: str | None = None,
                  root: str | None = None) -> DataFrame:
    """Daily sales per ordering channel, from the stored raw lines after new files are ingested.

    Lines of files without a channel column have a null channel.
    """
    path = Layout(root or new_workspace(spark, "channels")).raw_invoices
    when = F.lit(run_time).cast("timestamp") if run_time else default_run_time(spark, tables_dir)
    base = inputs.raw_invoices(spark, tables_dir).withColumn("Channel", F.lit(None).cast("string"))
    ingest_new_files(spark, read_input(spark, tables_dir, "landing_lines"), read_input(spark, tables_dir, "landing_files"),
                     path, INVOICE_PREFIX, landing.INVOICE_COLUMNS, when, base)
    return (cleaning.clean_invoices(read_raw(spark, path, base), ["Channel"])
            .groupBy(F.col("Channel").alias("channel"), "invoice_date")
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"),
                 to_money(F.sum(line_amount("quantity", "unit_price"))).alias("amount")))


def full_refresh(spark: SparkSession, tables_dir: str, run_time: str | None = None,
                 root: str | None = None) -> DataFrame:
    """Rebuild every derived layer from scratch and make the result the current generation.

    Each refresh starts with an empty folder: no derived table and no ingestion state is carried over, so
    history, cleaned lines and gold come from the raw rows and every landed file.  Readers follow
    :func:`current_generation`, which moves on only when all layers are complete.
    """
    base = root or new_workspace(spark, "refresh")
    started = [int(n.split("=", 1)[1]) for n in T.list_names(spark, base) if n.startswith("generation=")]
    number = max(started, default=0) + 1
    when = F.lit(run_time).cast("timestamp") if run_time else None
    gold = run_pipeline(spark, tables_dir, f"{base}/generation={number}", when, base)
    T.write_marker(spark, f"{base}/refreshed/{number}.json", {"generation": number})
    return gold


def current_generation(spark: SparkSession, base: str) -> Layout:
    """The tables of the last refresh that was completed."""
    done = [int(n.split(".")[0]) for n in T.list_names(spark, f"{base}/refreshed") if n[0].isdigit()]
    if not done:
        raise FileNotFoundError(f"no completed refresh in {base}")
    return Layout(f"{base}/generation={max(done)}")


def replaced_generations(spark: SparkSession, base: str) -> list[str]:
    """Folders of earlier refreshes, also failed ones, that nothing reads any more; deleting them is up to their owner."""
    current = int(current_generation(spark, base).root.rsplit("=", 1)[1])
    return [f"{base}/{n}" for n in T.list_names(spark, base) if n.startswith("generation=") and int(n.split("=", 1)[1]) < current]


def _ingested(spark: SparkSession, tables_dir: str, prefix: str, columns: list[tuple[str, str]], raw_path: str,
              run_time: str | None) -> DataFrame:
    """Load the landed files of a folder that ``raw_path`` lacks; return its rows."""
    lines = read_input(spark, tables_dir, "landing_lines")
    files = lines.select(F.col("source_file").alias("path"), F.lit(prefix.split("/")[-2]).alias("folder")).distinct()
    when = F.lit(run_time).cast("timestamp") if run_time else default_run_time(spark, tables_dir)
    ingest_new_files(spark, lines, files, raw_path, prefix, columns, when)
    rows = read_raw(spark, raw_path)
    if rows is None:  # no file has landed yet
        rows = landing.ingest_lines(lines, prefix, columns, when)
    return rows.select(*[name for name, _ in columns], "bad_columns", "load_time", "source_file", "line_no")


def ingest_invoice_files(spark: SparkSession, tables_dir: str, run_time: str | None = None, root: str | None = None) -> DataFrame:
    """Append every landed invoice CSV file to the raw invoice table below ``root``, each once; return its rows."""
    path = Layout(root or new_workspace(spark, "ingest")).raw_invoices
    return _ingested(spark, tables_dir, INVOICE_PREFIX, landing.INVOICE_COLUMNS, path, run_time)


def ingest_customer_files(spark: SparkSession, tables_dir: str, run_time: str | None = None, root: str | None = None) -> DataFrame:
    """Append every landed customer CSV file to the raw customer table below ``root``, each once; return its rows."""
    path = Layout(root or new_workspace(spark, "ingest")).raw_customers
    return _ingested(spark, tables_dir, CUSTOMER_PREFIX, landing.CUSTOMER_COLUMNS, path, run_time)


def withdraw_load(spark: SparkSession, tables_dir: str, withdrawn: str | None = None, root: str | None = None) -> DataFrame:
    """Take a faulty load out of every layer, as if it had never arrived; return gold sales afterwards.

    ``withdrawn`` is the load's time; by default the last but one of all loads.  The layers are written anew into a
    fresh folder below ``root``, so a failure leaves the old ones as they are.  The load's files are in none of the new
    file logs, so they can be ingested again once corrected.
    """
    layout = Layout(new_workspace(spark, "withdrawal") if root is None else f"{root}/withdrawal-{uuid.uuid4().hex[:12]}")
    raw = [inputs.raw_customers(spark, tables_dir), inputs.raw_invoices(spark, tables_dir)]
    if withdrawn is None:
        loads = raw[0].select("load_time").union(raw[1].select("load_time")).distinct().orderBy(F.desc("load_time")).limit(2)
        times = [r[0] for r in loads.select(F.unix_micros("load_time")).collect()]
        gone = F.timestamp_micros(F.lit(times[1])) if len(times) == 2 else F.lit(None).cast("timestamp")
    else:
        gone = F.lit(withdrawn).cast("timestamp")
    for rows, path in zip(raw, (layout.raw_customers, layout.raw_invoices)):
        left = rows.filter(~F.col("load_time").eqNullSafe(gone))
        files = left.select(F.col("source_file").alias("path"), F.element_at(F.split("source_file", "/"), -2).alias("folder")).distinct()
        commit_ingest(left, files, path)
    merge_stored_history(spark, cleaning.clean_customers(read_raw(spark, layout.raw_customers)), layout.history)
    clean_new_batches(spark, layout.raw_invoices, layout.clean_invoices, layout.invoice_rejects)
    refresh_gold(spark, layout)
    return sales.read_gold(spark, layout.gold_sales)


# -- queries that exercise single steps ----------------------------------------------------------------

def ingest_restart(spark: SparkSession, tables_dir: str, run_time: str | None = None,
                   root: str | None = None) -> DataFrame:
    """Delivery files not yet ingested, each loaded once, with its row count.

    Runs the ingest for both folders into ``root``.  Files that an earlier run
    there has loaded are skipped, so the file log lists each file exactly once.
    """
    layout = Layout(root or new_workspace(spark, "ingest"))
    when = F.lit(run_time).cast("timestamp") if run_time else default_run_time(spark, tables_dir)
    lines = read_input(spark, tables_dir, "landing_lines")
    listing = read_input(spark, tables_dir, "landing_files")
    for path, prefix, cols, base in (
            (layout.raw_customers, CUSTOMER_PREFIX, landing.CUSTOMER_COLUMNS, inputs.raw_customers(spark, tables_dir)),
            (layout.raw_invoices, INVOICE_PREFIX, landing.INVOICE_COLUMNS, inputs.raw_invoices(spark, tables_dir))):
        ingest_new_files(spark, lines, listing, path, prefix, cols, when, base)
    logs = [ingested_files(spark, p) for p in (layout.raw_customers, layout.raw_invoices)]
    logs = [lg for lg in logs if lg is not None]
    if not logs:
        return spark.createDataFrame([], "path string, folder string, data_rows bigint")
    out = logs[0]
    for lg in logs[1:]:
        out = out.unionByName(lg)
    return out.select("path", "folder", "data_rows")


def scd2_initial(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Create the type-2 customer history from all cleaned rows as a table below ``root``; fail if it exists."""
    path = Layout(root or new_workspace(spark, "history")).history
    create_history(spark, inputs.clean_customer_rows(spark, tables_dir), path)
    return read_history(spark, path)


def scd2_merge(spark: SparkSession, tables_dir: str, cutoff: str | None = None,
               root: str | None = None) -> DataFrame:
    """Merge rows loaded at or after ``cutoff`` into the history of earlier rows.

    The earlier history is written first, the merge then commits a new
    version; the returned rows are read back from the committed table.  By
    default the cutoff is the latest load time, so the newest load is merged.
    """
    path = Layout(root or new_workspace(spark, "history")).history
    clean = inputs.clean_customer_rows(spark, tables_dir)
    edge = (F.lit(cutoff).cast("timestamp") if cutoff
            else inputs.raw_customers(spark, tables_dir).select(F.max("load_time")).scalar())
    load_history(spark, clean.filter(F.col("load_time") < edge), path)
    load_history(spark, clean, path)
    return read_history(spark, path)


def scd2_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the history across runs as the raw rows grow.

    The first run sees every load but the last and creates the history; the
    second sees the last load and merges it; a third run finds nothing new.
    """
    path = Layout(root or new_workspace(spark, "history")).history
    clean = inputs.clean_customer_rows(spark, tables_dir)
    last = inputs.raw_customers(spark, tables_dir).select(F.max("load_time")).scalar()
    load_history(spark, clean.filter(F.col("load_time") < last), path)
    load_history(spark, clean, path)
    load_history(spark, clean, path)
    return read_history(spark, path)


def customer_current_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current-state customers, kept by upserting each load's last row of every customer.

    Loads before the newest are applied in one run, then the newest load;
    applying the newest load again changes nothing.
    """
    path = Layout(root or new_workspace(spark, "current")).current_customers
    clean = inputs.clean_customer_rows(spark, tables_dir)
    last = inputs.raw_customers(spark, tables_dir).select(F.max("load_time")).scalar()
    for rows in (clean.filter(F.col("load_time") < last), clean.filter(F.col("load_time") >= last),
                 clean.filter(F.col("load_time") >= last)):
        B.upsert(reliable_checkpoint(hist.current_attributes(rows, with_load_time=True)), path, hist.KEY)
    return B.read(spark, path, B.record(spark, path))
