"""Laws of the rerunnable jobs: merges equal full rebuilds, reruns change nothing."""

import datetime
import os
import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from lakeshelf.operators import history
from lakeshelf.plans import inputs, pipeline
from lakeshelf.plans.ingest import INVOICE_PREFIX, with_saved_types
from lakeshelf.plans.storage import Layout, committed_batches, read_history, read_raw
from lakeshelf.sources import landing, tables as T
from lakeshelf.sources.tables import read_input
from tests.oracle import normalize

RUN_TIME = "2030-01-01 00:00:00"


def _root():
    return tempfile.mkdtemp(prefix="pipeline-test-")


def _same(a, b):
    assert normalize(a.collect()) == normalize(b.select(*a.columns).collect())


def test_merge_equals_initial_for_any_cutoff(spark, small_tables):
    full = inputs.customer_history(spark, small_tables)
    times = sorted(r[0] for r in inputs.raw_customers(spark, small_tables).select("load_time").distinct().collect())
    for cut in (times[1], times[len(times) // 2], times[-1]):
        merged = pipeline.scd2_merge(spark, small_tables, cutoff=str(cut), root=_root())
        _same(merged, full)


def test_merge_keeps_closed_versions_and_is_idempotent(spark, small_tables):
    clean = inputs.clean_customer_rows(spark, small_tables)
    cut = clean.select(F.max("load_time")).first()[0]
    before = history.build_history(clean.filter(F.col("load_time") < F.lit(cut)))
    updates = clean.filter(F.col("load_time") >= F.lit(cut))
    once = history.merge_into_history(before, updates)
    twice = history.merge_into_history(once, updates)
    _same(once, twice)
    closed_before = before.filter(~F.col("is_current"))
    assert closed_before.exceptAll(once).count() == 0


def test_load_history_equals_initial(spark, small_tables):
    _same(pipeline.scd2_load(spark, small_tables, root=_root()), inputs.customer_history(spark, small_tables))


def test_one_current_version_per_key_and_contiguous_ranges(spark, tables):
    h = inputs.customer_history(spark, tables)
    assert h.filter("is_current").groupBy("customer_id").count().filter("count <> 1").count() == 0
    assert h.select("customer_id").distinct().count() == h.filter("is_current").count()
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id").orderBy("effective_date", "expiration_date")
    gaps = h.withColumn("nxt", F.lead("effective_date").over(w)).filter(
        F.col("nxt").isNotNull() & (F.col("nxt") != F.col("expiration_date")))
    assert gaps.count() == 0


def test_history_handles_hand_written_cases(spark):
    # Made-up customer rows: A -> B -> A, two versions in one load, a value set to null,
    # a value moving between neighbouring columns, and a re-send.
    rows = [
        (1, "a", "x", None, "F", "1", "2024-01-01 00:00:00", "f1"),
        (1, "b", "x", None, "F", "1", "2024-01-02 00:00:00", "f2"),
        (1, "a", "x", None, "F", "1", "2024-01-03 00:00:00", "f3"),
        (1, "a", "x", None, "F", "1", "2024-01-04 00:00:00", "f4"),
        (2, "p", None, None, None, None, "2024-01-01 00:00:00", "f1"),
        (2, "q", None, None, None, None, "2024-01-01 00:00:00", "f1"),
        (3, "n", "m", None, None, None, "2024-01-01 00:00:00", "f1"),
        (3, "n", None, "m", None, None, "2024-01-02 00:00:00", "f2"),
        (3, "n", None, None, None, None, "2024-01-03 00:00:00", "f3"),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_name string, email string, "
                                     "ip_address string, gender string, ssn string, load_time string, "
                                     "source_file string").withColumn("load_time", F.to_timestamp("load_time"))
    h = {(r.customer_id, r.effective_date.day, r.customer_name, r.email, r.ip_address): r
         for r in history.build_history(df).collect()}
    ones = sorted(k for k in h if k[0] == 1)
    assert [k[2] for k in ones] == ["a", "b", "a"]
    twos = sorted(k for k in h if k[0] == 2)
    assert len(twos) == 2 and sum(h[k].is_current for k in twos) == 1
    empty = [h[k] for k in twos if not h[k].is_current][0]
    assert empty.effective_date == empty.expiration_date
    assert len([k for k in h if k[0] == 3]) == 3


def test_ingest_is_exactly_once_across_a_crash(spark, tables):
    root = _root()
    raw_path = Layout(root).raw_invoices
    lines = read_input(spark, tables, "landing_lines")
    listing = read_input(spark, tables, "landing_files")
    base = inputs.raw_invoices(spark, tables)
    when = F.lit(RUN_TIME).cast("timestamp")
    # A crash after the rows were written but before the file list committed them.
    rows = landing.ingest_lines(lines, INVOICE_PREFIX, landing.INVOICE_COLUMNS, when)
    T.append_batch(rows, raw_path, 1)
    assert committed_batches(spark, raw_path) == []
    first = pipeline.ingest_new_files(spark, lines, listing, raw_path, INVOICE_PREFIX,
                                      landing.INVOICE_COLUMNS, when, base)
    again = pipeline.ingest_new_files(spark, lines, listing, raw_path, INVOICE_PREFIX,
                                      landing.INVOICE_COLUMNS, when, base)
    assert first == 1 and again is None
    assert read_raw(spark, raw_path).count() == rows.count()


def test_ingest_restart_counts(spark, tables):
    root = _root()
    got = {r.path: r.data_rows for r in pipeline.ingest_restart(spark, tables, RUN_TIME, root).collect()}
    again = pipeline.ingest_restart(spark, tables, RUN_TIME, root).collect()
    assert len(again) == len(got) and {r.path: r.data_rows for r in again} == got
    listing = read_input(spark, tables, "landing_files")
    done = set(r[0] for r in inputs.raw_invoices(spark, tables).select("source_file").distinct().collect()) | \
        set(r[0] for r in inputs.raw_customers(spark, tables).select("source_file").distinct().collect())
    expected = {r.path for r in listing.collect() if r.path.endswith(".csv") and r.path not in done}
    assert set(got) == expected
    assert all(not p.endswith((".part", ".crc", ".json")) for p in got)
    # Data lines are those after the header with anything but white space in them.
    lines = read_input(spark, tables, "landing_lines").filter("line_no > 1").collect()
    counts = Counter(r.source_file for r in lines if r.line.strip())
    assert got == {p: counts[p] for p in got}


def test_initial_history_is_stored_once(spark, small_tables):
    root = _root()
    rows = pipeline.scd2_initial(spark, small_tables, root)
    _same(read_history(spark, Layout(root).history), rows)
    with pytest.raises(FileExistsError):
        pipeline.scd2_initial(spark, small_tables, root)
    _same(read_history(spark, Layout(root).history), inputs.customer_history(spark, small_tables))


def test_only_one_writer_creates_a_table(spark):
    """Of writers at the same time one wins; a failed one leaves no trace."""
    path = _root() + "/table"
    with pytest.raises(Exception, match="made up"):
        T.create_table(spark.range(1).select(F.raise_error(F.lit("made up"))), path)

    def create(n):
        try:
            T.create_table(spark.range(n), path)
            return n
        except FileExistsError:
            return None

    with ThreadPoolExecutor(6) as pool:
        winner, = [n for n in pool.map(create, range(1, 7)) if n]
    assert T.read_latest(spark, path).count() == winner


def test_current_upsert_matches_history(spark, small_tables):
    got = pipeline.customer_current_upsert(spark, small_tables, _root())
    cur = history.current_attributes(inputs.clean_customer_rows(spark, small_tables), with_load_time=True)
    _same(got, cur)


def test_reads_of_stored_lines_skip_what_they_do_not_need(spark):
    path = _root() + "/lines"
    lines = spark.range(40_000).selectExpr("date_add(date'2023-01-01', CAST(id % 400 AS INT)) AS invoice_date", "id * 7 % 5000 * 1000 AS customer_id",
                                           "id AS invoice_no", "0.5D AS unit_price")
    pipeline.append_lines(lines.coalesce(1), path, 0, files=12)

    def scanned(condition):
        found = T.read_batches(spark, path).filter(condition)
        count = len(found.collect())
        plan = found._jdf.queryExecution().executedPlan()
        leaves = plan.collectLeaves()
        metrics = leaves.head().metrics()
        return count, metrics.apply("numOutputRows").value()

    count, read = scanned("invoice_date between '2023-03-01' and '2023-03-31'")
    assert count == 3100 and read < 10_000
    count, read = scanned("customer_id = 7001")  # no customer has it, though all files span it
    assert count == 0 and read < 4_000


def test_pipeline_keeps_new_columns(spark, tmp_path):
    """A header name that no table knows adds a column, which older rows lack."""
    listing = [("landing/invoices/a.csv", "invoices"), ("landing/invoices/b.csv", "invoices")]
    # Made-up deliveries.
    lines = [("landing/invoices/a.csv", 1, "InvoiceNo,Quantity"), ("landing/invoices/a.csv", 2, "1,5"),
             ("landing/invoices/b.csv", 1, "InvoiceNo,Discount"), ("landing/invoices/b.csv", 2, "2,10")]
    lines = spark.createDataFrame(lines, "source_file string, line_no int, line string")
    raw, when = str(tmp_path / "raw"), F.lit(RUN_TIME).cast("timestamp")
    for known in (1, 2):
        pipeline.ingest_new_files(spark, lines, spark.createDataFrame(listing[:known], "path string, folder string"), raw,
                                  INVOICE_PREFIX, landing.INVOICE_COLUMNS, when)
    rows = with_saved_types(read_raw(spark, raw), raw)
    assert dict(rows.dtypes)["Discount"] == "int"
    assert sorted(map(tuple, rows.select("InvoiceNo", "Quantity", "Discount").collect())) == [(1, 5, None), (2, None, 10)]
