"""Following a real folder of CSV files over several runs."""

import os

from pyspark.sql import functions as F

from lakeshelf.plans.ingest import saved_types
from lakeshelf.sources import tables as T
from lakeshelf.sources.landing import ingest_lines
from lakeshelf.streaming.landing import column_report, follow_folder, numbered_lines, read_landed, with_added

COLUMNS = [("InvoiceNo", "bigint"), ("Country", "string")]
NAME = "landing/invoices/"


def follower(spark, folder, table):
    return lambda when: follow_folder(spark, str(folder), NAME, COLUMNS, table, F.lit(when).cast("timestamp"))


def test_new_columns_arrive_and_reruns_add_nothing(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "table")
    folder.mkdir()
    run = follower(spark, folder, table)
    run("2030-01-01")
    assert read_landed(spark, table, COLUMNS).count() == 0
    # Made-up files; the second repeats its header as data, the third has odd characters in its name.
    (folder / "a.csv").write_text("Country,invoiceno\nFrance,1\nFrance,1\n")
    (folder / "notes.txt").write_text("InvoiceNo\n9\n")
    run("2030-01-01")
    run("2030-01-02")
    assert T.batch_ids(spark, table) == [0]
    (folder / "b.csv").write_text("InvoiceNo,Channel\r\n2,Web\r\n\r\nInvoiceNo,Channel\r\n")
    (folder / "c +%20d.csv").write_text('CHANNEL,Store No,InvoiceNo\n"a, b",7,3\n')
    (folder / "empty.csv").write_text("")
    os.utime(folder / "b.csv", (1_000_000_000, 1_000_000_000))  # an old delivery that arrives late
    run("2030-01-02")
    run("2030-01-03")
    assert T.batch_ids(spark, table) == [0, 1]
    got = [tuple(r) for r in with_added(spark, table, COLUMNS)
           .select("InvoiceNo", "Country", F.transform("added", lambda a: F.concat_ws("=", a["name"], a["value"])).alias("added"),
                   "bad_columns", "source_file").collect()]
    assert sorted(got, key=repr) == sorted([
        (1, "France", [], [], NAME + "a.csv"), (1, "France", [], [], NAME + "a.csv"),
        (2, None, ["Channel=Web"], [], NAME + "b.csv"), (None, None, ["Channel=Channel"], ["InvoiceNo"], NAME + "b.csv"),
        (3, None, ["Channel=a, b", "Store No=7"], [], NAME + "c +%20d.csv")], key=repr)
    assert saved_types(spark, table) == {"Channel": "string", "Store No": "int"}


def test_saved_types_only_widen(spark, tmp_path):
    """Added columns grow to hold every value; a text in a declared number column is rejected and changes nothing."""
    folder, table = tmp_path / "in", str(tmp_path / "table")
    folder.mkdir()
    run = follower(spark, folder, table)
    files = ["InvoiceNo,Size,Note\n1,007,\n", "size,InvoiceNo\n3000000000,2\n", "InvoiceNo,Size\nthree,1.5\n", "InvoiceNo,Size\n4,8\n", "Note,InvoiceNo\nx,5\n"]
    seen = []
    for i, text in enumerate(files):
        (folder / f"{i}.csv").write_text(text)
        run("2030-01-01")
        seen.append((saved_types(spark, table)["Size"], dict(read_landed(spark, table, COLUMNS).dtypes)["InvoiceNo"]))
    assert seen == [(kind, "bigint") for kind in ("int", "bigint", "double", "double", "double")]
    rows = read_landed(spark, table, COLUMNS).select("InvoiceNo", "Size", "Note", "bad_columns").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([(1, 7.0, None, []), (2, 3e9, None, []), (None, 1.5, None, ["InvoiceNo"]),
                                                         (4, 8.0, None, []), (5, None, "x", [])], key=repr)
    assert {tuple(r) for r in column_report(spark, table, COLUMNS).collect()} == {
        ("InvoiceNo", "bigint", NAME + "0.csv", 5, 4, 1), ("Country", "string", None, 5, 0, 0),
        ("Size", "double", NAME + "0.csv", 5, 4, 0), ("Note", "string", NAME + "0.csv", 5, 1, 0)}


def test_a_repeated_batch_replaces_its_rows(spark, tmp_path):
    """A stop after the rows were stored but before Spark noted the batch makes Spark repeat it."""
    folder, table = tmp_path / "in", str(tmp_path / "table")
    folder.mkdir()
    (folder / "a.csv").write_text("InvoiceNo,Size\n1,5\n")
    run = follower(spark, folder, table)
    run("2030-01-01")
    commits = tmp_path / "table" / "_stream" / "commits"
    for name in os.listdir(commits):
        os.remove(commits / name)
    (folder / "b.csv").write_text("InvoiceNo,Size\n2,big\n")
    run("2030-01-02")
    assert sorted(r["InvoiceNo"] for r in read_landed(spark, table, COLUMNS).collect()) == [1, 2]
    assert saved_types(spark, table) == {"Size": "string"}


def test_lines_of_one_file_stay_spread_over_tasks(spark):
    """Meeting the file's header must not bring a large file into one task."""
    batch = spark.range(0, 40, 1, 4).select(F.when(F.col("id") == 0, "InvoiceNo,Country").otherwise(F.concat("id", F.lit(",France"))).alias("value"),
                                            F.lit("a.csv").alias("file_name"), F.when(F.col("id") < 10, 0).otherwise(900).alias("file_block_start"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = ingest_lines(numbered_lines(batch, NAME), NAME, COLUMNS, F.lit("2030-01-01"), few_files=True)
        got = rows.select("InvoiceNo", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, usual)
    assert sorted(r["InvoiceNo"] for r in got) == list(range(1, 40)) and len({r["task"] for r in got}) == 4
