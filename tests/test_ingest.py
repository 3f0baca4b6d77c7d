"""Landed CSV ingestion against a brute-force parse with Python's csv module."""

import csv
import io
import re

from pyspark.sql import functions as F

from lakeshelf.plans import ingest, pipeline
from lakeshelf.sources import landing, tables as T
from lakeshelf.sources.tables import read_input

RUN_TIME = "2030-01-01 00:00:00"


def _brute_force(rows, prefix, columns, hints=None):
    files = {}
    for r in rows:
        if r["source_file"].startswith(prefix) and r["source_file"].endswith(".csv"):
            files.setdefault(r["source_file"], []).append((r["line_no"], r["line"]))
    out = []
    for path, lines in files.items():
        lines = sorted(lines)
        text = {n: re.sub("\r$", "", s) for n, s in lines}
        text = {n: s for n, s in text.items() if s != ""}
        if 1 not in text:
            continue
        header = [h.lower() for h in next(csv.reader(io.StringIO(text[1])))]
        for n, s in text.items():
            if n == 1:
                continue
            fields = next(csv.reader(io.StringIO(s)))
            row, bad = [], []
            for name, typ in columns:
                typ = (hints or {}).get(name, typ)
                v = fields[header.index(name.lower())] if name.lower() in header and \
                    header.index(name.lower()) < len(fields) else None
                v = None if v == "" else v
                if v is not None and typ in ("int", "bigint"):
                    lim = 2**31 if typ == "int" else 2**63
                    if re.fullmatch(r"-?[0-9]+", v) and -lim <= int(v) < lim:
                        v = int(v)
                    else:
                        v, bad = None, bad + [name]
                elif v is not None and typ == "double":
                    if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
                        v = round(float(v), 6)
                    else:
                        v, bad = None, bad + [name]
                row.append(v)
            out.append((*row, tuple(sorted(bad)), path, n))
    return sorted(out, key=repr)


def _spark_rows(df, columns):
    names = [c for c, _ in columns]
    got = []
    for r in df.collect():
        vals = [round(r[c], 6) if isinstance(r[c], float) else r[c] for c in names]
        got.append((*vals, tuple(r["bad_columns"]), r["source_file"], r["line_no"]))
    return sorted(got, key=repr)


def test_invoice_files_match_brute_force(spark, tables):
    rows = read_input(spark, tables, "landing_lines").collect()
    got = _spark_rows(pipeline.ingest_invoice_files(spark, tables, RUN_TIME), landing.INVOICE_COLUMNS)
    assert got == _brute_force(rows, ingest.INVOICE_PREFIX, landing.INVOICE_COLUMNS)


def test_customer_files_match_brute_force(spark, tables):
    rows = read_input(spark, tables, "landing_lines").collect()
    got = _spark_rows(pipeline.ingest_customer_files(spark, tables, RUN_TIME), landing.CUSTOMER_COLUMNS)
    assert got == _brute_force(rows, ingest.CUSTOMER_PREFIX, landing.CUSTOMER_COLUMNS)


def test_hints_read_ids_as_text(spark, tables):
    rows = read_input(spark, tables, "landing_lines").collect()
    hints = {"InvoiceNo": "string", "CustomerID": "string"}
    df = ingest.apply_schema_hints(spark, tables, RUN_TIME)
    assert dict(df.dtypes)["InvoiceNo"] == "string"
    assert _spark_rows(df, landing.INVOICE_COLUMNS) == _brute_force(
        rows, ingest.INVOICE_PREFIX, landing.INVOICE_COLUMNS, hints)


def test_hand_written_lines(spark):
    # Made-up landing lines covering quoting, re-cased and reordered headers and bad values.
    lines = [
        ("landing/invoices/a.csv", 1, "invoiceno,Quantity,Description,UnitPrice\r"),
        ("landing/invoices/a.csv", 2, '7,3,"a, ""quoted"" text",1.5\r'),
        ("landing/invoices/a.csv", 3, "8,1O,,N/A\r"),
        ("landing/invoices/a.csv", 4, ""),
        ("landing/invoices/b.csv", 1, "InvoiceNo"),
        ("landing/invoices/c.txt", 1, "InvoiceNo"),
        ("landing/invoices/c.txt", 2, "1"),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no int, line string")
    out = landing.ingest_lines(df, "landing/invoices/", landing.INVOICE_COLUMNS, F.lit(RUN_TIME))
    got = {r["line_no"]: r for r in out.collect()}
    assert set(got) == {2, 3}
    assert got[2]["Description"] == 'a, "quoted" text' and got[2]["Quantity"] == 3
    assert got[2]["UnitPrice"] == 1.5 and list(got[2]["bad_columns"]) == []
    assert got[3]["Quantity"] is None and got[3]["Description"] is None
    assert list(got[3]["bad_columns"]) == ["Quantity", "UnitPrice"]
    assert got[3]["StockCode"] is None and got[3]["InvoiceNo"] == 8


def test_schema_inference_adds_channel(spark, tables):
    rows = ingest.infer_landing_schema(spark, tables).orderBy("folder", "position").collect()
    inv = [(r["column_name"], r["data_type"]) for r in rows if r["folder"] == "invoices"]
    assert inv[-1] == ("Channel", "string") and len(inv) == 9
    cust = [r["column_name"] for r in rows if r["folder"] == "customers"]
    assert cust == ["CustomerID", "CustomerName", "email", "ip_address", "gender", "SSN"]


def test_drift_report(spark, tables):
    rows = {r["source_file"]: r for r in ingest.schema_drift_report(spark, tables).collect()}
    swapped = [r for r in rows.values() if r["reordered"]]
    assert swapped and all(not r["added"] for r in swapped)
    lowered = [r for r in rows.values() if r["case_changed"]]
    assert lowered and "invoiceno" in lowered[0]["case_changed"]


def test_inferred_schema_is_kept_for_the_next_run(spark, small_tables, tmp_path):
    """A second run starts from the stored schema: nothing changes, and a column's type stays when its values don't fit."""
    first = ingest.infer_landing_schema(spark, small_tables, str(tmp_path))
    want = sorted(map(tuple, first.collect()))
    T.overwrite_table(first.withColumn("data_type", F.when(F.col("column_name") == "Channel", "int").otherwise(F.col("data_type"))),
                      f"{tmp_path}/landing_schema")
    again = sorted(map(tuple, ingest.infer_landing_schema(spark, small_tables, str(tmp_path)).collect()))
    assert again == [(*r[:3], "int" if r[2] == "Channel" else r[3]) for r in want] and again != want


def test_ingesting_again_loads_no_file_twice(spark, small_tables, tmp_path):
    first = pipeline.ingest_invoice_files(spark, small_tables, RUN_TIME, str(tmp_path)).count()
    assert 0 < first == pipeline.ingest_invoice_files(spark, small_tables, RUN_TIME, str(tmp_path)).count()
