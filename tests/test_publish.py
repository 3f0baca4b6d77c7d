"""Published tables, exports, and governed reads of the past."""

import os

from pyspark.sql import functions as F

from lakeshelf.plans import governance, inputs, publish


def test_export_keeps_every_value(spark, small_tables, tmp_path):
    # Made-up values that CSV files tend to lose.
    odd = [None, "", " a ", 'say "hi"', '"', "a,b", "a\\", '\\"', "line\nbreak", "cr\r\nlf", "\r", "é 漢", "\t", "null", '""']
    rows = inputs.raw_customers(spark, small_tables).limit(1).drop("CustomerID", "CustomerName", "email")
    names = spark.createDataFrame([(i, v, odd[-i]) for i, v in enumerate(odd)], "CustomerID bigint, CustomerName string, email string")
    names.crossJoin(rows).write.parquet(str(tmp_path / "customer_rows.parquet"))
    got = publish.customer_history_export(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r.customer_id: (r.customer_name, r.email) for r in got} == {i: (v, odd[-i]) for i, v in enumerate(odd)}
    assert {(r.ssn, r.expiration_date) for r in got} == {("***-**-****", "9999-12-31 23:59:59.000")}


def test_past_reads_use_past_groups_and_data(spark, small_tables, tmp_path):
    for name in ("customer_rows.parquet", "invoice_rows.parquet"):
        os.symlink(f"{small_tables}/{name}", tmp_path / name)
    times = sorted(r[0] for r in inputs.raw_invoices(spark, small_tables).select("load_time").distinct().collect())
    moment = times[len(times) // 2]
    periods = [("ann", "admin", times[0], moment), ("bob", "admin", moment, None), ("cem", "Admin", times[0], None)]
    spark.createDataFrame(periods, "principal string, group_name string, valid_from timestamp, valid_to timestamp") \
        .write.parquet(str(tmp_path / "membership_periods.parquet"))
    seen = {who: governance.governed_sales_as_of(spark, str(tmp_path), who, str(moment)) for who in ("ann", "bob", "cem")}
    lines = inputs.clean_invoice_lines(spark, small_tables).filter(F.col("load_time") <= F.lit(moment))
    assert seen["bob"].agg(F.sum("TotalQuantity")).first() == lines.agg(F.sum("quantity")).first()
    for who in ("ann", "cem"):
        assert {tuple(r) for r in seen[who].select("country", "ssn").distinct().collect()} == {("United States", "***-**-****")}
