"""Governed reads: masks and row filters by reader group."""

from pyspark.sql import functions as F

from lakeshelf.functions.policies import SSN_MASK
from lakeshelf.plans import governance, inputs


def test_filter_on_masked_column_sees_masked_value(spark, tables):
    view = governance.governed_sales_view(spark, tables, "nobody-at-all")
    total = view.count()
    assert view.filter(F.col("ssn") == SSN_MASK).count() == total
    assert view.filter(F.col("ssn").isNull()).count() == 0


def test_masked_history_and_rows_keep_every_row(spark, tables):
    hist = inputs.customer_history(spark, tables)
    masked = governance.masked_customer_history(spark, tables, "nobody-at-all")
    assert masked.count() == hist.count()
    assert masked.filter(F.col("ssn") != SSN_MASK).count() == 0
    raw = inputs.raw_customers(spark, tables)
    rows = governance.masked_customer_rows(spark, tables, "nobody-at-all")
    assert rows.count() == raw.count() and rows.filter(F.col("SSN") != SSN_MASK).count() == 0
