"""Laws of the queries over the customer history."""

from pyspark.sql import functions as F

from lakeshelf.plans import customers, inputs


def test_as_of_past_moment(spark, tables):
    hist = inputs.customer_history(spark, tables)
    times = sorted(r[0] for r in inputs.raw_customers(spark, tables).select("load_time").distinct().collect())
    moment = times[len(times) // 3]
    got = customers.customers_as_of(spark, tables, str(moment))
    ids = [r.customer_id for r in got.collect()]
    assert len(ids) == len(set(ids))
    first_loaded = hist.groupBy("customer_id").agg(F.min("effective_date").alias("f"))
    late = {r.customer_id for r in first_loaded.filter(F.col("f") > F.lit(moment)).collect()}
    assert not late & set(ids)


def test_change_log_is_never_empty(spark, tables):
    log = customers.customer_change_log(spark, tables)
    assert log.filter(F.size("changed") == 0).count() == 0
    assert log.filter(F.col("version_no") < 2).count() == 0
    versions = inputs.customer_history(spark, tables).groupBy("customer_id").count()
    expected = versions.select(F.sum(F.col("count") - 1)).first()[0]
    assert log.count() == expected


def test_changes_between(spark, tables):
    out = customers.customer_changes_between(spark, tables)
    assert out.filter((F.col("change") == "added") & (F.size("changed_columns") > 0)).count() == 0
    assert out.filter((F.col("change") == "changed") & (F.size("changed_columns") == 0)).count() == 0
    assert out.select("customer_id").distinct().count() == out.count()
