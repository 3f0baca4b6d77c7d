"""Property tests of the customer history on generated rows, and plan checks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from lakeshelf.operators import history
from lakeshelf.plans import quality
from tests.oracle import normalize

SCHEMA = ("customer_id bigint, customer_name string, email string, ip_address string, gender string, "
          "ssn string, load_time timestamp, source_file string")
VALUE = st.sampled_from([None, "", "a", "b", "A", "a "])
ROW = st.tuples(st.integers(1, 4), VALUE, VALUE, VALUE, VALUE, VALUE, st.integers(0, 5), st.sampled_from(["f1", "f2"]))


def _frame(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(k, n, e, i, g, s, base + dt.timedelta(days=t), f) for k, n, e, i, g, s, t, f in rows]
    return spark.createDataFrame(data, SCHEMA).dropDuplicates()


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=25), cut=st.integers(0, 6))
def test_history_laws(spark, rows, cut):
    clean = _frame(spark, rows)
    full = history.build_history(clean)
    got = full.collect()
    keys = {r.customer_id for r in got}
    assert sum(r.is_current for r in got) == len(keys)
    by_key = {}
    for r in got:
        by_key.setdefault(r.customer_id, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: (r.effective_date, r.expiration_date))
        for a, b in zip(versions, versions[1:]):
            assert a.expiration_date == b.effective_date
            assert (a.customer_name, a.email, a.ip_address, a.gender, a.ssn) != \
                   (b.customer_name, b.email, b.ip_address, b.gender, b.ssn)
    edge = F.lit(dt.datetime(2024, 1, 1) + dt.timedelta(days=cut)).cast("timestamp")
    before = history.build_history(clean.filter(F.col("load_time") < edge))
    merged = history.merge_into_history(before, clean.filter(F.col("load_time") >= edge))
    assert normalize(merged.collect()) == normalize(full.select(*merged.columns).collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_history_equals_a_walk_over_the_rows(spark, rows):
    clean = _frame(spark, rows)
    low = lambda values: [(v is not None, v or "") for v in values]  # nulls first
    walked, last = [], {}
    for r in sorted(clean.collect(), key=lambda r: (r.load_time, r.source_file, low(r[1:6]))):
        before = last.get(r.customer_id)
        if before is None or before[0] != r[1:6]:
            last[r.customer_id] = (r[1:6], before[1] + 1 if before else 1)
            walked.append((r.customer_id, *r[1:6], r.load_time, last[r.customer_id][1], before and before[0]))
    got = history.build_history(clean, with_sequence=True).collect()
    assert sorted(map(repr, walked)) == sorted(repr((*r[:6], r.effective_date, r.version_seq, r.previous and tuple(r.previous))) for r in got)
    dates = {(r.customer_id, r.version_seq): r.effective_date for r in got}
    for r in got:
        following = dates.get((r.customer_id, r.version_seq + 1))
        assert r.is_current == (following is None) and (following is None or r.expiration_date == following)
