"""Scalar helpers: dates, money and fingerprints on hand-written values."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshelf.functions import dates, fingerprint, money


def test_day_first_parse(spark):
    # Made-up date texts covering the accepted and rejected shapes.
    texts = [("03-01-2024 9.05", dt.date(2024, 1, 3)), ("3-1-2024 19.5", dt.date(2024, 1, 3)),
             ("31-02-2023 8.30", None), ("10-10-2022", None), (" 12-09-2023 12.22 ", None), ("", None),
             ("2023-01-05 10:22", None), ("1-2-23 18.05", dt.date(23, 2, 1)), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(dates.parse_day_first("s")).collect()]
    assert got == [want for _, want in texts]


def test_exact_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 1.005), (-1, 1.005), (3, 0.1), (2, None)], "q int, p double")
    got = [r[0] for r in df.select(money.to_money(money.line_amount("q", "p"))).collect()]
    assert got == [1.01, -1.01, 0.3, None]
    total = df.agg(money.to_money(F.sum(money.line_amount("q", "p")))).first()[0]
    assert total == 0.3


def test_fingerprint_tells_null_and_position_apart(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("a", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    fps = [r[0] for r in df.select(fingerprint.fingerprint("x", "y")).collect()]
    assert fps[0] == fps[3] and len({fps[0], fps[1], fps[2]}) == 3


def test_time_zone_independent_helpers(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 3),)], "d date")
    midnight = df.select(F.unix_seconds(dates.utc_midnight("d"))).first()[0]
    assert midnight == int(dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc).timestamp())
    day = df.select(dates.utc_date(dates.utc_midnight("d") + F.expr("INTERVAL 23 HOURS"))).first()[0]
    assert day == dt.date(2024, 1, 3)
    text = df.select(dates.format_millis(dates.open_end())).first()[0]
    assert text == "9999-12-31 23:59:59.000"


def test_day_first_dates_need_one_or_two_digits(spark):
    rows = spark.createDataFrame([("03-01-2024 9.05",), ("3-1-2024 19.5",), ("003-01-2024 9.05",), ("03-001-2024 9.05",), ("03-01-2024 9.05\n",)], "t string")
    assert [r[0] is not None for r in rows.select(dates.parse_day_first("t")).collect()] == [True, True, False, False, False]


def test_amounts_keep_six_decimals(spark):
    rows = spark.createDataFrame([(3, 0.000001), (1, 2.5)], "q int, p double")
    assert float(rows.agg(F.sum(money.line_amount("q", "p"))).first()[0]) == 2.500003


def test_impossible_prices_count_as_missing(spark):
    df = spark.createDataFrame([(2, 1.5), (1, 1e17), (1, -1e300), (1, float("inf")), (1, float("nan"))], "q int, p double")
    assert [r[0] for r in df.select(money.to_money(money.line_amount("q", "p"))).collect()] == [3.0, None, None, None, None]
    assert df.agg(money.to_money(F.sum(money.line_amount("q", "p")))).first()[0] == 3.0


def test_content_sum_is_exact(spark):
    """Also where the sum of the hashes leaves the range of a long, and for negative ones."""
    hashes = [2**63 - 1, 2**63 - 1, -2**63, -1, 5, 2**62]
    for some in (hashes, hashes[:2], hashes[2:4]):
        rows = spark.createDataFrame([(h,) for h in some], "h long")
        assert int(rows.agg(fingerprint.content_sum(F.col("h"))).first()[0]) == sum(some)
