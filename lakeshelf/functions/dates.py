"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Pattern of the invoice date text: day-month-year hour.minute, where day,
# month, hour and minute may have one or two digits and the year is taken
# literally (a two-digit year is year 23, not 2023).
DAY_FIRST_PATTERN = "d-M-y H.m"
# The parser alone would also read a day such as 003.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]+ [0-9]{1,2}\.[0-9]{1,2}\z"

# The open end of a validity range: 9999-12-31 23:59:59 UTC, in epoch seconds.
OPEN_END_EPOCH_SECONDS = 253402300799


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(text: Column | str) -> Column:
    """The calendar date of a day-first ``d-M-y H.m`` text, or null.

    Parsing is strict: padding, a missing time, ISO text and impossible dates
    such as 31 February all give null rather than an error.
    """
    shaped = F.when(_c(text).rlike(DAY_FIRST_SHAPE), _c(text))
    return F.to_date(F.try_to_timestamp(shaped, F.lit(DAY_FIRST_PATTERN)))


def open_end() -> Column:
    """The timestamp that closes the current version's validity range."""
    return F.timestamp_seconds(F.lit(OPEN_END_EPOCH_SECONDS))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant 00:00 UTC of a calendar date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_c(day)).cast("bigint") * F.lit(86_400))


def month_start(day: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(day), "month")


def format_millis(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss.SSS`` text in UTC, whatever the session time zone; further digits are cut."""
    ms = F.pmod(F.floor(F.unix_micros(_c(ts)) / F.lit(1000)), F.lit(86_400_000))
    part = lambda unit, size: (F.floor(ms / F.lit(unit)) % F.lit(size)).cast("int")
    clock = F.format_string("%02d:%02d:%02d.%03d", part(3_600_000, 24), part(60_000, 60), part(1000, 60), part(1, 1000))
    return F.when(_c(ts).isNotNull(), F.concat_ws(" ", utc_date(ts).cast("string"), clock))
