"""Type-2 slowly changing dimension over cleaned customer rows.

A key's rows are put in order (load time, source file, then the attribute
values, nulls first, binary text order).  Walking that order, a row whose
attributes equal the previous row's adds nothing; every other row opens a
version.  A version is valid from its load time until the next version's,
and the last one is current.  So re-sends add nothing, A -> B -> A keeps
three versions and two versions in one load are chained, not both current.

Rows of one key, load and file have one place in time, so the chain is found
from one summary per such delivery (see ``_chain``): no task has to hold all
rows of a key.  The current attributes alone are an aggregate (``max`` of an
ordered struct), which combines map-side and is immune to hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lakeshelf.functions.dates import open_end
from lakeshelf.operators.cleaning import CUSTOMER_ATTRIBUTES
from lakeshelf.session import reliable_checkpoint

KEY = "customer_id"
HISTORY_COLUMNS = [KEY, *CUSTOMER_ATTRIBUTES, "load_time", "effective_date",
                   "expiration_date", "is_current"]


def _chain(rows: DataFrame, with_sequence: bool = False) -> DataFrame:
    """Drop rows equal to their predecessor, then date the remaining versions.

    ``rows`` has no two equal rows.  Within a delivery (key, load and file) rows
    differ and follow each other by their values, so only its first row can
    repeat the row before it, and only its last expires with a later delivery.
    Both are read from a summary of the deliveries; the window over a key spans
    one row per delivery, however many versions the key has.
    """
    deliveries = Window.partitionBy(KEY).orderBy("_at")
    rows = rows.select(KEY, F.struct("load_time", "source_file").alias("_at"),
                       F.struct(*CUSTOMER_ATTRIBUTES).alias("_values"))
    ends = (rows.groupBy(KEY, "_at")
            .agg(F.min("_values").alias("_first"), F.max("_values").alias("_last"), F.count("*").alias("_rows"))
            .withColumn("_before", F.lag("_last").over(deliveries))
            .withColumn("_resent", F.col("_first").eqNullSafe(F.col("_before")))
            .withColumn("_new", F.col("_rows") - F.col("_resent").cast("long"))
            .filter("_new > 0")
            .withColumn("_next", F.lead("_at.load_time").over(deliveries)))
    if with_sequence:
        earlier = deliveries.rowsBetween(Window.unboundedPreceding, -1)
        ends = ends.withColumn("_offset", F.coalesce(F.sum("_new").over(earlier), F.lit(0)))
    out = rows.join(ends, on=[KEY, "_at"])
    if with_sequence:
        inside = Window.partitionBy(KEY, "_at").orderBy("_values")
        out = (out.withColumn("previous", F.coalesce(F.lag("_values").over(inside), F.col("_before")))
               .withColumn("version_seq", (F.col("_offset") + F.row_number().over(inside)
                                           - F.col("_resent").cast("int")).cast("int")))
    start = F.col("_at.load_time")
    until = F.when(F.col("_values").eqNullSafe(F.col("_last")), F.col("_next")).otherwise(start)
    return (out.filter(~(F.col("_resent") & F.col("_values").eqNullSafe(F.col("_first"))))
            .select(KEY, "_values.*", start.alias("load_time"), start.alias("effective_date"),
                    F.coalesce(until, open_end()).alias("expiration_date"), until.isNull().alias("is_current"),
                    *(["version_seq", "previous"] if with_sequence else [])))


def build_history(clean: DataFrame, with_sequence: bool = False) -> DataFrame:
    """The full type-2 history of all cleaned customer rows.

    With ``with_sequence`` the versions carry ``version_seq``, their 1-based
    position in the key's history (versions of one load share a date, so the
    dates alone cannot order them), and ``previous``, the attributes before.
    """
    return _chain(clean, with_sequence)


def current_attributes(clean: DataFrame, with_load_time: bool = False) -> DataFrame:
    """Each key's latest attributes: those of its last row in history order.

    Equal to the attributes of the current history version, computed as an
    aggregate so that partial aggregation absorbs hot keys.
    """
    latest = F.max(F.struct("load_time", "source_file", *CUSTOMER_ATTRIBUTES)).alias("_v")
    cols = [KEY, *[F.col(f"_v.{a}").alias(a) for a in CUSTOMER_ATTRIBUTES]]
    if with_load_time:
        cols.append(F.col("_v.load_time").alias("load_time"))
    return clean.groupBy(KEY).agg(latest).select(*cols)


def current_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current"))


def merge_history(history: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge cleaned update rows into a history.

    Returns ``(new_closed, new_current)``: the versions closed by this merge
    (old current versions that were superseded, plus intermediate new
    versions) and the full set of current versions afterwards.  Versions
    already closed before the merge are untouched and not returned; the whole
    new history is ``old_closed ∪ new_closed ∪ new_current``.

    An update no newer than its key's current version is ignored, so merging
    the same updates again changes nothing.  Only current versions and the
    updates are shuffled; closed history is never read.
    """
    current = (current_versions(history).select(KEY, *CUSTOMER_ATTRIBUTES, "load_time")
               .withColumn("source_file", F.lit(None).cast("string")))
    # Each key has one current version, so its load time joins to the updates
    # without a per-key window; updates not newer than it are dropped.
    cur_time = current.select(KEY, F.col("load_time").alias("_cur"))
    newer = (updates.select(*current.columns).join(cur_time, on=KEY, how="left")
             .filter(F.col("_cur").isNull() | (F.col("load_time") > F.col("_cur"))).drop("_cur"))
    # Both results come from one computation.
    chained = reliable_checkpoint(_chain(current.unionByName(newer)))
    return chained.filter(~F.col("is_current")), chained.filter("is_current")


def merge_into_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The whole history after merging ``updates`` (see :func:`merge_history`)."""
    new_closed, new_current = merge_history(history, updates)
    old_closed = history.filter(~F.col("is_current")).select(*HISTORY_COLUMNS)
    return old_closed.unionByName(new_closed).unionByName(new_current)


def as_of(history: DataFrame, moment: Column) -> DataFrame:
    """Each key's version valid at ``moment`` (empty ranges never match)."""
    return history.filter((F.col("effective_date") <= moment) & (F.col("expiration_date") > moment))


def changed_attributes(prev: list[Column], cur: list[Column]) -> Column:
    """Array of attribute names whose values differ (null-safe), in fixed order."""
    flags = [F.when(~p.eqNullSafe(c), F.lit(name))
             for name, p, c in zip(CUSTOMER_ATTRIBUTES, prev, cur)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def change_log(clean: DataFrame) -> DataFrame:
    """For each version after a key's first, which attributes changed."""
    return (build_history(clean, with_sequence=True).filter("version_seq >= 2")
            .select(KEY, F.col("version_seq").alias("version_no"), "effective_date",
                    changed_attributes([F.col(f"previous.{a}") for a in CUSTOMER_ATTRIBUTES],
                                       [F.col(a) for a in CUSTOMER_ATTRIBUTES]).alias("changed")))


# Reference SQL (DuckDB dialect) for the checks in the tests: the type-2
# history of all cleaned customer rows, built with window functions.
def _history_sql() -> str:
    from lakeshelf.operators.cleaning import CLEAN_CUSTOMERS_SQL
    attrs = ", ".join(CUSTOMER_ATTRIBUTES)
    order = ("load_time, source_file NULLS FIRST, " +
             ", ".join(f"{a} NULLS FIRST" for a in CUSTOMER_ATTRIBUTES))
    same = " AND ".join(f"{a} IS NOT DISTINCT FROM p_{a}" for a in CUSTOMER_ATTRIBUTES)
    lags = ", ".join(f"lag({a}) OVER w AS p_{a}" for a in CUSTOMER_ATTRIBUTES)
    return f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}),
o AS (SELECT *, row_number() OVER w AS rn, {lags} FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY {order})),
k AS (SELECT * FROM o WHERE rn = 1 OR NOT ({same})),
v AS (SELECT customer_id, {attrs}, load_time, load_time AS effective_date,
             lead(load_time) OVER (PARTITION BY customer_id ORDER BY rn) AS nxt FROM k)
SELECT customer_id, {attrs}, load_time, effective_date,
       coalesce(nxt, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS expiration_date, nxt IS NULL AS is_current
FROM v
"""


HISTORY_SQL = _history_sql()
