"""What changed in sales: row by row with each load, and in total from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeshelf.functions.money import exact_price, line_amount, to_money
from lakeshelf.operators.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_INVOICES_SQL, CUSTOMER_ATTRIBUTES
from lakeshelf.operators.history import KEY
from lakeshelf.plans import inputs
from lakeshelf.plans.sales import CURRENT_CUSTOMERS_SQL, DAY_KEYS, GOLD_COLUMNS
from lakeshelf.plans.storage import Layout
from lakeshelf.session import new_workspace, reliable_checkpoint
from lakeshelf.sources import tables as T


def gold_changes(lines: DataFrame, customer_rows: DataFrame, after_us: int | None = None) -> DataFrame:
    """The gold rows that each load inserts or updates, as they are after it.

    ``lines`` and ``customer_rows`` are cleaned rows.  A load updates a gold row by adding lines to it, or by changing the
    attributes of its customer.  Loads up to ``after_us`` (microseconds) count as one starting state and are left out.

    Windows run over the loads of one gold row or one customer, so their length never grows with the lines.
    """
    load = F.col("load_time") if after_us is None else F.greatest("load_time", F.timestamp_micros(F.lit(after_us)))
    sold = reliable_checkpoint(
        lines.groupBy(*DAY_KEYS, load.alias("_load"))
        .agg(F.sum("quantity").alias("_quantity"), F.sum(line_amount("quantity", "unit_price")).alias("_amount")))

    # A customer that is not delivered yet looks like one without attributes.
    loads = Window.partitionBy(KEY).orderBy("_load")
    unknown = F.struct(*[F.lit(None).cast("string").alias(a) for a in CUSTOMER_ATTRIBUTES])
    versions = reliable_checkpoint(
        customer_rows.groupBy(KEY, load.alias("_load")).agg(F.max(F.struct("load_time", "source_file", *CUSTOMER_ATTRIBUTES)).alias("_row"))
        .select(KEY, "_load", F.struct(*[F.col(f"_row.{a}").alias(a) for a in CUSTOMER_ATTRIBUTES]).alias("_values"))
        .withColumn("_before", F.coalesce(F.lag("_values").over(loads), unknown))
        .filter(~F.col("_values").eqNullSafe(F.col("_before"))).drop("_before"))

    begun = sold.groupBy(*DAY_KEYS).agg(F.min("_load").alias("_begun"))
    renewed = begun.join(versions.select(KEY, "_load"), on=KEY).filter(F.col("_load") > F.col("_begun")) \
        .select(*DAY_KEYS, "_load", F.lit(0).cast("bigint").alias("_quantity"), F.lit(None).cast(sold.schema["_amount"].dataType).alias("_amount"))
    steps = sold.unionByName(renewed).groupBy(*DAY_KEYS, "_load").agg(F.sum("_quantity").alias("_quantity"), F.sum("_amount").alias("_amount"))

    # The attributes at each load that a customer has sales or a new version in.
    seen = sold.select(KEY, "_load", F.lit(None).cast(versions.schema["_values"].dataType).alias("_values")).filter(F.col(KEY).isNotNull())
    known = seen.unionByName(versions).groupBy(KEY, "_load").agg(F.max("_values").alias("_values")) \
        .withColumn("_values", F.last("_values", ignorenulls=True).over(loads))

    row = Window.partitionBy(*DAY_KEYS).orderBy("_load")
    out = steps.withColumns({"change": F.when(F.row_number().over(row) == 1, "insert").otherwise("update"),
                             "TotalQuantity": F.sum("_quantity").over(row), "TotalAmount": to_money(F.sum("_amount").over(row))})
    if after_us is not None:
        out = out.filter(F.col("_load") > F.timestamp_micros(F.lit(after_us)))
    return out.join(known, on=[KEY, "_load"], how="left").select("*", "_values.*") \
        .select(F.col("_load").alias("load_time"), "change", *GOLD_COLUMNS)


def record_changes(spark: SparkSession, lines: DataFrame, customer_rows: DataFrame, path: str) -> None:
    """Append the changes of all loads that are newer than those stored at ``path``; a rerun adds nothing."""
    newest = lambda df: df.select(F.max(F.unix_micros("load_time"))).first()[0]
    stored = T.read_batches(spark, path)
    after = None if stored is None else newest(stored)
    if after is None or max(newest(lines) or after, newest(customer_rows) or after) > after:
        changes = gold_changes(lines, customer_rows, after)
        # Sorted, so that a reader of the newest loads skips most of each file.
        T.append_batch(changes.sortWithinPartitions("load_time"), path, max(T.batch_ids(spark, path), default=-1) + 1)


def read_changes(spark: SparkSession, path: str, since: str | None = None) -> DataFrame:
    """The stored changes of all loads, or of those at or after the time ``since``.

    The last change of each gold row, by country, customer and date, gives gold sales.
    """
    changes = T.read_batches(spark, path).drop("batch_id")
    return changes if since is None else changes.filter(F.col("load_time") >= F.lit(since).cast("timestamp"))


def gold_sales_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What each load inserted or updated in gold sales, for tools that follow the table; stored below ``root``."""
    path = Layout(root or new_workspace(spark, "changes")).gold_changes
    record_changes(spark, inputs.clean_invoice_lines(spark, tables_dir), inputs.clean_customer_rows(spark, tables_dir), path)
    return read_changes(spark, path)


def sales_change_drivers(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Why sales per country and customer gender differ between ``year`` and the year before.

    The difference is split into four parts: products sold only in ``year``, products no longer sold, and for the others
    the change in volume at the old average price and the change in price at the new volume.  Lines without a price are
    left out.  Lines are summed per customer and product first, so the join and the later sums see few rows.
    """
    lines = inputs.clean_invoice_lines(spark, tables_dir).filter(
        F.col("country").isNotNull() & exact_price("unit_price").isNotNull() & F.col("invoice_year").isin(year - 1, year))
    of = lambda y, value: F.sum(F.when(F.col("invoice_year") == y, value))
    amount = line_amount("quantity", "unit_price")
    per_customer = lines.groupBy("country", KEY, "stock_code").agg(
        of(year - 1, F.col("quantity")).alias("q0"), of(year, F.col("quantity")).alias("q1"),
        of(year - 1, amount).alias("a0"), of(year, amount).alias("a1"))
    products = per_customer.join(inputs.current_customers(spark, tables_dir).select(KEY, "gender"), on=KEY, how="left") \
        .groupBy("country", "gender", "stock_code").agg(*[F.sum(c).alias(c) for c in ("q0", "q1", "a0", "a1")])
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    volume = (F.col("q1") - F.col("q0")) * F.col("a0").cast("double") / F.col("q0")
    return products.groupBy("country", "gender").agg(
        total(F.col("a0")).alias("before"), total(F.col("a1")).alias("now"), total(volume).alias("volume"),
        total(F.col("a1") - F.col("a0")).alias("kept"),  # null, and so left out, unless sold in both years
        total(F.when(F.col("q0").isNull(), F.col("a1"))).alias("new"), total(F.when(F.col("q1").isNull(), -F.col("a0"))).alias("dropped")) \
        .select("country", "gender", to_money(F.col("before")).alias("amount_before"), to_money(F.col("now")).alias("amount"),
                F.round("volume", 2).alias("volume_effect"), F.round(F.col("kept").cast("double") - F.col("volume"), 2).alias("price_effect"),
                to_money(F.col("new")).alias("new_products"), to_money(F.col("dropped")).alias("dropped_products"))


# Reference SQL (DuckDB dialect) for the checks in the tests.
# Gold sales are computed anew after every load and compared with those after the load before.
GOLD_SALES_CHANGES_SQL = f"""
WITH lines AS ({CLEAN_INVOICES_SQL}), customers AS ({CLEAN_CUSTOMERS_SQL}),
loads AS (SELECT load_time AS moment FROM invoice_rows UNION SELECT load_time FROM customer_rows),
cur AS (SELECT moment, customers.* FROM loads JOIN customers ON load_time <= moment
        QUALIFY row_number() OVER (PARTITION BY moment, customer_id ORDER BY load_time DESC, source_file DESC NULLS LAST,
          customer_name DESC NULLS LAST, email DESC NULLS LAST, ip_address DESC NULLS LAST,
          gender DESC NULLS LAST, ssn DESC NULLS LAST) = 1),
days AS (SELECT moment, country, customer_id, invoice_year, invoice_month, invoice_date,
                CAST(sum(quantity) AS BIGINT) AS TotalQuantity,
                CAST(round(sum(quantity * CAST(unit_price AS DECIMAL(18,4))), 2) AS DOUBLE) AS TotalAmount
         FROM loads JOIN lines ON load_time <= moment GROUP BY ALL),
gold AS (SELECT days.*, customer_name, email, ip_address, gender, ssn,
                row(TotalQuantity, TotalAmount, customer_name, email, ip_address, gender, ssn) AS v
         FROM days LEFT JOIN cur ON days.moment = cur.moment AND days.customer_id = cur.customer_id),
compared AS (SELECT *, row_number() OVER w AS n, lag(v) OVER w AS before FROM gold
             WINDOW w AS (PARTITION BY country, customer_id, invoice_date ORDER BY moment))
SELECT moment AS load_time, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change, country, customer_id,
       customer_name, email, ip_address, gender, ssn, invoice_year, invoice_month, invoice_date, TotalQuantity, TotalAmount
FROM compared WHERE n = 1 OR v IS DISTINCT FROM before
"""

SALES_CHANGE_DRIVERS_SQL = f"""
WITH lines AS ({CLEAN_INVOICES_SQL}), cur AS ({CURRENT_CUSTOMERS_SQL}),
sold AS (SELECT country, gender, stock_code, invoice_year = 2023 AS now, quantity AS q,
                quantity * CAST(unit_price AS DECIMAL(18,4)) AS a
         FROM lines LEFT JOIN cur USING (customer_id)
         WHERE country IS NOT NULL AND unit_price IS NOT NULL AND invoice_year IN (2022, 2023)),
products AS (SELECT country, gender, stock_code, sum(q) FILTER (NOT now) AS q0, sum(q) FILTER (now) AS q1,
                    sum(a) FILTER (NOT now) AS a0, sum(a) FILTER (now) AS a1 FROM sold GROUP BY ALL),
parts AS (SELECT *, CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * CAST(a0 AS DOUBLE) / q0 END AS volume FROM products)
SELECT country, gender, CAST(round(coalesce(sum(a0), 0), 2) AS DOUBLE) AS amount_before,
       CAST(round(coalesce(sum(a1), 0), 2) AS DOUBLE) AS amount, round(coalesce(sum(volume), 0), 2) AS volume_effect,
       round(coalesce(CAST(sum(a1 - a0) AS DOUBLE), 0) - coalesce(sum(volume), 0), 2) AS price_effect,
       CAST(round(coalesce(sum(a1) FILTER (q0 IS NULL), 0), 2) AS DOUBLE) AS new_products,
       CAST(round(coalesce(sum(-a0) FILTER (q1 IS NULL), 0), 2) AS DOUBLE) AS dropped_products
FROM parts GROUP BY country, gender
"""
