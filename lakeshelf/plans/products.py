"""Product reports: the product table, and what comes back of what was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeshelf.operators.cleaning import CLEAN_INVOICES_SQL, INVOICE_DATE_SQL, shape_invoice_lines
from lakeshelf.plans import inputs
from lakeshelf.session import reliable_checkpoint


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stock code: its most frequent description, selling period and volume.

    Of equally frequent descriptions the first in binary order counts.
    """
    described = (inputs.clean_invoice_lines(spark, tables_dir).filter(F.col("stock_code").isNotNull())
                 .groupBy("stock_code", "description")
                 .agg(F.count("*").alias("n"), F.sum("quantity").alias("q"),
                      F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")))
    usual = F.min(F.when(F.col("description").isNotNull(), F.struct(-F.col("n"), "description")))
    return (described.groupBy("stock_code")
            .agg(usual.alias("usual"), F.count("description").alias("descriptions"),
                 F.min("first").alias("first_sold"), F.max("last").alias("last_sold"),
                 F.sum("n").alias("lines"), F.sum("q").alias("quantity"))
            .select("stock_code", "usual.description", "descriptions", "first_sold", "last_sold", "lines", "quantity"))


def returns_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase day of that product.

    Purchases and returns are reduced to days before the window, so a customer with very
    many lines of one product brings at most one row per day to a task.
    """
    key = ["customer_id", "stock_code", "invoice_date"]
    raw = inputs.raw_invoices(spark, tables_dir)
    returned = shape_invoice_lines(raw.filter(F.col("InvoiceNo").isNotNull() & (F.col("Quantity") < 0)))
    bought = (inputs.clean_invoice_lines(spark, tables_dir).dropna(subset=key)
              .groupBy(*key).agg(F.sum("quantity").alias("q")))
    came_back = returned.dropna(subset=key).select(*key).distinct()
    # A day without a quantity is one of a return; a day may have both.
    days = (bought.unionByName(came_back, allowMissingColumns=True)
            .groupBy(*key).agg(F.max("q").alias("q"), F.max(F.col("q").isNull()).alias("has_return")))
    latest = F.last(F.when(F.col("q").isNotNull(), F.struct(F.col("invoice_date").alias("day"), "q")), ignorenulls=True)
    found = reliable_checkpoint(
        days.withColumn("purchase", latest.over(Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date")))
        .filter("has_return").select(*key, "purchase"))
    return (returned.join(found, on=key, how="left")
            .select("invoice_no", "stock_code", "customer_id", F.col("invoice_date").alias("return_date"),
                    (-F.col("quantity").cast("bigint")).alias("returned_quantity"),
                    F.col("purchase.day").alias("purchase_date"), F.col("purchase.q").alias("purchased_quantity"),
                    F.date_diff("invoice_date", "purchase.day").alias("days_since")))


# Reference SQL (DuckDB dialect) for the tests.
PRODUCT_DIMENSION_SQL = f"""
WITH c AS ({CLEAN_INVOICES_SQL}),
d AS (SELECT stock_code, description, count(*) AS n FROM c
      WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY ALL),
u AS (SELECT stock_code, first(description ORDER BY n DESC, description) AS description, count(*) AS k FROM d GROUP BY ALL)
SELECT c.stock_code, any_value(u.description) AS description, coalesce(any_value(u.k), 0) AS descriptions,
       min(invoice_date) AS first_sold, max(invoice_date) AS last_sold, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM c LEFT JOIN u USING (stock_code) WHERE c.stock_code IS NOT NULL GROUP BY c.stock_code
"""

RETURNS_TO_PURCHASES_SQL = f"""
WITH p AS (SELECT customer_id, stock_code, invoice_date, CAST(sum(quantity) AS BIGINT) AS q
           FROM ({CLEAN_INVOICES_SQL}) WHERE invoice_date IS NOT NULL GROUP BY ALL),
r AS (SELECT InvoiceNo, StockCode, CustomerID, {INVOICE_DATE_SQL} AS day, Quantity
      FROM invoice_rows WHERE InvoiceNo IS NOT NULL AND Quantity < 0)
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, CustomerID AS customer_id, day AS return_date,
       -CAST(r.Quantity AS BIGINT) AS returned_quantity, p.invoice_date AS purchase_date,
       p.q AS purchased_quantity, CAST(day - p.invoice_date AS INTEGER) AS days_since
FROM r ASOF LEFT JOIN p ON r.CustomerID = p.customer_id AND r.StockCode = p.stock_code AND r.day >= p.invoice_date
"""
