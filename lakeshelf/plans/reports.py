"""Sales reports over cleaned invoice lines.

Every report aggregates before it joins: lines are summed per customer (or
per customer and day) first, so the customer join and any window see one
row per group rather than one per line, and hot customers are absorbed by
partial aggregation.  Amounts are exact decimals until the final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeshelf.functions.dates import month_start, utc_date
from lakeshelf.functions.money import line_amount, to_money
from lakeshelf.operators.history import KEY
from lakeshelf.operators.ranking import global_position, top_k_dense
from lakeshelf.operators.cleaning import CLEAN_INVOICES_SQL, INVOICE_DATE_SQL
from lakeshelf.plans import inputs
from lakeshelf.plans.sales import CURRENT_CUSTOMERS_SQL
from lakeshelf.session import reliable_checkpoint

def _zero() -> Column:
    return F.lit(0).cast("decimal(38,10)")


def _amount() -> Column:
    return line_amount("quantity", "unit_price")


def _sum_amount(alias: str = "_amount") -> Column:
    return F.sum(_amount()).alias(alias)


def _lines(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return inputs.clean_invoice_lines(spark, tables_dir, keep)


def _with_gender(per_customer: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach each customer's current gender (null when unknown).

    The genders are checkpointed, so both sides of the join are plain shuffles and a
    customer with very many rows is split over tasks.
    """
    current = reliable_checkpoint(inputs.current_customers(spark, tables_dir).select(KEY, "gender"))
    return per_customer.join(current, on=KEY, how="left")


# -- per invoice and per customer ---------------------------------------------------------

def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per invoice."""
    return (_lines(spark, tables_dir).groupBy("invoice_no")
            .agg(F.min(KEY).alias(KEY), F.min("invoice_date").alias("invoice_date"),
                 F.count("*").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
                 _sum_amount())
            .select("invoice_no", KEY, "invoice_date", "lines", "quantity",
                    to_money(F.col("_amount")).alias("amount")))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime purchase summary per customer."""
    # Per (customer, invoice) first, then per customer: invoices is a plain count.
    per_invoice = (_lines(spark, tables_dir).filter(F.col(KEY).isNotNull()).groupBy(KEY, "invoice_no")
                   .agg(F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"),
                        F.count("*").alias("_lines"), F.sum("quantity").alias("_q"), _sum_amount("_a")))
    return (per_invoice.groupBy(KEY)
            .agg(F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
                 F.count("invoice_no").alias("invoices"), F.sum("_lines").alias("lines"),
                 F.sum("_q").cast("bigint").alias("quantity"), F.sum("_a").alias("_amount"))
            .select(KEY, "first_date", "last_date", "invoices", "lines", "quantity",
                    to_money(F.col("_amount")).alias("amount")))


def rfm(lines: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    dated = lines.filter(F.col(KEY).isNotNull() & F.col("invoice_date").isNotNull())
    ref = as_of if as_of is not None else F.date_add(dated.select(F.max("invoice_date")).scalar(), 1)
    per = (dated.groupBy(KEY)
           .agg(F.max("invoice_date").alias("_last"), F.count_distinct("invoice_no").alias("frequency"),
                F.coalesce(F.sum(_amount()), _zero()).alias("_monetary"))
           .withColumn("recency_days", F.datediff(ref, F.col("_last")).cast("int")))
    # One row per customer, used by three orderings and the final join: computed once.
    per = reliable_checkpoint(per)
    n = F.lit(per.count())

    def score(df: DataFrame, order: list[Column], name: str) -> DataFrame:
        ranked = global_position(df, order, "_pos")
        return ranked.withColumn(name, (1 + F.floor(5 * (F.col("_pos") - 1) / n)).cast("int")).drop("_pos")

    r = score(per.select(KEY, "recency_days"), [F.col("recency_days").desc(), F.col(KEY).asc()], "r_score")
    f = score(per.select(KEY, "frequency"), [F.col("frequency").asc(), F.col(KEY).asc()], "f_score")
    m = score(per.select(KEY, "_monetary"), [F.col("_monetary").asc(), F.col(KEY).asc()], "m_score")
    return (per.join(r.select(KEY, "r_score"), KEY).join(f.select(KEY, "f_score"), KEY)
            .join(m.select(KEY, "m_score"), KEY)
            .select(KEY, "recency_days", "frequency", to_money(F.col("_monetary")).alias("monetary"),
                    "r_score", "f_score", "m_score"))


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """RFM quintiles; ``as_of`` defaults to the day after the last invoice date."""
    ref = F.lit(as_of).cast("date") if as_of else None
    return rfm(_lines(spark, tables_dir), ref)


def _customer_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer, month) purchases with each customer's first month."""
    cm = (lines.filter(F.col(KEY).isNotNull() & F.col("invoice_date").isNotNull())
          .select(KEY, month_start("invoice_date").alias("month")).distinct())
    first = cm.groupBy(KEY).agg(F.min("month").alias("cohort_month"))
    return cm.join(first, on=KEY)


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase cohort buying in each later month."""
    cm = _customer_months(_lines(spark, tables_dir)).withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int"))
    counts = cm.groupBy("cohort_month", "month_offset").agg(F.count("*").alias("customers"))
    sizes = counts.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("customers").alias("cohort_size"))
    return (counts.join(sizes, on="cohort_month")
            .withColumn("retention", F.col("customers") / F.col("cohort_size"))
            .select("cohort_month", "month_offset", "customers", "cohort_size", "retention"))


def new_vs_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, buying customers that are new and that are returning."""
    cm = _customer_months(_lines(spark, tables_dir))
    return (cm.groupBy("month")
            .agg(F.count(F.when(F.col("month") == F.col("cohort_month"), 1)).alias("new_customers"),
                 F.count(F.when(F.col("month") > F.col("cohort_month"), 1)).alias("returning_customers")))


# -- per country and time ------------------------------------------------------------------

def country_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month sales growth per country."""
    monthly = (_lines(spark, tables_dir)
               .filter(F.col("country").isNotNull() & F.col("invoice_date").isNotNull())
               .groupBy("country", month_start("invoice_date").alias("month"))
               .agg(F.coalesce(F.sum(_amount()), _zero()).alias("_amount")))
    prev = monthly.select("country", F.add_months("month", 1).alias("month"),
                          F.col("_amount").alias("_prev"))
    joined = monthly.join(prev, on=["country", "month"], how="left")
    growth = F.when(F.col("_prev").isNotNull() & (F.col("_prev") != 0),
                    (F.col("_amount") - F.col("_prev")).cast("double") / F.col("_prev").cast("double"))
    return joined.select("country", "month", to_money(F.col("_amount")).alias("amount"),
                         to_money(F.col("_prev")).alias("previous_amount"), growth.alias("growth"))


def rolling_7day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling quantity and amount per country and sales day."""
    daily = (_lines(spark, tables_dir)
             .filter(F.col("country").isNotNull() & F.col("invoice_date").isNotNull())
             .groupBy("country", "invoice_date")
             .agg(F.sum("quantity").alias("_q"), F.sum(_amount()).alias("_a")))
    w = Window.partitionBy("country").orderBy(F.unix_date("invoice_date")).rangeBetween(-6, 0)
    return daily.select("country", "invoice_date",
                        F.sum("_q").over(w).cast("bigint").alias("quantity_7d"),
                        to_money(F.sum("_a").over(w)).alias("amount_7d"))


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly quantity, amount and invoices by country and customer gender."""
    keys = ["country", KEY, "invoice_year", "invoice_month", "invoice_no"]
    per = (_lines(spark, tables_dir).groupBy(*keys)
           .agg(F.sum("quantity").alias("_q"), F.sum(_amount()).alias("_a")))
    return (_with_gender(per, spark, tables_dir)
            .groupBy("country", "gender", "invoice_year", "invoice_month")
            .agg(F.sum("_q").cast("bigint").alias("quantity"), F.sum("_a").alias("_amount"),
                 F.count_distinct("invoice_no").alias("invoices"))
            .select("country", "gender", "invoice_year", "invoice_month", "quantity",
                    to_money(F.col("_amount")).alias("amount"), "invoices"))


def top_regions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` countries by amount in each year, ties kept."""
    per = (_lines(spark, tables_dir)
           .filter(F.col("invoice_year").isNotNull() & F.col("country").isNotNull())
           .groupBy("invoice_year", "country").agg(F.coalesce(F.sum(_amount()), _zero()).alias("_amount")))
    ranked = top_k_dense(per, ["invoice_year"], [F.col("_amount").desc()], k)
    return ranked.select("invoice_year", "country", to_money(F.col("_amount")).alias("amount"), "rank")


def customer_preferences(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by quantity for each customer gender, ties kept."""
    per = _lines(spark, tables_dir).groupBy(KEY, "stock_code").agg(F.sum("quantity").alias("_q"))
    by_gender = (_with_gender(per, spark, tables_dir).groupBy("gender", "stock_code")
                 .agg(F.sum("_q").cast("bigint").alias("quantity")))
    return top_k_dense(by_gender, ["gender"], [F.col("quantity").desc()], k).select(
        "gender", "stock_code", "quantity", "rank")


def gender_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gender's share of each country's sales amount."""
    per = (_lines(spark, tables_dir)
           .filter(F.col("country").isNotNull() & F.col("unit_price").isNotNull())
           .groupBy("country", KEY).agg(F.sum(_amount()).alias("_a")))
    by = (_with_gender(per, spark, tables_dir).groupBy("country", "gender")
          .agg(F.sum("_a").alias("_amount")))
    total = by.groupBy("country").agg(F.sum("_amount").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("_amount").cast("double") / F.col("_total").cast("double"))
    return by.join(total, on="country").select(
        "country", "gender", to_money(F.col("_amount")).alias("amount"), share.alias("share"))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and amount over every subset of country, gender and year."""
    per = (_lines(spark, tables_dir).groupBy("country", KEY, "invoice_year")
           .agg(F.sum("quantity").alias("_q"), F.sum(_amount()).alias("_a")))
    return (_with_gender(per, spark, tables_dir).cube("country", "gender", "invoice_year")
            .agg(F.sum("_q").cast("bigint").alias("quantity"), F.sum("_a").alias("_amount"),
                 F.grouping("country").alias("_gc"), F.grouping("gender").alias("_gg"),
                 F.grouping("invoice_year").alias("_gy"))
            .select("country", "gender", "invoice_year",
                    (F.col("_gc") == 0).alias("by_country"), (F.col("_gg") == 0).alias("by_gender"),
                    (F.col("_gy") == 0).alias("by_year"), "quantity",
                    to_money(F.col("_amount")).alias("amount")))


def monthly_country_pivot(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """One row per country with twelve monthly amounts for ``year``."""
    months = list(range(1, 13))
    lines = _lines(spark, tables_dir).filter((F.col("invoice_year") == year) & F.col("country").isNotNull())
    pivoted = lines.groupBy("country").pivot("invoice_month", months).agg(F.sum(_amount()))
    return pivoted.select("country", *[to_money(F.col(str(m))).alias(f"m{m:02d}") for m in months])


def top_customers_by_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` customers by amount in each country, ties kept."""
    per = (_lines(spark, tables_dir).filter(F.col("country").isNotNull() & F.col(KEY).isNotNull())
           .groupBy("country", KEY).agg(F.coalesce(F.sum(_amount()), _zero()).alias("_amount")))
    return top_k_dense(per, ["country"], [F.col("_amount").desc()], k).select(
        "country", KEY, to_money(F.col("_amount")).alias("amount"), "rank")


def product_sales_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by amount in each month, ties kept."""
    per = (_lines(spark, tables_dir).filter(F.col("invoice_date").isNotNull())
           .groupBy("invoice_year", "invoice_month", "stock_code")
           .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                F.coalesce(F.sum(_amount()), _zero()).alias("_amount")))
    return top_k_dense(per, ["invoice_year", "invoice_month"], [F.col("_amount").desc()], k).select(
        "invoice_year", "invoice_month", "stock_code", "quantity",
        to_money(F.col("_amount")).alias("amount"), "rank")


# -- products, returns and habits ---------------------------------------------------------------

def returns_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned goods per country and month, from negative-quantity raw lines."""
    from lakeshelf.functions.dates import parse_day_first
    raw = inputs.raw_invoices(spark, tables_dir).filter(F.col("Quantity") < 0)
    day = parse_day_first(F.col("InvoiceDate"))
    neg = F.negate(F.col("Quantity"))
    return (raw.groupBy(F.col("Country").alias("country"), F.year(day).alias("invoice_year"),
                        F.month(day).alias("invoice_month"))
            .agg(F.count("*").alias("lines"), F.sum(neg).cast("bigint").alias("returned_quantity"),
                 F.sum(line_amount(neg, F.col("UnitPrice"))).alias("_amount"))
            .select("country", "invoice_year", "invoice_month", "lines", "returned_quantity",
                    to_money(F.col("_amount")).alias("returned_amount")))


def return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per product, in one pass over the raw lines."""
    from lakeshelf.operators.cleaning import valid_invoice_line
    raw = inputs.raw_invoices(spark, tables_dir)
    sold = F.coalesce(F.sum(F.when(valid_invoice_line(), F.col("Quantity"))).cast("bigint"), F.lit(0).cast("bigint"))
    returned = F.coalesce(F.sum(F.when(F.col("Quantity") < 0, F.negate(F.col("Quantity")))).cast("bigint"),
                          F.lit(0).cast("bigint"))
    per = (raw.groupBy(F.col("StockCode").alias("stock_code"))
           .agg(sold.alias("sold_quantity"), returned.alias("returned_quantity"))
           .filter((F.col("sold_quantity") > 0) | (F.col("returned_quantity") > 0)))
    rate = F.when(F.col("sold_quantity") != 0, F.col("returned_quantity") / F.col("sold_quantity"))
    return per.withColumn("return_rate", rate)


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's distinct prices with first and last dates used."""
    return (_lines(spark, tables_dir)
            .filter(F.col("unit_price").isNotNull() & F.col("invoice_date").isNotNull())
            .groupBy("stock_code", "unit_price")
            .agg(F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"),
                 F.count("*").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity")))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by the hour written in the invoice date text."""
    lines = _lines(spark, tables_dir, keep=["InvoiceDate"]).filter(F.col("invoice_date").isNotNull())
    hour = F.regexp_extract("InvoiceDate", r" ([0-9]{1,2})\.", 1).cast("int")
    return (lines.groupBy(hour.alias("hour"))
            .agg(F.count_distinct("invoice_no").alias("invoices"), F.count("*").alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity"), _sum_amount())
            .select("hour", "invoices", "lines", "quantity", to_money(F.col("_amount")).alias("amount")))


def interpurchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive purchase days for repeat customers."""
    days = (_lines(spark, tables_dir).filter(F.col(KEY).isNotNull() & F.col("invoice_date").isNotNull())
            .select(KEY, "invoice_date").distinct())
    w = Window.partitionBy(KEY).orderBy("invoice_date")
    gaps = days.withColumn("_gap", F.datediff("invoice_date", F.lag("invoice_date").over(w)))
    return (gaps.groupBy(KEY)
            .agg(F.count("*").alias("purchase_days"), F.min("_gap").cast("int").alias("min_gap_days"),
                 F.max("_gap").cast("int").alias("max_gap_days"),
                 F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"))
            .filter(F.col("purchase_days") >= 2)
            .select(KEY, "purchase_days", "min_gap_days", "max_gap_days",
                    (F.datediff("_last", "_first") / (F.col("purchase_days") - 1)).alias("mean_gap_days")))


# Reference SQL (DuckDB dialect) for the checks in the tests.

_AMT = "l.quantity * CAST(l.unit_price AS DECIMAL(18,4))"
_MONEY = "CAST(round({}, 2) AS DOUBLE)"

INVOICE_TOTALS_SQL = f"""
SELECT invoice_no, min(customer_id) AS customer_id, min(invoice_date) AS invoice_date, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, {_MONEY.format('sum(' + _AMT + ')')} AS amount
FROM ({CLEAN_INVOICES_SQL}) l GROUP BY invoice_no
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       count(DISTINCT invoice_no) AS invoices, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       {_MONEY.format('sum(' + _AMT + ')')} AS amount
FROM ({CLEAN_INVOICES_SQL}) l WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_INVOICES_SQL}) WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
ref AS (SELECT max(invoice_date) + 1 AS d FROM l),
per AS (SELECT customer_id, CAST((SELECT d FROM ref) - max(invoice_date) AS INTEGER) AS recency_days,
               count(DISTINCT invoice_no) AS frequency, coalesce(sum({_AMT}), 0) AS m
        FROM l GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, CAST(round(m, 2) AS DOUBLE) AS monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY m, customer_id) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM per
"""

_CUSTOMER_MONTHS_SQL = f"""
cm AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month
       FROM ({CLEAN_INVOICES_SQL}) WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id),
j AS (SELECT cm.customer_id, cm.month, f.cohort_month FROM cm JOIN f USING (customer_id))
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH {_CUSTOMER_MONTHS_SQL},
c AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS month_offset,
             count(*) AS customers FROM j GROUP BY ALL),
s AS (SELECT cohort_month, customers AS cohort_size FROM c WHERE month_offset = 0)
SELECT c.cohort_month, c.month_offset, c.customers, s.cohort_size,
       c.customers / s.cohort_size AS retention
FROM c JOIN s USING (cohort_month)
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH {_CUSTOMER_MONTHS_SQL}
SELECT month, count(*) FILTER (WHERE month = cohort_month) AS new_customers,
       count(*) FILTER (WHERE month > cohort_month) AS returning_customers
FROM j GROUP BY month
"""

COUNTRY_MONTH_GROWTH_SQL = f"""
WITH m AS (SELECT country, date_trunc('month', invoice_date)::DATE AS month, coalesce(sum({_AMT}), 0) AS a
           FROM ({CLEAN_INVOICES_SQL}) l WHERE country IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL)
SELECT m.country, m.month, CAST(round(m.a, 2) AS DOUBLE) AS amount, CAST(round(p.a, 2) AS DOUBLE) AS previous_amount,
       CASE WHEN p.a IS NULL OR p.a = 0 THEN NULL ELSE CAST((m.a - p.a) AS DOUBLE) / CAST(p.a AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.country = m.country AND p.month = (m.month - INTERVAL 1 MONTH)::DATE
"""

ROLLING_7DAY_SALES_SQL = f"""
WITH d AS (SELECT country, invoice_date, sum(quantity) AS q, sum({_AMT}) AS a
           FROM ({CLEAN_INVOICES_SQL}) l WHERE country IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL)
SELECT x.country, x.invoice_date, CAST(sum(y.q) AS BIGINT) AS quantity_7d, CAST(round(sum(y.a), 2) AS DOUBLE) AS amount_7d
FROM d x JOIN d y ON x.country = y.country AND y.invoice_date BETWEEN x.invoice_date - 6 AND x.invoice_date
GROUP BY x.country, x.invoice_date
"""

_LINES_WITH_GENDER_SQL = f"""
l AS (SELECT x.*, c.gender FROM ({CLEAN_INVOICES_SQL}) x LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c USING (customer_id))
"""

SALES_TREND_SQL = f"""
WITH {_LINES_WITH_GENDER_SQL}
SELECT country, gender, invoice_year, invoice_month, CAST(sum(quantity) AS BIGINT) AS quantity,
       {_MONEY.format('sum(' + _AMT + ')')} AS amount, count(DISTINCT invoice_no) AS invoices
FROM l GROUP BY ALL
"""

TOP_REGIONS_SQL = f"""
WITH a AS (SELECT invoice_year, country, coalesce(sum({_AMT}), 0) AS a FROM ({CLEAN_INVOICES_SQL}) l
           WHERE invoice_year IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY invoice_year ORDER BY a DESC) AS INTEGER) AS rank FROM a)
SELECT invoice_year, country, CAST(round(a, 2) AS DOUBLE) AS amount, rank FROM r WHERE rank <= 5
"""

CUSTOMER_PREFERENCES_SQL = f"""
WITH {_LINES_WITH_GENDER_SQL},
q AS (SELECT gender, stock_code, CAST(sum(quantity) AS BIGINT) AS quantity FROM l GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY gender ORDER BY quantity DESC) AS INTEGER) AS rank FROM q)
SELECT * FROM r WHERE rank <= 10
"""

GENDER_COUNTRY_SHARE_SQL = f"""
WITH {_LINES_WITH_GENDER_SQL},
g AS (SELECT country, gender, sum({_AMT}) AS a FROM l WHERE country IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
t AS (SELECT country, sum(a) AS t FROM g GROUP BY country)
SELECT g.country, g.gender, CAST(round(g.a, 2) AS DOUBLE) AS amount,
       CASE WHEN t.t = 0 THEN NULL ELSE CAST(g.a AS DOUBLE) / CAST(t.t AS DOUBLE) END AS share
FROM g JOIN t USING (country)
"""

SALES_CUBE_SQL = f"""
WITH {_LINES_WITH_GENDER_SQL}
SELECT country, gender, invoice_year, grouping(country) = 0 AS by_country, grouping(gender) = 0 AS by_gender,
       grouping(invoice_year) = 0 AS by_year, CAST(sum(quantity) AS BIGINT) AS quantity,
       {_MONEY.format('sum(' + _AMT + ')')} AS amount
FROM l GROUP BY CUBE (country, gender, invoice_year)
"""

MONTHLY_COUNTRY_PIVOT_SQL = f"""
SELECT country, {', '.join(f"CAST(round(sum({_AMT}) FILTER (WHERE invoice_month = {m}), 2) AS DOUBLE) AS m{m:02d}" for m in range(1, 13))}
FROM ({CLEAN_INVOICES_SQL}) l WHERE invoice_year = 2023 AND country IS NOT NULL GROUP BY country
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""
WITH a AS (SELECT country, customer_id, coalesce(sum({_AMT}), 0) AS a FROM ({CLEAN_INVOICES_SQL}) l
           WHERE country IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY country ORDER BY a DESC) AS INTEGER) AS rank FROM a)
SELECT country, customer_id, CAST(round(a, 2) AS DOUBLE) AS amount, rank FROM r WHERE rank <= 10
"""

PRODUCT_SALES_RANKING_SQL = f"""
WITH a AS (SELECT invoice_year, invoice_month, stock_code, CAST(sum(quantity) AS BIGINT) AS quantity,
                  coalesce(sum({_AMT}), 0) AS a FROM ({CLEAN_INVOICES_SQL}) l
           WHERE invoice_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY invoice_year, invoice_month ORDER BY a DESC) AS INTEGER) AS rank FROM a)
SELECT invoice_year, invoice_month, stock_code, quantity, CAST(round(a, 2) AS DOUBLE) AS amount, rank FROM r WHERE rank <= 10
"""

RETURNS_SUMMARY_SQL = """
WITH r AS (SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,4} [0-9]{1,2}[.][0-9]{1,2}')
                     THEN CAST(try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') AS DATE) END AS d
           FROM invoice_rows WHERE Quantity < 0)
SELECT Country AS country, CAST(year(d) AS INTEGER) AS invoice_year, CAST(month(d) AS INTEGER) AS invoice_month,
       count(*) AS lines, CAST(sum(-Quantity) AS BIGINT) AS returned_quantity,
       CAST(round(sum(-Quantity * CAST(UnitPrice AS DECIMAL(18,4))), 2) AS DOUBLE) AS returned_amount
FROM r GROUP BY ALL
"""

RETURN_RATE_BY_PRODUCT_SQL = """
WITH p AS (SELECT StockCode AS stock_code,
                  CAST(coalesce(sum(Quantity) FILTER (WHERE InvoiceNo IS NOT NULL AND Quantity > 0), 0) AS BIGINT) AS sold_quantity,
                  CAST(coalesce(sum(-Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS returned_quantity
           FROM invoice_rows GROUP BY StockCode)
SELECT *, CASE WHEN sold_quantity = 0 THEN NULL ELSE returned_quantity / sold_quantity END AS return_rate
FROM p WHERE sold_quantity > 0 OR returned_quantity > 0
"""

PRICE_HISTORY_SQL = f"""
SELECT stock_code, unit_price, min(invoice_date) AS first_date, max(invoice_date) AS last_date, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({CLEAN_INVOICES_SQL}) WHERE unit_price IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
"""

HOURLY_SALES_PROFILE_SQL = f"""
WITH l AS (SELECT InvoiceNo AS invoice_no, Quantity AS quantity, UnitPrice AS unit_price,
                  CAST(regexp_extract(InvoiceDate, ' ([0-9]{{1,2}})[.]', 1) AS INTEGER) AS hour
           FROM invoice_rows WHERE InvoiceNo IS NOT NULL AND Quantity > 0 AND ({INVOICE_DATE_SQL}) IS NOT NULL)
SELECT hour, count(DISTINCT invoice_no) AS invoices, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       {_MONEY.format('sum(' + _AMT + ')')} AS amount
FROM l GROUP BY hour
"""

INTERPURCHASE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, invoice_date FROM ({CLEAN_INVOICES_SQL})
           WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
g AS (SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       (max(invoice_date) - min(invoice_date)) / (count(*) - 1) AS mean_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""


# -- late lines and closed months --------------------------------------------------------------

def month_close_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's monthly sales as known when the month closed, beside today's figure.

    A month closes with the first load of a later month; months still open are left out.
    """
    sums = (_lines(spark, tables_dir).filter(F.col("invoice_date").isNotNull())
            .groupBy("country", "invoice_year", "invoice_month", "load_time",
                     F.add_months(month_start("invoice_date"), 1).alias("next_month"))
            .agg(_sum_amount(), F.count("*").alias("n")))
    loads = (inputs.raw_invoices(spark, tables_dir).groupBy(month_start(utc_date("load_time")).alias("next_month"))
             .agg(F.min("load_time").alias("first_load")))
    # One row per calendar month, so a single task orders them.
    later = Window.orderBy("next_month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    closes = (sums.select("next_month").distinct().unionByName(loads, allowMissingColumns=True)
              .groupBy("next_month").agg(F.min("first_load").alias("first_load"))
              .select("next_month", F.min("first_load").over(later).alias("closed_at"))
              .filter(F.col("closed_at").isNotNull()))
    in_time = F.col("load_time") <= F.col("closed_at")
    return (sums.join(closes, on="next_month")
            .groupBy("country", "invoice_year", "invoice_month", "closed_at")
            .agg(to_money(F.sum(F.when(in_time, F.col("_amount")))).alias("reported_amount"),
                 to_money(F.sum("_amount")).alias("latest_amount"),
                 F.sum(F.when(in_time, 0).otherwise(F.col("n"))).alias("late_lines")))


MONTH_CLOSE_RESTATEMENTS_SQL = f"""
WITH c AS (SELECT *, CAST(quantity AS DECIMAL(10, 0)) * CAST(unit_price AS DECIMAL(18, 6)) AS amount
           FROM ({CLEAN_INVOICES_SQL}) WHERE invoice_date IS NOT NULL),
m AS (SELECT invoice_year, invoice_month, min(l.load_time) AS closed_at
      FROM (SELECT DISTINCT invoice_year, invoice_month FROM c) JOIN (SELECT DISTINCT load_time FROM invoice_rows) l
        ON l.load_time >= make_date(invoice_year, invoice_month, 1) + INTERVAL 1 MONTH GROUP BY ALL)
SELECT country, invoice_year, invoice_month, closed_at,
       CAST(round(sum(amount) FILTER (WHERE load_time <= closed_at), 2) AS DOUBLE) AS reported_amount,
       CAST(round(sum(amount), 2) AS DOUBLE) AS latest_amount,
       count(*) FILTER (WHERE load_time > closed_at) AS late_lines
FROM c JOIN m USING (invoice_year, invoice_month) GROUP BY ALL
"""
