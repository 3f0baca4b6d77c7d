"""Predictive reports on sales: segments, churn, forecasts, anomalies, recommendations.

All fitting runs on Spark: features are aggregates over cleaned lines, and
models come from Spark MLlib (k-means, logistic regression) or from closed-form
aggregates (least-squares trends, rolling baselines, product likeness), so the
training data never passes through Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeshelf.functions.dates import month_start
from lakeshelf.functions.money import line_amount, to_money
from lakeshelf.operators.history import KEY
from lakeshelf.plans import inputs
from lakeshelf.plans.graphs import numbered_pairs
from lakeshelf.session import reliable_checkpoint

#: Cells of the likeness matrix that a task holds at once (8 bytes each), and purchases of the customers it scores.
BLOCK_LINKS = 10_000_000
PURCHASES_PER_PART = 5_000_000
FEATURES = ["recency_days", "frequency", "monetary", "tenure_days", "lines"]


def _single_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = inputs.clean_invoice_lines(spark, tables_dir).filter(F.col(KEY).isNotNull() & F.col("invoice_date").isNotNull())
    return lines.select(KEY, "invoice_no", "invoice_date", F.lit(1).alias("lines"), line_amount("quantity", "unit_price").alias("amount"))


def _dated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and exact amount of the lines of each customer, invoice and day; raw lines are read only once for it."""
    return reliable_checkpoint(_single_lines(spark, tables_dir).groupBy(KEY, "invoice_no", "invoice_date")
                               .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount")))


def customer_features(lines: DataFrame, cutoff: Column) -> DataFrame:
    """Per-customer behaviour up to and including ``cutoff`` (a date)."""
    past = lines.filter(F.col("invoice_date") <= cutoff)
    return (past.groupBy(KEY)
            .agg(F.datediff(cutoff, F.max("invoice_date")).alias("recency_days"),
                 F.count_distinct("invoice_no").cast("double").alias("frequency"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("monetary"),
                 F.datediff(cutoff, F.min("invoice_date")).alias("tenure_days"),
                 F.sum("lines").cast("double").alias("lines")))


def _log_features(df: DataFrame) -> DataFrame:
    for c in FEATURES:
        df = df.withColumn(f"_log_{c}", F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))))
    return df


def _assembled(df: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=[f"_log_{c}" for c in FEATURES], outputCol="features")
    return assembler.transform(_log_features(df))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Customer segments by k-means on log-scaled, standardized RFM features."""
    lines = _single_lines(spark, tables_dir)
    asof = F.date_add(lines.select(F.max("invoice_date")).scalar(), 1)
    feats = reliable_checkpoint(_assembled(customer_features(lines, asof)))
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(feats)
    scaled = scaler.transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="scaled", predictionCol="segment", maxIter=50).fit(scaled)
    return model.transform(scaled).select(
        KEY, F.col("segment").cast("int").alias("segment"), F.col("recency_days").cast("int"),
        F.col("frequency").cast("bigint"), F.round("monetary", 2).alias("monetary"))


def _churn_labels(lines: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    later = (lines.filter((F.col("invoice_date") > cutoff) & (F.col("invoice_date") <= F.date_add(cutoff, horizon_days)))
             .select(KEY).distinct().withColumn("_bought", F.lit(1)))
    feats = customer_features(lines, cutoff)
    return (feats.join(later, on=KEY, how="left")
            .withColumn("label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0)).drop("_bought"))


def fit_churn(lines: DataFrame, train_cutoff: Column, horizon_days: int = 90):
    train = _assembled(_churn_labels(lines, train_cutoff, horizon_days))
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01).fit(train)


def _with_churn(lines: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each customer's features at the last invoice date, with ``churn_probability``."""
    last = lines.select(F.max("invoice_date")).scalar()
    model = fit_churn(lines, F.date_sub(last, horizon_days), horizon_days)
    return model.transform(_assembled(customer_features(lines, last))).withColumn("churn_probability", vector_to_array("probability")[1])


def churn_prediction(spark: SparkSession, tables_dir: str, horizon_days: int = 90) -> DataFrame:
    """Probability that each customer buys nothing in the next ``horizon_days``.

    The model is trained at the cutoff ``horizon_days`` before the last
    invoice date, where the outcome is known, and applied at the last date.
    """
    scored = _with_churn(_dated_lines(spark, tables_dir), horizon_days)
    return scored.select(KEY, "churn_probability", F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"),
                         F.round("monetary", 2).alias("monetary"))


def country_sales_forecast(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Next month's amount per country from a least-squares trend of recent months.

    Uses each country's last ``months`` calendar months up to its latest
    month (months without sales count as 0).  The fit is closed form from
    five sums per country, so it is one aggregation.
    """
    lines = inputs.clean_invoice_lines(spark, tables_dir).filter(
        F.col("country").isNotNull() & F.col("invoice_date").isNotNull())
    monthly = (lines.groupBy("country", month_start("invoice_date").alias("month"))
               .agg(F.coalesce(F.sum(line_amount("quantity", "unit_price")), F.lit(0)).cast("double").alias("amount")))
    last = monthly.groupBy("country").agg(F.max("month").alias("last_month"))
    grid = last.select("country", "last_month",
                       F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("back"))
    grid = grid.select("country", "last_month", F.add_months("last_month", -F.col("back")).alias("month"),
                       (F.lit(months - 1) - F.col("back")).cast("double").alias("t"))
    filled = grid.join(monthly, on=["country", "month"], how="left").fillna(0.0, subset=["amount"])
    s = (filled.groupBy("country", "last_month")
         .agg(F.count("*").alias("n"), F.sum("t").alias("st"), F.sum("amount").alias("sy"),
              F.sum(F.col("t") * F.col("amount")).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt")))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    with_slope = s.withColumn("slope", slope)
    intercept = (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    forecast = intercept + F.col("slope") * F.lit(float(months))
    return with_slope.select("country", F.add_months("last_month", 1).alias("forecast_month"),
                             F.round(F.greatest(forecast, F.lit(0.0)), 2).alias("forecast_amount"),
                             F.round("slope", 2).alias("monthly_trend"), F.col("n").alias("history_months"))


def daily_sales_anomalies(spark: SparkSession, tables_dir: str, days: int = 28, threshold: float = 3.0,
                          min_days: int = 7) -> DataFrame:
    """Days whose sales per country are far from that country's recent normal.

    The normal level is the mean and standard deviation of the country's
    daily amounts over the ``days`` calendar days before (days without sales
    are absent, not zero); a day is flagged when at least ``min_days`` such
    days exist and its z-score exceeds ``threshold`` in absolute value.
    """
    lines = inputs.clean_invoice_lines(spark, tables_dir).filter(
        F.col("country").isNotNull() & F.col("invoice_date").isNotNull())
    daily = (lines.groupBy("country", "invoice_date")
             .agg(F.coalesce(F.sum(line_amount("quantity", "unit_price")), F.lit(0)).alias("_amount")))
    w = Window.partitionBy("country").orderBy(F.unix_date("invoice_date")).rangeBetween(-days, -1)
    a = F.col("_amount").cast("double")
    base = daily.select("country", "invoice_date", to_money(F.col("_amount")).alias("amount"),
                        F.avg(a).over(w).alias("baseline_mean"), F.stddev_samp(a).over(w).alias("baseline_std"),
                        F.count(a).over(w).alias("baseline_days"), a.alias("_a"))
    z = F.when(F.col("baseline_std") > 0, (F.col("_a") - F.col("baseline_mean")) / F.col("baseline_std"))
    return (base.withColumn("z_score", z)
            .withColumn("is_anomaly", F.coalesce((F.col("baseline_days") >= min_days) & (F.abs("z_score") > threshold),
                                                 F.lit(False)))
            .drop("_a"))


def _best_products(customers: pa.Table, links: pa.Table, products: int, blocks: int, k: int) -> pa.Table:
    """The ``k`` best products of one block for each customer, from the likeness of all products to those of the block."""
    block = links["block"][0].as_py() if links.num_rows else 0
    alike = np.zeros((products, (products - 1 - block) // blocks + 1))  # column c is product c * blocks + block
    for row in links.to_batches():
        others = row["others"]
        alike[np.repeat(row["product"].to_numpy(), others.value_lengths().to_numpy(zero_copy_only=False)),
              others.flatten().to_numpy() // blocks] = row["alike"].flatten().to_numpy()
    found, scores, sizes = [], [], []
    for batch in customers.to_batches():
        lists, numbers = np.r_[0, np.cumsum(batch["products"].value_lengths().to_numpy(zero_copy_only=False))], batch["products"].flatten().to_numpy()
        for start, end in zip(lists[:-1], lists[1:]):
            bought = numbers[start:end]
            score = np.round(alike[bought].sum(axis=0), 9)
            score[bought[bought % blocks == block] // blocks] = 0
            least = np.partition(score, -k)[-k] if k < len(score) else 0
            best = np.flatnonzero((score >= least) & (score > 0))
            best = best[np.argsort(-score[best], kind="stable")][:k]
            found.append(best * blocks + block)
            scores.append(score[best])
            sizes.append(len(best))
    ids = customers[KEY].combine_chunks().take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
    return pa.table({KEY: ids, "number": pa.array(np.concatenate(found or [[]]).astype(np.int32)), "score": pa.array(np.concatenate(scores or [[]]))})


def recommend(lines: DataFrame, k: int = 5, min_invoices: int = 2, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Top ``k`` products that each customer has not bought yet, by item-based collaborative filtering.

    Two products are alike by the cosine of their invoices, if at least ``min_invoices`` hold both.
    A product's score is the sum of its likeness to all of the customer's products.

    Every purchase meets all products bought together with it, which is far too much for rows.  So customers are dealt
    into parts and candidate products into blocks, and a task adds up rows of the block's likeness matrix, which has about
    ``block_links`` cells.  It returns the best ``k`` of its block; the best of those are the best of all.
    """
    products, pairs = numbered_pairs(lines, min_invoices)
    products_count = products.count()
    blocks = min(products_count ** 2 // block_links + 1, max(products_count, 1))
    side = lambda name: F.broadcast(products.select(F.col("number").alias(name), F.col("support").alias(f"support_{name}")))
    likeness = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("alike", F.col("invoices") / F.sqrt(F.col("support_a") * F.col("support_b")))
    both = likeness.select(F.inline(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("other"), "alike"),
                                            F.struct(F.col("b").alias("product"), F.col("a").alias("other"), "alike"))))
    links = reliable_checkpoint(both.groupBy("product", (F.col("other") % blocks).alias("block"))
                                .agg(F.collect_list(F.struct("other", "alike")).alias("links"))
                                .select("product", "block", F.col("links.other").alias("others"), F.col("links.alike").alias("alike")))
    bought = reliable_checkpoint(lines.filter(F.col(KEY).isNotNull()).select(KEY, "stock_code").distinct()
                                 .join(F.broadcast(products.select("stock_code", "number")), "stock_code")
                                 .groupBy(KEY).agg(F.collect_list("number").alias("products")))
    purchases = bought.agg(F.coalesce(F.sum(F.size("products")), F.lit(0))).first()[0]
    parts = max(2 * lines.sparkSession.sparkContext.defaultParallelism, purchases // PURCHASES_PER_PART + 1)
    dealt = bought.select(KEY, "products", F.pmod(F.xxhash64(KEY), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    met = links.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = dealt.groupBy("part", "block").cogroup(met.groupBy("part", "block")).applyInArrow(
        lambda customers, near: _best_products(customers, near, products_count, blocks, k), f"{KEY} long, number int, score double")
    best = Window.partitionBy(KEY).orderBy(F.desc("score"), "number")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .join(F.broadcast(products), "number").select(KEY, "stock_code", "rank", "score")


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Products to offer each customer, from what is bought together with their purchases."""
    return recommend(inputs.clean_invoice_lines(spark, tables_dir), k)


def customer_lifetime_value(spark: SparkSession, tables_dir: str, horizon_months: int = 12) -> DataFrame:
    """Expected spending over the next ``horizon_months``.

    Average monthly spend over the customer's tenure, times the horizon,
    times the probability of staying active from the churn model.
    """
    scored = _with_churn(_dated_lines(spark, tables_dir))
    months = F.greatest(F.col("tenure_days") / F.lit(30.44), F.lit(1.0))
    return (scored
            .select(KEY, F.round(F.col("monetary") / months, 2).alias("monthly_spend"),
                    (1 - F.col("churn_probability")).alias("p_active"),
                    F.round(F.col("monetary") / months * horizon_months * (1 - F.col("churn_probability")), 2)
                    .alias("expected_value")))
