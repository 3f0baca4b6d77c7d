"""Cheap summaries for dashboards and exploration: sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeshelf.functions.money import line_amount
from lakeshelf.operators.history import KEY
from lakeshelf.plans import inputs
from lakeshelf.session import reliable_checkpoint

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying customers per country and month.

    HyperLogLog++ sketches merge map-side, so no customer ids are shuffled;
    small counts are exact because the sketch starts in sparse mode.
    """
    lines = inputs.clean_invoice_lines(spark, tables_dir).filter(F.col(KEY).isNotNull())
    return (lines.groupBy("country", "invoice_year", "invoice_month")
            .agg(F.count("*").alias("lines"),
                 F.approx_count_distinct(KEY, DISTINCT_RSD).alias("customers")))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amount per country."""
    lines = inputs.clean_invoice_lines(spark, tables_dir).filter(
        F.col("unit_price").isNotNull() & F.col("country").isNotNull())
    amount = line_amount("quantity", "unit_price").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lines.groupBy("country").agg(F.count("*").alias("lines"), q.alias("_q"))
            .select("country", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all lines, with their line counts.

    Per-product counts combine map-side in the same single pass that counts
    all lines, so each count is exact (well inside the allowed error) and
    the report keeps exactly the products at or above the share.
    """
    lines = inputs.clean_invoice_lines(spark, tables_dir)
    counts = reliable_checkpoint(lines.groupBy("stock_code").agg(F.count("*").alias("lines")))
    total = counts.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    return counts.filter(F.col("lines") >= share * total)


# Buckets per country for the sample threshold: the sampled count exceeds
# its target by at most one bucket, about candidates / SAMPLE_BUCKETS.
SAMPLE_BUCKETS = 100_000


def stratified_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Whole invoices sampled per country: about max(1, round(m * fraction)) of m.

    Each invoice gets a repeatable pseudo-random key in [0, 1) from the seed.
    Invoices under a per-country bound a few standard deviations above
    ``fraction`` are candidates.  Candidate keys are counted in a fixed number
    of buckets per country (a map-side aggregate), a running sum over those
    buckets finds the first bucket that reaches the country's target, and
    the candidates up to it are kept.  No step holds a whole country.
    """
    with_no = lines.filter(F.col("invoice_no").isNotNull())
    first = F.min(F.struct(F.col("stock_code").isNull(), F.col("stock_code"), F.col("country")))
    invoices = (with_no.groupBy("invoice_no").agg(first.alias("_f"))
                .select("invoice_no", F.col("_f.country").alias("country"),
                        (F.abs(F.xxhash64(F.lit(seed), F.col("invoice_no"))) / F.lit(float(2 ** 63))).alias("u")))
    sizes = invoices.groupBy("country").agg(F.count("*").alias("m"))
    target = F.greatest(F.lit(1), F.round(F.col("m") * fraction)).cast("bigint")
    margin = F.lit(6.0) * F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("m")) + F.lit(8.0) / F.col("m")
    sized = sizes.select(F.col("country").alias("_country"), target.alias("k"),
                         F.least(F.lit(1.0), F.lit(fraction) + margin).alias("t"))
    # Null country is a stratum of its own, so the joins are null-safe.
    candidates = (invoices.join(sized, F.col("country").eqNullSafe(F.col("_country"))).drop("_country")
                  .filter(F.col("u") < F.col("t"))
                  .withColumn("_b", F.least(F.floor(F.col("u") / F.col("t") * SAMPLE_BUCKETS),
                                            F.lit(SAMPLE_BUCKETS - 1)).cast("int")))
    buckets = candidates.groupBy("country", "_b").agg(F.count("*").alias("_n"), F.first("k").alias("k"))
    running = Window.partitionBy("country").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (buckets.withColumn("_cum", F.sum("_n").over(running))
            .groupBy("country")
            .agg(F.coalesce(F.min(F.when(F.col("_cum") >= F.col("k"), F.col("_b"))), F.max("_b")).alias("_cut"))
            .withColumnRenamed("country", "_country"))
    chosen = (candidates.join(cuts, F.col("country").eqNullSafe(F.col("_country")))
              .filter(F.col("_b") <= F.col("_cut")).select("invoice_no"))
    return with_no.join(chosen, on="invoice_no", how="left_semi")


def stratified_invoice_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                              seed: int = 17) -> DataFrame:
    """A repeatable sample of whole invoices, stratified by country."""
    return stratified_sample(inputs.clean_invoice_lines(spark, tables_dir), fraction, seed)
