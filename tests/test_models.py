"""Predictive reports: held-out accuracy and brute-force checks."""

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lakeshelf.plans import inputs, models


def test_churn_model_beats_chance_on_held_out_period(spark, tables):
    lines = models._dated_lines(spark, tables)
    last = lines.select(F.max("invoice_date")).first()[0]
    train_cut = F.lit(last - pd.Timedelta(days=180).to_pytimedelta()).cast("date")
    test_cut = F.lit(last - pd.Timedelta(days=90).to_pytimedelta()).cast("date")
    model = models.fit_churn(lines, train_cut, 90)
    held_out = models._assembled(models._churn_labels(lines, test_cut, 90))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.6


def test_churn_probabilities(spark, small_tables):
    rows = models.churn_prediction(spark, small_tables).collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_forecast_matches_least_squares(spark, tables):
    got = {r.country: r for r in models.country_sales_forecast(spark, tables, months=6).collect()}
    lines = inputs.clean_invoice_lines(spark, tables).filter("country is not null and invoice_date is not null")
    pdf = (lines.withColumn("amount", (F.col("quantity") * F.col("unit_price").cast("decimal(18,4)")).cast("double"))
           .groupBy("country", F.trunc("invoice_date", "month").alias("month"))
           .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")).toPandas())
    for country, g in list(pdf.groupby("country"))[:15]:
        last = g["month"].max()
        months = [(pd.Timestamp(last) - pd.DateOffset(months=b)).date() for b in range(5, -1, -1)]
        amounts = dict(zip(g["month"], g["amount"]))
        y = np.array([amounts.get(m, 0.0) for m in months])
        slope, intercept = np.polyfit(np.arange(6.0), y, 1)
        want = max(intercept + slope * 6, 0.0)
        assert abs(got[country].forecast_amount - want) <= 0.01 + 1e-6 * abs(want)


def test_anomaly_baselines_match_pandas(spark, tables):
    got = models.daily_sales_anomalies(spark, tables).toPandas()
    for country, g in list(got.groupby("country"))[:8]:
        g = g.sort_values("invoice_date")
        dates = pd.to_datetime(g["invoice_date"]).tolist()
        amounts = g["amount"].tolist()
        for i, d in enumerate(dates):
            window = [a for dd, a in zip(dates, amounts) if d - pd.Timedelta(days=28) <= dd < d]
            assert g["baseline_days"].iloc[i] == len(window)
            if len(window) >= 2:
                assert abs(g["baseline_mean"].iloc[i] - np.mean(window)) < 0.01
                assert abs(g["baseline_std"].iloc[i] - np.std(window, ddof=1)) < 0.01


def test_segments_are_repeatable(spark, small_tables):
    a = {r.customer_id: r.segment for r in models.customer_segments_kmeans(spark, small_tables, 3, 5).collect()}
    b = {r.customer_id: r.segment for r in models.customer_segments_kmeans(spark, small_tables, 3, 5).collect()}
    assert a == b and set(a.values()) <= {0, 1, 2}
    n = inputs.clean_invoice_lines(spark, small_tables).filter(
        "customer_id is not null and invoice_date is not null").select("customer_id").distinct().count()
    assert len(a) == n


def test_recommendations_shape(spark, small_tables):
    pdf = models.product_recommendations(spark, small_tables, k=3).toPandas()
    assert not pdf.empty
    for _, g in pdf.groupby("customer_id"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 3
        assert list(g.sort_values("rank")["score"]) == sorted(g["score"], reverse=True)


def test_recommendations_equal_a_direct_count(spark):
    big = 2 ** 40  # ids may exceed 32 bits
    baskets = {1: (big, "abc"), 2: (big + 1, "abd"), 3: (7, "ab"), 4: (8, "cd"), 5: (8, "cd"), 6: (None, "ad"), 7: (9, "z")}
    lines = spark.createDataFrame([(n, c, p) for n, (c, codes) in baskets.items() for p in codes],
                                  "invoice_no long, customer_id long, stock_code string")
    together = lambda *codes: sum(set(codes) <= set(b) for _, b in baskets.values())
    bought = {}
    for customer, codes in baskets.values():
        bought.setdefault(customer, set()).update(codes)
    want = {}
    for customer in bought.keys() - {None}:
        for p in set("abcdz") - bought[customer]:
            score = sum(together(p, q) / (together(p) * together(q)) ** 0.5 for q in bought[customer] if together(p, q) >= 2)
            if score:
                want[customer, p] = round(score, 9)
    for block_links in (models.BLOCK_LINKS, 3):
        found = models.recommend(lines, block_links=block_links).collect()
        assert {(r.customer_id, r.stock_code): r.score for r in found} == want and len(want) > 3
        order = lambda r: (r.customer_id, -r.score, r.stock_code)
        assert [r.stock_code for r in sorted(found, key=order)] == [r.stock_code for r in sorted(found, key=lambda r: (r.customer_id, r.rank))]


def test_recommendations_count_every_product_bought_together(spark):
    # "hub" is bought with "far" twice and with each of 25 others three times, so all of those are more alike to it.
    baskets = [("hub", "far")] * 2 + [("hub", f"p{i}") for i in range(25)] * 3 + [("far",)] * 2 + [("hub",)]
    lines = spark.createDataFrame([(n, 1 if n == len(baskets) - 1 else None, p) for n, codes in enumerate(baskets) for p in codes],
                                  "invoice_no long, customer_id long, stock_code string")
    got = {r.stock_code: r.score for r in models.recommend(lines, k=100).collect()}
    assert len(got) == 26 and got["far"] == round(2 / (4 * 78) ** 0.5, 9)


def test_churn_models_start_from_one_row_per_invoice_and_day(spark, small_tables):
    rows = models._dated_lines(spark, small_tables)
    assert rows.count() == rows.select("customer_id", "invoice_no", "invoice_date").distinct().count() > 0
