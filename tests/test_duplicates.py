"""Repeated raw invoice lines."""

from lakeshelf.plans import quality


def test_duplicate_lines_are_shuffled_once(spark, tmp_path):
    line = (1, "a", None, 2, "01-01-2024 7.00")
    rows = [(*line, 0.0, 5, "X", "f1"), (*line, -0.0, 5, "X", "f2"), (*line, 0.0, 5, "X", "f2"), (*line, 1.0, 5, "X", "f1")]
    spark.createDataFrame(rows, "InvoiceNo long, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double, "
                                "CustomerID long, Country string, source_file string").write.parquet(str(tmp_path / "invoice_rows.parquet"))
    found = quality.duplicate_invoice_lines(spark, str(tmp_path))
    assert [(r.copies, r.files) for r in found.collect()] == [(3, 2)]
    assert quality.duplicate_invoice_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
