"""Each query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from lakeshelf.operators import cleaning, history
from lakeshelf.plans import accounts, customers, governance, inputs, pipeline, products, quality, reports
from tests.oracle import assert_matches_sql

CASES = [
    (lambda s, d: inputs.clean_customer_rows(s, d), cleaning.CLEAN_CUSTOMERS_SQL),
    (lambda s, d: inputs.clean_invoice_lines(s, d), cleaning.CLEAN_INVOICES_SQL),
    (quality.invoice_rejects, cleaning.INVOICE_REJECTS_SQL),
    (accounts.customer_statements, accounts.CUSTOMER_STATEMENTS_SQL),
    (accounts.customer_golden_records, accounts.CUSTOMER_GOLDEN_RECORDS_SQL),
    (pipeline.scd2_initial, history.HISTORY_SQL),
    (customers.customers_as_of, customers.CUSTOMERS_AS_OF_SQL),
    (customers.shared_email_customers, customers.SHARED_EMAIL_CUSTOMERS_SQL),
    (customers.customer_format_issues, customers.CUSTOMER_FORMAT_ISSUES_SQL),
    (customers.same_load_customer_conflicts, customers.SAME_LOAD_CUSTOMER_CONFLICTS_SQL),
    (governance.reader_groups, governance.READER_GROUPS_SQL),
    (reports.invoice_totals, reports.INVOICE_TOTALS_SQL),
    (reports.customer_summary, reports.CUSTOMER_SUMMARY_SQL),
    (reports.rfm_scores, reports.RFM_SCORES_SQL),
    (reports.monthly_cohort_retention, reports.MONTHLY_COHORT_RETENTION_SQL),
    (reports.new_vs_returning_monthly, reports.NEW_VS_RETURNING_MONTHLY_SQL),
    (reports.country_month_growth, reports.COUNTRY_MONTH_GROWTH_SQL),
    (reports.rolling_7day_sales, reports.ROLLING_7DAY_SALES_SQL),
    (reports.sales_trend, reports.SALES_TREND_SQL),
    (reports.top_regions, reports.TOP_REGIONS_SQL),
    (reports.customer_preferences, reports.CUSTOMER_PREFERENCES_SQL),
    (reports.gender_country_share, reports.GENDER_COUNTRY_SHARE_SQL),
    (reports.sales_cube, reports.SALES_CUBE_SQL),
    (reports.monthly_country_pivot, reports.MONTHLY_COUNTRY_PIVOT_SQL),
    (reports.top_customers_by_country, reports.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    (reports.product_sales_ranking, reports.PRODUCT_SALES_RANKING_SQL),
    (reports.returns_summary, reports.RETURNS_SUMMARY_SQL),
    (reports.return_rate_by_product, reports.RETURN_RATE_BY_PRODUCT_SQL),
    (reports.price_history, reports.PRICE_HISTORY_SQL),
    (reports.hourly_sales_profile, reports.HOURLY_SALES_PROFILE_SQL),
    (reports.interpurchase_gaps, reports.INTERPURCHASE_GAPS_SQL),
    (reports.month_close_restatements, reports.MONTH_CLOSE_RESTATEMENTS_SQL),
    (products.product_dimension, products.PRODUCT_DIMENSION_SQL),
    (products.returns_to_purchases, products.RETURNS_TO_PURCHASES_SQL),
    (quality.unparseable_invoice_dates, quality.UNPARSEABLE_INVOICE_DATES_SQL),
    (quality.orphan_invoice_lines, quality.ORPHAN_INVOICE_LINES_SQL),
    (quality.duplicate_invoice_lines, quality.DUPLICATE_INVOICE_LINES_SQL),
    (quality.resent_files, quality.RESENT_FILES_SQL),
    (quality.late_invoice_lines, quality.LATE_INVOICE_LINES_SQL),
    (quality.file_load_audit, quality.FILE_LOAD_AUDIT_SQL),
    (quality.invoice_date_conflicts, quality.INVOICE_DATE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[
    getattr(q, "__name__", "lambda") + f"_{i}" for i, (q, _) in enumerate(CASES)])
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)


@pytest.mark.parametrize("query,sql", CASES, ids=[f"odd_{i}" for i in range(len(CASES))])
def test_query_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(query(spark, odd), sql, odd)
