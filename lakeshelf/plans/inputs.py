"""The common first steps of every query: read the raw tables and clean them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshelf.operators import cleaning, history
from lakeshelf.sources.tables import read_input


def raw_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "invoice_rows")


def raw_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "customer_rows")


def memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "memberships")


def clean_invoice_lines(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return cleaning.clean_invoices(raw_invoices(spark, tables_dir), keep)


def clean_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_customers(raw_customers(spark, tables_dir))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.build_history(clean_customer_rows(spark, tables_dir))


def current_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.current_attributes(clean_customer_rows(spark, tables_dir))
