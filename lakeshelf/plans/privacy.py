"""Erasing customers' personal data on request, while their sales stay in all totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeshelf.operators import cleaning, history
from lakeshelf.operators.history import KEY
from lakeshelf.plans import inputs, sales
from lakeshelf.session import new_workspace
from lakeshelf.sources import tables as T

#: Personal columns of raw customer rows; the cleaned layers have their own names for them.
RAW_PERSONAL = ["CustomerName", "email", "ip_address", "gender", "SSN"]


def erase(rows: DataFrame, erased: DataFrame, key: str = KEY, personal: Sequence[str] = cleaning.CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Set the personal columns to null in the rows of the customers in ``erased`` (distinct ``erased_id``)."""
    marked = rows.join(erased, F.col(key) == F.col("erased_id"), "left")
    return marked.withColumns({c: F.when(F.col("erased_id").isNull(), F.col(c)) for c in personal}).select(rows.columns)


def request_erasure(spark: SparkSession, root: str, ids: Sequence[int]) -> None:
    """Have the pipeline below ``root`` store no personal data of these customers from now on.

    Every later load of theirs is erased before it is written.  What earlier runs stored stays in their files, so
    follow this with a full refresh and delete the generations that it replaces.
    """
    requested = spark.createDataFrame([(i,) for i in ids], "erased_id long")
    before = erased_customers(spark, root)
    T.overwrite_table((requested if before is None else before.unionByName(requested)).distinct(), f"{root}/erased")


def erased_customers(spark: SparkSession, root: str) -> DataFrame | None:
    """The customers to erase (distinct ``erased_id``), or None if nobody asked."""
    return T.read_latest(spark, f"{root}/erased") if T.table_exists(spark, f"{root}/erased") else None


def customer_erasure(spark: SparkSession, tables_dir: str, erase_ids: Sequence[int | None] = ()) -> DataFrame:
    """Write raw customers, history and gold sales without the listed customers' personal data; return gold.

    Values are erased before anything is written, so no table below the new folder ever holds them.
    Folders of earlier runs and the delivered files are the caller's to delete.  For tables that a pipeline keeps
    loading, see :func:`request_erasure`.
    """
    root = new_workspace(spark, "erasure")
    ids = sorted({i for i in erase_ids if i is not None})
    spark.createDataFrame([(i,) for i in ids], "erased_id long").write.parquet(f"{root}/erased")
    erased = spark.read.parquet(f"{root}/erased")

    def store(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    raw = inputs.raw_customers(spark, tables_dir)
    store(erase(raw, erased, "CustomerID", RAW_PERSONAL), "customers_raw")
    # Erased versions would all be equal, so the history is built first and keeps their dates.
    versions = store(erase(history.build_history(cleaning.clean_customers(raw)), erased), "customers_scd")
    return store(sales.daily_sales(inputs.clean_invoice_lines(spark, tables_dir), history.current_versions(versions)), "sales")
