"""Governed reads: views that mask the SSN and filter rows by reader group.

The base data is registered as a view and a second view applies the
policies with SQL functions, so what a reader queries is only ever the
masked, filtered result and nothing masked is written anywhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeshelf.functions.policies import ADMIN_GROUP, register_policy_functions
from lakeshelf.operators import cleaning, history
from lakeshelf.plans import inputs, sales
from lakeshelf.sources.tables import read_input


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def governed_view(spark: SparkSession, base: DataFrame, memberships: DataFrame, principal: str,
                  mask_column: str | None = None, filter_column: str | None = None,
                  view_name: str | None = None) -> DataFrame:
    """Register and return a view of ``base`` as ``principal`` may see it.

    ``mask_column`` is shown only to admins; ``filter_column`` (a country)
    hides every row but the open country from non-admins.  A filter on the
    masked column in a later query applies to the masked value.
    """
    register_policy_functions(spark)
    tag = uuid.uuid4().hex[:10]
    base_name, members_name = f"_base_{tag}", f"_members_{tag}"
    base.createOrReplaceTempView(base_name)
    memberships.createOrReplaceTempView(members_name)
    admin = (f"EXISTS (SELECT 1 FROM {members_name} WHERE principal = {_quote(principal)} "
             f"AND group_name = '{ADMIN_GROUP}')")
    cols = []
    for c in base.columns:
        if mask_column is not None and c.lower() == mask_column.lower():
            cols.append(f"ssn_mask(`{c}`, {admin}) AS `{c}`")
        else:
            cols.append(f"`{c}`")
    where = f" WHERE us_filter(`{filter_column}`, {admin})" if filter_column else ""
    name = view_name or f"governed_{tag}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT {', '.join(cols)} FROM {base_name}{where}")
    return spark.table(name)


def current_principal(spark: SparkSession) -> str:
    return spark.sql("SELECT current_user()").first()[0]


def governed_sales_view(spark: SparkSession, tables_dir: str, principal: str | None = None) -> DataFrame:
    """Gold sales as ``principal`` (default: the session user) may see them."""
    who = principal if principal is not None else current_principal(spark)
    gold = sales.gold_sales(spark, tables_dir)
    return governed_view(spark, gold, inputs.memberships(spark, tables_dir), who,
                         mask_column="ssn", filter_column="country")


def governed_sales_as_of(spark: SparkSession, tables_dir: str, principal: str | None = None,
                         as_of: str | None = None) -> DataFrame:
    """What ``principal`` saw of gold sales at ``as_of`` (default: now), by the data and memberships of that time."""
    who = principal if principal is not None else current_principal(spark)
    moment = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    loaded = F.col("load_time") <= moment
    gold = sales.daily_sales(
        cleaning.clean_invoices(inputs.raw_invoices(spark, tables_dir).filter(loaded)),
        history.current_attributes(cleaning.clean_customers(inputs.raw_customers(spark, tables_dir).filter(loaded))))
    held = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    members = read_input(spark, tables_dir, "membership_periods").filter(held)
    return governed_view(spark, gold, members, who, mask_column="ssn", filter_column="country")


def masked_customer_history(spark: SparkSession, tables_dir: str, principal: str | None = None) -> DataFrame:
    """The customer history with the SSN masked for non-admins."""
    who = principal if principal is not None else current_principal(spark)
    return governed_view(spark, inputs.customer_history(spark, tables_dir),
                         inputs.memberships(spark, tables_dir), who, mask_column="ssn")


def masked_customer_rows(spark: SparkSession, tables_dir: str, principal: str | None = None) -> DataFrame:
    """Raw customer rows with the SSN masked for non-admins."""
    who = principal if principal is not None else current_principal(spark)
    raw = inputs.raw_customers(spark, tables_dir).select(
        "CustomerID", "CustomerName", "email", "ip_address", "gender", "SSN", "load_time", "source_file")
    return governed_view(spark, raw, inputs.memberships(spark, tables_dir), who, mask_column="SSN")


def resolve_groups(memberships: DataFrame) -> DataFrame:
    """Each distinct principal's sorted distinct groups and admin flag."""
    return (memberships.groupBy("principal")
            .agg(F.array_sort(F.collect_set("group_name")).alias("groups"))
            .withColumn("is_admin", F.array_contains("groups", ADMIN_GROUP)))


def reader_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader group memberships and the admin flag used by the policies."""
    return resolve_groups(inputs.memberships(spark, tables_dir))


READER_GROUPS_SQL = """
SELECT principal,
       coalesce(list_sort(list_distinct(list(group_name) FILTER (WHERE group_name IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS groups,
       coalesce(bool_or(group_name = 'admin'), false) AS is_admin
FROM memberships GROUP BY principal
"""
