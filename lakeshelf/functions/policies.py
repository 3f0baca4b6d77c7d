"""Column masks and row filters decided by the reader's group membership.

Membership is looked up in a ``memberships`` table (principal, group_name).
The lookup is an uncorrelated scalar subquery: Spark runs it once per query
and inlines the boolean, so policies add no join to the governed plan.

Policies are applied by views, not stored: the base tables keep real values
and every job reads them unmasked.  A view is not a security boundary on its
own; readers who can open the Parquet files directly bypass it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ADMIN_GROUP = "admin"
# What non-admins see in place of a social security number (also for nulls).
SSN_MASK = "***-**-****"
# The only country non-admins may see in governed sales.
OPEN_COUNTRY = "United States"


def is_member(memberships: DataFrame, principal: Column | str, group: str = ADMIN_GROUP) -> Column:
    """A boolean column: whether ``principal`` belongs to ``group``.

    Comparison is exact: no case folding or trimming, and an unknown
    principal belongs to nothing.
    """
    who = F.lit(principal) if isinstance(principal, str) else principal
    return memberships.filter((F.col("principal") == who) & (F.col("group_name") == F.lit(group))).exists()


def mask_value(value: Column, reveal: Column, mask: str = SSN_MASK) -> Column:
    """``value`` when ``reveal`` holds, otherwise the fixed mask, null included."""
    return F.when(reveal, value).otherwise(F.lit(mask))


def register_policy_functions(spark: SparkSession) -> None:
    """Define the SQL functions used by governed views in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION ssn_mask(ssn STRING, reveal BOOLEAN) "
        f"RETURNS STRING RETURN CASE WHEN reveal THEN ssn ELSE '{SSN_MASK}' END")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION us_filter(country STRING, reveal BOOLEAN) "
        f"RETURNS BOOLEAN RETURN CASE WHEN reveal THEN true ELSE country <=> '{OPEN_COUNTRY}' END")
