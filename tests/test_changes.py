"""Changes of gold sales by load, and the drivers of a year's change."""

import pytest

from lakeshelf.plans import changes
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_equal_gold_compared_load_by_load(spark, data_root, folder):
    assert_matches_sql(changes.gold_sales_changes(spark, f"{data_root}/{folder}"), changes.GOLD_SALES_CHANGES_SQL, f"{data_root}/{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drivers_match_sql_and_add_up(spark, data_root, folder):
    found = changes.sales_change_drivers(spark, f"{data_root}/{folder}")
    assert_matches_sql(found, changes.SALES_CHANGE_DRIVERS_SQL, f"{data_root}/{folder}")
    for r in found.collect():
        parts = r.volume_effect + r.price_effect + r.new_products + r.dropped_products
        assert r.amount - r.amount_before == pytest.approx(parts, abs=0.04)
