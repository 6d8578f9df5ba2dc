"""Chunked scans of the change feed give the same answer whatever the chunk size."""

import pytest

from larder.operators import inventory
from larder.plans import sql
from larder.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("chunk", [1, 3])
def test_crossings_and_merge_do_not_depend_on_chunking(spark, odd_dir, chunk):
    changes = read_table(spark, odd_dir, "stock_changes")
    inv = read_table(spark, odd_dir, "inventory")
    con = duck(odd_dir)
    assert_same(inventory.low_stock_crossings(changes, chunk), con, sql.load("low_stock_crossings"))
    merged = inventory.merge_inventory(inv, changes, chunk).select(
        "id", "user_id", "product_name", "current_stock", "reorder_point", "minimum_stock", "last_updated")
    assert_same(merged, con, sql.load("merge_inventory"))
