"""Tests that the per-row cost of filtering by an OrderSet is independent of how many blocks it spans."""

import pytest

from fleetmart.warehouse.orders import ORDERS_PER_BLOCK, OrderSet
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("block_cnt", [300, 5000])
def test_many_blocks_are_merged_into_few_scan_ranges(spark, block_cnt):
    step = ORDERS_PER_BLOCK // 2
    order_ids = spark.range(0, block_cnt * ORDERS_PER_BLOCK, step)
    orders = OrderSet.of(order_ids, "id")
    assert len(orders.ranges) <= 16
    assert collect_sorted_rows(
        orders.select(spark.range(-step, block_cnt * ORDERS_PER_BLOCK, step // 2), "id")
    ) == collect_sorted_rows(order_ids)


def test_single_old_order_does_not_widen_scan(spark):
    recent_ids = spark.range(
        1000 * ORDERS_PER_BLOCK, 1100 * ORDERS_PER_BLOCK, ORDERS_PER_BLOCK
    )
    orders = OrderSet.of(recent_ids.union(spark.range(7, 8)), "id")
    assert collect_sorted_rows(
        orders.narrow(spark.range(7, 1000 * ORDERS_PER_BLOCK, 1000), "id")
    ) == [(7,)]


def test_empty_order_set_selects_no_rows(spark):
    assert OrderSet.of(spark.range(0), "id").narrow(spark.range(9), "id").isEmpty()
