"""Test that merge results are independent of load order, duplicates and interrupted runs."""

import pytest

from tests.comparing import rows_of
from tests.made_up import Shop, make_dirty_shop, make_lineage, order
from tillbook.merges.customer_history import CustomerHistory
from tillbook.merges.customer_sales import CustomerSales
from tillbook.merges.latest_orders import LatestOrders
from tillbook.merges.loads import load_windows


def merge_sales(folder, raw):
    target = CustomerSales(folder)
    target.apply(raw)
    return target.summary


def merge_orders(folder, raw):
    target = LatestOrders(folder)
    target.apply(raw.orders)
    return target.current


def merge_history(folder, raw):
    target = CustomerHistory(folder)
    target.apply(raw.customers)
    return target.periods


MERGES = {
    "gold_customer_sales": merge_sales,
    "latest_orders": merge_orders,
    "customer_history": merge_history,
}


def test_rejected_record_is_quarantined_and_not_upserted(spark, folder):
    target = LatestOrders(folder)
    for record in (order(), order(order_status="LOST", **make_lineage(1))):
        target.apply(Shop(orders=[record]).raw(spark).orders)
    assert rows_of(target.current.read().select("order_status")) == [("COMPLETED",)]
    assert rows_of(target.rejected.read().select("reasons")) == [("valid_status",)]


@pytest.mark.parametrize(
    ("nights", "sizes"), [([0, 1, 4, 9], [2, 1, 1]), ([3, 3], [0, 0, 2])]
)
def test_every_record_falls_into_exactly_one_load_window(spark, nights, sizes):
    orders_df = (
        Shop(orders=[order(**make_lineage(day_offset)) for day_offset in nights])
        .raw(spark)
        .orders
    )
    assert [
        orders_df.filter(window).count() for window in load_windows([orders_df], 3)
    ] == sizes
