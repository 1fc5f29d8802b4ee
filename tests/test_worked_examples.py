"""Test reports on synthetic datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.comparing import rows_of
from tests.made_up import Shop, customer, line, make_lineage, order, product
from tillbook.cli import REPORTS


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, shop: Shop, *columns: str, **options) -> list[tuple]:
        return rows_of(
            REPORTS[name](spark, shop.save(tmp_path), **options).select(*columns or "*")
        )

    return run_report


def make_shop_from_baskets(*baskets: str) -> Shop:
    """Build a shop with one order per basket, treating each character as a product id."""
    lines = [
        line(f"O{n}", k, p)
        for n, basket in enumerate(baskets)
        for k, p in enumerate(basket, 1)
    ]
    products = [product(product_id) for product_id in sorted(set("".join(baskets)))]
    return Shop(
        [customer()], products, [order(f"O{n}") for n in range(len(baskets))], lines
    )


def test_near_miss_keys_differ_only_in_case_or_invisible_characters(report):
    orders = [
        order("O1", "ab"),
        order("O2", "ab"),
        order("O3", "AB\t"),
        order("O4", "A B"),
    ]
    orders.append(order("O5", "A-B"))
    shop = Shop([customer("AB"), customer("Ab")], orders=orders)
    columns = "missing_id", "child_rows", "likely_id", "candidate_ids"
    actual = report("near_miss_parent_keys", shop, *columns)
    assert actual == [("A B", 1, "AB", 2), ("AB\t", 1, "AB", 2), ("ab", 2, "AB", 2)]


def test_line_gaps_count_distinct_valid_line_numbers(report):
    line_numbers = {"WHOLE": [1, 2, 2], "HOLED": [1, 4, 4], "HEADLESS": [0, 2]}
    shop = Shop(
        order_items=[
            line(order_id, n)
            for order_id in line_numbers
            for n in line_numbers[order_id]
        ]
    )
    assert report("order_line_gaps", shop) == [
        ("HEADLESS", 1, 2, 1),
        ("HOLED", 2, 4, 2),
    ]


def test_low_volume_and_missing_nightly_loads_are_flagged(report):
    load_sizes = [4] * 28 + [2, 1]
    shop = Shop(
        orders=[
            order(**make_lineage(day))
            for day, n in enumerate(load_sizes)
            for _ in range(n)
        ]
    )
    columns = "load_date", "record_count", "usual_count", "is_short"
    assert len(report("nightly_load_volumes", shop, as_of=date(2026, 1, 5))) == 30
    assert report("nightly_load_volumes", shop, *columns, as_of=date(2026, 2, 1))[
        -4:
    ] == [
        (date(2026, 1, 29), 4, None, False),
        (date(2026, 1, 30), 2, 4, False),
        (date(2026, 1, 31), 1, 4, True),
        (date(2026, 2, 1), 0, 4, True),
    ]


def test_withheld_revenue_is_recoverable_only_if_no_other_parent_is_missing(report):
    prices = {
        ("O1", "P1"): "1",
        ("O1", "PX"): "20",
        ("O2", "P1"): "300",
        ("O2", "PX"): "4000",
    }
    lines = [
        line(o, n, p, unit_price=prices[o, p]) for n, (o, p) in enumerate(prices, 1)
    ]
    shop = Shop([customer()], [product()], [order(), order("O2", "CX")], lines)
    expected = [("customers", "CX", 2, 4300, 300), ("products", "PX", 2, 4020, 20)]
    assert report("withheld_revenue", shop) == expected


def test_star_graph_hub_has_highest_copurchase_pagerank(report):
    hub_score = (0.05 + 2 * 0.85 * 0.05) / (1 - 0.85**2)
    actual = report("product_copurchase_rank", make_shop_from_baskets("AB", "AAC", "D"))
    assert [row[:3] for row in actual] == [("A", 2, 2), ("B", 1, 1), ("C", 1, 1)]
    assert [row[3] for row in actual] == pytest.approx(
        [hub_score, *[(1 - hub_score) / 2] * 2], rel=0.001
    )


def test_pair_affinity_confidence_and_lift(report):
    (actual,) = report(
        "product_pair_affinity",
        make_shop_from_baskets("AB", "AB", "ABC", "AC", "A", "D"),
    )
    assert actual == pytest.approx(("A", "B", 3, 3 / 5, 3 / 3, 3 * 6 / (5 * 3)))


def test_recency_cutoff_is_ninety_days_before_last_sale(report):
    purchases = [("C1", 0), ("C1", 100), ("C1", 130), ("C2", 90), ("C3", 89)]
    shop = Shop(
        [customer(customer_id) for customer_id in ("C1", "C2", "C3")], [product()]
    )
    for index, (customer_id, days_ago) in enumerate(purchases):
        order_date = str(date(2026, 6, 30) - timedelta(days_ago))
        shop.orders.append(order(f"O{index}", customer_id, order_timestamp=order_date))
        shop.order_items.append(line(f"O{index}"))
    actual = report(
        "customer_repurchase_model", shop, "customer_id", "recency_days", "repurchased"
    )
    assert actual == [("C1", 10, True), ("C2", 0, False)]


def test_point_in_time_join_uses_customer_version_at_order_time(report):
    country_changes = [("NL", 0), ("DE", 1), ("BE", 30), ("FR", 31)]
    times = [
        "01-02 01:59",
        "01-02 02:00",
        "01-03 02:00",
        "01-20 00:00",
        "02-01 02:00",
        "06-01",
    ]
    orders = [
        order(f"O{n}", order_timestamp=f"2026-{time}") for n, time in enumerate(times)
    ]
    orders += [order("O8", "CX"), order("O9", order_status="PENDING")]
    versions = [
        customer(country_code=country, **make_lineage(day))
        for country, day in country_changes
    ]
    columns = (
        "order_id",
        "net_amount",
        "match_kind",
        "country_code",
        "current_country_code",
    )
    shop = Shop(versions, [], orders, [line("O1")])
    assert report("point_in_time_sales", shop, *columns) == [
        ("O0", 0, "before_history", "NL", "FR"),
        ("O1", Decimal(10), "in_period", "NL", "FR"),
        ("O2", 0, "in_period", "DE", "FR"),
        ("O3", 0, "in_period", "DE", "FR"),
        ("O4", 0, "in_period", "BE", "FR"),
        ("O5", 0, "in_period", "FR", "FR"),
        ("O8", 0, "no_customer", None, None),
    ]
    valid_from_by_order = dict(
        report("point_in_time_sales", shop, "order_id", "valid_from")
    )
    assert valid_from_by_order["O3"] == datetime(2026, 1, 3, 2)
