"""Test each row validation rule and integrity check in isolation, using synthetic violations."""

import pytest

from tests.comparing import rows_of
from tests.made_up import Shop, customer, line, make_single_sale_shop, order, product
from tillbook.entities import ENTITIES
from tillbook.operators.shaping import stack
from tillbook.plans import silver
from tillbook.plans.integrity import check_and_store, integrity_checks
from tillbook.quality.records import quarantine
from tillbook.sources.tables import SnapshotTable

RECORD_FACTORIES = {
    "customers": customer,
    "products": product,
    "orders": order,
    "order_items": line,
}

# Maps (entity, rule) to a column and the values that violate only that rule.
RULE_VIOLATIONS = {
    ("customers", "valid_customer_id"): ("customer_id", [None, " "]),
    ("customers", "valid_customer_name"): ("customer_name", [None, ""]),
    ("customers", "valid_email"): ("email", [None, "a@b", "@b.c", "a@.c", "a@b."]),
    ("customers", "valid_country"): ("country_code", [None, "UK"]),
    ("customers", "valid_created_at"): ("created_at", ["2026-02-30"]),
    ("products", "valid_product_id"): ("product_id", [None, ""]),
    ("products", "valid_product_name"): ("product_name", [None, "  "]),
    ("products", "valid_category"): ("category", [None, ""]),
    ("products", "valid_price"): ("list_price", ["12,95", "0.004", "-1"]),
    ("products", "valid_currency"): ("currency", [None, "USD"]),
    ("orders", "valid_order_id"): ("order_id", [None, ""]),
    ("orders", "valid_customer_id"): ("customer_id", [None, " "]),
    ("orders", "valid_order_time"): ("order_timestamp", ["soon"]),
    ("orders", "valid_status"): ("order_status", [None, "SHIPPED"]),
    ("orders", "valid_channel"): ("sales_channel", [None, "PHONE"]),
    ("orders", "valid_currency"): ("currency", [None, "€"]),
    ("order_items", "valid_order_id"): ("order_id", [None, ""]),
    ("order_items", "valid_line_number"): ("line_number", ["A", "0"]),
    ("order_items", "valid_product_id"): ("product_id", [None, ""]),
    ("order_items", "valid_quantity"): ("quantity", ["2.5", "0", "-3"]),
    ("order_items", "valid_unit_price"): ("unit_price", ["123456789", "0.004"]),
    ("order_items", "valid_discount"): ("discount_pct", [None, "-1", "100.01"]),
    **{
        (name, "valid_source_schema"): ("_rescued_data", ["{}", ""])
        for name in RECORD_FACTORIES
    },
}

# Records that cause exactly one violation of the given check when added to a valid shop.
INTEGRITY_VIOLATIONS = {
    "duplicate_customer_keys": Shop(
        customers=[customer(city="Gent"), customer(city=None)]
    ),
    "duplicate_product_keys": Shop(products=[product(product_name="Renamed")]),
    "duplicate_order_keys": Shop(orders=[order(order_status="PENDING")]),
    "duplicate_order_line_keys": Shop(order_items=[line(quantity="2")]),
    "orders_without_customers": Shop(
        orders=[order("O2", "c1")], order_items=[line("O2")]
    ),
    "lines_without_orders": Shop(order_items=[line(None), line(None)]),
    "lines_without_products": Shop(order_items=[line("O1", 2, "P1\t")]),
    "orders_without_lines": Shop(orders=[order("O2", order_status="CANCELLED")]),
    "orders_before_customer_creation": Shop(
        orders=[
            order("O2", order_timestamp="2024-12-31T23:59:59Z"),
            order("O3", order_timestamp="2025-01-01T01:00:00+01:00"),
        ],
        order_items=[line("O2"), line("O3")],
    ),
}


def test_each_rule_counts_only_its_own_violations(spark):
    shop = make_single_sale_shop()
    for (entity, _), (column, values) in RULE_VIOLATIONS.items():
        getattr(shop, entity).extend(
            {**RECORD_FACTORIES[entity](), column: v} for v in values * 2
        )
    expected = [
        (f"silver_{e}", rule, len(values))
        for (e, rule), (_, values) in RULE_VIOLATIONS.items()
    ]
    assert len(expected) == 26
    assert rows_of(silver.rule_report(shop.raw(spark))) == sorted(expected)


def test_boundary_values_pass_validation(spark):
    shop = Shop(
        customers=[customer(email="a b@@c.d", city=None, country_code=" fr ")],
        products=[product(list_price="0.005", currency="eur")],
        orders=[order(order_timestamp="2026-01-01", order_status="pending ")],
        order_items=[
            line(quantity=" 7 ", discount_pct=d) for d in ("0", "100", "100.004")
        ],
    )
    assert (
        silver.rule_report(shop.raw(spark)).filter("violation_count > 0").collect()
        == []
    )


@pytest.mark.parametrize("check", INTEGRITY_VIOLATIONS)
def test_each_integrity_check_detects_only_its_own_violation(spark, check):
    tables = (
        (make_single_sale_shop() + INTEGRITY_VIOLATIONS[check])
        .raw(spark)
        .map(silver.silver_rows)
    )
    assert dict(integrity_checks(tables).collect()) == dict.fromkeys(
        INTEGRITY_VIOLATIONS, 0
    ) | {check: 1}


def test_failing_integrity_report_is_not_stored(spark, folder):
    table = SnapshotTable(folder)
    for shop in (
        make_single_sale_shop(),
        make_single_sale_shop() + INTEGRITY_VIOLATIONS["lines_without_orders"],
    ):
        counts, result = check_and_store(shop.raw(spark).map(silver.silver_rows), table)
    assert counts["lines_without_orders"] == 1
    assert result.violations == {"no_integrity_violations": 1}
    assert dict(table.read().collect()) == dict.fromkeys(INTEGRITY_VIOLATIONS, 0)


def test_invalid_row_blocks_publishing_only_its_own_table(spark, folder):
    silver.publish_valid_tables(make_single_sale_shop().raw(spark), folder)
    new_records = Shop(
        [customer("C2")], order_items=[line("O1", 2, quantity="two", unit_price="0")]
    )
    results = silver.publish_valid_tables(
        (make_single_sale_shop() + new_records).raw(spark), folder
    )

    rejected = results["silver_order_items"]
    assert (rejected.rows, rejected.violating_rows) == (2, 1)
    assert list(rejected.violations) == ["valid_quantity", "valid_unit_price"]
    assert SnapshotTable(folder / "silver_order_items").read().count() == 1
    assert SnapshotTable(folder / "silver_customers").read().count() == 2


def test_every_silver_row_is_either_trusted_or_quarantined(spark, folder):
    raw = sum(INTEGRITY_VIOLATIONS.values(), make_single_sale_shop()).raw(spark)
    quarantine(raw, folder)
    for entity in ENTITIES:
        trusted, quarantined = (
            SnapshotTable(folder / f"{status}_{entity.name}")
            .read()
            .select(*entity.fields)
            for status in ("trusted", "quarantined")
        )
        all_rows = silver.silver_rows(entity, raw.of(entity)).select(*entity.fields)
        assert rows_of(stack([trusted, quarantined])) == rows_of(all_rows)
