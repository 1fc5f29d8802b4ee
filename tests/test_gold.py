"""Tests for Gold revenue calculations, using datasets that can be verified by hand."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tests.comparing import rows_of
from tests.made_up import (
    Shop,
    make_dirty_shop,
    customer,
    line,
    make_single_sale_shop,
    order,
    product,
)
from tillbook.plans import gold, validation
from tillbook.plans.silver import silver_rows
from tillbook.sources.scratch import materialize


def fact(spark, shop: Shop) -> DataFrame:
    return gold.sales_lines(shop.raw(spark).map(silver_rows))


def collect_amounts(df: DataFrame) -> list[str | None]:
    return [
        amount and str(amount) for (amount,) in rows_of(df.select("net_sales_amount"))
    ]


def test_duplicates_and_format_variants_do_not_change_fact(spark):
    reformatted_shop = Shop(
        [
            customer(
                " C1 ",
                customer_name="Buyer C1 ",
                email="C1@EXAMPLE.COM",
                country_code="nl",
            )
        ],
        [product(list_price="1.2e1")],
        [order(order_timestamp="2026-01-01T13:00:00+01:00", order_status="completed")],
        [line(line_number="01", quantity="+1", unit_price="10.000")],
    )
    actual_df = fact(
        spark, make_single_sale_shop() + make_single_sale_shop() + reformatted_shop
    )
    assert rows_of(actual_df) == rows_of(fact(spark, make_single_sale_shop()))


def test_revenue_uses_line_price_and_currency_of_completed_orders(spark):
    shop = Shop(
        [customer()],
        [product(list_price="500", currency="USD")],
        [
            order(),
            order("O2", order_status="PENDING"),
            order("O3", order_status="CANCELLED"),
        ],
        [line(quantity="3", discount_pct="15"), line("O2"), line("O3")],
    )
    sales_df = fact(spark, shop).select("order_id", "currency", "net_sales_amount")
    assert rows_of(sales_df) == [("O1", "EUR", Decimal("25.50"))]


def test_line_amounts_are_rounded_before_aggregation(spark, folder):
    shop = make_single_sale_shop()
    shop.order_items = [
        line("O1", n, unit_price="0.05", discount_pct="50") for n in (1, 2)
    ]
    gold_tables = gold.store_gold(shop.raw(spark).map(silver_rows), folder)
    assert collect_amounts(validation.revenue_totals(gold_tables)) == ["0.06"] * 4
    assert rows_of(
        gold_tables["gold_product_sales"].select("order_count", "units_sold")
    ) == [(1, 2)]


def test_order_date_is_utc(spark):
    shop = make_single_sale_shop()
    shop.orders = [order(order_timestamp="2028-03-01T00:30:00+02:00")]
    assert fact(spark, shop).first().order_date == date(2028, 2, 29)


def test_key_conflicts_fan_out_fact_and_are_excluded_from_trusted_fact(spark):
    shop = make_single_sale_shop() + Shop(
        products=[product(list_price="oops"), product("P2")],
        order_items=[line("O1", 2, "P2", unit_price="7"), line("O1", 3, "PUNKNOWN")],
    )
    assert collect_amounts(fact(spark, shop)) == ["7.00", "10.00", "10.00"]
    assert collect_amounts(gold.trusted_sales_lines(shop.raw(spark))) == ["7.00"]


def test_overflowing_amount_is_null_and_excluded_from_trusted_fact(spark):
    shop = make_single_sale_shop()
    shop.order_items.append(line("O1", 2, quantity="2000000000", unit_price="99999999"))
    assert collect_amounts(fact(spark, shop)) == [None, "10.00"]
    assert collect_amounts(gold.trusted_sales_lines(shop.raw(spark))) == ["10.00"]


def test_audit_detects_half_even_rounding(spark):
    shop = make_single_sale_shop()
    shop.order_items += [
        line("O1", line_number, quantity=quantity, unit_price="0.05", discount_pct="50")
        for line_number, quantity in enumerate(["1", "-1", "3"], 2)
    ]
    lines_df = fact(spark, shop)
    half_even_amount = expr(
        "bround(quantity * unit_price * (100 - discount_pct) / 100, 2)"
    )
    audits = map(
        validation.audit_amounts,
        [lines_df, lines_df.withColumn("net_sales_amount", half_even_amount)],
    )
    assert [audit.first().wrong_lines for audit in audits] == [0, 2]


def test_summaries_from_version_counts_match_fact_aggregates_exactly(spark):
    silver = make_dirty_shop().raw(spark).map(silver_rows)
    lines_df = materialize(gold.sales_lines(silver))
    orders_df = gold.sales_by_order(silver)
    pairs = [
        (gold.summarise(name, silver), aggregate(lines_df))
        for name, aggregate in gold.SUMMARIES.items()
    ]
    pairs.append((validation.audit_sales(silver), validation.audit_amounts(lines_df)))
    pairs.append(
        [
            validation.control_totals(df, validation.Expected())
            for df in (orders_df, lines_df)
        ]
    )
    for actual_df, expected_df in pairs:
        assert (actual_df.dtypes, rows_of(actual_df)) == (
            expected_df.dtypes,
            rows_of(expected_df),
        )


def test_key_with_many_versions_and_lines_is_summarised_without_join_explosion(spark):
    row_count = 20_000
    versions = [
        order("", order_timestamp=f"2026-01-01 12:00:00.{n:06d}")
        for n in range(row_count)
    ]
    shop = Shop(
        [customer()], [product()], versions, [line("", n) for n in range(row_count)]
    )
    silver = shop.raw(spark).map(silver_rows)
    for name in gold.SUMMARIES:
        summary_df = gold.summarise(name, silver).select(
            "order_count", "net_sales_amount"
        )
        assert summary_df.collect() == [(1, 10 * row_count * row_count)]
    assert validation.audit_sales(silver).first().line_count == row_count * row_count


def test_fact_table_schema_matches_sales_lines(spark, folder):
    assert (
        gold.fact_table(folder).read().dtypes
        == fact(spark, make_single_sale_shop()).dtypes
    )
