"""Product analytics: revenue contribution and selling prices."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from tillbook.functions import money
from tillbook.functions.dates import month_start
from tillbook.operators.ordered import top_n_per_group, running_totals
from tillbook.plans.gold import order_count, revenue, units_sold
from tillbook.sources.scratch import materialize, materialize_with_metrics


def get_top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per month and category, breaking ties by lowest id."""
    group_keys = ["order_month", "category"]
    product_sales = materialize(
        lines.withColumn("order_month", month_start("order_date"))
        .groupBy(*group_keys, "product_id", "product_name")
        .agg(order_count(), units_sold(), revenue())
    )
    sort_order = [desc("net_sales_amount"), col("product_id")]
    category_totals = product_sales.groupBy(*group_keys).agg(
        F.sum("net_sales_amount").alias("shelf_amount")
    )
    return (
        top_n_per_group(product_sales, group_keys, sort_order, top_n, "sales_rank")
        .join(category_totals, group_keys)
        .select(
            *group_keys,
            "sales_rank",
            *product_sales.drop(*group_keys).columns,
            money.share(col("net_sales_amount"), col("shelf_amount")).alias(
                "category_share"
            ),
        )
    )


def assign_abc_classes(
    lines: DataFrame,
    products: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Classify each product by the cumulative revenue share of the products ranked above it.

    The class is ``A`` below ``a_share``, ``B`` below ``b_share`` and ``C`` otherwise. Products
    with no sales are ``unsold``.
    """
    amount = col("net_sales_amount")
    product_sales = lines.groupBy("product_id").agg(
        revenue(), F.max("order_date").alias("last_order_date")
    )
    catalog, metrics = materialize_with_metrics(
        products.select("product_id", "category")
        .join(product_sales, "product_id", "left")
        .withColumn("net_sales_amount", money.zero_if_null(amount)),
        total=money.total(amount),
    )
    sort_order = [desc(amount), col("product_id")]
    ranked = running_totals(
        catalog, [], sort_order, sales_rank=lit(1), cumulative_amount=amount
    )
    cumulative = col("cumulative_amount").cast(money.TOTAL_AMOUNT_TYPE)
    total = lit(metrics["total"]).cast(money.TOTAL_AMOUNT_TYPE)
    abc_class = (
        when(col("last_order_date").isNull(), "unsold")
        .when(cumulative - amount < total * lit(a_share), "A")
        .when(cumulative - amount < total * lit(b_share), "B")
        .otherwise("C")
    )
    return ranked.withColumns({"cumulative_amount": cumulative, "abc_class": abc_class})


def compute_price_periods(lines: DataFrame) -> DataFrame:
    """Build each product's price history from runs of successive sale dates with the same modal price.

    A day's modal price is the one on the most lines, with ties broken by lowest price. Lines are
    pre-aggregated by day, so even a best seller's window partition holds one row per day.
    """
    price_counts = lines.groupBy("product_id", "order_date", "unit_price").agg(
        count("*").alias("lines"), units_sold()
    )
    modal_price = F.min(struct((-col("lines")).alias("rarity"), "unit_price"))[
        "unit_price"
    ]
    daily_prices = price_counts.groupBy("order_date", "product_id").agg(
        modal_price.alias("unit_price"), F.sum("units_sold").alias("units_sold")
    )
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    price_changed = ~col("unit_price").eqNullSafe(col("price_before"))
    return (
        daily_prices.withColumn("price_before", lag("unit_price").over(product_window))
        .withColumn(
            "first_date",
            F.max(when(price_changed, col("order_date"))).over(product_window),
        )
        .groupBy("product_id", "first_date")
        .agg(
            F.max("order_date").alias("last_date"),
            F.max("unit_price").alias("unit_price"),
            min_by("price_before", "order_date").alias("previous_price"),
            F.sum("units_sold").alias("units_sold"),
        )
    )


def compute_price_realisation(lines: DataFrame) -> DataFrame:
    """Compute the list-to-net price waterfall (price gap, then discounts) per month and category.

    ``lines`` must include each product's ``list_price``.
    """
    list_amount = col("list_amount")
    gross_amount = col("gross_amount")
    net_amount = col("net_sales_amount")
    return (
        lines.groupBy(month_start("order_date").alias("order_month"), "category")
        .agg(
            money.total(col("quantity") * col("list_price")).alias("list_amount"),
            money.total(col("quantity") * col("unit_price")).alias("gross_amount"),
            revenue(),
            count_if(col("discount_pct") > 0).alias("discounted_lines"),
        )
        .select(
            "order_month",
            "category",
            list_amount,
            gross_amount,
            net_amount,
            (list_amount - gross_amount)
            .cast(money.TOTAL_AMOUNT_TYPE)
            .alias("price_gap"),
            (gross_amount - net_amount)
            .cast(money.TOTAL_AMOUNT_TYPE)
            .alias("discount_amount"),
            "discounted_lines",
            money.share(net_amount, list_amount).alias("realised_share"),
        )
    )
