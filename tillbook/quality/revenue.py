"""Revenue impact of data quality issues: dropped, duplicated and late-arriving records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tillbook.entities import COMPLETED, CUSTOMERS, PRODUCTS, SalesTables
from tillbook.functions import money
from tillbook.functions.dates import utc_date
from tillbook.operators.keys import join_on
from tillbook.plans import gold
from tillbook.plans.silver import trusted_rows

_BUCKETS = ("no_order", "not_completed", "no_customer", "no_product", "sold")


def revenue_bridge(silver: SalesTables) -> DataFrame:
    """Return six rows that reconcile all order lines to the revenue in the sales fact table.

    Each line is assigned to the first matching bucket. ``multiplied`` holds the join fan-out from
    conflicting parents, computed by multiplying row counts without generating the extra rows.
    """
    customer_counts = silver.customers.groupBy("customer_id").agg(
        count("*").alias("customer_rows")
    )
    product_counts = silver.products.groupBy("product_id").agg(
        count("*").alias("product_rows")
    )
    is_completed = col("order_status").eqNullSafe(COMPLETED)
    headers = join_on(silver.orders, customer_counts, "customer_id", "left")
    orders = headers.groupBy("order_id").agg(
        bool_or(is_completed).alias("is_completed"),
        F.sum(when(is_completed, col("customer_rows"))).alias("header_rows"),
    )
    bucket = (
        when(col("is_completed").isNull(), "no_order")
        .when(~col("is_completed"), "not_completed")
        .when(col("header_rows").isNull(), "no_customer")
        .when(col("product_rows").isNull(), "no_product")
        .otherwise("sold")
    )
    extra_copies = col("header_rows") * col("product_rows") - 1
    lines = join_on(silver.order_items, orders, "order_id", "left")
    grouped_df = (
        join_on(lines, product_counts, "product_id", "left")
        .groupBy(bucket.alias("bucket"), extra_copies.alias("extra_copies"))
        .agg(count("*").alias("lines"), F.sum(gold.line_amount()).alias("amount"))
    )
    weights = {name: (col("bucket") == name).cast("int") for name in _BUCKETS}
    weights["multiplied"] = col("extra_copies")
    totals = [
        struct(
            lit(name).alias("bucket"),
            coalesce(F.sum(col("lines") * weight), lit(0)).alias("line_count"),
            money.zero_if_null(F.sum(col("amount") * weight)).alias("net_amount"),
        )
        for name, weight in weights.items()
    ]
    return grouped_df.agg(array(*totals).alias("totals")).select(inline("totals"))


def withheld_revenue(trusted: SalesTables) -> DataFrame:
    """Sum valid sales excluded from the fact table per missing or untrusted customer or product.

    A line missing both parents counts toward both. ``released_amount`` is the revenue recovered by
    fixing that record alone, which helps prioritize fixes.
    """
    parents = CUSTOMERS, PRODUCTS
    lines = join_on(
        trusted.order_items, gold.completed_orders(trusted.orders), "order_id"
    )
    for parent in parents:
        parent_keys = trusted.of(parent).select(
            *parent.key, lit(True).alias(f"in_{parent.name}")
        )
        lines = join_on(lines, parent_keys, parent.key, "left")
    missing_keys = [
        when(isnull(f"in_{p.name}"), col(p.key[0])).alias(p.name) for p in parents
    ]
    has_other_parent = col("in_customers") | col("in_products")
    return (
        lines.withColumn("amount", gold.line_amount())
        .withColumn("released", when(has_other_parent, col("amount")))
        .unpivot(["amount", "released"], missing_keys, "entity", "key_id")
        .filter(col("key_id").isNotNull())
        .groupBy("entity", "key_id")
        .agg(
            count("*").alias("withheld_lines"),
            money.zero_if_null(F.sum("amount")).alias("withheld_amount"),
            money.zero_if_null(F.sum("released")).alias("released_amount"),
        )
    )


def restatements(raw: SalesTables) -> DataFrame:
    """Return incremental and cumulative trusted revenue per order date and load date.

    A sale's ``known_date`` is the latest of the first ingestion dates of its line, order, customer
    and product.
    """
    tables = raw.map(lambda entity, df: trusted_rows(entity, df, f"{entity.name}_at"))
    known_at = greatest(*(f"{entity.name}_at" for entity, _ in tables.items()))
    increments_df = (
        gold.join_sales_lines(tables)
        .filter(col("net_sales_amount").isNotNull())
        .groupBy("order_date", utc_date(known_at).alias("known_date"))
        .agg(count("*").alias("added_lines"), gold.revenue().alias("added_amount"))
    )
    by_order_date = Window.partitionBy("order_date").orderBy("known_date")
    return increments_df.select(
        "*",
        F.sum("added_amount")
        .over(by_order_date)
        .cast(money.TOTAL_AMOUNT_TYPE)
        .alias("amount_so_far"),
        (row_number().over(by_order_date) > 1).alias("is_restatement"),
    )
