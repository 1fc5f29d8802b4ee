"""Order-level analytics across all order statuses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    lit,
    shiftright,
    xxhash64,
)

from tillbook.functions import money
from tillbook.functions.dates import month_start, seconds_between, utc_date
from tillbook.operators.keys import join_on, find_duplicate_keys
from tillbook.operators.ordered import with_predecessor
from tillbook.sources.scratch import materialize


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each trusted order with the totals of its trusted lines, or zeros if it has none."""
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        money.total(col("quantity") * col("unit_price")).alias("gross_amount"),
        _net_amount(),
    )
    return orders.join(line_totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_timestamp",
        "order_status",
        "sales_channel",
        coalesce("line_count", lit(0)).alias("line_count"),
        coalesce("units", lit(0)).alias("units"),
        money.zero_if_null("gross_amount").alias("gross_amount"),
        money.zero_if_null(col("gross_amount") - col("net_amount")).alias(
            "discount_amount"
        ),
        money.zero_if_null("net_amount").alias("net_amount"),
    )


def compute_status_shares(order_totals: DataFrame) -> DataFrame:
    """Compute each status's share of order count and net amount per month and channel."""
    month_channel_window = Window.partitionBy("order_month", "sales_channel")

    def share_of(column: str) -> Column:
        return money.share(col(column), F.sum(column).over(month_channel_window))

    return (
        order_totals.withColumn("order_month", month_start(utc_date("order_timestamp")))
        .groupBy("order_month", "sales_channel", "order_status")
        .agg(
            count("*").alias("order_count"),
            money.total("net_amount").alias("net_amount"),
        )
        .withColumn("order_share", share_of("order_count"))
        .withColumn("amount_share", share_of("net_amount"))
    )


def find_duplicate_orders(
    orders: DataFrame, lines: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find orders that repeat a customer's basket under another order id within ``within_seconds``.

    A basket is the multiset of an order's (product, quantity) pairs. Its fingerprint is four
    independent sums of 32-bit hashes, which ignores line order and avoids collecting the lines.
    Candidate duplicates are sorted across tasks, so even a burst within one second causes no skew.
    """
    hashes = [
        shiftright(xxhash64(lit(n), "product_id", "quantity"), 32) for n in range(4)
    ]
    fingerprint = array(*map(F.sum, hashes)).alias("basket")
    output_columns = [
        "order_id",
        "customer_id",
        "order_timestamp",
        "order_status",
        "net_amount",
    ]
    baskets = lines.groupBy("order_id").agg(fingerprint, _net_amount())
    order_baskets = materialize(
        orders.join(baskets, "order_id").select(*output_columns, "basket")
    )

    match_keys = ["basket", "customer_id"]
    candidates = join_on(
        order_baskets,
        find_duplicate_keys(order_baskets, match_keys),
        match_keys,
        "left_semi",
    )
    previous = col("previous")
    return (
        with_predecessor(
            candidates, [*match_keys, "order_timestamp", "order_id"], "previous"
        )
        .filter(previous.basket == col("basket"))
        .filter(previous.customer_id == col("customer_id"))
        .filter(
            seconds_between(previous.order_timestamp, "order_timestamp")
            <= within_seconds
        )
        .select(
            *output_columns,
            previous.order_id.alias("previous_order_id"),
            previous.order_timestamp.alias("previous_timestamp"),
        )
    )


def compute_arrival_delays(order_arrivals: DataFrame) -> DataFrame:
    """Count orders by channel and arrival delay in days, with each channel's cumulative share."""
    delay = datediff(utc_date("arrived_at"), utc_date("order_timestamp")).alias(
        "delay_days"
    )
    channel_window = Window.partitionBy("sales_channel")
    cumulative_count = F.sum("order_rows").over(channel_window.orderBy("delay_days"))
    return (
        order_arrivals.groupBy("sales_channel", delay)
        .agg(count("order_timestamp").alias("order_rows"))
        .filter("order_rows > 0")
        .withColumn(
            "arrived_share", cumulative_count / F.sum("order_rows").over(channel_window)
        )
    )


def _net_amount() -> Column:
    amount = money.net_amount(col("quantity"), col("unit_price"), col("discount_pct"))
    return money.total(amount).alias("net_amount")
