"""Point-in-time join of sales to customers, so later customer changes do not alter past sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    sequence,
    struct,
    unix_date,
    when,
)

from tillbook.entities import COMPLETED
from tillbook.functions.dates import utc_date
from tillbook.operators.keys import join_on, aggregate_by_key


def attribute_orders(totals: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each completed order to the customer version that was valid when it was placed.

    Orders that predate all periods use the earliest one. Most orders either predate the history or
    fall in the current period, and are resolved from one row per customer. The rest use a range
    join to closed periods, binned by week to avoid row explosion for customers with many orders
    and frequent changes.
    """
    period = struct("valid_from", "customer_name", "country_code", "city")
    boundary_aggs = F.min(period).alias("first"), F.max(period).alias("now")
    boundary_periods = aggregate_by_key(periods, ["customer_id"], *boundary_aggs)
    weeks = explode(sequence(_week("valid_from"), _week("valid_to"))).alias("week")
    closed_periods = periods.select(
        "customer_id", weeks, period.alias("closed"), "valid_to"
    )

    placed_at = col("order_timestamp")
    first = col("first")
    current = col("now")
    orders = join_on(
        totals.filter(col("order_status") == COMPLETED),
        boundary_periods,
        "customer_id",
        "left",
    )
    join_condition = [
        col("customer_id") == col("owner"),
        _week("order_timestamp") == col("week"),
        placed_at >= col("closed.valid_from"),
        placed_at < col("valid_to"),
    ]
    predates_history = placed_at < first.valid_from
    match_kind = when(first.isNull(), "no_customer").when(
        predates_history, "before_history"
    )
    return (
        orders.join(
            closed_periods.withColumnRenamed("customer_id", "owner"),
            join_condition,
            "left",
        )
        .withColumn(
            "chosen",
            when(predates_history, first).otherwise(coalesce("closed", current)),
        )
        .select(
            "order_id",
            "customer_id",
            placed_at,
            "net_amount",
            match_kind.otherwise("in_period").alias("match_kind"),
            "chosen.*",
            current.country_code.alias("current_country_code"),
        )
    )


def _week(timestamp_col: str) -> Column:
    return floor(unix_date(utc_date(timestamp_col)) / 7)
