"""Order cancellation model: logistic regression on channel, hour, basket and customer features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, date_sub, floor, lit, log1p, rint

from tillbook.entities import CANCELLED, CHANNELS, PENDING
from tillbook.functions.dates import utc_date, utc_hour
from tillbook.models.logistic import fit_probability
from tillbook.operators.days import materialize_with_date_span
from tillbook.operators.keys import join_on

# Smoothing prior: at this many orders, a customer's own rate and the global rate have equal weight.
_PRIOR_ORDER_COUNT = 20
_HOURS_PER_BAND = 2


def cancellation_scores(totals: DataFrame, recent_days: int = 60) -> DataFrame:
    """Predict the cancellation probability of each recent or pending order.

    The model is trained only on non-pending orders placed before the last ``recent_days``, so
    recent non-pending orders can serve as a holdout set.
    """
    order_features = totals.select(
        "order_id",
        "customer_id",
        "order_status",
        "sales_channel",
        utc_date("order_timestamp").alias("day"),
        floor(utc_hour("order_timestamp") / _HOURS_PER_BAND).alias("hour_band"),
        _quantize(log1p("line_count"), 0.25).alias("basket_size"),
        _quantize(log1p("net_amount"), 1).alias("basket_value"),
    )
    orders, _, max_date = materialize_with_date_span(order_features, "day")
    status = col("order_status")
    is_train = (col("day") <= date_sub(max_date, recent_days)) & (status != PENDING)
    is_cancelled = is_train & (status == CANCELLED)
    count_aggs = count_if(is_train).alias("settled"), count_if(is_cancelled).alias(
        "cancelled"
    )

    global_counts = orders.agg(*count_aggs).first()
    base_rate = (global_counts.cancelled + 0.5) / (global_counts.settled + 1)
    # Leave each training order out of its own customer's counts to avoid target leakage.
    other_orders = col("settled") - is_train.cast("int")
    other_cancelled = col("cancelled") - is_cancelled.cast("int")
    excess_rate = (other_cancelled - base_rate * other_orders) / (
        other_orders + _PRIOR_ORDER_COUNT
    )
    enriched = join_on(
        orders, orders.groupBy("customer_id").agg(*count_aggs), "customer_id"
    )

    features = [
        _quantize(excess_rate, 0.01),
        *(col("sales_channel") == channel for channel in CHANNELS),
        *(col("hour_band") == band for band in range(24 // _HOURS_PER_BAND)),
        col("basket_size"),
        col("basket_value"),
    ]
    probability = fit_probability(
        enriched.filter(is_train), is_cancelled, features, lit(base_rate)
    )
    return enriched.filter(~is_train).select(
        "order_id", status, "sales_channel", probability.alias("cancel_probability")
    )


def _quantize(value: Column, step: float) -> Column:
    """Round ``value / step`` to a whole number so similar orders collapse into one training row."""
    return rint(value / step)
