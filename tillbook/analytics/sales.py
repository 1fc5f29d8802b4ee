"""Revenue aggregations by period and dimension over trusted sales lines.

Window functions run over daily totals, so partition size is bounded by the date range rather than
by sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, sha2, when

from tillbook.functions import money
from tillbook.functions.dates import month_start
from tillbook.operators.days import (
    fill_missing_days,
    materialize_with_date_span,
    with_weekday_median,
)
from tillbook.operators.keys import join_on, deduplicate
from tillbook.operators.ordered import top_n_per_group
from tillbook.operators.shaping import with_subtotals
from tillbook.plans.gold import order_count, revenue, units_sold
from tillbook.sources.scratch import materialize


def build_sales_cube(lines_df: DataFrame) -> DataFrame:
    """Aggregate sales over all 16 grouping sets of month, country, category and channel.

    A null dimension marks a subtotal over all of its values.

    A plain cube with two distinct counts would shuffle every line 48 times. However, an order has
    one month, channel and customer, and a customer has one country, so each distinct count is
    additive over those dimensions. Only IDs are replicated for the remaining subtotals, and only
    after their last shuffle.
    """
    dimensions = ["order_month", "country_code", "category", "sales_channel"]
    month, country, category, channel = dimensions
    with_month_df = lines_df.withColumn(month, month_start("order_date"))
    preaggregated_df = materialize(
        with_month_df.groupBy(*dimensions, "customer_id", "order_id").agg(
            units_sold(), revenue()
        )
    )

    def count_distinct_ids(
        ids_df: DataFrame, entity_name: str, *non_additive_dims: str
    ) -> DataFrame:
        # Each ID has at most one row per cube cell, so there is no key skew. Rows fan out after the
        # shuffle, so set an explicit partition count to stop AQE from coalescing small partitions.
        num_partitions = int(
            lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        expanded_df = with_subtotals(
            ids_df.repartition(num_partitions, f"{entity_name}_id"), *non_additive_dims
        ).distinct()
        counts_df = expanded_df.groupBy(*dimensions).agg(
            count("*").alias(f"{entity_name}_count")
        )
        return with_subtotals(
            counts_df, *(dim for dim in dimensions if dim not in non_additive_dims)
        )

    sum_exprs = F.sum("units_sold").alias("units_sold"), revenue()
    customer_ids_df = deduplicate(preaggregated_df.select(*dimensions, "customer_id"))
    order_counts_df = count_distinct_ids(
        preaggregated_df.select(*dimensions, "order_id"), "order", category
    )
    customer_counts_df = count_distinct_ids(
        customer_ids_df, "customer", month, category, channel
    )
    return (
        with_subtotals(
            preaggregated_df.groupBy(*dimensions).agg(*sum_exprs),
            month,
            country,
            category,
            channel,
        )
        .unionByName(order_counts_df, allowMissingColumns=True)
        .unionByName(customer_counts_df, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in ("order_count", "customer_count")),
            *sum_exprs,
        )
    )


def compute_daily_trend(lines_df: DataFrame) -> DataFrame:
    """Compute daily sales per channel with 7-day, month-to-date and week-over-week metrics."""
    totals_df = lines_df.groupBy("order_date", "sales_channel").agg(
        order_count(), revenue()
    )
    daily_df, start_date, end_date = materialize_with_date_span(totals_df, "order_date")
    channel_window = Window.partitionBy("sales_channel").orderBy("order_date")
    month_window = Window.partitionBy(
        "sales_channel", month_start("order_date")
    ).orderBy("order_date")
    amount = col("net_sales_amount")
    metrics = {
        "sales_7d": F.sum(amount).over(channel_window.rowsBetween(-6, 0)),
        "month_to_date": F.sum(amount).over(month_window),
        "week_change": amount - lag(amount, 7).over(channel_window),
    }
    return fill_missing_days(
        daily_df, ["sales_channel"], "order_date", start_date, end_date
    ).withColumns(
        {name: metric.cast(money.TOTAL_AMOUNT_TYPE) for name, metric in metrics.items()}
    )


def detect_daily_anomalies(
    lines_df: DataFrame, lookback_weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Find daily sales spikes and drops for each country and channel.

    A spike exceeds ``baseline * factor`` and a drop is below ``baseline / factor``. The baseline is
    the median for the same weekday over the previous ``lookback_weeks`` weeks. Days without sales
    count as 0, so a missing file shows up as a drop.
    """
    group_cols = ["country_code", "sales_channel"]
    totals_df = lines_df.groupBy("order_date", *group_cols).agg(revenue())
    daily_df, start_date, end_date = materialize_with_date_span(totals_df, "order_date")
    filled_df = fill_missing_days(
        daily_df, group_cols, "order_date", start_date, end_date
    )
    amount = col("net_sales_amount")
    baseline = col("baseline")
    direction = when(amount > baseline * factor, "spike").when(
        amount * factor < baseline, "drop"
    )
    return (
        with_weekday_median(
            filled_df,
            group_cols,
            "order_date",
            "net_sales_amount",
            lookback_weeks,
            "baseline",
        )
        .withColumn("baseline", baseline.cast("decimal(29,3)"))
        .withColumn("direction", direction)
        .filter((baseline > 0) & col("direction").isNotNull())
    )


def sample_orders_for_audit(
    lines_df: DataFrame, orders_per_stratum: int = 20
) -> DataFrame:
    """Return all lines for a deterministic sample of orders, stratified by month and channel.

    Orders with the lowest SHA-256 hash of their ID are selected, so the sample is independent of
    row order and basket size, and an auditor can reproduce it with any tool.
    """
    audit_cols = [
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "net_sales_amount",
    ]
    lines_df = materialize(
        lines_df.select(
            "order_id", "line_number", "order_date", "sales_channel", *audit_cols
        )
    )
    stratum_cols = ["order_month", "sales_channel"]
    with_month_df = lines_df.withColumn("order_month", month_start("order_date"))
    orders_df = with_month_df.select(*stratum_cols, "order_id").distinct()
    stratum_sizes_df = orders_df.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_orders")
    )
    selected_df = top_n_per_group(
        orders_df, stratum_cols, [sha2("order_id", 256)], orders_per_stratum, "draw"
    )
    # Materialize the sample so Spark knows it is small and can join without shuffling the lines.
    sample_df = materialize(
        selected_df.join(stratum_sizes_df, stratum_cols).select(
            "order_id", "stratum_orders"
        )
    )
    return join_on(lines_df, sample_df, "order_id")
