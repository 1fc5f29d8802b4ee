"""Customer analytics: RFM, cohort retention, purchase intervals and identity resolution.

Lines are pre-aggregated per customer by day or month before any window or array is built. This
avoids data skew, even when a shared account holds a third of all orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lag,
    lit,
    lower,
    median,
    months_between,
    when,
)

from tillbook.entities import VALID_EMAIL
from tillbook.functions.dates import month_start
from tillbook.operators.components import connected_components
from tillbook.operators.days import materialize_with_date_span
from tillbook.operators.keys import join_on, aggregate_by_key
from tillbook.operators.ordered import quantile_scores
from tillbook.plans.gold import order_count, revenue


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency in days, order count and spend as of the latest sale overall."""
    totals = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"), order_count(), revenue()
    )
    customers, _, latest_date = materialize_with_date_span(totals, "last_date")
    recency = datediff(latest_date, "last_date").alias("recency_days")
    return customers.select("customer_id", recency, "order_count", "net_sales_amount")


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5, based on the share of customers who rank strictly lower."""
    return quantile_scores(
        compute_rfm_metrics(lines),
        levels=5,
        recency_score=-col("recency_days"),
        frequency_score=col("order_count"),
        monetary_score=col("net_sales_amount"),
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and month offset."""
    monthly_sales = lines.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(revenue())
    month_offset = (
        months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_sales.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", month_offset)
        .agg(count("*").alias("active_customers"), revenue())
        .select(
            "cohort_month",
            "month_offset",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "net_sales_amount",
        )
    )


def compute_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Summarize the gaps between purchase dates for repeat customers and flag those overdue.

    A customer is overdue if, as of the latest sale overall, their inactivity exceeds their longest gap.
    """
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gap_stats = (
        lines.select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", datediff("order_date", previous_date))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            F.max("order_date").alias("last_date"),
        )
    )
    customers, _, latest_date = materialize_with_date_span(gap_stats, "last_date")
    return (
        customers.filter("purchase_days > 1")
        .withColumn("silent_days", datediff(latest_date, "last_date"))
        .withColumn("is_overdue", col("silent_days") > col("longest_gap_days"))
        .drop("last_date")
    )


def find_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer ids that are transitively linked by a shared email, or a shared name and city.

    Each id is linked only to the smallest id with the same match key. An email shared by a million
    ids therefore produces a million edges instead of one per pair, with the same resulting clusters.
    """
    customers_with_id = customers.filter(col("customer_id") != "")
    name, city = col("customer_name"), col("city")
    match_keys = array(
        when(~VALID_EMAIL.broken, array("email")),
        when((name != "") & (city != ""), array(lower(name), lower(city))),
    )
    customer_keys = customers_with_id.select(
        col("customer_id").alias("a"), explode(match_keys).alias("trait")
    )
    customer_keys = customer_keys.filter(col("trait").isNotNull())
    key_stats = aggregate_by_key(
        customer_keys, ["trait"], F.min("a").alias("b"), count("*").alias("holders")
    )
    clusters = connected_components(
        join_on(customer_keys, key_stats.filter("holders > 1"), "trait")
    )
    ids = customers_with_id.select("customer_id").distinct()
    return ids.join(clusters, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
