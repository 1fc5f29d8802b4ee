"""Entry points that train and apply each model using the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import queries as analytics
from tillbook.analytics.customers import compute_rfm_metrics
from tillbook.models import cancellation, demand, recommendations, repurchase, segments
from tillbook.plans.gold import read_trusted_lines


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        compute_rfm_metrics(read_trusted_lines(spark, data_dir))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each customer, excluding those they have already bought."""
    return recommendations.recommend_products(read_trusted_lines(spark, data_dir))


def order_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each recent or pending order."""
    return cancellation.cancellation_scores(analytics.order_totals(spark, data_dir))


def customer_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of repurchasing within 90 days to identify churn risk."""
    return repurchase.repurchase_scores(read_trusted_lines(spark, data_dir))


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per category for the latest four weeks, alongside the actuals."""
    return demand.forecast_revenue(read_trusted_lines(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how order line quantity varies with discount, per category."""
    return demand.discount_response(read_trusted_lines(spark, data_dir))
