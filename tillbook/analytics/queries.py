"""Sales analytics queries over the raw tables in ``data_dir``.

Each call cleans and joins the raw records. To run several queries, write the trusted sales lines
once to a separate directory. Queries that only need sales lines accept it as ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import cross_selling, customers, orders, products, sales
from tillbook.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Entity
from tillbook.plans.gold import read_trusted_lines, trusted_sales_lines
from tillbook.plans.silver import silver_rows_with_arrival, trusted_rows
from tillbook.sources.raw import read_raw, read_raw_tables
from tillbook.sources.scratch import output_folder
from tillbook.sources.tables import SnapshotTable


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rounded line amounts for each trusted order, regardless of status."""
    return orders.order_totals(*_read_trusted(spark, data_dir, ORDERS, ORDER_ITEMS))


def order_status_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed, cancelled and pending order rates and amounts by month and channel."""
    return orders.compute_status_shares(order_totals(spark, data_dir))


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders with different IDs, which exact deduplication misses."""
    return orders.find_duplicate_orders(
        *_read_trusted(spark, data_dir, ORDERS, ORDER_ITEMS)
    )


def order_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure Bronze ingestion delay for orders, to estimate when a day's data is complete."""
    return orders.compute_arrival_delays(
        silver_rows_with_arrival(ORDERS, read_raw(spark, data_dir, ORDERS))
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over four dimensions, with exact distinct order and customer counts."""
    return sales.build_sales_cube(read_trusted_lines(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily sales with rolling, month-to-date and week-over-week metrics."""
    return sales.compute_daily_trend(read_trusted_lines(spark, data_dir))


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unusual sales for the weekday, e.g. from a missing file, an outage or a promotion."""
    return sales.detect_daily_anomalies(read_trusted_lines(spark, data_dir))


def audit_sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample complete orders by month and channel for a manual audit."""
    return sales.sample_orders_for_audit(read_trusted_lines(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and month."""
    return products.get_top_products(read_trusted_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by revenue contribution, including unsold products."""
    (catalog_df,) = _read_trusted(spark, data_dir, PRODUCTS)
    return products.assign_abc_classes(read_trusted_lines(spark, data_dir), catalog_df)


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history from sales, since the catalog only has current prices."""
    return products.compute_price_periods(read_trusted_lines(spark, data_dir))


def price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the gap between list-price value and revenue into price variance and discounts."""
    lines_df = trusted_sales_lines(read_raw_tables(spark, data_dir), "list_price")
    return products.compute_price_realisation(lines_df)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of products bought together."""
    return cross_selling.compute_pair_affinity(read_trusted_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return cross_selling.find_frequent_itemsets(read_trusted_lines(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph."""
    return cross_selling.compute_copurchase_pagerank(
        read_trusted_lines(spark, data_dir)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(read_trusted_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for customer cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(read_trusted_lines(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat customers' purchase gaps and flag inactivity beyond their longest gap."""
    return customers.compute_purchase_gaps(read_trusted_lines(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that likely belong to one customer, matching on email or on name and city."""
    return customers.find_identity_clusters(
        CUSTOMERS.clean(read_raw(spark, data_dir, CUSTOMERS))
    )


def _read_trusted(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    return [
        trusted_rows(entity, read_raw(spark, data_dir, entity)) for entity in entities
    ]
