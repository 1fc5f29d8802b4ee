"""Backfills that apply the raw tables in ``data_dir`` incrementally and return the stored table.

Tables are written under ``output``, or to a scratch folder if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.queries import order_totals
from tillbook.entities import CUSTOMERS, ORDERS, SalesTables
from tillbook.merges.customer_history import (
    CustomerHistory,
    get_valid_observations,
    build_validity_periods,
)
from tillbook.merges.customer_sales import CustomerSales
from tillbook.merges.latest_orders import LatestOrders
from tillbook.merges.loads import load_windows
from tillbook.merges.point_in_time import attribute_orders
from tillbook.sources.raw import read_raw, read_raw_tables
from tillbook.sources.scratch import materialize, output_folder


def merge_customer_sales(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Build the customer summary by upserting the customers affected by each load."""
    raw = read_raw_tables(spark, data_dir)
    sales = CustomerSales(output_folder(spark, output))
    for load_filter in load_windows(raw, loads):
        sales.apply(SalesTables(*(records.filter(load_filter) for records in raw)))
    return sales.summary.read()


def upsert_latest_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Build a table with the latest row per order, treating resent orders as updates."""
    raw = read_raw(spark, data_dir, ORDERS)
    orders = LatestOrders(output_folder(spark, output))
    for load_filter in load_windows([raw], loads):
        orders.apply(raw.filter(load_filter))
    return orders.current.read()


def merge_customer_history(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Build the SCD Type 2 table of customer versions and their validity periods."""
    raw = read_raw(spark, data_dir, CUSTOMERS)
    history = CustomerHistory(output_folder(spark, output))
    for load_filter in load_windows([raw], loads):
        history.apply(raw.filter(load_filter))
    return history.periods.read()


def point_in_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each completed order to the customer version that was valid when it was placed."""
    periods = materialize(
        build_validity_periods(
            get_valid_observations(read_raw(spark, data_dir, CUSTOMERS))
        )
    )
    return attribute_orders(order_totals(spark, data_dir), periods)
