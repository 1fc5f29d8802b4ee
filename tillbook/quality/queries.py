"""Entry points that run the data quality reports on the tables in ``data_dir``."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, Entity, SalesTables
from tillbook.operators.shaping import union_with_label
from tillbook.plans.integrity import premature_orders
from tillbook.plans.silver import silver_rows, trusted_rows
from tillbook.quality import files, records, revenue, timeline, values
from tillbook.sources.raw import read_raw, read_raw_tables, read_uploads
from tillbook.sources.scratch import output_folder


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write trusted and quarantined rows separately; return the latter with reasons and lineage."""
    return records.quarantine(
        read_raw_tables(spark, data_dir), output_folder(spark, output)
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple distinct records and list the columns that differ."""
    return _per_entity(records.conflicts, read_raw_tables(spark, data_dir))


def missing_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing customers, orders or products."""
    return records.missing_parents(read_raw_tables(spark, data_dir))


def near_miss_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing parent IDs that match an existing ID, ignoring case and invisible characters."""
    return records.find_parent_near_matches(read_raw_tables(spark, data_dir))


def order_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with missing lines, based on gaps in their line numbers."""
    return records.line_gaps(read_raw(spark, data_dir, ORDER_ITEMS))


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order headers that have no order lines."""
    orders, lines = (
        read_raw(spark, data_dir, entity) for entity in (ORDERS, ORDER_ITEMS)
    )
    return records.orders_without_lines(orders, lines)


def orders_before_customer_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders dated before the customer's account was created."""
    orders, customers = (
        silver_rows(e, read_raw(spark, data_dir, e)) for e in (ORDERS, CUSTOMERS)
    )
    pairs = premature_orders(orders, customers).pairs()
    return pairs.select(
        "order_id", "customer_id", "order_status", "order_timestamp", "created_at"
    )


def integrity_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check integrity as of each load to distinguish late-arriving data from persistent errors."""
    return timeline.integrity_by_load_day(read_raw_tables(spark, data_dir))


def nightly_load_volumes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare nightly load volumes with their baseline to detect missing or truncated exports."""
    return timeline.load_volumes(read_raw_tables(spark, data_dir), as_of=as_of)


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rule violations by source file to identify files that should be removed."""
    return _per_entity(files.file_quality, read_raw_tables(spark, data_dir))


def repeated_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate records per file to reconcile Bronze and Silver row counts."""
    return _per_entity(files.repeated_records, read_raw_tables(spark, data_dir))


def overwritten_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files overwritten after ingestion and whether a full refresh would read changed data."""
    return files.overwritten_files(read_uploads(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column for nulls, blanks, padding, distinct values and longest value."""
    return _per_entity(values.profile_columns, read_raw_tables(spark, data_dir))


def unreadable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that silently become null when cast."""
    return _per_entity(values.unreadable_values, read_raw_tables(spark, data_dir))


def rescued_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unexpected source fields with their frequency and when they first appeared."""
    return _per_entity(values.rescued_fields, read_raw_tables(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order lines to revenue, showing join and status exclusions and conflict fan-out."""
    return revenue.revenue_bridge(read_raw_tables(spark, data_dir).map(silver_rows))


def withheld_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue excluded from the trusted fact table per bad or missing customer or product."""
    return revenue.withheld_revenue(read_raw_tables(spark, data_dir).map(trusted_rows))


def daily_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue restatements caused by late-arriving records."""
    return revenue.restatements(read_raw_tables(spark, data_dir))


def _per_entity(
    report: Callable[[Entity, DataFrame], DataFrame], tables: SalesTables
) -> DataFrame:
    reports = {entity.name: df for entity, df in tables.map(report).items()}
    return union_with_label("entity", reports)
