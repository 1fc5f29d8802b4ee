"""Silver, Gold and reconciliation queries over the raw tables in ``data_dir``.

Jobs that write a table write it under ``output``, which defaults to a scratch folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SalesTables
from tillbook.plans import gold, integrity, silver, validation
from tillbook.plans.validation import Expected
from tillbook.session import literal_rows
from tillbook.sources.raw import read_raw, read_raw_tables
from tillbook.sources.scratch import output_folder
from tillbook.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

_GATE_SCHEMA = (
    "dataset string, candidate_rows bigint, violating_rows bigint, failed_rules string,"
    " published boolean"
)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed and deduplicated customers."""
    return silver.silver_rows(CUSTOMERS, read_raw(spark, data_dir, CUSTOMERS))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed and deduplicated product catalog."""
    return silver.silver_rows(PRODUCTS, read_raw(spark, data_dir, PRODUCTS))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed and deduplicated order headers of every status."""
    return silver.silver_rows(ORDERS, read_raw(spark, data_dir, ORDERS))


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order lines with exact decimal prices."""
    return silver.silver_rows(ORDER_ITEMS, read_raw(spark, data_dir, ORDER_ITEMS))


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver rows that violate each of the 26 row-level rules."""
    return silver.rule_report(read_raw_tables(spark, data_dir))


def silver_publish_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each Silver table that passes validation, and report why the others were rejected."""
    raw = read_raw_tables(spark, data_dir)
    results = silver.publish_valid_tables(raw, output_folder(spark, output))
    rows = [
        (
            name,
            result.rows,
            result.violating_rows,
            ",".join(result.violations),
            result.passed,
        )
        for name, result in results.items()
    ]
    return literal_rows(spark, rows, _GATE_SCHEMA)


def silver_integrity_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the nine integrity checks, sorted by name. The report is written only if all pass."""
    table = SnapshotTable(output_folder(spark, output) / integrity.INTEGRITY_DATASET)
    cleaned = integrity.clean_for_checks(read_raw_tables(spark, data_dir))
    counts, result = integrity.check_and_store(cleaned, table)
    for rule in result.violations:
        log.warning(
            "%s was not stored: it breaks %s", integrity.INTEGRITY_DATASET, rule
        )
    report = literal_rows(spark, counts.items(), integrity.INTEGRITY_SCHEMA)
    return validation.sort_integrity_report(report)


def gold_sales_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sales fact table: completed order lines with customer, product and net amount."""
    return _store(
        gold.sales_lines(_read_silver(spark, data_dir)), output, gold.FACT_DATASET
    )


def gold_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write completed sales aggregated by day, channel and currency."""
    return _store_summary(spark, data_dir, output, "gold_daily_sales")


def gold_product_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write completed sales aggregated by product and currency."""
    return _store_summary(spark, data_dir, output, "gold_product_sales")


def gold_customer_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write completed sales aggregated by customer and currency."""
    return _store_summary(spark, data_dir, output, "gold_customer_sales")


def trusted_sales_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sales fact table that is safe to analyse even if the sources contain bad records."""
    lines = gold.trusted_sales_lines(read_raw_tables(spark, data_dir))
    return _store(lines, output, gold.TRUSTED_DATASET)


def row_count_audit(
    spark: SparkSession, data_dir: str, expected: Expected = Expected()
) -> DataFrame:
    """Compare the row counts of the Bronze and Silver entity tables with the expected counts."""
    raw = read_raw_tables(spark, data_dir)
    return validation.row_counts(raw, raw.map(silver.silver_rows), expected)


def control_totals(
    spark: SparkSession, data_dir: str, expected: Expected = Expected()
) -> DataFrame:
    """Compare completed orders and net sales with the control totals from finance."""
    return validation.control_totals(
        gold.sales_by_order(_read_silver(spark, data_dir)), expected
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the four Gold tables and total each one to verify that their revenue reconciles."""
    gold_tables = gold.store_gold(
        _read_silver(spark, data_dir), output_folder(spark, output)
    )
    return validation.revenue_totals(gold_tables)


def line_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fact amount against its pricing inputs and report the net rounding effect."""
    return validation.audit_sales(_read_silver(spark, data_dir))


def _read_silver(spark: SparkSession, data_dir: str) -> SalesTables:
    return read_raw_tables(spark, data_dir).map(silver.silver_rows)


def _store_summary(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    return _store(gold.summarise(name, _read_silver(spark, data_dir)), output, name)


def _store(rows: DataFrame, output: str | None, name: str) -> DataFrame:
    return SnapshotTable(output_folder(rows.sparkSession, output) / name).commit(rows)
