"""Post-update reconciliation: row counts, integrity, control totals and revenue consistency.

Checks report actual and expected values side by side and never raise on a mismatch.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tillbook.entities import ORDERS, Entity, SalesTables
from tillbook.functions import money
from tillbook.functions.dates import month_start
from tillbook.operators.shaping import union_with_label
from tillbook.plans import gold
from tillbook.plans.integrity import INTEGRITY_DATASET
from tillbook.plans.run_log import FAILED, UPDATED, RefreshReport, RunLog
from tillbook.plans.warehouse import DATASETS
from tillbook.session import literal_rows
from tillbook.sources.catalog import Namespace
from tillbook.sources.folders import Folder

_HALF_CENT = Decimal("0.005")
_METRIC_TYPE = "decimal(38,2)"
VALIDATION_SCHEMA = f"section string, item string, actual {_METRIC_TYPE}, expected {_METRIC_TYPE}, matches boolean"


@dataclass(frozen=True)
class Expected:
    """Expected metrics supplied by the data owner. The defaults match a small sample export."""

    customers: int = 100
    products: int = 25
    orders: int = 1000
    order_items: int = 2561
    completed_orders: int = 812
    net_sales: Decimal = Decimal("181328.13")

    def rows_of(self, entity: Entity) -> int:
        return getattr(self, entity.name)


def row_counts(
    bronze: SalesTables, silver: SalesTables, expected: Expected
) -> DataFrame:
    """Return ``(dataset, actual_count, expected_count)`` per Bronze and Silver entity table."""

    def count_rows(entity: Entity, df: DataFrame) -> DataFrame:
        expected_count = lit(expected.rows_of(entity)).cast("bigint")
        return df.agg(
            count("*").alias("actual_count"), expected_count.alias("expected_count")
        )

    counts = {
        entity.bronze_name: count_rows(entity, df) for entity, df in bronze.items()
    }
    counts |= {
        entity.silver_name: count_rows(entity, df) for entity, df in silver.items()
    }
    return union_with_label("dataset", counts)


def sort_integrity_report(report: DataFrame) -> DataFrame:
    """Sort the integrity report by check name."""
    return report.orderBy("check_name")


def control_totals(lines: DataFrame, expected: Expected) -> DataFrame:
    """Return one row with the fact table's actual and expected distinct order count and revenue."""
    return lines.agg(
        count_distinct("order_id").alias("completed_order_count"),
        lit(expected.completed_orders)
        .cast("bigint")
        .alias("expected_completed_order_count"),
        gold.revenue(),
        lit(expected.net_sales)
        .cast(money.LINE_AMOUNT_TYPE)
        .alias("expected_net_sales_amount"),
    )


def revenue_totals(gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(dataset, net_sales_amount)`` for each Gold table. All totals should match."""
    total = F.sum("net_sales_amount").cast(_METRIC_TYPE).alias("net_sales_amount")
    totals = {
        name.removeprefix("gold_"): df.agg(total) for name, df in gold_tables.items()
    }
    return union_with_label("dataset", totals)


def audit_amounts(lines: DataFrame) -> DataFrame:
    """Count fact rows with incorrect amounts and sum rounding differences per month and currency.

    Matching totals can still all be wrong, so each amount is checked without rounding: it must be
    within half a cent of the exact product, with ties rounded away from zero.
    """
    return _audit_totals(lines.withColumns(_audit_measures()))


def audit_sales(silver: SalesTables) -> DataFrame:
    """Compute the fact table's :func:`audit_amounts` result from Silver, without join fan-out."""
    return _audit_totals(gold.sales_by_order(silver, **_audit_measures()))


def _audit_measures() -> dict[str, Column]:
    """Return the per-line expression for each audit metric."""
    amount = col("net_sales_amount")
    unrounded = money.unrounded_amount(
        col("quantity"), col("unit_price"), col("discount_pct")
    )
    error_away_from_zero = when(unrounded < 0, unrounded - amount).otherwise(
        amount - unrounded
    )
    is_correct = (error_away_from_zero > -_HALF_CENT) & (
        error_away_from_zero <= _HALF_CENT
    )
    return {
        "line_count": lit(1),
        "unpriced_lines": amount.isNull().cast("int"),
        "wrong_lines": (amount.isNotNull() & ~is_correct.eqNullSafe(True)).cast("int"),
        "net_sales_amount": amount,
        "rounding_gain": amount - unrounded,
    }


def _audit_totals(audit_df: DataFrame) -> DataFrame:
    return audit_df.groupBy(
        month_start("order_date").alias("order_month"), "currency"
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("line_count", "unpriced_lines", "wrong_lines")
        ),
        gold.revenue(),
        F.sum("rounding_gain").alias("rounding_gain"),
    )


def inventory(spark: SparkSession, namespace: Namespace = Namespace()) -> DataFrame:
    """Return each published ``dataset`` with its ``row_count`` and, for Gold, ``net_sales_amount``."""

    def summarize(name: str) -> DataFrame:
        amount = col("net_sales_amount") if name in gold.GOLD_DATASETS else lit(None)
        agg_exprs = count("*").alias("row_count"), money.total(amount).alias(
            "net_sales_amount"
        )
        return namespace.read(spark, name).agg(*agg_exprs)

    published = [name for name in DATASETS if namespace.is_published(spark, name)]
    return union_with_label("dataset", {name: summarize(name) for name in published})


def last_update(
    spark: SparkSession, namespace: Namespace = Namespace()
) -> RefreshReport | None:
    """Return the latest update report from the published datasets' storage folder."""
    storage, _generation, _table = namespace.location_of(
        spark, ORDERS.bronze_name
    ).rsplit("/", 2)
    return RunLog(Folder(spark, storage)).last()


def validate(
    spark: SparkSession,
    namespace: Namespace = Namespace(),
    expected: Expected = Expected(),
) -> DataFrame:
    """Run read-only checks on the published datasets, resolving them by catalog name.

    Returns 23 rows of ``(section, item, actual, expected, matches)``. If the last update did not
    succeed, the published integrity report is stale. Its rows then show that update's counts, or
    null if the checks never ran, and each stale dataset adds a mismatching row.
    """
    bronze = SalesTables.build(lambda entity: namespace.read(spark, entity.bronze_name))
    silver = SalesTables.build(lambda entity: namespace.read(spark, entity.silver_name))
    gold_tables = {name: namespace.read(spark, name) for name in gold.GOLD_DATASETS}

    report = last_update(spark, namespace)
    violations = col("violation_count")
    outcomes = report.outcomes if report else {}
    stale = {
        name: result.status
        for name, result in outcomes.items()
        if result.status != UPDATED
    }
    if INTEGRITY_DATASET in stale:
        counts = (
            when(col("check_name") == n, c) for n, c in report.failed_checks.items()
        )
        violations = coalesce(
            *counts, lit(0 if stale[INTEGRITY_DATASET] == FAILED else None)
        )

    control_checks = [
        struct(*_comparison(lit(item), col(item), col(f"expected_{item}")))
        for item in ("completed_order_count", "net_sales_amount")
    ]
    amount = col("net_sales_amount")
    # The unpartitioned window covers only the four totals.
    fact_total = F.max(when(col("dataset") == "sales_lines", amount)).over(
        Window.partitionBy()
    )
    sections = {
        "row_counts": row_counts(bronze, silver, expected).select(
            _comparison(col("dataset"), col("actual_count"), col("expected_count"))
        ),
        "integrity": namespace.read(spark, INTEGRITY_DATASET).select(
            _comparison(col("check_name"), violations, lit(0))
        ),
        "control_totals": control_totals(
            gold_tables[gold.FACT_DATASET], expected
        ).select(inline(array(*control_checks))),
        "revenue": revenue_totals(gold_tables).select(
            _comparison(col("dataset"), amount, fact_total)
        ),
    }
    if stale:
        stale_df = literal_rows(spark, stale.items(), "dataset string, outcome string")
        item = concat_ws(" ", "dataset", "outcome")
        sections["last_update"] = stale_df.select(_comparison(item, lit(1), lit(0)))
    matches = col("actual").eqNullSafe(col("expected"))
    return union_with_label("section", sections).withColumn("matches", matches)


def _comparison(item: Column, actual: Column, expected: Column) -> list[Column]:
    return [
        item.alias("item"),
        actual.cast(_METRIC_TYPE).alias("actual"),
        expected.cast(_METRIC_TYPE).alias("expected"),
    ]
