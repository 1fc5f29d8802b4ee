"""Validate a batch before ingestion, since a bad record in Bronze requires a full refresh."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit

from tillbook.entities import ENTITIES, Entity, SalesTables
from tillbook.operators.shaping import stack
from tillbook.operators.sizing import spread
from tillbook.plans.integrity import (
    CHECKED_COLUMNS,
    INTEGRITY_DATASET,
    violations_by_part,
)
from tillbook.plans.warehouse import Warehouse
from tillbook.session import run_in_parallel, literal_rows
from tillbook.sources.catalog import Namespace
from tillbook.sources.csv_files import landing_folder
from tillbook.sources.folders import Folder
from tillbook.sources.generations import list_generations
from tillbook.sources.scratch import materialize_with_metrics, release

_STORED = "is_stored"
_SCHEMA = (
    "dataset string, check_name string, current_count bigint, projected_count bigint,"
    " passes boolean"
)


class PreflightResult(NamedTuple):
    """One ``checks`` row for each of the 26 rules and 9 integrity checks, and whether all pass."""

    checks: DataFrame
    would_succeed: bool


def run_preflight(
    spark: SparkSession, source: str, storage: str, namespace: Namespace = Namespace()
) -> PreflightResult:
    """Count the current violations in Bronze and the projected violations after the next update.

    Takes the same arguments as :func:`refresh`, but modifies no dataset, checkpoint or source file.
    The nine integrity checks run even if row rules fail, so a single run reports every problem.
    """
    landing = landing_folder(spark, source)
    root = Folder(spark, storage).absolute()
    # No generation exists before the first update, so fall back to root, where tables read as empty.
    bronze = Warehouse(next(iter(list_generations(root)), root), namespace).bronze
    stored = SalesTables.build(lambda entity: bronze[entity].read())
    pending = run_in_parallel(
        spark, lambda entity: bronze[entity].pending(landing), ENTITIES
    )
    rows = _count_violations(stored, SalesTables(*pending))
    release(*pending)
    checks = literal_rows(spark, [(*row, not row[-1]) for row in rows], _SCHEMA)
    return PreflightResult(checks, not any(projected for *_, projected in rows))


def _count_violations(
    stored: SalesTables, pending: SalesTables
) -> list[tuple[str, str, int, int]]:
    """Count violations of each dataset's rules and checks, without and with the pending records."""
    results = run_in_parallel(
        stored.orders.sparkSession,
        lambda e: _evaluate_entity(e, stored.of(e), pending.of(e)),
        ENTITIES,
    )
    tables = SalesTables(*(df for df, _ in results))
    checks = violations_by_part(tables, _STORED)
    release(*tables)
    return [
        *(row for _, rule_counts in results for row in rule_counts),
        *(
            (INTEGRITY_DATASET, name, current, projected)
            for name, projected, current in checks
        ),
    ]


def _evaluate_entity(
    entity: Entity, stored: DataFrame, pending: DataFrame
) -> tuple[DataFrame, list[tuple]]:
    """Return deduplicated integrity check input, and each rule's current and projected counts.

    Each record is cleaned once and flagged as stored if any of its occurrences is in ``stored``.
    """
    columns = entity.silver_columns
    is_stored = col(_STORED)
    cleaned = stack(
        entity.clean(raw, lit(raw is stored).alias(_STORED))
        for raw in (stored, pending)
    )
    deduplicated = (
        spread(cleaned, *columns)
        .groupBy(*columns)
        .agg(bool_or(is_stored).alias(_STORED))
    )
    checked_columns = [name for name in columns if name in CHECKED_COLUMNS]
    violation_flags = {rule.name: rule.broken for rule in entity.rules}
    materialized, counts = materialize_with_metrics(
        deduplicated.withColumns(violation_flags).select(
            *checked_columns, _STORED, *violation_flags
        ),
        **{
            f"stored_{name}": count_if(is_stored & col(name))
            for name in violation_flags
        },
        **{name: count_if(name) for name in violation_flags},
    )
    return materialized, [
        (entity.silver_name, n, counts[f"stored_{n}"], counts[n])
        for n in violation_flags
    ]
