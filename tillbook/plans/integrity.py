"""The nine Silver integrity checks: key uniqueness, foreign keys, order completeness, chronology.

Eight are derived from counting each key's occurrences as a primary key and as a foreign key. This
takes one aggregation and no joins, so a hot key is reduced to one row per task before the shuffle.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
    SalesTables,
)
from tillbook.operators.history import narrow, build_key_splitter
from tillbook.operators.precedence import InequalityJoin, prepare_inequality_join
from tillbook.operators.rules import Rule, Verdict, one_of
from tillbook.operators.shaping import stack
from tillbook.plans.silver import silver_rows
from tillbook.session import run_in_parallel, literal_rows
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import SnapshotTable


class ForeignKey(NamedTuple):
    """A constraint that every ``child`` row matches a ``parent`` row on ``column``."""

    check_name: str
    child: Entity
    parent: Entity
    column: str


FOREIGN_KEYS = (
    ForeignKey("orders_without_customers", ORDERS, CUSTOMERS, "customer_id"),
    ForeignKey("lines_without_orders", ORDER_ITEMS, ORDERS, "order_id"),
    ForeignKey("lines_without_products", ORDER_ITEMS, PRODUCTS, "product_id"),
)
COMPLETENESS = ForeignKey("orders_without_lines", ORDERS, ORDER_ITEMS, "order_id")
CHRONOLOGY_CHECK = "orders_before_customer_creation"
DUPLICATE_CHECKS = {
    CUSTOMERS: "duplicate_customer_keys",
    PRODUCTS: "duplicate_product_keys",
    ORDERS: "duplicate_order_keys",
    ORDER_ITEMS: "duplicate_order_line_keys",
}
# Every column the checks read, across all tables.
CHECKED_COLUMNS = {
    *ORDER_ITEMS.key,
    "customer_id",
    "product_id",
    "order_timestamp",
    "created_at",
}

INTEGRITY_DATASET = "silver_integrity_checks"
INTEGRITY_SCHEMA = "check_name string, violation_count bigint"
INTEGRITY_RULES = (Rule("no_integrity_violations", "violation_count", one_of(0)),)


def integrity_checks(silver: SalesTables) -> DataFrame:
    """Return exactly nine ``(check_name, violation_count)`` rows.

    Duplicate checks count keys, using null-safe equality. Foreign key checks count unmatched rows,
    and a null id never matches. The chronology check counts pairs of order and customer rows.
    """
    return stack(check(silver) for check in (_key_checks, _chronology_check))


def clean_for_checks(raw: SalesTables) -> SalesTables:
    """Build the Silver inputs for the checks so that each raw table is read and cleaned once."""
    silver = raw.map(silver_rows)
    reused_dfs = [
        silver.customers.select("customer_id", "created_at"),
        silver.orders.select("order_id", "customer_id", "order_timestamp"),
    ]
    customers, orders = run_in_parallel(
        silver.orders.sparkSession, materialize, reused_dfs
    )
    return silver._replace(customers=customers, orders=orders)


def violations_by_check(silver: SalesTables) -> dict[str, int]:
    """Return the nine :func:`integrity_checks` counts, keyed by check name."""
    return dict(violations_by_part(silver))


def violations_by_part(silver: SalesTables, *parts: str) -> list[Row]:
    """Return the sorted :func:`integrity_checks` rows, with an extra count for each of ``parts``.

    Each part names a boolean column in all four tables. Its count is the result of the check on
    only the rows where that column is true. All counts are computed in the same pass.
    """
    spark = silver.orders.sparkSession
    checks = (_key_checks, _chronology_check)
    key_rows, chronology_rows = run_in_parallel(
        spark, lambda check: check(silver, *parts).collect(), checks
    )
    return sorted(key_rows + chronology_rows)


def check_and_store(
    silver: SalesTables,
    table: SnapshotTable,
    metadata: dict | None = None,
    affected: SalesTables | None = None,
) -> tuple[dict[str, int], Verdict]:
    """Run the checks and overwrite the stored report only if there are no violations.

    The nine counts are always returned, since they matter most when the report is rejected.
    If the ``affected`` rows from :func:`select_affected_rows` pass, the full check is skipped.
    """
    counts = violations_by_check(affected or silver)
    if affected and any(counts.values()):
        counts = violations_by_check(silver)
    report = literal_rows(table.folder.spark, counts.items(), INTEGRITY_SCHEMA)
    return counts, table.commit_if_valid(report, INTEGRITY_RULES, metadata)


def select_affected_rows(silver: SalesTables, added: SalesTables) -> SalesTables:
    """Select the ``added`` rows, the full orders they affect, and every version of their parents.

    If Silver has no null ids and passed the checks before these rows arrived, it passes now if and
    only if this subset does. A few extra full orders and parents may be included, which does not
    change the result. Selecting the subset scans each table once.
    """
    return select_full_orders(
        silver, [added.orders, added.order_items], added.customers, added.products
    )


def select_full_orders(
    silver: SalesTables,
    order_keys: list[DataFrame],
    customer_keys: DataFrame,
    product_keys: DataFrame,
) -> SalesTables:
    """Materialize all rows for at least the given ids, and every version of those orders' parents.

    Headers and lines use the same key filter, so false-positive orders are also selected in full.
    """

    def load_parents(lookup_args: tuple) -> DataFrame:
        return materialize(narrow(*lookup_args))

    spark = silver.orders.sparkSession
    split_by_key = build_key_splitter("order_id", *order_keys)
    matched = [split_by_key(df)[0] for df in (silver.orders, silver.order_items)]
    headers, lines = run_in_parallel(spark, materialize, matched)
    lookups = [
        (silver.customers, "customer_id", customer_keys, headers),
        (silver.products, "product_id", product_keys, lines),
    ]
    return SalesTables(*run_in_parallel(spark, load_parents, lookups), headers, lines)


def premature_orders(orders: DataFrame, customers: DataFrame) -> InequalityJoin:
    """Prepare a join of each order to its customer's rows created strictly after the order."""
    return prepare_inequality_join(
        orders, customers, "customer_id", "order_timestamp", "created_at"
    )


def _chronology_check(silver: SalesTables, *parts: str) -> DataFrame:
    aliases = {part: f"customer_{part}" for part in parts}
    violations = premature_orders(
        silver.orders, silver.customers.withColumnsRenamed(aliases)
    )
    pair_counts = {"violation_count": col("pairs")} | {
        part: when(col(part) & col(alias), col("pairs"))
        for part, alias in aliases.items()
    }
    counts = {
        scope: {CHRONOLOGY_CHECK: F.sum(count)} for scope, count in pair_counts.items()
    }
    return _build_report(violations.counts(parts, list(aliases.values())), counts)


def _key_checks(silver: SalesTables, *parts: str) -> DataFrame:
    key_refs = stack(
        _explode_key_references(entity, df, *parts) for entity, df in silver.items()
    )
    scopes = {"violation_count": lit(True)} | {part: col(part) for part in parts}
    roles = {"owners": col("is_own"), "referrers": ~col("is_own")}
    key_counts = key_refs.groupBy("kind", "key_id", "line_number").agg(
        *(
            count_if(scopes[s] & roles[r]).alias(f"{s}_{r}")
            for s in scopes
            for r in roles
        )
    )
    counts = {s: _key_violations(*(col(f"{s}_{r}") for r in roles)) for s in scopes}
    return _build_report(key_counts, counts)


def _key_violations(pk_count: Column, fk_count: Column) -> dict[str, Column]:
    is_null_key = isnull("key_id")
    orphan_count = when((pk_count == 0) | is_null_key, fk_count)
    unreferenced_count = when((fk_count == 0) | is_null_key, pk_count)
    duplicate_flag = when(pk_count > 1, 1)

    def sum_violations(entity: Entity, violations: Column) -> Column:
        return F.sum(when(col("kind") == ENTITIES.index(entity), violations))

    return {
        **{
            name: sum_violations(entity, duplicate_flag)
            for entity, name in DUPLICATE_CHECKS.items()
        },
        **{
            fk.check_name: sum_violations(fk.parent, orphan_count)
            for fk in FOREIGN_KEYS
        },
        COMPLETENESS.check_name: sum_violations(ORDERS, unreferenced_count),
    }


def _explode_key_references(
    entity: Entity, df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Explode each row into its primary and foreign keys, tagged with the key's entity ``kind``."""

    def build_key_struct(target: Entity) -> Column:
        entity_index = lit(ENTITIES.index(target))
        is_primary_key = lit(target is entity)
        return struct(
            entity_index.alias("kind"),
            *target.uniform_key,
            is_primary_key.alias("is_own"),
        )

    targets = [entity, *(fk.parent for fk in FOREIGN_KEYS if fk.child is entity)]
    return df.select(inline(array(*map(build_key_struct, targets))), *extra_columns)


def _build_report(
    df: DataFrame, counts: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Build one row per check from aggregates keyed by output column, then by check name."""

    def build_check_struct(name: str) -> Column:
        count_columns = (
            coalesce(counts[scope][name], lit(0)).alias(scope) for scope in counts
        )
        return struct(lit(name).alias("check_name"), *count_columns)

    checks = array(*map(build_check_struct, counts["violation_count"]))
    return df.agg(checks.alias("checks")).select(inline("checks"))
