"""Row-level detail for rule and integrity violations, so they can be fixed at the source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    shiftright,
    upper,
)

from tillbook.entities import (
    ENTITIES,
    LINEAGE_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    Entity,
    SalesTables,
)
from tillbook.operators.history import lookup
from tillbook.operators.keys import (
    join_on,
    aggregate_by_key,
    find_duplicate_key_rows,
    find_duplicate_keys,
    group_by_high_cardinality,
    anti_join,
    has_multiple_values,
)
from tillbook.operators.rules import concat_matching_names
from tillbook.operators.shaping import stack, union_with_label, where_parsed
from tillbook.plans.integrity import FOREIGN_KEYS, ForeignKey
from tillbook.plans.silver import deduplicate_with_lineage, trusted_rows
from tillbook.session import run_in_parallel
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import SnapshotTable

# Unicode whitespace, control and format characters.
_INVISIBLE = r"[\p{Z}\p{Cc}\p{Cf}]"


def quarantine(raw: SalesTables, output: Folder) -> DataFrame:
    """Write ``trusted_<entity>`` and ``quarantined_<entity>``, and return the quarantined rows.

    Quarantine is an anti-join against the stored trusted table, so each Silver row lands in just one.
    """

    def split_and_write(entity: Entity) -> tuple[str, DataFrame]:
        raw_df = raw.of(entity)
        trusted_table = SnapshotTable(output / f"trusted_{entity.name}")
        trusted_df = trusted_table.commit(trusted_rows(entity, raw_df))
        quarantine_table = SnapshotTable(output / f"quarantined_{entity.name}")
        quarantined_df = quarantine_table.commit(
            find_quarantined_rows(entity, raw_df, trusted_df)
        )
        return entity.name, quarantined_df.select(
            *entity.uniform_key, "reasons", *LINEAGE_COLUMNS
        )

    return union_with_label(
        "entity", dict(run_in_parallel(output.spark, split_and_write, ENTITIES))
    )


def find_quarantined_rows(
    entity: Entity, raw: DataFrame, trusted_df: DataFrame
) -> DataFrame:
    """Return Silver rows whose key is not in ``trusted_df``, with lineage and ``reasons``."""
    untrusted_df = join_on(
        entity.clean(raw, *LINEAGE_COLUMNS), trusted_df, entity.key, "left_anti"
    )
    deduped_df = materialize(deduplicate_with_lineage(entity, untrusted_df))
    reasons = {rule.name: rule.broken for rule in entity.rules}
    reasons["conflicting_key"] = col("version_count").isNotNull()
    joined_df = join_on(
        deduped_df,
        find_duplicate_keys(deduped_df, entity.key),
        entity.key,
        "left",
        nulls_match=True,
    )
    return joined_df.select(
        *deduped_df.columns, concat_matching_names(reasons).alias("reasons")
    )


def conflicts(entity: Entity, raw: DataFrame) -> DataFrame:
    """Find keys with multiple Silver rows and list the columns that differ."""
    candidates_df = find_duplicate_key_rows(entity.clean(raw), entity.key).distinct()
    diff_flags = {
        name: has_multiple_values(name)
        for name in entity.silver_columns
        if name not in entity.key
    }
    version_counts = aggregate_by_key(
        candidates_df,
        entity.key,
        count("*").alias("version_count"),
        concat_matching_names(diff_flags, alphabetical=False).alias(
            "differing_columns"
        ),
    )
    conflicts_df = version_counts.filter("version_count > 1")
    return conflicts_df.select(
        *entity.uniform_key, "version_count", "differing_columns"
    )


def missing_parents(raw: SalesTables) -> DataFrame:
    """Find orphaned foreign keys and when each was first ingested.

    Orphans are detected from the ID columns alone, so only their rows need full deduplication.
    """

    def find_orphans(fk: ForeignKey) -> DataFrame:
        child_df = fk.child.clean(raw.of(fk.child), "ingested_at")
        parent_df = fk.parent.clean(raw.of(fk.parent))
        key_dfs = [
            child_df.select(fk.column, lit(False).alias("known")),
            parent_df.select(fk.column, isnotnull(fk.column).alias("known")),
        ]
        ids = stack(key_dfs).groupBy(fk.column).agg(bool_or("known").alias("known"))
        return (
            lookup(child_df, fk.column, materialize(ids.filter("NOT known")))
            .groupBy(*fk.child.silver_columns)
            .agg(F.min("ingested_at").alias("arrived_at"))
            .groupBy(col(fk.column).alias("missing_id"))
            .agg(
                count("*").alias("child_rows"),
                F.min("arrived_at").alias("waiting_since"),
            )
        )

    return _per_foreign_key(find_orphans)


def find_parent_near_matches(raw: SalesTables) -> DataFrame:
    """Find missing parent IDs that match an existing ID, ignoring case and invisible characters.

    ``candidate_ids`` is the number of matches, and ``likely_id`` is the first in byte order.
    """

    def normalize_id(column: str) -> Column:
        return nullif(upper(regexp_replace(column, _INVISIBLE, "")), lit("")).alias(
            "loose"
        )

    def get_parent_ids(fk: ForeignKey) -> DataFrame:
        parent_df = fk.parent.clean(raw.of(fk.parent))
        return parent_df.select(
            normalize_id(fk.column), col(fk.column).alias("parent_id")
        )

    missing_df = missing_parents(raw).drop("waiting_since")
    missing_df = materialize(missing_df.select("*", normalize_id("missing_id")))
    join_keys = ["check_name", "loose"]
    matches_df = lookup(
        _per_foreign_key(get_parent_ids), join_keys, missing_df
    ).distinct()
    agg_exprs = F.min("parent_id").alias("likely_id"), count("*").alias("candidate_ids")
    return join_on(
        missing_df, aggregate_by_key(matches_df, join_keys, *agg_exprs), join_keys
    ).drop("loose")


def orders_without_lines(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return orders that have no order lines, with their earliest ingestion time."""
    orders = ORDERS.clean(raw_orders, "ingested_at")
    # Few orders lack lines, so deduplicate after the anti-join rather than before.
    return (
        anti_join(orders, ORDER_ITEMS.clean(raw_lines), "order_id")
        .groupBy(*ORDERS.silver_columns)
        .agg(F.min("ingested_at").alias("waiting_since"))
        .select(*ORDERS.fields, "waiting_since")
    )


def line_gaps(raw_lines: DataFrame) -> DataFrame:
    """Find orders whose valid line numbers are not a contiguous sequence starting at 1.

    The integrity checks require only one line per order, so they miss partially loaded orders.
    """
    line_number = col("line_number")
    valid_df = where_parsed(
        ORDER_ITEMS.clean(raw_lines), (col("order_id") != "") & (line_number > 0)
    )
    # Pack line numbers into 64-bit bitmaps: most orders need one row, and huge ones span many.
    bucketed_df = valid_df.select(
        "order_id", line_number, shiftright(line_number, 6).alias("word")
    )
    distinct_line_count = bit_count(bit_or(expr("shiftleft(1L, line_number % 64)")))
    return (
        group_by_high_cardinality(bucketed_df, "order_id", "word")
        .agg(distinct_line_count.alias("lines"), F.max(line_number).alias("last"))
        .groupBy("order_id")
        .agg(F.sum("lines").alias("delivered_lines"), F.max("last").alias("last_line"))
        .withColumn("missing_lines", col("last_line") - col("delivered_lines"))
        .filter("missing_lines > 0")
    )


def _per_foreign_key(build_df: Callable[[ForeignKey], DataFrame]) -> DataFrame:
    return union_with_label(
        "check_name", {fk.check_name: build_df(fk) for fk in FOREIGN_KEYS}
    )
