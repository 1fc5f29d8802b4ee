"""Silver layer: cleaned, typed, deduplicated records and their trusted subset.

Records are cleaned before deduplication, so formatting variants collapse into one row. Distinct
records that share a key are a conflict. Silver keeps every version and never resolves conflicts.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when, xxhash64

from tillbook.entities import ENTITIES, ORDERS, RESCUED_DATA_COLUMN, Entity, SalesTables
from tillbook.functions.dates import utc_date
from tillbook.operators.history import build_key_splitter
from tillbook.operators.keys import (
    aggregate_by_key,
    find_duplicate_keys,
    sole_versions,
    deduplicate,
)
from tillbook.operators.rules import Verdict, count_violations
from tillbook.operators.shaping import union_with_label, where_parsed
from tillbook.operators.sizing import spread, estimate_num_partitions
from tillbook.session import SMALL_SPLITS, defaults, run_in_parallel
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import materialize_with_count
from tillbook.sources.tables import NO_COMMIT, AppendTable, DatedTable, SnapshotTable

State = Mapping[str, int]

# Up to this many tasks, a full sort is faster than finding the duplicate keys first.
_FULL_SORT_MAX_TASKS = 4


class SilverTables:
    """The four Silver tables, stored for incremental loading.

    They are append-only, so a *state* (the latest commit per entity name) identifies an exact
    point-in-time snapshot. An empty state represents the tables before the first load.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._tables = {
            entity: AppendTable(folder / entity.silver_name) for entity in ENTITIES
        }
        self._tables[ORDERS] = order_table(folder / ORDERS.silver_name)

    def __getitem__(self, entity: Entity) -> AppendTable:
        return self._tables[entity]

    def absorb(self, batch: Mapping[Entity, DataFrame]) -> None:
        """Clean raw records and append the new ones, including any that violate rules."""
        run_in_parallel(
            self._spark, lambda e: self[e].add_unseen(e.clean(batch[e])), batch
        )

    def state(self) -> dict[str, int]:
        return {entity.name: self[entity].last_commit() for entity in ENTITIES}

    def read(self) -> SalesTables:
        return SalesTables.build(lambda entity: self[entity].read())

    def read_through(self, state: State) -> SalesTables:
        """Read the tables as of ``state``."""
        return SalesTables.build(
            lambda e: self[e].read_through(state.get(e.name, NO_COMMIT))
        )

    def read_after(self, state: State) -> SalesTables:
        """Read the rows appended since ``state``."""
        return SalesTables.build(
            lambda e: self[e].read_after(state.get(e.name, NO_COMMIT))
        )


def order_table(folder: Folder) -> DatedTable:
    """Return a cleaned orders table. Duplicates share a timestamp, so only its month is scanned."""
    schema = ORDERS.clean(
        folder.spark.read.schema(ORDERS.bronze_schema).parquet()
    ).schema
    return DatedTable(folder, schema, utc_date("order_timestamp"))


def silver_rows(entity: Entity, raw: DataFrame) -> DataFrame:
    """Clean and deduplicate raw records, keeping any that violate rules."""
    return deduplicate(entity.clean(raw))


def silver_rows_with_arrival(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return the Silver rows with their earliest ingestion time as ``arrived_at``."""
    cleaned_df = spread(entity.clean(raw, "ingested_at"), *entity.silver_columns)
    return cleaned_df.groupBy(*entity.silver_columns).agg(
        F.min("ingested_at").alias("arrived_at")
    )


def deduplicate_with_lineage(entity: Entity, cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate cleaned records, keeping the earliest lineage and breaking ties by file path."""
    earliest_lineage = F.min(struct("ingested_at", "source_file")).alias("origin")
    deduped_df = aggregate_by_key(cleaned_df, entity.silver_columns, earliest_lineage)
    return deduped_df.select(
        *entity.silver_columns, "origin.source_file", "origin.ingested_at"
    )


def trusted_rows(
    entity: Entity, raw: DataFrame, arrival: str | None = None
) -> DataFrame:
    """Return the Silver rows that pass every rule and have a unique key.

    These rows have no rescued data, so that column is dropped. ``arrival`` names an optional output
    column for each row's earliest ingestion time.

    For large tables, the first pass shuffles only key hashes. A record with a unique hash has no
    duplicates or conflicts, so it is validated without a shuffle.
    """
    if estimate_num_partitions(raw) <= _FULL_SORT_MAX_TASKS:
        return _valid_unconflicted_rows(entity, raw, arrival)
    hashed_df = raw.withColumn(
        "_key", xxhash64(*(entity.cleaned[name] for name in entity.key))
    )
    duplicate_keys, key_count = materialize_with_count(
        find_duplicate_keys(hashed_df, ["_key"])
    )
    duplicate_df, unique_df = build_key_splitter(
        "_key", duplicate_keys, count=key_count
    )(hashed_df)
    cleaned_df = entity.clean(
        unique_df, *([col("ingested_at").alias(arrival)] if arrival else [])
    )
    # The generator blocks pushdown of downstream filters, which would re-parse their columns.
    valid_rows = when(
        ~entity.breaks_a_rule,
        array(struct(*cleaned_df.drop(RESCUED_DATA_COLUMN).columns)),
    )
    return _valid_unconflicted_rows(entity, duplicate_df, arrival).unionByName(
        cleaned_df.select(inline(valid_rows))
    )


def _valid_unconflicted_rows(
    entity: Entity, raw: DataFrame, arrival: str | None
) -> DataFrame:
    agg_exprs = [F.min("ingested_at").alias(arrival)] if arrival else []
    value_cols = [name for name in entity.silver_columns if name not in entity.key]
    unique_df = sole_versions(
        entity.clean(raw, "ingested_at"), entity.key, value_cols, *agg_exprs
    )
    return unique_df.filter(~entity.breaks_a_rule).drop(RESCUED_DATA_COLUMN)


def rule_report(raw: SalesTables) -> DataFrame:
    """Return ``(dataset, rule, violation_count)`` for every rule of every Silver table."""

    def build_report(entity: Entity, df: DataFrame) -> DataFrame:
        # Only invalid rows are counted, so filter before deduplicating to reduce the shuffle.
        invalid_df = where_parsed(entity.clean(df), entity.breaks_a_rule).distinct()
        return count_violations(invalid_df, entity.rules)

    reports = {
        entity.silver_name: build_report(entity, df) for entity, df in raw.items()
    }
    return union_with_label("dataset", reports)


def publish_valid_tables(raw: SalesTables, output: Folder) -> dict[str, Verdict]:
    """Overwrite each Silver table whose new data passes every rule; leave the others unchanged."""

    def publish(candidate: tuple[Entity, DataFrame]) -> tuple[str, Verdict]:
        entity, df = candidate
        table = SnapshotTable(output / entity.silver_name)
        return entity.silver_name, table.commit_if_valid(df, entity.rules)

    with defaults(output.spark, SMALL_SPLITS):
        return dict(
            run_in_parallel(output.spark, publish, raw.map(silver_rows).items())
        )
