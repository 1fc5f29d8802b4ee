"""Streaming data quality monitors that surface issues in raw records before an update fails.

Each monitor updates a stored table after every micro-batch. Late records are never dropped, and
results do not depend on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    window,
    xxhash64,
)

from tillbook.entities import CANCELLED, ORDER_ITEMS, ORDERS, Entity
from tillbook.functions.dates import seconds_between, utc_date
from tillbook.operators.history import lookup, narrow, find_duplicate_candidates
from tillbook.operators.keys import (
    join_on,
    find_duplicate_keys,
    group_by_high_cardinality,
)
from tillbook.operators.ordered import top_n_per_group
from tillbook.operators.rules import violation_counts
from tillbook.operators.shaping import where_parsed
from tillbook.plans.silver import order_table
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import materialize, release
from tillbook.sources.tables import DELETED, AppendTable, KeyedTable
from tillbook.streaming.runner import run_available


def monitor_rules(entity: Entity, raw_stream: DataFrame, output: Folder) -> KeyedTable:
    """Count checked and failed records per UTC load date and rule, including duplicates."""
    key = ["load_date", "rule"]
    records = entity.clean(raw_stream, utc_date("ingested_at").alias("load_date"))

    def count_violations(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("load_date")
            .agg(count("*").alias("checked_records"), *violation_counts(entity.rules))
            .unpivot(["load_date", "checked_records"], None, "rule", "failed_records")
            .select(*key, "checked_records", "failed_records")
        )

    def add_failure_rate(counts: DataFrame) -> DataFrame:
        return counts.withColumn(
            "failure_rate", col("failed_records") / col("checked_records")
        )

    schema = add_failure_rate(count_violations(records)).schema
    metrics = KeyedTable(output / f"{entity.name}_rule_metrics", key, schema)

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        metrics.upsert(
            add_failure_rate(_add_stored_counts(count_violations(batch_df), metrics)),
            batch_id,
        )

    run_available(records, metrics, upsert_metrics)
    return metrics


def monitor_conflicts(
    entity: Entity, raw_stream: DataFrame, output: Folder
) -> KeyedTable:
    """Alert on each key with conflicting versions, in the batch that delivers its second version."""
    key = list(entity.key)
    records = entity.clean(raw_stream, "ingested_at")
    folder = output / f"{entity.name}_conflicts"
    version_log = AppendTable(folder / "_versions", records.schema)
    alerts = KeyedTable(folder, key, _conflicts(version_log.read(), key).schema)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_versions = version_log.commit(_versions(batch_df), batch_id)
        # The filter keeps all versions of a key or none, so a false positive only repeats its alert.
        key_hash = xxhash64(*key).alias("_key")
        candidates = narrow(
            version_log.read().select("*", key_hash),
            "_key",
            batch_versions.select(key_hash),
        )
        history = materialize(find_duplicate_candidates(candidates.drop("_key"), key))
        alerts.upsert(_conflicts(history, key), batch_id)
        release(history)

    run_available(records, alerts, upsert_alerts)
    return alerts


def monitor_completeness(
    order_stream: DataFrame,
    line_stream: DataFrame,
    output: Folder,
    max_lag_hours: int = 12,
) -> KeyedTable:
    """Track orders whose header or lines are missing, or arrived over ``max_lag_hours`` apart.

    An entry is updated or deleted when the missing header or lines arrive, however late.
    """

    def select_arrivals(
        entity: Entity, stream: DataFrame, timestamp_col: str
    ) -> DataFrame:
        return stream.select(
            entity.cleaned["order_id"], col("ingested_at").alias(timestamp_col)
        )

    headers = select_arrivals(ORDERS, order_stream, "header_at")
    lines = select_arrivals(ORDER_ITEMS, line_stream, "first_line_at")
    arrivals = headers.unionByName(lines, allowMissingColumns=True).filter(
        col("order_id") != ""
    )
    folder = output / "incomplete_orders"
    arrival_log = AppendTable(folder / "_arrivals", arrivals.schema)
    incomplete_orders = KeyedTable(
        folder,
        ["order_id"],
        _classify_completeness(arrival_log.read(), max_lag_hours).schema,
    )

    def upsert_incomplete_orders(batch_df: DataFrame, batch_id: int) -> None:
        batch_arrivals = arrival_log.commit(_first_arrivals(batch_df), batch_id)
        existing = incomplete_orders.lookup("order_id", batch_arrivals).selectExpr(
            "order_id", "true AS is_listed"
        )
        changes = (
            _classify_completeness(
                lookup(arrival_log.read(), "order_id", batch_arrivals), max_lag_hours
            )
            .withColumn(DELETED, isnull("problem"))
            .join(existing, "order_id", "left")
            .filter(~col(DELETED) | col("is_listed"))
        )
        incomplete_orders.upsert(changes.drop("is_listed"), batch_id)

    run_available(arrivals, incomplete_orders, upsert_incomplete_orders)
    return incomplete_orders


def monitor_order_rates(
    order_stream: DataFrame,
    output: Folder,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> KeyedTable:
    """Count distinct valid order records, total and cancelled, per channel and sliding window."""
    key = ["window_start", "sales_channel"]
    valid_orders = where_parsed(ORDERS.clean(order_stream), ~ORDERS.breaks_a_rule)

    def count_orders(orders: DataFrame) -> DataFrame:
        return (
            orders.withColumn(
                "window_start",
                window("order_timestamp", window_duration, slide_duration)["start"],
            )
            .groupBy(*key)
            .agg(
                count("*").alias("order_rows"),
                count_if(col("order_status") == CANCELLED).alias("cancelled_rows"),
            )
        )

    rates = KeyedTable(output / "order_rates", key, count_orders(valid_orders).schema)
    seen_orders = order_table(rates.folder / "_orders")

    def upsert_rates(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplication scans the batch several times, so materialize it to avoid reparsing.
        orders = materialize(batch_df)
        rates.upsert(
            _add_stored_counts(
                count_orders(seen_orders.add_unseen(orders, batch_id)), rates
            ),
            batch_id,
        )
        release(orders)

    run_available(valid_orders, rates, upsert_rates)
    return rates


def _add_stored_counts(counts: DataFrame, table: KeyedTable) -> DataFrame:
    """Add the table's stored counts to the batch counts with the same key."""
    count_cols = counts.drop(*table.key).columns
    stored = table.read().select(*table.key, struct(*count_cols).alias("stored"))
    totals = {
        name: col(name) + coalesce(f"stored.{name}", lit(0)) for name in count_cols
    }
    return counts.join(stored, table.key, "left").withColumns(totals).drop("stored")


def _versions(sightings: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest ``ingested_at`` for each."""
    record_cols = sightings.drop("ingested_at").columns
    return group_by_high_cardinality(sightings, *record_cols).agg(
        F.min("ingested_at").alias("ingested_at")
    )


def _conflicts(sightings: DataFrame, key: list[str]) -> DataFrame:
    """Return keys with multiple versions and the arrival times of their first two versions."""
    versions = _versions(sightings)
    conflicting_versions = join_on(
        versions, find_duplicate_keys(versions, key), key, nulls_match=True
    )
    return (
        top_n_per_group(conflicting_versions, key, [col("ingested_at")], 2, "place")
        .groupBy(*key, "version_count")
        .agg(
            F.min("ingested_at").alias("first_seen_at"),
            F.max("ingested_at").alias("conflict_at"),
        )
    )


def _first_arrivals(arrivals: DataFrame) -> DataFrame:
    min_timestamps = (
        F.min(name).alias(name) for name in ("header_at", "first_line_at")
    )
    return arrivals.groupBy("order_id").agg(*min_timestamps)


def _classify_completeness(arrivals: DataFrame, max_lag_hours: int) -> DataFrame:
    """Set each order's ``problem``; null if header and first line arrived within the allowed lag."""
    header_lag = seconds_between("first_line_at", "header_at")
    max_lag_seconds = max_lag_hours * 3600
    problem = (
        when(isnull("header_at"), "no_header")
        .when(isnull("first_line_at"), "no_lines")
        .when(header_lag > max_lag_seconds, "late_header")
        .when(header_lag < -max_lag_seconds, "late_lines")
    )
    orders = _first_arrivals(arrivals)
    return orders.select(
        "order_id", problem.alias("problem"), "header_at", "first_line_at"
    )
