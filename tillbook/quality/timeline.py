"""Nightly load history: the volume of each load and the integrity check results after it."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    struct,
)

from tillbook.entities import LINEAGE_COLUMNS, Entity, SalesTables
from tillbook.functions.dates import utc_date
from tillbook.operators.days import (
    fill_missing_days,
    materialize_with_date_span,
    with_weekday_median,
)
from tillbook.operators.history import find_duplicate_candidates
from tillbook.operators.ordered import top_n_per_group
from tillbook.operators.shaping import stack, union_with_label
from tillbook.plans.integrity import (
    CHRONOLOGY_CHECK,
    COMPLETENESS,
    DUPLICATE_CHECKS,
    FOREIGN_KEYS,
    ForeignKey,
    premature_orders,
)
from tillbook.plans.silver import silver_rows_with_arrival
from tillbook.session import run_in_parallel
from tillbook.sources.scratch import materialize

_CHECKED_COLUMNS = {
    "customer_id",
    "product_id",
    "order_id",
    "line_number",
    "created_at",
    "order_timestamp",
}


def load_volumes(
    raw: SalesTables, weeks: int = 4, as_of: date | None = None
) -> DataFrame:
    """Count files and records per entity for every UTC day from the first load to the last.

    ``is_short`` flags days with less than half the median record count for that weekday, since no
    rule or check can detect a missing export. The date range extends to ``as_of``, if that is
    later, which reveals when all exports have stopped at once.
    """
    lineage = union_with_label(
        "entity", {e.name: df.select(*LINEAGE_COLUMNS) for e, df in raw.items()}
    )
    volumes = lineage.groupBy(utc_date("ingested_at").alias("load_date"), "entity").agg(
        count_distinct("source_file").alias("file_count"),
        F.count("*").alias("record_count"),
    )
    loads, first_date, last_date = materialize_with_date_span(volumes, "load_date")
    daily = fill_missing_days(
        loads, ["entity"], "load_date", first_date, greatest(last_date, lit(as_of))
    )
    daily = with_weekday_median(
        daily, ["entity"], "load_date", "record_count", weeks, "usual_count"
    )
    is_short = (2 * col("record_count") < col("usual_count")).eqNullSafe(True)
    return daily.withColumn("is_short", is_short)


def integrity_by_load_day(raw: SalesTables) -> DataFrame:
    """Return each check's violation count per UTC load day and its change since the previous load.

    A violation starts on the day the last row involved arrives. An orphan violation ends on the day
    the matching row arrives. One pass therefore converts the history to daily deltas, and a running
    sum over the dates gives each day's count without rerunning the checks for every load.
    """
    spark = raw.orders.sparkSession
    tables = SalesTables(
        *run_in_parallel(spark, materialize, raw.map(_with_first_load_day))
    )
    deltas = {
        **{
            DUPLICATE_CHECKS[entity]: _conflict_deltas(entity, df)
            for entity, df in tables.items()
        },
        **{
            fk.check_name: _orphan_deltas(fk, tables)
            for fk in (*FOREIGN_KEYS, COMPLETENESS)
        },
        CHRONOLOGY_CHECK: _chronology_deltas(tables),
    }
    load_days = stack(df.select(utc_date("ingested_at").alias("day")) for df in raw)
    check_names = explode(array(*map(lit, deltas))).alias("check_name")
    zero_deltas = load_days.distinct().select(
        check_names, *_delta_columns(col("day"), lit(0))
    )
    running_window = Window.partitionBy("check_name").orderBy("load_date")
    return (
        stack([union_with_label("check_name", deltas), zero_deltas])
        .groupBy(col("day").alias("load_date"), "check_name")
        .agg(F.sum("change").alias("count_change"))
        .withColumn("violation_count", F.sum("count_change").over(running_window))
        .select("load_date", "check_name", "violation_count", "count_change")
    )


def _with_first_load_day(entity: Entity, raw: DataFrame) -> DataFrame:
    checked_columns = [name for name in entity.fields if name in _CHECKED_COLUMNS]
    return silver_rows_with_arrival(entity, raw).select(
        *checked_columns, utc_date("arrived_at").alias("day")
    )


def _conflict_deltas(entity: Entity, df: DataFrame) -> DataFrame:
    """Count a key as conflicting from the day its second version arrives."""
    versions = find_duplicate_candidates(df, entity.key)
    first_two = top_n_per_group(versions, entity.key, [col("day")], 2, "version")
    return first_two.filter("version = 2").select(_delta_columns(col("day"), lit(1)))


def _orphan_deltas(fk: ForeignKey, tables: SalesTables) -> DataFrame:
    """Count a child row as an orphan from its arrival until its first matching parent arrives."""
    parents = (
        tables.of(fk.parent).groupBy(fk.column).agg(F.min("day").alias("partner_day"))
    )
    # Pre-aggregate to at most one row per key and day to avoid join skew.
    children = tables.of(fk.child).groupBy(fk.column, "day").count()
    day = col("day")
    parent_day = col("partner_day")
    count = col("count")
    opened = struct(_delta_columns(day, count))
    resolved = struct(_delta_columns(parent_day, -count))
    return (
        children.join(parents, fk.column, "left")
        .filter(parent_day.isNull() | (parent_day > day))
        .select(inline(array(opened, resolved)))
        .filter(day.isNotNull())
    )


def _chronology_deltas(tables: SalesTables) -> DataFrame:
    """Count an order that predates its customer as a violation once both rows have arrived."""
    customers = tables.customers.withColumnRenamed("day", "customer_day")
    counts = premature_orders(tables.orders, customers).counts(
        ["day"], ["customer_day"]
    )
    return counts.select(_delta_columns(greatest("day", "customer_day"), col("pairs")))


def _delta_columns(day: Column, delta: Column) -> list[Column]:
    return [day.alias("day"), delta.alias("change")]
