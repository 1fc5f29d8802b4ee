"""Skew-tolerant ranks, lags and running totals that never process a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillbook.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based rank in ``rank_col``.

    Spark applies a small ``row_number`` limit within each task before the shuffle, so even a skewed
    group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    **amounts: Column,
) -> DataFrame:
    """Add the cumulative sum of each amount within its group, including the current row.

    Rows are split into evenly sized range partitions. Each is summed in its own task, then offset
    by the totals of the preceding partitions. ``order_by`` must have no ties within a group, and
    ``group_cols`` must contain no nulls.
    """
    partitioned = _range_partition(df, [*group_cols, *order_by])
    partition_cols = [*group_cols, "_slice"]
    local_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # This window processes only one row per range partition.
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *partition_cols,
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in amounts
            ),
        )
    )
    local_sums = {
        name: F.sum(amount).over(local_window) for name, amount in amounts.items()
    }
    adjusted_sums = {
        name: col(name) + coalesce(f"_before_{name}", lit(0)) for name in amounts
    }
    totals = (
        partitioned.withColumns(local_sums)
        .join(offsets, partition_cols)
        .withColumns(adjusted_sums)
    )
    return totals.select(*df.columns, *amounts)


def with_predecessor(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the previous row's ``order_by`` columns, or null for the first row.

    Rows are split into evenly sized range partitions, and the first row of each takes its value
    from the last row of the previous partition. ``order_by`` must have no ties.
    """
    partitioned = _range_partition(df, order_by)
    sort_key = struct(*order_by)
    local_lag = lag(sort_key).over(Window.partitionBy("_slice").orderBy(*order_by))
    # This window processes only one row per range partition.
    prev_partition_max = lag(F.max(sort_key)).over(Window.orderBy("_slice"))
    boundaries = partitioned.groupBy("_slice").agg(prev_partition_max.alias("_across"))
    return (
        partitioned.withColumn("_within", local_lag)
        .join(boundaries, "_slice")
        .select(*df.columns, coalesce("_within", "_across").alias(output_col))
    )


def quantile_scores(df: DataFrame, levels: int, **measures: Column) -> DataFrame:
    """Add a score from 1 to ``levels`` per measure, based on the exact fraction of rows with lower values.

    Ties get the same score. Only each score's lower bound is collected and applied as a literal,
    which avoids joining rows to their ranks. ``df`` is read twice.
    """
    decimal_cols = [
        measure.cast("decimal(38,2)").alias(name) for name, measure in measures.items()
    ]
    frequencies = (
        df.unpivot([], decimal_cols, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    cumulative_counts = running_totals(
        frequencies, ["measure"], [col("value")], through=col("count")
    )
    rows_below = col("through") - col("count")
    score = 1 + call_function("div", levels * rows_below, lit(max(df.count(), 1)))
    thresholds = (
        cumulative_counts.groupBy("measure", score.alias("score"))
        .agg(F.min("value"))
        .collect()
    )

    def build_score_expr(name: str) -> Column:
        score_expr = lit(1)
        for _, level, lower_bound in sorted(
            row for row in thresholds if row.measure == name
        ):
            score_expr = when(measures[name] >= lit(lower_bound), level).otherwise(
                score_expr
            )
        return score_expr

    return df.withColumns({name: build_score_expr(name) for name in measures})


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every consumer the same partitions.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
