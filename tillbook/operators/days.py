"""Operators for date ranges and daily time series."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    date_from_unix_date,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    unix_date,
    weekday,
    when,
)

from tillbook.sources.scratch import materialize_with_metrics


class DateSpanRows(NamedTuple):
    """A materialized DataFrame with its min and max dates as literals (null if it is empty)."""

    rows: DataFrame
    first: Column
    last: Column


def materialize_with_date_span(df: DataFrame, date_col: str) -> DateSpanRows:
    """Materialize ``df`` and compute the min and max of ``date_col`` in the same pass."""
    epoch_day = unix_date(date_col)
    materialized, span = materialize_with_metrics(
        df, first=F.min(epoch_day), last=F.max(epoch_day)
    )
    min_date, max_date = (
        date_from_unix_date(lit(span[bound]).cast("int")) for bound in ("first", "last")
    )
    return DateSpanRows(materialized, min_date, max_date)


def fill_missing_days(
    daily_df: DataFrame,
    series_cols: Sequence[str],
    date_col: str,
    start_date: Column,
    end_date: Column,
) -> DataFrame:
    """Return one row per series and day from ``start_date`` to ``end_date``, filling gaps with 0."""
    all_days = explode(sequence(unix_date(start_date), unix_date(end_date)))
    date_spine = (
        daily_df.select(*series_cols)
        .distinct()
        .withColumn(date_col, all_days)
        .withColumn(date_col, date_from_unix_date(date_col))
    )
    measure_cols = [name for name in daily_df.columns if name not in date_spine.columns]
    filled = date_spine.join(daily_df, [date_col, *series_cols], "left")
    return filled.withColumns({name: coalesce(name, lit(0)) for name in measure_cols})


def with_weekday_median(
    daily_df: DataFrame,
    series_cols: Sequence[str],
    date_col: str,
    measure_col: str,
    weeks: int,
    output_col: str,
) -> DataFrame:
    """Add the exact median of ``measure_col`` on the same weekday over the preceding ``weeks``.

    The result is null until a series has that many weeks of history. ``daily_df`` must have no gaps.
    """
    window = (
        Window.partitionBy(*series_cols, weekday(date_col))
        .orderBy(date_col)
        .rowsBetween(-weeks, -1)
    )
    prior_values = sort_array(collect_list(measure_col).over(window))
    median = (get(output_col, (weeks - 1) // 2) + get(output_col, weeks // 2)) / 2
    return daily_df.withColumn(output_col, prior_values).withColumn(
        output_col, when(size(output_col) == weeks, median)
    )
