"""Hot key (heavy hitter) detection in a single pass with bounded memory."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, count, inline, lit, struct

# This many counters keeps the frequent-items sketch's error below 0.05% of the total count.
_COUNTERS = 10_000


def find_hot_values(
    df: DataFrame, columns: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Return ``(key_column, key_value, approx_records, total_records)`` for each value whose
    estimated share of a column's non-null values is at least ``min_share``.

    Only one sketch per task and column is shuffled, regardless of cardinality.
    """
    # Request one extra entry, since null is ranked like any other value.
    top_k = lit(ceil(1 / min_share) + 1)
    summaries = [
        struct(
            lit(name).alias("key_column"),
            call_function("approx_top_k", column, top_k, lit(_COUNTERS)).alias("top"),
            count(column).alias("total_records"),
        )
        for name, column in columns.items()
    ]
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select(
            "key_column",
            inline("top").alias("key_value", "approx_records"),
            "total_records",
        )
        .filter(col("key_value").isNotNull())
        .filter(col("approx_records") >= min_share * col("total_records"))
    )
