"""Skew-tolerant joins, deduplication and version counts by key.

These operators avoid windows partitioned by key. Rows are aggregated before being shuffled by key,
and joins are structured so that adaptive query execution (AQE) can split skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from tillbook.operators.sizing import spread


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a skew-tolerant inner, left, semi or anti join on columns with the same names.

    Spark splits a skewed join partition only if no aggregate before or after the join shares its
    partitioning. Adding the key's hash to the join condition gives the join its own partitioning
    without changing the result.
    """
    key_cols = [key] if isinstance(key, str) else key
    right_aliases = {name: f"_right_{name}" for name in key_cols}
    conditions = [
        col(name).eqNullSafe(col(alias)) if nulls_match else col(name) == col(alias)
        for name, alias in right_aliases.items()
    ]
    same_hash = xxhash64(*right_aliases) == xxhash64(*right_aliases.values())
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [same_hash, *conditions], how
    )
    return joined.drop(*right_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key appears in ``right``. Null keys never match."""
    return join_on(left, right.select(key).distinct(), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key does not appear in ``right``. Null keys never match."""
    return join_on(left, right.select(key).distinct(), key, "left_anti")


def group_by_high_cardinality(df: DataFrame, *columns: str) -> GroupedData:
    """Group by columns that are mostly unique, such as when grouping duplicate records.

    Map-side aggregation saves nothing here, but holds a task's entire input in a hash map that
    spills. Repartitioning first limits each task to one shuffle partition. A large group still goes
    through a single task, but occupies only one hash map entry.
    """
    return df.repartition(*columns).groupBy(*columns)


def deduplicate(df: DataFrame) -> DataFrame:
    """Remove duplicates from mostly distinct rows; see :func:`group_by_high_cardinality`.

    The number of tasks scales with the input size, which bounds the data held by each task.
    """
    return spread(df, *df.columns).distinct()


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their ``version_count``. Nulls compare equal."""
    return (
        df.groupBy(*key)
        .agg(count("*").alias("version_count"))
        .filter("version_count > 1")
    )


def find_duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Most rows are filtered out using only the key columns."""
    return join_on(df, find_duplicate_keys(df, key), key, "left_semi", nulls_match=True)


def aggregate_by_key(
    df: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Group by ``key`` and aggregate, optimized for Spark's sort-based aggregation of strings.

    Sorts compare an eight-byte prefix first. Ids often share that prefix, but their hashes do not.
    """
    return df.groupBy(xxhash64(*key).alias("_hash"), *key).agg(*agg_exprs).drop("_hash")


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if ``column`` has multiple distinct values, counting null."""
    return F.min(struct(column)) != F.max(struct(column))


def sole_versions(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row for each key whose records match on all ``value_cols``. Nulls compare equal.

    Comparing the min and max versions removes duplicates and conflicting keys in a single shuffle.
    """
    bounds = F.min("_version").alias("_least"), F.max("_version").alias("_greatest")
    aggregated = aggregate_by_key(
        df.withColumn("_version", struct(*value_cols)), key, *bounds, *agg_exprs
    )
    return (
        aggregated.filter("_least = _greatest")
        .select("*", "_least.*")
        .drop("_least", "_greatest")
    )
