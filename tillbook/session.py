"""Spark session setup and tuning, plus helpers for literal DataFrames and parallel jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# A task that writes to more than 200 shuffle partitions buffers its entire input, and sales
# records take about 20 times their on-disk size in memory.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "32m"}

# Performance settings that do not affect results. ``build_session`` applies them. To opt in with
# your own session, call ``apply_default_settings(spark, TUNING)``.
TUNING = {
    **SMALL_SPLITS,
    # Prefer shuffled hash join to sort-merge if all partitions of a side are this small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Sales data compresses very well, so file sizes alone make large tables look broadcastable.
    "spark.sql.sources.fileCompressionFactor": "8",
    # For the same reason a file of a few megabytes is worth reading with several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A 16 MB shuffle partition holds half a million rows, so split skewed partitions at that size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep a sketch per month and category in memory to avoid the sort-based aggregation fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}

_START_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share their cleaning steps, so the generated code is worth caching across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned UTC session with no UI or progress bar. spark-submit sets the default master."""
    builder = SparkSession.builder.appName("tillbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_START_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, TUNING)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame. Unlike a list, Arrow needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pyarrow.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the Spark jobs for a small number of items concurrently, and return results in order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them.
    Waits for all of them to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
