"""Split a backlog of raw records into incremental loads."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillbook.operators.shaping import stack


def load_windows(tables: Iterable[DataFrame], num_loads: int) -> list[Column]:
    """Return predicates that split records into equal ``ingested_at`` intervals, oldest first."""
    ingested_at = col("ingested_at")
    times = stack(
        table.select(unix_micros(ingested_at).alias("micros")) for table in tables
    )
    min_ts, max_ts = (
        ts or 0 for ts in times.agg(F.min("micros"), F.max("micros")).first()
    )
    split_points = (
        min_ts + (max_ts + 1 - min_ts) * i // num_loads for i in range(num_loads + 1)
    )
    bounds = [timestamp_micros(lit(ts)) for ts in split_points]
    return [
        (ingested_at >= start) & (ingested_at < end) for start, end in pairwise(bounds)
    ]
