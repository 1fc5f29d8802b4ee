"""Scale the number of shuffle partitions with the input to keep partition size bounded.

Sizes are estimates. They affect partitioning only, never results.
"""

from collections import defaultdict
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillbook.sources.folders import Folder

_ROWS_PER_TASK = 500_000
# Parquet size of a narrow row. A wider row counts as several, reflecting its memory footprint.
_BYTES_PER_ROW = 8


def estimate_num_partitions(rows: DataFrame, count: int | None = None) -> int:
    """Estimate the partitions needed from the row ``count``, falling back to input file size."""
    if count is None:
        count = _input_file_bytes(rows) // _BYTES_PER_ROW
    return ceil(count / _ROWS_PER_TASK)


def spread(rows: DataFrame, *columns: str, count: int | None = None) -> DataFrame:
    """Repartition by ``columns`` into partitions of bounded size.

    For small inputs, the session config and adaptive query execution set the partition count.
    """
    spark = rows.sparkSession
    num_partitions = estimate_num_partitions(rows, count)
    cores = spark.sparkContext.defaultParallelism
    if num_partitions <= min(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return rows.repartition(*columns)
    return rows.repartition(ceil(num_partitions / cores) * cores, *columns)


def _input_file_bytes(rows: DataFrame) -> int:
    """Sum the sizes of all input files, since any one file (e.g. a backfill) may hold most rows."""
    files_by_folder = defaultdict(set)
    for uri in [] if rows.isStreaming else rows.inputFiles():
        path, _, name = unquote(uri).rpartition("/")
        files_by_folder[f"{path}/"].add(name)
    return sum(
        Folder(rows.sparkSession, path).size_of(names)
        for path, names in files_by_folder.items()
    )
