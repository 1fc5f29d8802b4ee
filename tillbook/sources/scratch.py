"""Materialization of intermediate results on shared storage, where they survive executor loss."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillbook.sources.folders import Draft, Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_step_folders: WeakKeyDictionary[DataFrame, Draft] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, prefix: str) -> Draft:
    """A new, empty folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = Folder(spark, _shared_root(spark)).absolute().draft(prefix)
    folder.create()
    folder.discard_on_exit()
    return folder


def output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a new scratch folder."""
    return Folder(spark, path).absolute() if path else scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a cache, the written table survives the loss of an executor. It also gives the planner
    accurate size statistics for broadcast decisions.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    rows.write.parquet((folder / "rows").path)
    materialized_df = spark.read.schema(rows.schema).parquet((folder / "rows").pattern)
    _step_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again."""
    for df in dfs:
        _step_folders.pop(df).discard()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized_df, metrics["count"]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_folder = Draft(spark, f"file:{tempfile.mkdtemp(prefix='tillbook-')}")
    temp_folder.discard_on_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()
