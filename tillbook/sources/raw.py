"""Readers for raw records that have already been ingested.

A ``data_dir`` is either the storage folder of a refresh, whose Bronze tables are then read, or a
folder with one Parquet table ``raw_<entity>.parquet`` per entity, in the same schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.entities import Entity, SalesTables
from tillbook.sources.folders import Folder
from tillbook.sources.generations import list_generations

FILES_PER_BATCH = 10_000
UPLOAD_SCHEMA = "file_path string, delivery_no int, line_no bigint, line_text string, modified_at timestamp"


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read one entity's raw records with the declared Bronze schema."""
    root = Folder(spark, data_dir)
    reader = spark.read.schema(entity.bronze_schema)
    table = root / f"raw_{entity.name}.parquet"
    if not table.exists() and (generations := list_generations(root)):
        return reader.parquet(
            (generations[0] / entity.bronze_name).path, recursiveFileLookup=True
        )
    return reader.parquet(table.path)


def read_raw_tables(spark: SparkSession, data_dir: str) -> SalesTables:
    """Read the raw records of all four entities."""
    return SalesTables.build(lambda entity: read_raw(spark, data_dir, entity))


def has_raw_tables(spark: SparkSession, data_dir: str) -> bool:
    root = Folder(spark, data_dir)
    return bool(list_generations(root)) or any(
        name.startswith("raw_") for name in root.names()
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive ``landing_csv.parquet``: one row per text line of every file ever uploaded."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(f"{data_dir}/landing_csv.parquet")


def stream_raw(
    spark: SparkSession,
    folder: str,
    entity: Entity,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under a folder, such as a Bronze table's."""
    reader = spark.readStream.schema(entity.bronze_schema)
    return reader.options(**file_stream_options(files_per_batch)).parquet(folder)


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options that read every path once, in micro-batches of bounded size."""
    return {
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": str(files_per_batch),
        # By default, Spark skips new files timestamped over a week before the latest it has read.
        "maxFileAge": "3650000d",
    }
