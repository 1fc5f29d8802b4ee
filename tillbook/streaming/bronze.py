"""Bronze layer: exactly-once ingestion of landed files as raw text with lineage metadata."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillbook.entities import ENTITIES, Entity
from tillbook.operators.shaping import stack
from tillbook.session import run_in_parallel
from tillbook.sources.csv_files import (
    parse_records,
    file_headers,
    list_landed_files,
    read_lines,
    stream_lines,
)
from tillbook.sources.folders import Folder
from tillbook.sources.raw import FILES_PER_BATCH
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import AppendTable
from tillbook.streaming.runner import run_available

_LEDGER_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("header", ArrayType(StringType())),
    ]
)


class BronzeTable(AppendTable):
    """An entity's append-only raw table.

    The table folder also holds the stream checkpoint, so the two can only be reset together, and
    ``files``, a ledger of ingested files and their headers.
    """

    def __init__(self, parent: Folder, entity: Entity):
        super().__init__(parent / entity.bronze_name, entity.bronze_schema)
        self.entity = entity

    @property
    def files(self) -> AppendTable:
        return AppendTable(self.folder / "_files", _LEDGER_SCHEMA)

    def ingest(
        self,
        source: Folder,
        files_per_batch: int = FILES_PER_BATCH,
        after_batch: Callable[[], None] = lambda: None,
    ) -> None:
        """Ingest new files from the entity's subfolder of ``source``.

        Files are tracked by path, not modification time, so overwritten files are not re-ingested.
        """
        self.folder.create()
        landing_folder = source / self.entity.name
        if not landing_folder.exists():
            return

        def append_batch(lines: DataFrame, batch_id: int) -> None:
            if self.has_commit(batch_id):
                return
            # A replayed batch may be partitioned differently, so always recompute its headers.
            detected_headers = file_headers(lines, source)
            ledger_entry = self.files.stage(detected_headers)
            headers = lines.sparkSession.read.schema(detected_headers.schema).parquet(
                ledger_entry.path
            )
            staged_records = self.stage(parse_records(lines, headers, self.entity))
            if self.files.has_commit(batch_id):
                ledger_entry.discard()
            else:
                self.files.accept(ledger_entry, batch_id)
            self.accept(staged_records, batch_id)
            after_batch()

        run_available(stream_lines(landing_folder, files_per_batch), self, append_batch)

    def pending(self, source: Folder) -> DataFrame:
        """Return the records :meth:`ingest` would append now, materialized in scratch storage."""
        ingested = self.files.read_through(self.last_commit())
        landed = list_landed_files(source / self.entity.name, source)
        # Only new file names are collected to the driver, as in any file stream micro-batch.
        new_paths = [
            file.path
            for file in landed.join(ingested, "source_file", "left_anti").collect()
        ]
        lines = read_lines(source.spark, new_paths)
        headers = materialize(file_headers(lines, source))
        return materialize(parse_records(lines, headers, self.entity))

    def receipt(self, after_commit: int) -> DataFrame:
        """Return ``(source_file, rows_appended)`` for each file stored after the given commit."""
        files = self.files.read_after(after_commit).select(
            "source_file", lit(0).alias("rows")
        )
        records = self.read_after(after_commit).select(
            "source_file", lit(1).alias("rows")
        )
        return (
            stack([files, records])
            .groupBy("source_file")
            .agg(F.sum("rows").alias("rows_appended"))
        )


def ingest_all(source: Folder, bronze_folder: Folder) -> DataFrame:
    """Ingest new files for all four entities and return this run's row counts per file."""

    def ingest_entity(entity: Entity) -> DataFrame:
        table = BronzeTable(bronze_folder, entity)
        previous_commit = table.last_commit()
        table.ingest(source)
        return table.receipt(previous_commit)

    return stack(run_in_parallel(source.spark, ingest_entity, ENTITIES))
