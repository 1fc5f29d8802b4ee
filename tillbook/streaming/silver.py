"""Streaming Silver layer: clean and deduplicate records, however late duplicates arrive."""

from pyspark.sql import DataFrame

from tillbook.entities import Entity
from tillbook.sources.folders import Folder
from tillbook.sources.tables import AppendTable
from tillbook.streaming.runner import run_available


def maintain_silver(
    entity: Entity, raw_stream: DataFrame, output: Folder
) -> AppendTable:
    """Append cleaned records that are not already in the entity's Silver table."""
    cleaned_stream = entity.clean(raw_stream)
    table = AppendTable(output / entity.silver_name, cleaned_stream.schema)
    run_available(cleaned_stream, table, table.add_unseen)
    return table
