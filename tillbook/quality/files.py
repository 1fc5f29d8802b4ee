"""File-level quality reports: rule violations, duplicates, schema drift and upload audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from tillbook.entities import ENTITIES, LINEAGE_COLUMNS, RESCUED_DATA_COLUMN, Entity
from tillbook.operators.keys import join_on
from tillbook.operators.rules import concat_matching_names
from tillbook.operators.shaping import stack
from tillbook.plans.silver import deduplicate_with_lineage
from tillbook.sources.csv_files import read_headers
from tillbook.sources.folders import Folder


def file_quality(entity: Entity, raw: DataFrame) -> DataFrame:
    """Summarize rule violations per file. Each duplicate counts toward its own source file."""
    violation_flags = {rule.name: bool_or(rule.broken) for rule in entity.rules}
    return (
        entity.clean(raw, "source_file", "ingested_at")
        .groupBy("source_file")
        .agg(
            count("*").alias("record_count"),
            count_if(entity.breaks_a_rule).alias("failing_records"),
            count(RESCUED_DATA_COLUMN).alias("rescued_records"),
            concat_matching_names(violation_flags).alias("failed_rules"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
    )


def repeated_records(entity: Entity, raw: DataFrame) -> DataFrame:
    """Count new and duplicate records per file. A file that adds nothing to Silver is a replay."""
    all_records = raw.select("source_file", lit(False).alias("is_credit"))
    deduped_df = deduplicate_with_lineage(entity, entity.clean(raw, *LINEAGE_COLUMNS))
    new_records = deduped_df.select("source_file", lit(True).alias("is_credit"))
    total_count = count_if(~col("is_credit"))
    new_count = count_if("is_credit")
    return (
        stack([all_records, new_records])
        .groupBy("source_file")
        .agg(
            total_count.alias("record_count"),
            new_count.alias("new_records"),
            (total_count - new_count).alias("repeated_records"),
            (new_count == 0).alias("is_replay"),
        )
    )


def header_drift(source: Folder) -> DataFrame:
    """Compare each landed file's header with its entity's declared columns."""
    entity = substring_index("source_file", "/", 1)
    header = col("header")
    expected = coalesce(
        *(when(entity == e.name, lit(list(e.fields))) for e in ENTITIES)
    )
    # These functions preserve the first argument's order and keep a duplicate's first occurrence.
    missing_cols = array_except(expected, header)
    extra_cols = array_except(header, expected)
    is_reordered = array_intersect(header, expected) != array_intersect(
        expected, header
    )
    return read_headers(source, [entity.name for entity in ENTITIES]).select(
        col("source_file").alias("file_path"),
        entity.alias("entity"),
        array_join(missing_cols, ",").alias("missing_columns"),
        array_join(extra_cols, ",").alias("extra_columns"),
        is_reordered.alias("is_reordered"),
        (array_distinct(header) == expected).alias("conforms"),
    )


def overwritten_files(upload_lines: DataFrame) -> DataFrame:
    """Compare the first and last upload of each path that was uploaded more than once.

    Incremental updates keep the first upload; a full refresh reads the last. Lines are compared as
    multisets, so reordering is not a change and an edit counts as one addition and one removal.
    """
    delivery_no = col("delivery_no")
    first_no = col("first_delivery_no")
    last_no = col("last_delivery_no")
    upload_stats = upload_lines.groupBy("file_path").agg(
        F.min(delivery_no).alias("first_delivery_no"),
        F.max(delivery_no).alias("last_delivery_no"),
        count_distinct(delivery_no).alias("upload_count"),
    )
    overwritten_df = upload_stats.filter("upload_count > 1")
    count_delta = count_if(delivery_no == last_no) - count_if(delivery_no == first_no)
    return (
        join_on(upload_lines, overwritten_df, "file_path")
        .groupBy(*overwritten_df.columns, "line_text")
        .agg(count_delta.alias("surplus"))
        .groupBy(*overwritten_df.columns)
        .agg(
            _sum_of_positive(col("surplus")).alias("lines_added"),
            _sum_of_positive(-col("surplus")).alias("lines_removed"),
            bool_or(col("surplus") != 0).alias("content_changed"),
        )
    )


def reconcile_uploads(upload_lines: DataFrame, ingestion_log: DataFrame) -> DataFrame:
    """Mark each upload to an entity folder ``ingested`` or ``ignored``, with its appended row count.

    ``ingestion_log`` holds per-file ingestion results, with the ``delivery_no`` preceding each run.
    """
    join_keys = ["file_path", "delivery_no"]
    folder = regexp_extract("file_path", "^([^/]*)/", 1)
    uploads = (
        upload_lines.select(*join_keys)
        .distinct()
        .filter(folder.isin([e.name for e in ENTITIES]))
    )
    ingested_df = ingestion_log.withColumnRenamed("source_file", "file_path")
    rows_appended = col("rows_appended")
    return uploads.join(ingested_df, join_keys, "left").select(
        *join_keys,
        when(rows_appended.isNull(), "ignored").otherwise("ingested").alias("outcome"),
        coalesce(rows_appended, lit(0)).alias("rows_appended"),
    )


def _sum_of_positive(value: Column) -> Column:
    return F.sum(greatest(value, lit(0)))
