"""Data quality reports on raw values, showing what needs correcting in the source exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode_outer,
    length,
    lit,
    trim,
    when,
)

from tillbook.entities import RESCUED_DATA_COLUMN, Entity
from tillbook.functions.json_text import member_names
from tillbook.session import literal_rows


def profile_columns(entity: Entity, raw: DataFrame) -> DataFrame:
    """Profile each source column: null, blank, padded and exact distinct counts, and max length.

    Value frequencies are computed first, so the table is scanned once and each distinct value is
    examined once.
    """
    unpivoted = raw.unpivot([], list(entity.fields), "column_name", "value")
    frequencies = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("records")
    )
    # Add a zero-count row per column so every column is reported even if the table is empty.
    placeholders = literal_rows(
        raw.sparkSession,
        [(name, None, 0) for name in entity.fields],
        frequencies.schema.toDDL(),
    )
    value, trimmed = col("value"), trim("value")
    count_conditions = {
        "record_count": lit(True),
        "null_count": value.isNull(),
        "blank_count": trimmed == "",
        "padded_count": (trimmed != "") & (trimmed != value),
    }
    return (
        frequencies.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            *(
                F.sum(when(condition, col("records")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def unreadable_values(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return the raw values that become null when cast, with record and file counts for each."""
    typed_columns = [
        name for name, data_type in entity.clean(raw).dtypes if data_type != "string"
    ]
    failed_casts = [
        when(entity.cleaned[name].isNull(), col(name)).alias(name)
        for name in typed_columns
    ]
    return (
        raw.unpivot("source_file", failed_casts, "column_name", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(*_record_and_file_counts())
    )


def rescued_fields(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return record and file counts and first and last ingestion times for each rescued field.

    Rescued data that is not a non-empty JSON object is counted under a null field name.
    """
    rescued_data = col(RESCUED_DATA_COLUMN)
    return (
        raw.filter(rescued_data.isNotNull())
        .withColumn("field_name", explode_outer(member_names(rescued_data)))
        .groupBy("field_name")
        .agg(
            *_record_and_file_counts(),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def _record_and_file_counts() -> list[Column]:
    return [
        count("*").alias("record_count"),
        count_distinct("source_file").alias("file_count"),
    ]
