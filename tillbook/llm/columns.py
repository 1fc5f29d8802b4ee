"""Text column expressions and helpers for adding result columns to DataFrames of any schema."""

import string
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start:int,end:int>>"


def utf8(column: str) -> Column:
    """Return the UTF-8 bytes of a string column, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Use ``lower`` for ASCII-only text, where it matches ``translate`` and is much faster.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even if ``fn`` references it inside a lambda."""
    return transform(array(value), fn)[0]


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove byte spans from ``data``. Spans must be sorted, disjoint and half-open."""
    gap_starts = array_prepend(spans["end"], 0)
    gap_ends = array_append(spans["start"], octet_length(data))

    def extract_gaps(content: Column) -> Column:
        # Casts between binary and string preserve all bytes, even if a slice splits a character.
        return zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )

    return array_join(evaluate_once(data, extract_gaps), "").cast("binary")


def temp_column_name() -> str:
    """Generate a unique column name to avoid collisions with input columns."""
    return f"_{uuid4().int}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    struct_col = temp_column_name()
    return _flatten_struct(df.withColumn(struct_col, struct_expr), struct_col)


def join_results(
    df: DataFrame, results_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``results_df`` to ``df``, replacing columns with the same names.

    Results scale with the input, so they are never broadcast and the plan is the same at any size.
    They are the narrower side, and building a shuffle hash join on them avoids sorting the text.
    """
    struct_col = temp_column_name()
    right_key = temp_column_name()
    result_struct = struct(*results_df.drop(join_key).columns)
    right_df = results_df.select(
        col(join_key).alias(right_key), result_struct.alias(struct_col)
    ).hint("shuffle_hash")
    return _flatten_struct(
        df.join(right_df, col(join_key) == col(right_key), how).drop(right_key),
        struct_col,
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
