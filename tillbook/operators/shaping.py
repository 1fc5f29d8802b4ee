"""DataFrame helpers for unions, subtotal expansion and filtering."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def union_with_label(label_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column that identifies each row's source."""
    return stack(
        df.select(lit(name).alias(label_col), "*") for name, df in frames.items()
    )


def with_subtotals(df: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row with every subset of the dimensions set to null ("all"), as in CUBE."""
    for dimension in dimensions:
        df = df.withColumn(dimension, explode(array(dimension, lit(None))))
    return df


def where_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on newly parsed columns without triggering predicate pushdown.

    Spark pushes a plain filter below the parsing step, re-parsing a column for every reference to
    it. Exploding a single-element or null array keeps the same rows and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")
