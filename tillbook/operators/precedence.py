"""Inequality join on rows with the same key where the left timestamp is strictly before the right.

Joining on the key and then filtering builds a per-key Cartesian product, which is infeasible for a
key that is skewed on both sides. This module rewrites the inequality as an equi-join. A timestamp
is less than another if and only if it has a 0 at the first bit where they differ. Each row is
therefore bucketed by the binary prefixes of its timestamp that are followed by a 0 (left side) or
a 1 (right side). Two rows share exactly one bucket if they match, and none otherwise.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from tillbook.operators.keys import join_on
from tillbook.sources.scratch import materialize

# Offsets pre-1970 timestamps to positive values so that bit order matches chronological order.
_TOP_BIT = 62


class InequalityJoin(NamedTuple):
    """Both join sides, bucketed by the ``cell`` columns, for listing or counting matching pairs."""

    left: DataFrame
    right: DataFrame
    cell: list[str]

    def pairs(self) -> DataFrame:
        """Return one row per matching pair, with the columns of both sides."""
        return join_on(self.left, self.right, self.cell).drop("_bit", "_prefix")

    def counts(
        self, left_by: Sequence[str] = (), right_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return partial counts; sum ``pairs`` by the given columns to get the total per group."""
        left_counts = self.left.groupBy(*self.cell, *left_by).agg(
            count("*").alias("_left")
        )
        right_counts = self.right.groupBy(*self.cell, *right_by).agg(
            count("*").alias("_right")
        )
        pair_count = (col("_left") * col("_right")).alias("pairs")
        return left_counts.join(right_counts, self.cell).select(
            *left_by, *right_by, pair_count
        )


def prepare_inequality_join(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str
) -> InequalityJoin:
    """Prepare a join on ``key`` and ``left[left_ts] < right[right_ts]``. Nulls never match.

    Most rows need no prefixes. A left row earlier than all right rows for its key joins them in a
    single sentinel bucket, and one later than all of them is dropped. ``right`` is read twice.
    """
    bounds = right.groupBy(key).agg(
        F.min(right_ts).alias("_first"), F.max(right_ts).alias("_last")
    )
    min_ts, max_ts = col("_first"), col("_last")
    # Only this small subset and the right rows with the same keys are shuffled from here on.
    left_matches = materialize(join_on(left, bounds, key).filter(col(left_ts) < max_ts))
    right_matches = join_on(
        right, left_matches.select(key, min_ts, max_ts).distinct(), key
    )
    sentinel = array(lit(-1))
    all_bits = sequence(lit(0), lit(_TOP_BIT))

    def assign_buckets(
        df: DataFrame, ts_col: str, bits: Column, digit: int
    ) -> DataFrame:
        prefix = expr(f"shiftright(unix_micros(`{ts_col}`) + {2**_TOP_BIT}, _bit)")
        return (
            df.select("*", explode(bits).alias("_bit"))
            .drop("_first", "_last")
            .withColumn("_prefix", when(col("_bit") >= 0, prefix - digit).otherwise(0))
            .filter("_prefix % 2 = 0")
        )

    left_bits = when(col(left_ts) < min_ts, sentinel).otherwise(all_bits)
    right_bits = when(col(right_ts) == min_ts, sentinel).when(
        col(right_ts) > min_ts, concat(sentinel, all_bits)
    )
    bucketed = assign_buckets(
        left_matches, left_ts, left_bits, digit=0
    ), assign_buckets(right_matches, right_ts, right_bits, digit=1)
    return InequalityJoin(*bucketed, [key, "_bit", "_prefix"])
