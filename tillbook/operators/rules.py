"""Named row-level validation rules and single-pass violation counting."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, when


@dataclass(frozen=True)
class Rule:
    """A predicate that one column must satisfy on every row."""

    name: str
    column: str
    test: Callable[[Column], Column]

    @cached_property
    def broken(self) -> Column:
        """True when the row violates the rule. A null predicate result counts as a violation."""
        return ~self.test(col(self.column)).eqNullSafe(True)


def present(value: Column) -> Column:
    return value.isNotNull()


def absent(value: Column) -> Column:
    return value.isNull()


def not_empty(value: Column) -> Column:
    return value != ""


def positive(value: Column) -> Column:
    return value > 0


def one_of(*allowed: object) -> Callable[[Column], Column]:
    return lambda value: value.isin(*allowed)


def within(lower_bound: int, upper_bound: int) -> Callable[[Column], Column]:
    return lambda value: value.between(lower_bound, upper_bound)


def matches_like(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.like(pattern)


@dataclass(frozen=True)
class Verdict:
    """A validation result. ``violations`` holds the count for each failed rule, sorted by name."""

    rows: int
    violating_rows: int
    violations: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return self.violating_rows == 0

    @staticmethod
    def measures(rules: Sequence[Rule]) -> list[Column]:
        """Return the aggregate expressions whose results :meth:`from_measures` expects."""
        return [
            F.count("*").alias("rows"),
            count_if(violates_any(rules)).alias("violating_rows"),
            *violation_counts(rules),
        ]

    @classmethod
    def from_measures(cls, metrics: Mapping[str, int]) -> "Verdict":
        counts = dict(sorted(metrics.items()))
        total_rows = counts.pop("rows")
        violating_rows = counts.pop("violating_rows")
        return cls(
            total_rows,
            violating_rows,
            {rule: count for rule, count in counts.items() if count},
        )


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when a row violates at least one rule."""
    return reduce(or_, (rule.broken for rule in rules), lit(False))


def violation_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return one aggregate per rule that counts violating rows, aliased to the rule name."""
    return [count_if(rule.broken).alias(rule.name) for rule in rules]


def concat_matching_names(
    conditions: Mapping[str, Column], *, alphabetical: bool = True
) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none are."""
    names = sorted(conditions) if alphabetical else conditions
    return concat_ws(",", *(when(conditions[name], name) for name in names))


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one ``(rule, violation_count)`` row per rule, including zero counts."""
    counts = df.agg(*violation_counts(rules))
    return counts.unpivot([], [rule.name for rule in rules], "rule", "violation_count")
