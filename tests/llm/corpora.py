"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.session import literal_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñu".split()
_STOP_WORDS = "a an the of to in on".split()


def words(seed: object, count: int) -> list[str]:
    """Generate synthetic words, about a third of which are stop words."""
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return literal_rows(spark, rows, schema).repartition(3)


def create_text_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's columns, plus one whose name needs quoting."""
    return rows.withColumns({name: lit("mine") for name in (*names, "a.b c")})


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
