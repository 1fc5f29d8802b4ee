"""Build a training stream from raw documents in five stages, materializing each stage's output.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing ``labels.parquet`` and ``benchmark.parquet``. All stages
except the last return exactly ``DOCUMENT_COLUMNS``. Empty input produces empty output, and every
stage operates on the full document text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.line_dedup import drop_common_lines
from tillbook.llm.mixing import mix_sources, temperature_table
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.quality import cotrain
from tillbook.llm.queries import read_table, read_quality_labels
from tillbook.session import build_session
from tillbook.sources.scratch import materialize, release, scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Documents with null text or no words are rejected. Duplicates get the same prediction.
    """
    model = cotrain(docs, read_quality_labels(spark, sf_dir))
    return model.score(docs).filter("keep").select(DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines and recompute ``n_chars`` for changed documents. No rows are dropped."""
    n_chars = when(size("dropped_lines") > 0, length("text")).otherwise(col("n_chars"))
    return (
        drop_common_lines(docs).withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Null and empty texts form a single cluster. Rows with a null ``doc_id`` are dropped.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text.

    The whole row is dropped because the text surrounding a match may contain the answer.
    Rows with null or empty text never match and are kept.
    """
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return contamination_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Arrange all documents in training order, upsampling small sources to their target weights.

    A null ``source`` is treated as a separate source. Rows are deduplicated by ``doc_id``, and
    rows with a null ``doc_id`` are dropped.
    """
    return mix_sources(docs.select(DOCUMENT_COLUMNS), temperature_table(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents.parquet``, each reading the previous stage's Parquet output.

    The training stream is written to ``output``, which defaults to a scratch directory. The output
    files sort by stream position.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    dfs_to_release = []
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*dfs_to_release)
        dfs_to_release = [docs]
    output = output or (scratch_folder(spark, "output") / "stream").path
    last_stage(spark, docs, sf_dir).write.parquet(output)
    release(*dfs_to_release)
    return spark.read.parquet(output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the stream, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)
