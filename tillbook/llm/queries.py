"""Queries that run each operator with its production parameters on a corpus directory.

``data_dir`` contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``. The reports contain counts and digests instead of full text, so that two runs
are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, octet_length, sha2, size

from tillbook.llm.columns import utf8
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.line_dedup import drop_common_lines
from tillbook.llm.mixing import build_schedule, temperature_table
from tillbook.llm.near_dedup import find_near_duplicate_clusters
from tillbook.llm.quality import cotrain
from tillbook.llm.substring_dedup import remove_duplicate_substrings
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.top_k import PivotIndex, quantize_embeddings
from tillbook.llm.warc.pages import archive_pages, read_archived_pages
from tillbook.sources.scratch import output_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, good)`` labels, where ``good`` means high quality and not toxic."""
    is_good = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return read_table(spark, data_dir, "labels").select("doc_id", is_good.alias("good"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by integer inner product for every hundredth embedding."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=1024)
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the items it matches."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all documents for training, upweighting small sources and keeping the mix steady."""
    documents = read_table(spark, data_dir, "documents")
    return build_schedule(documents, temperature_table(documents))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by the text view, the metadata view and both combined."""
    documents = read_table(spark, data_dir, "documents")
    scored = cotrain(documents, read_quality_labels(spark, data_dir)).score(documents)
    return scored.select("doc_id", "text_score", "metadata_score", "score", "keep")


def archive_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``output``, then read them back and list the records."""
    archive_dir = output_folder(spark, output).path
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and report removals per document."""
    return drop_common_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(utf8("text"), 256).alias("kept_sha256"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first occurrence of each 100-byte substring and report removals per document."""
    n_bytes = octet_length(utf8("text")).cast("long")
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and flag the representative to keep."""
    clusters = find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("keep", col("doc_id") == col("class_id"))


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's byte-level BPE tokens and flag documents with more than 1,024."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, "byte_bpe_50k.json", tokenizer_dir).select(
        "doc_id",
        octet_length(utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > 1024).alias("over_limit"),
    )
