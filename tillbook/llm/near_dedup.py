"""Cluster near-duplicates using ProbMinHash signatures, LSH banding and exact verification.

1. Exact duplicates are collapsed to one representative, so even a huge group costs one row.
2. Documents whose signatures match in a band share a bucket. Each bucket is assigned to the
   *candidate group* of its most connected member, the hub, so the many buckets of one set of
   duplicates merge into one group.
3. Each candidate group is verified by one task. A large group is split into blocks, each of which
   is compared with the hub. This resolves a large set of near-duplicates in linear time.
4. *Unmatched* documents (``stray``), which did not link to their hub, may still match in another
   block. The fraction of their text found in any other cluster gives an upper bound on their
   similarity. They are compared with every block of their group that this bound does not rule out.

Tasks return one cluster id per document, never pairs. Bucket sizes are not capped, so any two
similar documents that share a bucket end up in the same cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm.columns import utf8
from tillbook.llm.kernels.arrays import (
    counts_to_offsets,
    to_list_array,
    chunk_slices,
    concat_ranges,
)
from tillbook.llm.kernels.prob_minhash import (
    TOLERANCE,
    compute_band_keys,
    flatten_bags,
    merge_similar_clusters,
    build_shingle_bags,
    compute_signatures,
)
from tillbook.operators.components import connected_components
from tillbook.operators.keys import join_on
from tillbook.sources.scratch import materialize, materialize_with_metrics, release

# Per-document task cost on top of the text size. This limits the number of documents in a block.
_OVERHEAD_BYTES = 4096
_SKETCH_BYTES = 1 << 19
_COUNTING_BYTES = 4 << 20
_RARE_SHINGLE_THRESHOLD = 4
# Member kinds in a large candidate group. Two distant members cannot match each other, and two
# settled members are already linked through the hub.
_CLOSE, _DISTANT, _SETTLED = range(3)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_size) ** bands``.
    With the defaults, that is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_bytes: int = 2 << 20


def find_near_duplicate_clusters(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id)`` for each document.

    ``class_id`` is the smallest id in the document's connected component of near-duplicates.

    Tokenization ignores ASCII case and punctuation. Text shorter than a shingle matches only the
    same words, and text without words matches only identical bytes; null is treated as empty.
    Texts are compared in full, regardless of length. Rows with the same id are treated as one
    document, and rows with a null id are dropped. The similarity threshold is inclusive. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("long"), utf8("text").alias("text")
    ).dropna()
    sketches = materialize(_compute_sketches(texts, likeness))
    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("original"))
    canonical_ids = join_on(sketches, representatives, "digest").select(
        "doc_id", "original"
    )
    canonical_ids = materialize(canonical_ids.distinct())

    groups = _build_candidate_groups(
        sketches.join(canonical_ids.filter("doc_id = original"), "doc_id", "left_semi")
    )
    candidate_texts = materialize(_filter_by_doc_id(texts, groups))
    hub_results = materialize(
        _verify(_build_hub_tiles(groups, likeness), candidate_texts, likeness)
    )
    edges = hub_results.unionByName(
        _verify_unmatched(hub_results, candidate_texts, likeness)
    )
    components = connected_components(edges.selectExpr("doc_id AS a", "class_id AS b"))
    release(sketches, groups, candidate_texts, hub_results)

    clustered = canonical_ids.join(components, col("original") == col("node"), "left")
    return clustered.select(
        "doc_id", coalesce("component", "original").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the lowest-id row, unchanged, of each ``find_near_duplicate_clusters`` cluster."""
    representatives = find_near_duplicate_clusters(documents, likeness).filter(
        "doc_id = class_id"
    )
    return _filter_by_doc_id(documents, representatives).dropDuplicates(["doc_id"])


def _filter_by_doc_id(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    # The ids grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    return documents.join(
        doc_ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, cost, digest, buckets)`` for each text."""

    @arrow_udf("array<long>")
    def compute_buckets(column: pa.Array) -> pa.Array:
        band_keys = []
        signature_size = likeness.bands * likeness.band_size
        for chunk in chunk_slices(_estimate_costs(column), _SKETCH_BYTES):
            bags = build_shingle_bags(column[chunk].to_pylist(), likeness.shingle_words)
            band_keys.append(
                compute_band_keys(
                    compute_signatures(bags, signature_size), likeness.bands
                ).ravel()
            )
        return to_list_array(
            np.arange(len(column) + 1) * likeness.bands, np.concatenate(band_keys)
        )

    # Cap the cost at one block, regardless of text length.
    cost = least(octet_length("text") + _OVERHEAD_BYTES, lit(likeness.block_bytes))
    digest = unhex(sha2("text", 256)).alias("digest")
    return texts.select(
        "doc_id", cost.alias("cost"), digest, compute_buckets("text").alias("buckets")
    )


def _estimate_costs(texts: pa.Array) -> list[int]:
    return [length + _OVERHEAD_BYTES for length in pc.binary_length(texts).to_pylist()]


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return materialized ``(hub, doc_id, cost)`` rows; all members of a bucket share a hub."""
    doc_buckets = sketches.select("doc_id", "cost", explode("buckets").alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").count().filter("count > 1")
    # Each window partition has at most one row per band.
    connectivity = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        join_on(doc_buckets, shared_buckets, "bucket").withColumn(
            "company", connectivity
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id")).doc_id.alias("hub")
    )
    groups = join_on(members, hubs, "bucket").select("hub", "doc_id", "cost").distinct()
    groups = materialize(groups)
    release(members)
    return groups


def _block_count(cost: Column, likeness: SimilarityConfig) -> Column:
    return ceil(F.sum(cost) / likeness.block_bytes)


def _build_hub_tiles(groups: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Hash-partition each candidate group into one-block tiles, replicating its hub to each."""
    block_counts = groups.groupBy("hub").agg(
        _block_count(col("cost"), likeness).alias("blocks")
    )
    all_tiles = sequence(lit(0), col("blocks") - 1)
    hashed_tile = array(pmod(xxhash64("doc_id"), "blocks"))
    tiles = when(col("doc_id") == col("hub"), all_tiles).otherwise(hashed_tile)
    tiled = join_on(groups, block_counts, "hub").withColumn("tile", explode(tiles))
    return tiled.withColumn("class_id", col("doc_id"))


def _verify(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Merge the ``class_id`` of similar documents per tile and flag those not linked to the hub."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(tile["text"].to_pylist(), likeness.shingle_words)
        cluster_ids = merge_similar_clusters(
            bags, tile["class_id"].to_numpy(), likeness.threshold
        )
        hub_cluster = cluster_ids[tile["doc_id"].to_numpy() == tile["hub"].to_numpy()]
        passthrough = {name: tile[name] for name in ("hub", "tile", "doc_id", "cost")}
        return pa.table(
            {
                **passthrough,
                "class_id": cluster_ids,
                "stray": ~np.isin(cluster_ids, hub_cluster),
            }
        )

    tiles_with_text = tiles.select("hub", "tile", "doc_id", "cost", "class_id").join(
        texts, "doc_id"
    )
    schema = "hub long, tile long, doc_id long, cost int, class_id long, stray boolean"
    return tiles_with_text.groupBy("hub", "tile").applyInArrow(verify_tile, schema)


def _verify_unmatched(
    hub_results: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare unmatched documents in multi-tile groups with the rest of their group."""
    is_unmatched, cost = col("stray"), col("cost")
    group_status = hub_results.groupBy("hub").agg(
        (F.max(is_unmatched) & (F.max("tile") > 0)).alias("open")
    )
    members = join_on(
        hub_results, group_status.filter("open"), "hub", "left_semi"
    ).drop("tile")
    members = members.withColumn("class_id", expr("if(stray, class_id, hub)"))
    members, metrics = materialize_with_metrics(members.distinct(), cost=F.sum(cost))
    if not metrics["cost"]:
        return hub_results.filter(lit(False))

    cluster_ids = hub_results.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    member_texts = _filter_by_doc_id(texts, members).join(cluster_ids, "doc_id")
    unique_shares = _compute_unique_shares(
        member_texts, metrics["cost"] // _COUNTING_BYTES + 1, likeness
    )
    # Two texts with overlap fractions a and b have a similarity of at most 1 / (1/a + 1/b - 1).
    max_overlap = 1 + 2 * TOLERANCE - coalesce("own", lit(0.0))
    threshold = likeness.threshold
    kind = (
        when(~is_unmatched, _SETTLED)
        .when(max_overlap >= 2 * threshold / (1 + threshold), _CLOSE)
        .when(max_overlap >= threshold, _DISTANT)
    )
    candidates = (
        members.join(unique_shares, "doc_id", "left")
        .withColumn("kind", kind)
        .dropna(subset="kind")
    )
    candidates = materialize(candidates)
    release(members)
    return _verify(_build_block_pair_tiles(candidates, likeness), texts, likeness)


def _build_block_pair_tiles(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Split members into blocks by kind and build a tile for each block pair that could match."""
    kind = col("kind")
    kinds = (_CLOSE, _DISTANT, _SETTLED)
    block_counts = (
        _block_count(col("cost") * (kind == k).cast("int"), likeness) for k in kinds
    )
    offsets = array(lit(0), *accumulate(block_counts)).alias("edges")
    kind_start = col("edges")[kind]
    kind_end = col("edges")[kind + 1]
    block = kind_start + pmod(xxhash64("doc_id"), kind_end - kind_start)
    num_blocks = array_max("edges")

    def block_range(start: Column, end: Column) -> Column:
        return array_remove(sequence(start, end), end)

    other_kind_blocks = concat(
        block_range(lit(0), kind_start), block_range(kind_end, num_blocks)
    )
    paired_blocks = when(kind == _CLOSE, block_range(lit(0), num_blocks)).otherwise(
        other_kind_blocks
    )
    return (
        join_on(members, members.groupBy("hub").agg(offsets), "hub")
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "tile", least(block, "partner") * num_blocks + greatest(block, "partner")
        )
    )


def _compute_unique_shares(
    texts: DataFrame, num_partitions: int, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, own)``: a lower bound on the fraction of each text unique to its cluster.

    Shingles are counted in ``num_partitions`` hash ranges. A shingle that is frequent within a
    batch is emitted once and assumed to be shared, so a passage common to all texts causes no skew.
    """
    columns = {
        "shingle": "long",
        "doc_id": "long",
        "class_id": "long",
        "share": "double",
    }

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[rows]
            for b in batches
            for rows in chunk_slices(_estimate_costs(b["text"]), _COUNTING_BYTES)
        )
        for chunk in chunks:
            bags = build_shingle_bags(chunk["text"].to_pylist(), likeness.shingle_words)
            row_indices, shingles, shares = flatten_bags(bags)
            _, doc_freqs = np.unique(shingles, return_counts=True)
            emit_counts = np.where(doc_freqs > _RARE_SHINGLE_THRESHOLD, 1, doc_freqs)
            selected = np.argsort(shingles)[
                concat_ranges(counts_to_offsets(doc_freqs)[:-1], emit_counts)
            ]
            flat = [
                shingles[selected].view(np.int64),
                *(
                    chunk[name].to_numpy()[row_indices[selected]]
                    for name in ("doc_id", "class_id")
                ),
                shares[selected] * np.repeat(emit_counts == doc_freqs, emit_counts),
            ]
            partition_ids, counts = np.unique(
                (shingles[selected] >> 32) * num_partitions >> 32, return_counts=True
            )
            packed = [
                to_list_array(counts_to_offsets(counts), values) for values in flat
            ]
            yield pa.record_batch(
                [partition_ids.view(np.int64), *packed], ["part", *columns]
            )

    def sum_unique_shares(partition: pa.Table) -> pa.Table:
        flat = pa.table(
            {name: pc.list_flatten(partition[name]) for name in columns}
        ).sort_by("shingle")
        shingles, doc_ids, cluster_ids, shares = (
            column.to_numpy() for column in flat.columns
        )
        _, offsets, doc_freqs = np.unique(shingles, True, return_counts=True)
        is_shared = (cluster_ids != np.repeat(cluster_ids[offsets], doc_freqs)) | (
            shares == 0
        )
        is_unique = ~np.repeat(np.logical_or.reduceat(is_shared, offsets), doc_freqs)
        distinct_ids, doc_indices = np.unique(doc_ids[is_unique], return_inverse=True)
        return pa.table(
            {
                "doc_id": distinct_ids,
                "share": np.bincount(doc_indices, shares[is_unique]).astype(float),
            }
        )

    schema = ", ".join(
        ["part long", *(f"{name} array<{dtype}>" for name, dtype in columns.items())]
    )
    partitioned = texts.mapInArrow(partition_shingles, schema).groupBy("part")
    shares = partitioned.applyInArrow(sum_unique_shares, "doc_id long, share double")
    return shares.groupBy("doc_id").agg(F.sum("share").alias("own"))
