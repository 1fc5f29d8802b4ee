"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

The suffix array of a large corpus does not fit on one machine. Instead, the *windows* (all
substrings of the minimum length) are partitioned so that equal windows land in the same shard, and
each shard builds its own suffix array:

1. Texts are split into segments of windows that share a minimizer. A segment with a unique
   minimizer contains no duplicates, so its bytes are not shuffled.
2. Identical segments are deduplicated before the shuffle. Segments of a hot minimizer that would
   still overflow a shard are split again using longer anchors, up to the full window.
3. In each shard, backward extension on the Burrows-Wheeler transform gives the longest common
   prefix (LCP) array, capped at the minimum length, which identifies each window's first occurrence.
4. All other candidate windows are duplicates. Their bytes are merged into spans and removed.

Hashes are only used for routing. A collision costs a little time and never changes the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.columns import (
    SPANS_TYPE,
    join_results,
    evaluate_once,
    utf8,
    remove_spans,
)
from tillbook.llm.kernels.arrays import (
    counts_to_offsets,
    interval_mask,
    counts_to_group_ids,
    to_span_list_array,
    find_true_runs,
)
from tillbook.llm.kernels.bwt import SENTINEL, lcp_array, suffix_array
from tillbook.llm.kernels.minimizers import iter_segments
from tillbook.operators.keys import join_on
from tillbook.operators.shaping import stack
from tillbook.session import defaults
from tillbook.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes. Segments
# overlap, so they benefit from a stronger compression codec.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove the bytes of ``text`` covered by a ``min_bytes`` substring that also starts earlier.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same document. Occurrences
    may overlap, never cross documents, and are matched against the original input. Adds or replaces
    two columns: ``spans``, the maximal ranges of removed UTF-8 bytes, and ``kept``, the remaining
    bytes. A span may end mid-character; ``make_valid_utf8`` converts ``kept`` to valid text.

    Null text is treated as empty. Rows with the same id are treated as one document and get the
    same result. Rows with a null id are excluded from matching and keep all their bytes. Texts may
    have any length, and an empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = documents.select(
        col("doc_id").cast("long"), utf8("text").alias("bytes")
    ).dropna()
    anchor_sizes = sorted(
        {max(min_bytes // 3 - 1, 1), max(min_bytes * 7 // 8, 1), min_bytes}
    )
    with defaults(documents.sparkSession, _LOW_DISK_USAGE_CONF):
        candidates = materialize(
            _find_candidate_segments(texts, min_bytes, anchor_sizes[0])
        )
        segments = texts.join(candidates, "doc_id").select(
            "doc_id", inline(_candidates_with_bytes(min_bytes))
        )
        first_occurrences = _find_first_occurrences(
            segments, min_bytes, anchor_sizes[1:], shard_bytes
        )
        spans_col = _duplicate_spans(min_bytes).alias("spans")
        spans = materialize(
            candidates.join(first_occurrences, "doc_id", "left").select(
                "doc_id", spans_col
            )
        )
    release(candidates, first_occurrences)

    with_spans = join_results(documents, spans, "doc_id")
    with_spans = with_spans.withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )
    return with_spans.withColumn("kept", remove_spans(utf8("text"), col("spans")))


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_size: int
) -> DataFrame:
    """Collect, per document, the positions and keys of segments whose anchor is not unique."""
    segments = _split_into_segments(
        texts.withColumn("start", lit(0)), window, anchor_size, with_bytes=False
    )
    occurrence_count = F.sum(1 + col("recurs").cast("int")).alias("sightings")
    duplicate_keys = (
        segments.groupBy("key")
        .agg(occurrence_count)
        .filter("sightings > 1")
        .select("key")
    )
    candidate_list = collect_list(struct("start", "count", "key")).alias("suspects")
    return (
        join_on(segments, duplicate_keys, "key", "left_semi")
        .groupBy("doc_id")
        .agg(candidate_list)
    )


def _candidates_with_bytes(window: int) -> Column:
    """Add to each candidate segment in ``suspects`` its slice of the document's ``bytes``."""

    def add_bytes(doc_bytes: Column, segment: Column) -> Column:
        return segment.withField(
            "bytes", doc_bytes.substr(segment.start + 1, segment["count"] + window - 1)
        )

    return evaluate_once(
        col("bytes"),
        lambda doc_bytes: transform("suspects", lambda s: add_bytes(doc_bytes, s)),
    )


def _split_into_segments(
    fragments: DataFrame, window: int, anchor_size: int, with_bytes: bool
) -> DataFrame:
    """Split ``(doc_id, start, bytes)`` document fragments into minimizer segments."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["bytes"].to_pylist()
            doc_ids = batch["doc_id"].to_numpy()
            offsets = batch["start"].to_numpy()
            for segments in iter_segments(texts, window, anchor_size):
                columns = {
                    "doc_id": doc_ids[segments.text],
                    "start": (offsets[segments.text] + segments.start).astype(np.int32),
                    "count": segments.count.astype(np.int32),
                    "key": segments.key,
                    "recurs": segments.recurs,
                }
                if with_bytes:
                    byte_ranges = zip(
                        segments.text,
                        segments.start,
                        segments.start + segments.count + window - 1,
                    )
                    columns["bytes"] = [
                        texts[text_idx][start:end]
                        for text_idx, start, end in byte_ranges
                    ]
                yield pa.record_batch(columns)

    schema = "doc_id long, start int, count int, key long, recurs boolean"
    return fragments.mapInArrow(
        split_batches, f"{schema}, bytes binary" if with_bytes else schema
    )


def _find_first_occurrences(
    segments: DataFrame, window: int, longer_anchor_sizes: list[int], shard_bytes: int
) -> DataFrame:
    """Materialize, per document, the runs of windows in ``segments`` with no earlier occurrence."""
    byte_count = F.sum(octet_length("bytes"))
    earliest = F.min(struct("doc_id", "start")).alias("place")
    levels, intermediates, total_bytes = [], [], 0
    for anchor_size in [*longer_anchor_sizes, None]:
        deduped = (
            segments.groupBy("key", "bytes")
            .agg(earliest)
            .select("key", "bytes", "place.*")
        )
        deduped, metrics = materialize_with_metrics(deduped, size=byte_count)
        key_sizes = deduped.groupBy("key").agg(byte_count.alias("size"))
        hot_keys, hot_key_count = materialize_with_count(
            key_sizes.filter(col("size") > shard_bytes).drop("size")
        )
        intermediates += [deduped, hot_keys]
        total_bytes += metrics["size"] or 0
        # Once the anchor is the whole window, a key's segments can differ only in length.
        if not hot_key_count or anchor_size is None:
            levels.append(deduped)
            break
        levels.append(deduped.join(hot_keys, "key", "left_anti"))
        segments = _split_into_segments(
            deduped.join(hot_keys, "key", "left_semi"),
            window,
            anchor_size,
            with_bytes=True,
        )

    def process_shard(shard: pa.Table) -> pa.Table:
        return _unrepeated_windows(shard, window)

    shard_id = pmod(xxhash64("key"), total_bytes // shard_bytes + 1)
    shards = stack(levels).withColumn("shard", shard_id).groupBy("shard")
    runs = shards.applyInArrow(process_shard, "doc_id long, start int, count int")
    run_list = collect_list(struct("start", "count")).alias("firsts")
    first_occurrences = materialize(runs.groupBy("doc_id").agg(run_list))
    release(*intermediates)
    return first_occurrences


def _unrepeated_windows(shard: pa.Table, window: int) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = shard["bytes"].to_pylist()
    offsets = counts_to_offsets([len(text) + 1 for text in texts])
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    symbols = np.cumsum(np.bincount(data) > 0, dtype=np.int16)[data]
    symbols[offsets[1:] - 1] = SENTINEL

    suffix_order = suffix_array(symbols)
    group_starts = np.flatnonzero(lcp_array(symbols[suffix_order - 1], window) < window)
    # Segments are in corpus order, so the lowest position among equal windows is the earliest.
    is_first = np.zeros(len(symbols), bool)
    is_first[np.minimum.reduceat(suffix_order, group_starts)] = True
    is_first &= interval_mask(
        offsets[:-1], np.maximum(offsets[1:] - window, offsets[:-1]), len(symbols)
    )

    starts, ends = find_true_runs(is_first)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(text_idx),
            "start": (
                shard["start"].to_numpy()[text_idx] + starts - offsets[text_idx]
            ).astype(np.int32),
            "count": (ends - starts).astype(np.int32),
        }
    )


def _duplicate_spans(window: int) -> Column:
    """Return the byte spans of a document's windows that are in ``suspects`` but not ``firsts``."""

    def get_run_bounds(runs: pa.ListArray) -> list[np.ndarray]:
        # Pack the row index into the upper 32 bits of each position to sweep the batch in one pass.
        flat_runs = runs.flatten()
        row_ids = counts_to_group_ids(runs.value_lengths().fill_null(0).to_numpy())
        starts = row_ids << 32 | flat_runs.field("start").to_numpy()
        return [starts, starts + flat_runs.field("count").to_numpy()]

    @arrow_udf(SPANS_TYPE)
    def find_duplicate_spans(
        candidates: pa.Array, first_occurrences: pa.Array
    ) -> pa.Array:
        run_bounds = get_run_bounds(candidates), get_run_bounds(first_occurrences)
        positions = np.sort(np.concatenate([*run_bounds[0], *run_bounds[1]]))
        positions = positions[np.diff(positions, prepend=-1) > 0]
        is_candidate, is_first = (
            interval_mask(*np.searchsorted(positions, runs), len(positions))
            for runs in run_bounds
        )
        starts, ends = (
            positions[indices] for indices in find_true_runs(is_candidate & ~is_first)
        )
        ends += window - 1
        overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, overlaps + 1)
        ends = np.delete(ends, overlaps)
        offsets = np.searchsorted(starts >> 32, np.arange(len(candidates) + 1))
        return to_span_list_array(offsets, starts % 2**32, ends % 2**32)

    return find_duplicate_spans("suspects", "firsts")
