"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task splits its documents into shards of a few megabytes, indexes each shard's words, and runs
a backward search for every benchmark window. Documents are never shuffled, so neither a hot source
nor a hot passage can skew the job, and words are compared exactly, not by hash.

Every shard is checked against the whole benchmark, so the benchmark is tokenized once up front. A
window is searched only if its *seed*, a half-length n-gram shared with adjacent windows, matches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from tillbook.llm.columns import SPANS_TYPE, utf8, with_struct_fields, remove_spans
from tillbook.llm.kernels.arrays import (
    counts_to_offsets,
    interval_mask,
    to_list_array,
    counts_to_group_ids,
    chunk_slices,
    concat_ranges,
    to_span_list_array,
    find_true_runs,
)
from tillbook.llm.kernels.bwt import SENTINEL, FmIndex
from tillbook.llm.kernels.words import Words
from tillbook.sources.direct import file_system, list_visible_files
from tillbook.sources.scratch import scratch_folder

_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}"
)
_MATCH_SCHEMA = pa.schema({"text": pa.int64(), "item_id": pa.string()})
_ITEM_BATCH_SCHEMA = "item_ids array<string>, bounds array<long>, words array<int>, vocabulary array<binary>"
_ITEM_BATCH_BYTES = 4 << 20


class _ItemBatch(NamedTuple):
    """Tokenized benchmark items. Item ``i`` has vocabulary indices ``words[bounds[i]:bounds[i + 1]]``."""

    item_ids: pa.Array
    bounds: pa.Array
    words: pa.Array
    vocabulary: pa.Array


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 3 << 20,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Flag passages of each document's ``text`` that match a benchmark's ``(item_id, text)`` rows.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Each
    document word inside an occurrence of a window is a hit. Adds or replaces these columns:

    - ``n_words``, ``n_hit``, and ``contaminated``, which is true if there is at least one hit;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``spans``: the byte ranges of the maximal runs of hits;
    - ``clean_text``: the text with those ranges removed.

    Null or empty text, in a document or an item, has no words; its ``clean_text`` is empty. An item
    with a null id produces hits but is omitted from ``item_ids``. Document rows are processed
    independently, including duplicates, while duplicate items count once. A text larger than
    ``shard_bytes`` gets its own shard. Empty input yields no rows, and an empty benchmark no hits.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    load_items = _distribute_benchmark(benchmark, max_broadcast_bytes)

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = chunk_slices(pc.binary_length(texts).to_pylist(), shard_bytes)
        results = [
            _ShardIndex(texts[shard].to_pylist()).findings(load_items(), window)
            for shard in shards
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    annotated_df = with_struct_fields(
        documents, search_shards.asNondeterministic()(utf8("text"))
    )
    clean_text = remove_spans(utf8("text"), col("spans")).cast("string")
    return annotated_df.withColumns(
        {"contaminated": col("n_hit") > 0, "clean_text": clean_text}
    )


def _distribute_benchmark(
    benchmark: DataFrame, max_broadcast_bytes: int
) -> Callable[[], Iterable[_ItemBatch]]:
    """Return an item batch loader backed by a broadcast if the items fit, else by shared storage."""
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        col("item_id").cast("string"), utf8("text").alias("text")
    )
    batches_df = items_df.mapInArrow(_pack_item_batches, _ITEM_BATCH_SCHEMA)
    row_bytes = octet_length("text") + octet_length(utf8("item_id")) + 8
    if (items_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        broadcast = spark.sparkContext.broadcast(batches_df.toArrow())
        return lambda: _unpack_item_batches(broadcast.value.to_batches())

    scratch_path = (scratch_folder(spark, "benchmark") / "items").path
    batches_df.write.parquet(scratch_path)

    def read_item_batches() -> Iterator[_ItemBatch]:
        fs, folder = file_system(scratch_path)
        for file in list_visible_files(fs, folder):
            with pq.ParquetFile(file.path, filesystem=fs) as parquet_file:
                yield from _unpack_item_batches(
                    parquet_file.iter_batches(1, use_threads=False)
                )

    return read_item_batches


def _pack_item_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize and dictionary-encode ``(item_id, text)`` rows, yielding one row per item batch."""
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["text"]).to_pylist(), _ITEM_BATCH_BYTES
        ):
            words = Words(batch["text"][chunk].to_pylist())
            encoded = words.spellings().cast(pa.binary()).dictionary_encode()
            fields = (
                batch["item_id"][chunk],
                words.bounds,
                encoded.indices,
                encoded.dictionary,
            )
            yield pa.record_batch(
                [to_list_array([0, len(f)], f) for f in fields],
                list(_ItemBatch._fields),
            )


def _unpack_item_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_ItemBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield _ItemBatch(*(field.values for field in row))


class _ShardIndex:
    """FM-index over a shard of documents, with one symbol per distinct word."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = Words(texts)
        encoded = self.words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        # Each text takes one extra position in the index for its trailing sentinel.
        self.bounds = counts_to_offsets(self.words.counts + 1)
        self.index = FmIndex(
            np.insert(encoded.indices.to_numpy() + 1, self.words.bounds[1:], SENTINEL)
        )

    def findings(
        self, item_batches: Iterable[_ItemBatch], window: int
    ) -> pa.StructArray:
        hit_mask = np.zeros(self.bounds[-1], bool)
        match_tables = [_MATCH_SCHEMA.empty_table()]
        for batch in item_batches:
            batch_hit_mask, batch_matches = self._search(batch, window)
            hit_mask |= batch_hit_mask
            match_tables.append(batch_matches)
        matches = _distinct(pa.concat_tables(match_tables).drop_null())
        matches = matches.sort_by([("text", "ascending"), ("item_id", "ascending")])
        text_ids = np.arange(len(self.bounds))
        match_offsets = np.searchsorted(matches["text"].to_numpy(), text_ids)

        run_starts, run_ends = find_true_runs(hit_mask)
        run_text_ids = self._text_at(run_starts)
        starts = (
            self.words.starts[run_starts - run_text_ids]
            - self.words.text_starts[run_text_ids]
        )
        ends = (
            self.words.ends[run_ends - run_text_ids - 1]
            - self.words.text_starts[run_text_ids]
        )
        columns = {
            "n_words": pa.array(self.words.counts),
            "n_hit": pa.array(
                np.add.reduceat(hit_mask, self.bounds[:-1], dtype=np.int64)
            ),
            "item_ids": to_list_array(
                match_offsets, matches["item_id"].combine_chunks()
            ),
            "spans": to_span_list_array(
                np.searchsorted(run_text_ids, text_ids), starts, ends
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _search(self, items: _ItemBatch, window: int) -> tuple[np.ndarray, pa.Table]:
        """Return a mask of matched positions and the distinct ``(text, item_id)`` matches."""
        vocab_indices = pc.index_in(
            items.vocabulary.cast(pa.large_binary()), self.vocabulary
        )
        symbols = (vocab_indices.fill_null(SENTINEL - 1).to_numpy() + 1)[
            items.words.to_numpy()
        ]
        offsets = items.bounds.to_numpy()
        item_indices, starts = self._possible_windows(symbols, offsets, window)
        lengths = np.minimum(np.diff(offsets), window)[item_indices]
        rows, counts = self.index.search(symbols, starts, lengths)

        # Deduplicate phrases shared by several items so each is located only once.
        matched = np.flatnonzero(counts)
        phrases = np.unique_all((rows * window + lengths - 1)[matched])
        rows, counts, lengths = (
            values[matched[phrases.indices]] for values in (rows, counts, lengths)
        )
        positions = self.index.locate(concat_ranges(rows, counts))
        phrase_ids = counts_to_group_ids(counts)
        hit_mask = interval_mask(
            positions, positions + lengths[phrase_ids], self.bounds[-1]
        )

        text_phrases = _distinct(
            pa.table({"phrase": phrase_ids, "text": self._text_at(positions)})
        )
        item_ids = items.item_ids.take(item_indices[matched]).cast(pa.string())
        item_phrases = _distinct(
            pa.table({"phrase": phrases.inverse_indices, "item_id": item_ids})
        )
        matches = text_phrases.join(item_phrases, "phrase", use_threads=False)
        return hit_mask, _distinct(matches.select(_MATCH_SCHEMA.names))

    def _possible_windows(
        self, symbols: np.ndarray, offsets: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and start of each window with a seed match and of each short item."""
        # Seeds tile the sequence at half the window length, so every window fully contains one.
        seed_len = (window + 1) // 2
        in_vocab = (
            symbols[: len(symbols) // seed_len * seed_len].reshape(-1, seed_len)
            != SENTINEL
        )
        seed_starts = seed_len * np.flatnonzero(in_vocab.all(axis=1))
        _, counts = self.index.search(
            symbols, seed_starts, np.full(len(seed_starts), seed_len)
        )
        starts = (seed_starts[counts > 0, None] - np.arange(seed_len)).ravel()
        item_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = (starts >= 0) & (starts + window <= offsets[item_indices + 1])
        short_items = np.flatnonzero(
            (np.diff(offsets) > 0) & (np.diff(offsets) < window)
        )
        return np.append(item_indices[in_bounds], short_items), np.append(
            starts[in_bounds], offsets[short_items]
        )

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
