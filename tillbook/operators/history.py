"""Look up a batch's rows in a much larger history table without shuffling the history.

Spark broadcasts the keys of a small batch. For a larger batch, the keys are first added to a
bounded-size Bloom filter, which drops nearly all non-matching rows during the scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    bool_or,
    collect_list,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.operators.keys import join_on, find_duplicate_keys
from tillbook.operators.shaping import stack
from tillbook.operators.sizing import spread
from tillbook.sources.scratch import materialize, materialize_with_count

_KEYS_PER_WORD = 4
_WORDS_PER_PAGE = 1024
# Caps the Bloom filter at 64 MB. With 100 million keys, the false positive rate is about 10%.
_MAX_PAGES = 8192

KeySplitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def lookup(
    history: DataFrame, key: str | Sequence[str], *batches: DataFrame
) -> DataFrame:
    """Return the rows of ``history`` whose key appears in any batch, using null-safe equality."""
    key_cols = [key] if isinstance(key, str) else list(key)
    keys = stack(batch.select(*key_cols) for batch in batches).distinct()
    if not _is_broadcastable(keys):
        keys, count = materialize_with_count(keys)
        history, _ = _build_bloom_splitter(keys, count)(history)
    return join_on(history, keys, key_cols, "left_semi", nulls_match=True)


def build_key_splitter(
    key: str, *batches: DataFrame, count: int | None = None
) -> KeySplitter:
    """Build a function that splits a table into possible key matches and definite non-matches.

    Possible matches are the rows :func:`lookup` returns plus any false positives. No rows are
    shuffled, and equal keys go to the same side in every table. ``count`` is the approximate number
    of distinct keys in the batches; it is estimated if omitted.
    """
    keys = stack(batch.select(key) for batch in batches)
    if _is_broadcastable(keys.distinct()):
        return lambda rows: (
            join_on(rows, keys.distinct(), key, "left_semi", nulls_match=True),
            join_on(rows, keys.distinct(), key, "left_anti", nulls_match=True),
        )
    if count is None:
        (count,) = keys.agg(approx_count_distinct(key)).first()
    return _build_bloom_splitter(keys, count)


def narrow(
    history: DataFrame, key: str, *batches: DataFrame, count: int | None = None
) -> DataFrame:
    """Like :func:`lookup`, but may return false positives; see :func:`build_key_splitter`."""
    return build_key_splitter(key, *batches, count=count)(history)[0]


def find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows that share a key hash with another row. For the rest, only the hash is shuffled."""
    hashed = rows.withColumn("_hash", xxhash64(*key))
    return lookup(
        hashed, "_hash", materialize(find_duplicate_keys(hashed, ["_hash"]))
    ).drop("_hash")


def find_new_rows(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch`` not in the deduplicated ``history`` (null-safe).

    History is prefiltered by the batch's row hashes. A large batch filters on its first column, an
    id, before that, which usually avoids computing the other columns twice. The remaining rows are
    compared on all columns.
    """
    record_hash = xxhash64(*batch.columns).alias("_hash")
    hashes = batch.select(record_hash)
    count = batch.count()
    candidates = history
    is_small = _is_broadcastable(batch)
    if not is_small:
        candidates = narrow(history, batch.columns[0], batch, count=count)
    if is_small or candidates.count() > count:
        candidates = narrow(
            candidates.select("*", record_hash), "_hash", hashes, count=count
        )
    flagged_dfs = [
        batch.withColumn("_seen", lit(False)),
        candidates.select(*batch.columns, lit(True).alias("_seen")),
    ]
    grouped = spread(stack(flagged_dfs), *batch.columns, count=count).groupBy(
        *batch.columns
    )
    return (
        grouped.agg(bool_or("_seen").alias("_seen")).filter("NOT _seen").drop("_seen")
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within ``autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max(
        threshold, 0
    )


def _build_bloom_splitter(keys: DataFrame, count: int) -> KeySplitter:
    # The explode prevents Spark from recomputing the hash for each of the filter's ten references.
    probe = explode(array(xxhash64(*keys.columns))).alias("_probe")
    might_contain = _bloom_might_contain(keys.select(probe), count)
    return lambda rows: tuple(
        rows.select("*", probe).filter(condition).drop("_probe")
        for condition in (might_contain, ~might_contain)
    )


def _bloom_might_contain(hashes: DataFrame, count: int) -> Column:
    """Build a Bloom filter predicate for ``hashes``. Each hash sets four bits in one word of one page."""
    num_words = min(count // _KEYS_PER_WORD + 16, _MAX_PAGES * _WORDS_PER_PAGE)
    (hash_col,) = hashes.columns
    word_index = expr(f"pmod({hash_col} >> 24, {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_col} >> {shift} & 63))"
            for shift in (0, 6, 12, 18)
        )
    )

    zero_words = hashes.sparkSession.range(num_words).withColumn("bits", lit(0))
    word_masks = stack(
        [zero_words, hashes.select(word_index.alias("id"), mask.alias("bits"))]
    )
    pages = (
        word_masks.groupBy("id")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(expr(f"id div {_WORDS_PER_PAGE} AS page"))
        .agg(_collect_sorted_bits("id"))
    )
    bloom_filter = materialize(pages.agg(_collect_sorted_bits("page"))).scalar()
    page = get(bloom_filter, (word_index / _WORDS_PER_PAGE).cast("int"))
    return (
        get(page, (word_index % _WORDS_PER_PAGE).cast("int")).bitwiseAND(mask) == mask
    )


def _collect_sorted_bits(place: str) -> Column:
    return sort_array(collect_list(struct(place, "bits")))["bits"].alias("bits")
