"""Test the array kernels against brute-force reference implementations."""

import os
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text
from tillbook.llm.kernels.arrays import GOLDEN_GAMMA, chunk_slices, concat_ranges, mix64
from tillbook.llm.kernels.bwt import SENTINEL, FmIndex, lcp_array, suffix_array
from tillbook.llm.kernels.minimizers import iter_segments
from tillbook.llm.kernels.prob_minhash import (
    ShingleBag,
    merge_similar_clusters,
    build_shingle_bags,
    compute_signatures,
    probability_jaccard,
)
from tillbook.llm.kernels.words import Words

no_deadline = settings(deadline=None, database=None)
shards = st.lists(
    st.lists(st.sampled_from([1, 1, 1, 2, 3, 3000]), max_size=60),
    min_size=1,
    max_size=6,
).map(
    lambda texts: np.array(
        [symbol for text in texts for symbol in [*text, SENTINEL]], np.int32
    )
)
bags = st.dictionaries(st.integers(0, 7), st.integers(1, 4), min_size=1).map(
    lambda weights: make_bag(weights)
)


def make_bag(weights: dict[int, float]) -> ShingleBag:
    shingles = mix64(np.array(list(weights), np.uint64) + 1)
    raw_weights = np.array(list(weights.values()))
    order = np.argsort(shingles)
    return ShingleBag(shingles[order], raw_weights[order] / raw_weights.sum())


def sorted_suffixes(symbols: np.ndarray) -> list[tuple[list[int], int]]:
    symbol_list = symbols.tolist()
    return sorted(
        (symbol_list[pos : symbol_list.index(SENTINEL, pos)], pos)
        for pos in range(len(symbol_list))
    )


@no_deadline
@given(shards)
def test_suffix_array_compares_suffixes_up_to_sentinel(symbols):
    assert suffix_array(symbols).tolist() == [
        pos for _, pos in sorted_suffixes(symbols)
    ]


def test_suffix_array_sorts_shard_too_large_for_packed_keys():
    size = (1 << 21) + 9
    symbols = np.append(
        np.random.default_rng(0).integers(1, 3, size - 1), SENTINEL
    ).astype(np.uint8)
    order = suffix_array(symbols)
    text = symbols.tobytes()
    assert np.array_equal(np.sort(order), np.arange(size))
    for row in range(1, size, 997):
        assert text[order[row - 1] :][:200] < text[order[row] :][:200]


@no_deadline
@given(shards, st.integers(1, 70))
def test_lcp_array_is_exact_up_to_limit(symbols, limit):
    suffixes = [suffix for suffix, _ in sorted_suffixes(symbols)]
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    actual = lcp_array(symbols[suffix_array(symbols) - 1], limit)
    assert actual.tolist() == [min(length, limit) for length in prefix_lengths]


@no_deadline
@given(
    shards,
    st.lists(st.sampled_from([1, 1, 2, 3]), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(symbols, phrase, sample_every):
    index = FmIndex(symbols, sample_every)
    symbol_list = symbols.tolist()
    query = np.array(
        [symbol if symbol in symbol_list else SENTINEL for symbol in phrase]
    )
    rows = concat_ranges(*index.search(query, np.array([0]), np.array([len(phrase)])))
    expected = [
        pos
        for pos in range(len(symbol_list))
        if symbol_list[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(rows)) == expected


@no_deadline
@given(
    st.lists(
        st.text("aAZ9É_ .\n\0", max_size=40).map(str.encode), min_size=1, max_size=5
    )
)
def test_tokenizes_and_hashes_words(texts):
    expected = [re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()) for text in texts]
    actual = Words(texts)
    all_words = [word for text in expected for word in text]
    assert actual.counts.tolist() == [len(text) for text in expected]
    assert actual.spellings().to_pylist() == all_words
    assert (
        len(set(all_words))
        == len(set(actual.hashes()))
        == len(set(zip(all_words, actual.hashes())))
    )


@no_deadline
@given(st.lists(st.text("aab", max_size=60).map(str.encode), max_size=5), st.data())
def test_segments_cover_each_window_once_and_equal_windows_share_a_key(texts, data):
    window = data.draw(st.integers(1, 20))
    keys, positions = {}, []
    for segments in iter_segments(texts, window, data.draw(st.integers(1, window))):
        for text_idx, start, count, key, may_repeat in zip(*segments):
            substrings = [
                texts[text_idx][pos : pos + window]
                for pos in range(start, start + count)
            ]
            positions += [(text_idx, pos) for pos in range(start, start + count)]
            assert all(
                keys.setdefault(substring, key) == key for substring in substrings
            )
            assert may_repeat or len(set(substrings)) == len(substrings)
    assert positions == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]


@no_deadline
@given(bags, bags)
def test_probability_jaccard_matches_formula(left, right):
    x, y = dict(zip(*left)), dict(zip(*right))
    expected = sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y)
        for i in x
        if i in y
    )
    assert probability_jaccard(left, right) == pytest.approx(expected)


@no_deadline
@given(st.lists(bags, min_size=1, max_size=8), st.sampled_from([0.3, 0.5, 0.8]))
def test_candidate_pruning_preserves_clusters(shingle_bags, threshold):
    expected = np.arange(len(shingle_bags))
    for i, j in combinations(range(len(shingle_bags)), 2):
        if probability_jaccard(shingle_bags[i], shingle_bags[j]) >= threshold - 1e-9:
            min_label, max_label = sorted(expected[[i, j]])
            expected[expected == max_label] = min_label
    assert (
        merge_similar_clusters(
            shingle_bags, np.arange(len(shingle_bags)), threshold
        ).tolist()
        == expected.tolist()
    )


def test_signatures_estimate_weighted_rather_than_set_similarity():
    left = make_bag({n: 1 + n for n in range(40)})
    right = make_bag({n: 40 - n for n in range(40)})
    signatures = compute_signatures([left, right], 8192)
    assert probability_jaccard(left, right) < 0.6
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        probability_jaccard(left, right), abs=0.02
    )


def test_early_stopping_does_not_change_signatures():
    shingle_bags = build_shingle_bags(
        [(generate_text(n, n) * 2).encode() for n in (1, 9, 300)], 5
    )
    size = 16
    for (shingles, weights), signature in zip(
        shingle_bags, compute_signatures(shingle_bags, size)
    ):
        random_bits = mix64(
            shingles + np.arange(1, 500, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        times = (
            np.cumsum(-np.log(((random_bits >> 32) + 0.5) / 2**32), axis=0) / weights
        )
        components = random_bits % 2**32 * size >> 32
        arrivals = (np.where(components == n, times, np.inf) for n in range(size))
        earliest_indices = [
            component_times.min(axis=0).argmin() for component_times in arrivals
        ]
        assert signature.tolist() == (shingles[earliest_indices] % 2**32).tolist()


def test_chunks_respect_size_limit_except_for_oversized_elements():
    sizes = [2, 2, 9, 1, 3, 1]
    assert [sizes[chunk] for chunk in chunk_slices(sizes, 4)] == [
        [2, 2],
        [9],
        [1, 3],
        [1],
    ]
    assert list(chunk_slices([], 4)) == []
