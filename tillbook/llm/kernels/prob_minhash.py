"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures to estimate it.

Probability Jaccard (Moulton and Jiang, 2018) extends Jaccard similarity to weighted sets, and
equals it when no shingle repeats. ProbMinHash is from Ertl, "ProbMinHash: a class of
locality-sensitive hash algorithms for the (probability) Jaccard similarity" (2020).
"""

from collections.abc import Sequence
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

from tillbook.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    mix64,
)
from tillbook.llm.kernels.words import Words

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_COLUMN_BATCH_SIZE = 4096
# Prevents floating-point error from dropping a pair whose similarity equals the threshold.
TOLERANCE = 1e-9


class ShingleBag(NamedTuple):
    """A text's distinct shingles as sorted hashes, with their normalized weights in ``shares``."""

    shingles: np.ndarray
    shares: np.ndarray


def build_shingle_bags(texts: Sequence[bytes], shingle_size: int) -> list[ShingleBag]:
    """Build each text's bag of word shingles, weighting one that occurs n times by 1 + ln n.

    A text under ``shingle_size`` words yields one shingle: its words, or its bytes if it has none.
    """
    words = Words(texts)
    offsets = counts_to_offsets(words.counts + shingle_size)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    for text_id in np.flatnonzero(words.counts == 0):
        padded[offsets[text_id]] = int.from_bytes(
            blake2b(texts[text_id], digest_size=8).digest()
        )
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]
    hashes = mix64(hashes)

    bags = []
    for start, count in zip(offsets, np.maximum(words.counts - shingle_size + 1, 1)):
        shingles, frequencies = np.unique(
            hashes[start : start + count], return_counts=True
        )
        weights = 1 + np.log(frequencies)
        bags.append(ShingleBag(shingles, weights / weights.sum()))
    return bags


def flatten_bags(
    bags: Sequence[ShingleBag],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bag index, hash and normalized weight of every shingle as parallel arrays."""
    shingles, weights = zip(*bags)
    bag_ids = counts_to_group_ids(np.array([len(hashes) for hashes in shingles]))
    return bag_ids, np.concatenate(shingles), np.concatenate(weights)


def compute_signatures(bags: Sequence[ShingleBag], n_hashes: int) -> np.ndarray:
    """Compute one signature per bag. Components match with probability equal to the bags' similarity.

    Each shingle drives a Poisson process seeded by its hash, with its weight as the rate. Each
    arrival goes to a random component, which keeps the earliest shingle. A shingle stops once its
    arrival time passes that of every component, so a long text draws about one arrival per shingle.
    """
    bag_ids, shingles, rates = flatten_bags(bags)
    # The high 32 bits of a component hold its earliest arrival time; the low 32 identify the shingle.
    earliest = np.full(len(bags) * n_hashes, np.iinfo(np.uint64).max)
    elapsed, n_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        # Short texts need many draws per shingle, so draw in batches of increasing size.
        draw_ids = np.arange(n_draws + 1, n_draws + 2 + n_draws // 4, dtype=np.uint64)[
            :, None
        ]
        random_bits = mix64(shingles + draw_ids * GOLDEN_GAMMA)
        wait_times = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
        wait_times[0] += elapsed
        unscaled_times = (
            np.cumsum(wait_times, axis=0) if len(draw_ids) > 1 else wait_times
        )
        time_bits = (
            (unscaled_times / rates)
            .astype(np.float32)
            .view(np.uint32)
            .astype(np.uint64)
        )
        arrivals = time_bits << 32 | shingles & _LOW_32_MASK
        components = bag_ids * n_hashes + (
            (random_bits & _LOW_32_MASK) * n_hashes >> 32
        ).view(np.int64)
        np.minimum.at(earliest, components.ravel(), arrivals.ravel())

        active = np.flatnonzero(
            arrivals[-1] < earliest.reshape(-1, n_hashes).max(axis=1)[bag_ids]
        )
        bag_ids = bag_ids[active]
        shingles = shingles[active]
        rates = rates[active]
        elapsed = unscaled_times[-1][active]
        n_draws = n_draws + len(draw_ids)
    return (earliest & _LOW_32_MASK).reshape(-1, n_hashes)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each with its band index."""
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for component in signatures.reshape(len(signatures), n_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys + component)
    return keys.view(np.int64)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Return exact probability Jaccard: the sum over shared i of 1 / sum_j max(xj / xi, yj / yi)."""
    _, left_indices, right_indices = np.intersect1d(
        left.shingles, right.shingles, True, return_indices=True
    )
    # After sorting by x / y, the maximum is the y term for j < i and the x term for j >= i.
    order = np.argsort(left.shares[left_indices] / right.shares[right_indices])
    x = left.shares[left_indices[order]]
    y = right.shares[right_indices[order]]
    x_suffix_sum = 1 - np.cumsum(x) + x
    y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def merge_similar_clusters(
    bags: Sequence[ShingleBag], cluster_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the clusters of all similar bags, keeping the smallest cluster id in each merge.

    A pair is verified only if it could reach the threshold and is not already in the same cluster.
    """
    cluster_ids = cluster_ids.copy()
    is_candidate = np.triu(_might_reach_threshold(bags, threshold), 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (cluster_ids != cluster_ids[i])):
            target_id, source_id = sorted(cluster_ids[[i, j]])
            if (
                target_id != source_id
                and probability_jaccard(bags[i], bags[j]) >= threshold - TOLERANCE
            ):
                cluster_ids[cluster_ids == source_id] = target_id
    return cluster_ids


def _might_reach_threshold(bags: Sequence[ShingleBag], threshold: float) -> np.ndarray:
    """Return a mask of the pairs whose similarity upper bound reaches the threshold.

    For bags with total weights a and b on their shared shingles, the bound is 1 / (1/a + 1/b - 1).
    """
    bag_ids, shingles, weights = flatten_bags(bags)
    order = np.argsort(shingles)
    _, doc_freq = np.unique(shingles, return_counts=True)
    order = order[np.repeat(doc_freq > 1, doc_freq)]
    bag_ids = bag_ids[order]
    weights = weights[order]
    columns = counts_to_group_ids(doc_freq[doc_freq > 1])

    overlap = np.zeros((len(bags), len(bags)))
    for start in range(0, np.count_nonzero(doc_freq > 1), _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        matrix = np.zeros((len(bags), columns[batch][-1] - start + 1))
        matrix[bag_ids[batch], columns[batch] - start] = weights[batch]
        overlap += matrix @ np.sign(matrix).T
    product = overlap * overlap.T
    return (product > 0) & (
        product >= (threshold - 2 * TOLERANCE) * (overlap + overlap.T - product)
    )
