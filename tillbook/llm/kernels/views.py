"""Two separate feature views of a document, and a linear classifier for each.

The text view uses the document's content. The metadata view uses only what a crawl index records
about a page: source, language, declared length, byte size, line count and compressed size.
"""

import string
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from tillbook.llm.kernels.words import Words

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _PROSE_PUNCTUATION,
    [char for char in string.punctuation if char not in _PROSE_PUNCTUATION],
]
_IN_CLASS = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)]
)
_STEM_BYTES = 5
_CHUNK_WORDS = 128
_MAX_SELECTED_TERMS = 512
_SUFFICIENT_TERM_COUNT = 4
# Select a term only if its association with the label is significant at p < 0.0001.
_MIN_G_STATISTIC = 15.1


class View(NamedTuple):
    """Dense features (``measures``) and distinct ``terms`` per document.

    ``owners`` holds the document index of each entry in ``terms``.
    """

    measures: np.ndarray
    owners: np.ndarray
    terms: np.ndarray

    def take(self, doc_mask: np.ndarray) -> "View":
        term_mask = doc_mask[self.owners]
        new_doc_ids = np.cumsum(doc_mask, dtype=np.int32) - 1
        return View(
            self.measures[doc_mask],
            new_doc_ids[self.owners[term_mask]],
            self.terms[term_mask],
        )

    def find(self, sorted_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and the index into ``sorted_terms`` of every term match."""
        term_indices = np.searchsorted(sorted_terms, self.terms)
        matched = np.flatnonzero(
            np.append(sorted_terms, 1 << 32)[term_indices] == self.terms
        )
        return self.owners[matched], term_indices[matched]


# Document features and labels (true means good quality), batched to keep temporary arrays small.
Examples = Sequence[tuple[View, np.ndarray]]


def text_view(texts: Sequence[bytes]) -> View:
    """Extract repetition, word-length and character-class ratios, with words and stems as terms."""
    words = Words(texts)
    hashes = words.hashes()
    doc_ids = counts_to_group_ids(words.counts)
    has_prev = np.diff(doc_ids, prepend=-1) == 0
    prev_hashes = np.roll(hashes, 1) * has_prev

    def deduplicate_per_doc(*values: np.ndarray) -> np.ndarray:
        keys = np.sort(
            np.concatenate([doc_ids << 32 | (v >> 32).view(np.int64) for v in values])
        )
        return keys[np.diff(keys, prepend=-1) != 0]

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_ids, values, len(texts))

    def count_repeats(values: np.ndarray) -> np.ndarray:
        # Count within fixed-size chunks to avoid penalizing long texts.
        chunk_ids = (concat_ranges(0, words.counts) // _CHUNK_WORDS).view(np.uint64)
        distinct_keys = deduplicate_per_doc(values + chunk_ids * GOLDEN_GAMMA)
        return words.counts - np.bincount(distinct_keys >> 32, minlength=len(texts))

    word_stats = [
        count_repeats(hashes),
        count_repeats(prev_hashes * GOLDEN_GAMMA + hashes),
        sum_per_doc(prev_hashes == hashes),
        sum_per_doc(words.lengths <= 3),
        sum_per_doc(words.lengths > 20),
    ]
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    # Smooth the denominators to avoid extreme ratios for very short texts.
    ratios = [
        np.column_stack(word_stats) / (words.counts[:, None] + 5),
        byte_counts.astype(float)
        @ _IN_CLASS
        / (byte_counts.sum(axis=1, keepdims=True) + 30),
    ]
    terms = deduplicate_per_doc(hashes, words.prefix_hashes(_STEM_BYTES))
    return View(
        np.hstack(ratios), (terms >> 32).astype(np.int32), terms.astype(np.int32)
    )


def metadata_view(pages: pa.StructArray) -> View:
    """Extract sizes and ratios from ``(text, source, lang, n_chars)``, with source and lang as terms."""
    texts = pages.field("text").to_pylist()
    codec = pa.Codec("zstd", 1)
    sizes = [
        (len(text), text.count(b"\n"), codec.compress(text).size) for text in texts
    ]
    size, lines, compressed_size = np.log1p(sizes).T
    declared_size = np.log1p(pages.field("n_chars").to_numpy().clip(0))
    compression = size - compressed_size
    features = [
        size,
        size**2,
        size - lines,
        size - declared_size,
        compression,
        compression**2,
        compression * size,
    ]
    categories = zip(pages.field("source").to_pylist(), pages.field("lang").to_pylist())
    terms = [
        zlib.crc32(repr(field).encode())
        for pair in categories
        for field in enumerate(pair)
    ]
    doc_ids = np.repeat(np.arange(len(texts), dtype=np.int32), 2)
    return View(np.column_stack(features), doc_ids, np.array(terms).astype(np.int32))


class Classifier(NamedTuple):
    """Logistic regression on a view's standardized dense features and selected terms (``cues``)."""

    centre: np.ndarray
    spread: np.ndarray
    cues: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, examples: Examples) -> "Classifier":
        features = np.vstack([view.measures for view, _ in examples])
        baseline = cls(
            features.mean(axis=0), features.std(axis=0) + 0.01, np.array([], np.int32)
        )
        baseline = baseline._weighted(examples)
        # Select terms only from the bad documents that the dense features misclassify as good.
        false_positives = [
            ~labels & (baseline.log_odds(view) > 0) for view, labels in examples
        ]
        return baseline._replace(
            cues=_select_terms(examples, false_positives)
        )._weighted(examples)

    def log_odds(self, view: View) -> np.ndarray:
        n_docs, n_features = view.measures.shape
        doc_ids, term_indices = view.find(self.cues)
        term_scores = np.bincount(
            doc_ids, self.weights[n_features + term_indices], n_docs
        )
        return (
            self._standardised(view) @ self.weights[:n_features]
            + term_scores
            + self.weights[-1]
        )

    def tried_on(self, examples: Examples) -> np.ndarray:
        """Return the log-odds of all examples as a column vector."""
        return np.concatenate([[], *(self.log_odds(view) for view, _ in examples)])[
            :, None
        ]

    def calibrated(self, examples: Examples) -> "Classifier":
        """Return a copy calibrated by Platt scaling on held-out examples."""
        slope, intercept = fit_logistic(
            self.tried_on(examples), concat_labels(examples), 3, prior=[1, 0]
        )
        weights = self.weights * slope
        weights[-1] += intercept
        return self._replace(weights=weights)

    def _weighted(self, examples: Examples) -> "Classifier":
        def build_design_matrix(view: View) -> np.ndarray:
            indicators = np.zeros((len(view.measures), len(self.cues)), np.float32)
            indicators[view.find(self.cues)] = 1
            # Add the matched term count as a feature so rare terms benefit from a shared weight.
            columns = [
                indicators.sum(axis=1, keepdims=True),
                self._standardised(view),
                indicators,
            ]
            return np.hstack(columns, dtype=np.float32)

        design_matrix = np.vstack([build_design_matrix(view) for view, _ in examples])
        weights = fit_logistic(design_matrix, concat_labels(examples), penalty=1)
        weights[1 + len(self.centre) : -1] += weights[0]
        return self._replace(weights=weights[1:])

    def _standardised(self, view: View) -> np.ndarray:
        return ((view.measures - self.centre) / self.spread).clip(-6, 6)


def concat_labels(examples: Examples) -> np.ndarray:
    return np.concatenate([np.array([], bool), *(labels for _, labels in examples)])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: Sequence[float] | None = None,
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, with L2 regularization towards ``prior``.

    Returns the weights, with the intercept last.
    """
    features = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    prior = np.zeros(features.shape[1]) if prior is None else np.array(prior, float)

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        return features @ weights.astype(features.dtype)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = compute_log_odds(weights).astype(float)
        log_loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + penalty * np.sum((weights - prior) ** 2) / 2

    weights = prior
    for _ in range(50):
        probabilities = sigmoid(compute_log_odds(weights))
        gradient = features.T @ (probabilities - labels) + penalty * (weights - prior)
        scaled = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        while gradient @ step > 1e-3 and compute_loss(weights - step) > compute_loss(
            weights
        ):
            step /= 2
        if gradient @ step <= 1e-3:
            break
        weights = weights - step
    return weights


def _select_terms(
    examples: Examples, false_positives: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the sorted terms that best separate false positives from good documents, by G-test.

    Terms that indicate good documents are excluded: they are common words and favor longer texts.
    """
    candidates = [
        view.terms[mask[view.owners]]
        for (view, _), mask in zip(examples, false_positives)
    ]
    terms, bad_doc_freq = np.unique(np.concatenate(candidates), return_counts=True)
    doc_freq = bad_doc_freq.copy()
    for view, labels in examples:
        doc_freq += np.bincount(view.take(labels).find(terms)[1], minlength=len(terms))
    n_bad = sum(map(np.count_nonzero, false_positives))
    n_docs = n_bad + np.count_nonzero(concat_labels(examples))
    split_loglik = _log_likelihood(bad_doc_freq, doc_freq) + _log_likelihood(
        n_bad - bad_doc_freq, n_docs - doc_freq
    )
    g_statistic = (
        2
        * (split_loglik - _log_likelihood(n_bad, n_docs))
        * (bad_doc_freq * n_docs > doc_freq * n_bad)
    )
    is_significant = g_statistic >= _MIN_G_STATISTIC
    views = [view.take(mask) for (view, _), mask in zip(examples, false_positives)]
    return _prune_redundant_terms(
        terms[is_significant], g_statistic[is_significant], views
    )


def _prune_redundant_terms(
    terms: np.ndarray, scores: np.ndarray, views: Sequence[View]
) -> np.ndarray:
    """Filter sorted ``terms`` to those in a document not sufficiently covered by higher-scoring terms.

    Near-duplicates of one bad page make all its rare words look significant. As features, those
    words would match any sufficiently long text by chance.
    """
    view_offsets = counts_to_offsets([len(view.measures) for view in views])
    matches = [view.find(terms) for view in views]
    doc_ids = np.concatenate(
        [offset + local_ids for offset, (local_ids, _) in zip(view_offsets, matches)]
    )
    term_indices = np.concatenate([indices for _, indices in matches])
    doc_ids = doc_ids[np.argsort(term_indices)]
    term_offsets = counts_to_offsets(np.bincount(term_indices))
    terms_per_doc = np.zeros(view_offsets[-1], int)
    selected = []
    for term_index in np.argsort(-scores, kind="stable"):
        matching_docs = doc_ids[term_offsets[term_index] : term_offsets[term_index + 1]]
        if terms_per_doc[matching_docs].min() < _SUFFICIENT_TERM_COUNT:
            terms_per_doc[matching_docs] += 1
            selected.append(term_index)
    return np.sort(terms[selected[:_MAX_SELECTED_TERMS]])


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood of the counts at their observed success rate."""
    counts = successes, trials - successes
    return sum(n * np.log(np.maximum(n, 1) / np.maximum(trials, 1)) for n in counts)
