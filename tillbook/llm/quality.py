"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses a document's text and the other only its metadata. In each round, both score
the whole corpus, and each pseudo-labels high-confidence unlabelled documents as training examples
for the other. Their calibrated predictions are then combined.

Scoring is a plain scan. Only ids and scores are shuffled, and only the features of a bounded number
of examples are collected for fitting.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillbook.llm.columns import utf8, with_struct_fields
from tillbook.llm.kernels.arrays import to_list_array, counts_to_group_ids, chunk_slices
from tillbook.llm.kernels.views import (
    Classifier,
    Examples,
    View,
    fit_logistic,
    concat_labels,
    metadata_view,
    sigmoid,
    text_view,
)
from tillbook.operators.shaping import stack
from tillbook.sources.scratch import materialize, release

VIEWS = ("text", "metadata")
_CHUNK_BYTES = 1 << 20
_BATCH_EXAMPLES = 500


@dataclass(frozen=True)
class QualityModel:
    """One classifier per view in ``VIEWS`` and their blending weights. Empty when untrained."""

    classifiers: tuple[Classifier, ...] = ()
    blend: np.ndarray | None = None
    # Number of pseudo-labelled examples each view has received from the other.
    taught: tuple[int, ...] = (0, 0)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace ``text_score``, ``metadata_score``, ``score`` and ``keep``.

        Each score is the probability that a document is good, and ``keep`` is true if the combined
        score is at least ``threshold``. Requires ``text``, ``source``, ``lang`` and ``n_chars``. A
        null source or language is its own category, and a null length defaults to the text length.

        Text that is null or has no words scores 0. An untrained model scores all other text 0.5.
        Each row, including duplicates, is scored independently on its full text, regardless of
        length. Empty input returns no rows.
        """

        @arrow_udf("text_score double, metadata_score double, score double")
        def score_pages(pages: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._scores(views) for views in _extract_views(pages)]
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on a score.
        scored = with_struct_fields(
            documents, score_pages.asNondeterministic()(_page_struct())
        )
        return scored.withColumn("keep", col("score") >= threshold)

    def _scores(self, views: tuple[View, View]) -> pa.StructArray:
        num_rows = len(views[0].measures)
        logits = np.zeros((len(VIEWS) + 1, num_rows))
        if self.classifiers:
            logits[:-1] = [
                model.log_odds(view) for model, view in zip(self.classifiers, views)
            ]
            logits[-1] = self.blend[:-1] @ logits[:-1] + self.blend[-1]
        has_words = np.bincount(views[0].owners, minlength=num_rows) > 0
        names = ["text_score", "metadata_score", "score"]
        return pa.StructArray.from_arrays(list(sigmoid(logits) * has_words), names)


def cotrain(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    exchanges: int = 2,
    examples_per_exchange: int = 500,
    confidence: float = 0.95,
) -> QualityModel:
    """Train a quality model from ``(doc_id, good)`` labels and unlabelled documents.

    At most ``max_labelled`` labelled documents are sampled by id hash, and a fifth of those are
    held out for calibration. In each of ``exchanges`` rounds, each view pseudo-labels up to
    ``examples_per_exchange`` documents that meet the ``confidence`` threshold. Pseudo-labels
    preserve the class ratio of the labelled sample and are capped at a fifth of its size, so they
    do not outweigh the true labels.

    Labels that are null or match no document are ignored. A document with conflicting labels is
    treated as bad, and duplicate texts count once. Returns an untrained model unless there are
    examples of both classes.
    """
    pages = documents.select("doc_id", _page_struct().alias("page"))
    labels = labels.select("doc_id", "good").dropna()
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    resolved_labels = matched_labels.groupBy("doc_id").agg(F.min("good").alias("good"))
    sample = _collect_examples(
        pages, resolved_labels.orderBy(_doc_id_hash()).limit(max_labelled)
    )
    targets = sample["good"].to_numpy()
    is_holdout = np.arange(len(targets)) % 5 == 4
    if len(set(targets[~is_holdout])) < 2:
        return QualityModel()
    train_sets = {
        name: _unpack_examples(sample.filter(~is_holdout), name) for name in VIEWS
    }
    holdout_sets = {
        name: _unpack_examples(sample.filter(is_holdout), name) for name in VIEWS
    }

    def fit_model() -> QualityModel:
        models = {
            name: Classifier.fit(train_sets[name]).calibrated(holdout_sets[name])
            for name in VIEWS
        }
        logits = np.hstack(
            [models[name].tried_on(holdout_sets[name]) for name in VIEWS]
        )
        # The prior favours the text view unless the held-out labels indicate otherwise.
        blend_weights = fit_logistic(
            logits, targets[is_holdout], penalty=3, prior=[1, 0, 0]
        )
        pseudo_label_counts = tuple(
            len(concat_labels(train_sets[name])) - len(targets[~is_holdout])
            for name in VIEWS
        )
        return QualityModel(tuple(models.values()), blend_weights, pseudo_label_counts)

    model, used_ids = fit_model(), []
    total_quota = min(examples_per_exchange, len(targets) / 5)
    quotas = {
        label: ceil(total_quota * np.mean(targets == label)) for label in (True, False)
    }
    for _ in range(exchanges):
        scores = model.score(documents).select(
            "doc_id", "text_score", "metadata_score", "score"
        )
        scores = scores.filter(col("doc_id").isNotNull() & (col("score") > 0))
        scores = scores.filter(~col("doc_id").isin(used_ids)).join(
            labels, "doc_id", "left_anti"
        )
        scores = materialize(scores)
        pseudo_labelled = _collect_examples(
            pages, _sample_pseudo_labels(scores, quotas, confidence)
        )
        release(scores)
        used_ids += pseudo_labelled["doc_id"].to_pylist()
        for name in VIEWS:
            train_sets[name] += _unpack_examples(
                pseudo_labelled.filter(pc.not_equal(pseudo_labelled["teacher"], name)),
                name,
            )
        model = fit_model()
    return model


def _sample_pseudo_labels(
    scores: DataFrame, quotas: Mapping[bool, int], confidence: float
) -> DataFrame:
    """Sample each view's confident predictions per class, as ``(doc_id, teacher, good)``."""

    def sample_class(view_name: str, label: bool) -> DataFrame:
        probability = (
            col(f"{view_name}_score") if label else 1 - col(f"{view_name}_score")
        )
        # Sample by hash because the top-scoring documents are outliers and make poor examples.
        confident = scores.filter(probability >= confidence).orderBy(_doc_id_hash())
        label_columns = lit(view_name).alias("teacher"), lit(label).alias("good")
        return confident.limit(quotas[label]).select("doc_id", *label_columns)

    return stack(
        sample_class(view_name, label) for view_name in VIEWS for label in quotas
    )


def _collect_examples(pages: DataFrame, labels: DataFrame) -> pa.Table:
    """Collect both views of a bounded set of labelled documents, in deterministic order."""
    fields = [f"{name}_{suffix}" for name in VIEWS for suffix in ("measures", "terms")]
    schema = ", ".join(
        map(" ".join, zip(fields, ["array<double>", "array<int>"] * len(VIEWS)))
    )

    def pack_view(view: View) -> list[pa.Array]:
        row_indices = np.arange(len(view.measures) + 1)
        dense_features = to_list_array(
            row_indices * view.measures.shape[1], view.measures.ravel()
        )
        return [
            dense_features,
            to_list_array(np.searchsorted(view.owners, row_indices), view.terms),
        ]

    @arrow_udf(schema)
    def extract_features(column: pa.Array) -> pa.Array:
        chunks = (
            [*pack_view(text), *pack_view(metadata)]
            for text, metadata in _extract_views(column)
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(chunk, fields) for chunk in chunks]
        )

    # Deduplicate by text, or every word of a heavily duplicated page would look predictive.
    text_hash = xxhash64("page.text").alias("place")
    aggs = F.min("doc_id").alias("doc_id"), min_by("page", "doc_id").alias("page")
    examples = pages.join(broadcast(labels), "doc_id")
    examples = examples.groupBy(text_hash, *labels.drop("doc_id").columns).agg(*aggs)
    features = with_struct_fields(examples, extract_features("page")).drop("page")
    return features.toArrow().sort_by(
        [(name, "ascending") for name in ["place", *labels.columns]]
    )


def _unpack_examples(examples: pa.Table, view_name: str) -> Examples:
    def unpack_batch(batch: pa.Table) -> tuple[View, np.ndarray]:
        dense_features = batch[f"{view_name}_measures"]
        terms = batch[f"{view_name}_terms"]
        row_indices = counts_to_group_ids(
            pc.list_value_length(terms).to_numpy()
        ).astype(np.int32)
        matrix = pc.list_flatten(dense_features).to_numpy().reshape(len(batch), -1)
        return (
            View(matrix, row_indices, pc.list_flatten(terms).to_numpy()),
            batch["good"].to_numpy(),
        )

    offsets = range(0, len(examples), _BATCH_EXAMPLES)
    return [unpack_batch(examples.slice(offset, _BATCH_EXAMPLES)) for offset in offsets]


def _extract_views(pages: pa.StructArray) -> Iterator[tuple[View, View]]:
    for chunk in chunk_slices(
        pc.binary_length(pages.field("text")).to_pylist(), _CHUNK_BYTES
    ):
        yield text_view(pages[chunk].field("text").to_pylist()), metadata_view(
            pages[chunk]
        )


def _page_struct() -> Column:
    length = coalesce(col("n_chars").cast("long"), F.length("text"), lit(0))
    categorical_columns = (
        col(name).cast("string").alias(name) for name in ("source", "lang")
    )
    return struct(
        utf8("text").alias("text"), *categorical_columns, length.alias("n_chars")
    )


def _doc_id_hash() -> Column:
    return xxhash64("doc_id")
