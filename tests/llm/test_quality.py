import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_df,
    plan_of,
    generate_text,
    with_conflicting_columns,
    words,
)
from tillbook.llm.quality import QualityModel, cotrain
from tillbook.llm.queries import quality_scores, read_table, read_quality_labels

LABELS_SCHEMA = "doc_id long, good boolean"


def page(doc_id: int | None, text: str | None, source: str | None = "press") -> tuple:
    return doc_id, text, "xx", source, text and len(text)


def shouting(seed: int) -> str:
    return "!! ".join(words(seed, 80)).upper()


def generate_spam_text(seed: int) -> str:
    return f"{generate_text(seed, 40)} zorblax {generate_text(-seed, 40)}"


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [
        page(n, generate_text(n, 20 + n) if n % 4 else shouting(n)) for n in range(200)
    ]
    labels = [(n, n % 4 > 0) for n in range(100)]
    labels += [(0, True), (1, None), (None, True), (-1, False)]
    documents = with_conflicting_columns(
        create_df(spark, [*rows, rows[0], page(None, None)], DOCUMENTS_SCHEMA), "good"
    )
    return cotrain(
        documents,
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA), "text"),
    )


def test_cotraining_learns_spam_pattern_missing_from_labels(spark):
    rows = [page(n, generate_text(n, 81)) for n in range(400)]
    # Labelled negatives match good text in length and compressibility, so only the source separates them.
    rows += [page(n, generate_text(n, 81).upper(), "farm") for n in range(400, 600)]
    rows += [page(n, generate_spam_text(n), "farm") for n in range(600, 700)]
    documents = create_df(spark, rows, DOCUMENTS_SCHEMA)
    labels = create_df(spark, [(n, n < 400) for n in range(200, 600)], LABELS_SCHEMA)
    test_df = create_df(
        spark,
        [page(1, generate_spam_text(-1)), page(2, generate_text(-2, 81))],
        DOCUMENTS_SCHEMA,
    )

    def predict_from_text(trained_model: QualityModel) -> list[bool]:
        return [
            row.text_score > 0.5
            for row in trained_model.score(test_df).orderBy("doc_id").collect()
        ]

    baseline, cotrained = (
        cotrain(documents, labels, exchanges=count) for count in (0, 2)
    )
    assert baseline.taught == (0, 0) and min(cotrained.taught) > 0
    assert (predict_from_text(baseline), predict_from_text(cotrained)) == (
        [True, True],
        [False, True],
    )


def test_duplicated_negative_page_does_not_penalize_its_common_words(spark):
    rows = [
        page(n, generate_text(n, 81) if n % 5 else generate_spam_text(n))
        for n in range(300)
    ]
    rows += [page(n, generate_text("hot", 2000)) for n in range(300, 450)]
    labels = create_df(
        spark, [(n, n < 300 and n % 5 > 0) for n in range(450)], LABELS_SCHEMA
    )
    trained_model = cotrain(
        create_df(spark, rows, DOCUMENTS_SCHEMA), labels, exchanges=0
    )
    test_df = create_df(
        spark,
        [page(1, generate_spam_text(-1)), page(2, generate_text("hot", 81))],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.keep for row in trained_model.score(test_df).orderBy("doc_id").collect()
    ] == [False, True]


def test_near_duplicate_negatives_do_not_penalize_long_texts_sharing_rare_words(spark):
    # Synthetic stand-ins for insults.
    insults = "zorblax qwopple jibjack"
    rows = [
        page(n, generate_text(n, 81) if n % 5 else f"{generate_text(n, 78)} {insults}")
        for n in range(600)
    ]
    rows += [
        page(n, f"{generate_text('copied', 77)} {insults} {generate_text(n, 1)}")
        for n in range(600, 615)
    ]
    labels = create_df(
        spark, [(n, n < 600 and n % 5 > 0) for n in range(615)], LABELS_SCHEMA
    )
    trained_model = cotrain(
        create_df(spark, rows, DOCUMENTS_SCHEMA), labels, exchanges=0
    )
    long_text = " ".join(
        f"{word} {generate_text(-n, 100)}" for n, word in enumerate(words("copied", 77))
    )
    test_df = create_df(
        spark, [page(1, long_text), page(2, f"{long_text} {insults}")], DOCUMENTS_SCHEMA
    )
    assert [
        row.keep for row in trained_model.score(test_df).orderBy("doc_id").collect()
    ] == [True, False]


def test_scores_edge_case_rows(spark, model):
    rows = [page(1, None), page(2, " ?! "), (3, generate_text(3, 90), None, None, None)]
    rows += [
        page(None, generate_text(4, 90)),
        page(5, generate_text(5, 100_000)),
        *[page(6, shouting(6))] * 2,
    ]
    rows += [page(7, generate_text(7, 500) + "".join(map(shouting, range(50))))]
    documents = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "score", "keep", "page"
    )
    scored = model.score(documents).orderBy("doc_id").collect()
    assert [row.keep for row in scored] == [
        True,
        False,
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert scored[1].score == scored[2].score == 0 and scored[5] == scored[6]
    assert {(row.page, row["a.b c"]) for row in scored} == {("mine", "mine")}
    assert model.score(documents.limit(0)).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, True), (2, True)], [(1, False)]])
def test_keeps_all_documents_with_words_when_a_class_is_missing(spark, labels):
    documents = create_df(
        spark,
        [page(1, shouting(1)), page(2, generate_text(2, 9)), page(3, None)],
        DOCUMENTS_SCHEMA,
    )
    scored = (
        cotrain(documents, create_df(spark, labels, LABELS_SCHEMA))
        .score(documents)
        .orderBy("doc_id")
    )
    assert [row.keep for row in scored.collect()] == [True, True, False]


def test_empty_input_returns_untrained_model(spark):
    assert (
        cotrain(
            create_df(spark, [], DOCUMENTS_SCHEMA),
            create_df(spark, [(1, True)], LABELS_SCHEMA),
        )
        == QualityModel()
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    documents = read_table(spark, large_dir, "documents")
    labels = read_quality_labels(spark, large_dir)
    trained_model = cotrain(documents, labels.filter("doc_id % 4 > 0"))
    held_out = (
        trained_model.score(documents)
        .join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .toArrow()
    )
    good, keep, score = (
        held_out[name].to_numpy() for name in ("good", "keep", "score")
    )
    assert keep[good].mean() > 0.98 and keep[~good].mean() < 0.1
    assert (
        np.mean((score - good) ** 2) < 0.025 and abs(score.mean() - good.mean()) < 0.02
    )


def test_report_scores_every_document_in_one_scan(spark, small_dir):
    report = quality_scores(spark, small_dir)
    plan = plan_of(report.filter("keep"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert (
        len(report.dropna().collect())
        == read_table(spark, small_dir, "documents").count()
    )
