import pytest

import corpus_pipeline
from tests.comparing import sorted_rows, rows_of
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_df,
    generate_text,
    with_conflicting_columns,
    words,
)

FOOTER = generate_text("footer", 15)
QUESTION = generate_text("question", 25)
INJECTED_TEXTS = {
    **{200 + n: f"{generate_text(200 + n, 100)}\n{FOOTER}" for n in range(5)},
    300: generate_text(300, 200),
    301: generate_text(300, 200),
    302: generate_text(300, 203),
    400: f"{generate_text(400, 80)} {QUESTION} {generate_text(401, 80)}",
    500: None,
    501: "",
    502: generate_text(502, 50_000),
}
LOW_QUALITY_IDS = set(range(0, 120, 6))


def save(spark, data_dir, texts: dict[int, str | None]) -> str:
    sources = ["a", "a", "b", None]
    rows = [
        (n, text, "xx", sources[n % 4], len(text or "")) for n, text in texts.items()
    ]
    labels = [(n, int(n not in LOW_QUALITY_IDS), 0) for n in range(80)]
    tables = {
        "documents": create_df(spark, rows, DOCUMENTS_SCHEMA),
        "labels": create_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_df(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = {
        n: (
            "### ".join(words(n, 90))
            if n in LOW_QUALITY_IDS
            else generate_text(n, 60 + n)
        )
        for n in range(120)
    }
    return save(spark, tmp_path_factory.mktemp("corpus"), texts | INJECTED_TEXTS)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir, tmp_path):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining_ids = {*range(120), *INJECTED_TEXTS}
    dropped_ids = []
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_with_duplicates = docs.unionByName(docs.filter("doc_id = 1"))
        input_df = with_conflicting_columns(
            docs_with_duplicates, "keep", "dropped_lines", "contaminated", "position"
        )
        stage(spark, input_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs)
        dropped_ids.append(remaining_ids - {row.doc_id for row in docs.collect()})
        remaining_ids -= dropped_ids[-1]
    assert dropped_ids == [
        LOW_QUALITY_IDS | {500, 501},
        set(),
        {301, 302},
        {400},
        set(),
    ]
    assert all(
        docs.columns == corpus_pipeline.DOCUMENT_COLUMNS for docs in stage_outputs[:-1]
    )
    line_dedup_rows = stage_outputs[1].collect()
    assert [row.doc_id for row in line_dedup_rows if FOOTER in row.text] == [204]
    assert all(row.n_chars == len(row.text) for row in line_dedup_rows)


def test_run_produces_stream_with_contiguous_positions(spark, corpus_dir):
    stream = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.position for row in stream) == list(range(len(stream)))
    assert {row.doc_id for row in stream} == {
        *range(120),
        *range(200, 205),
        300,
        502,
    } - LOW_QUALITY_IDS


def test_empty_corpus_returns_empty_stream(spark, tmp_path):
    assert corpus_pipeline.run(spark, save(spark, tmp_path, {})).collect() == []


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "xx", "a", 0),
    (3, generate_text(3, 100), None, None, None),
    (3, generate_text(3, 100), None, None, None),
    (4, generate_text(4, 50_000), "xx", "a", 1),
    (None, generate_text(5, 100), "xx", "a", 1),
]
EXPECTED_IDS_BY_STAGE = {
    "quality_classifier": [None, 3, 3, 4],
    "line_dedup": [None, 1, 2, 3, 3, 4],
    "near_dedup": [1, 3, 4],
    "decontamination": [None, 1, 2, 3, 3, 4],
    "source_mixing": [1, 2, 3, 4] * 4,
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, name, stage):
    docs = with_conflicting_columns(
        create_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA),
        "score",
        "class_id",
        "spans",
        "slot",
    )
    actual = rows_of(
        stage(spark, docs, corpus_dir).select(corpus_pipeline.DOCUMENT_COLUMNS)
    )
    rows_by_id = {row[0]: row for row in EDGE_CASE_ROWS}
    assert actual == sorted_rows(
        rows_by_id[doc_id] for doc_id in EXPECTED_IDS_BY_STAGE[name]
    )
