import random
import re

import pytest

from tests.comparing import assert_matches_reference
from tests.llm.corpora import (
    create_df,
    plan_of,
    generate_text,
    create_text_df,
    with_conflicting_columns,
    words,
)
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.queries import benchmark_contamination

BENCHMARK_WORDS = words("item", 30)
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[5:17])),
    (3, "Short Éclair, 42!"),
    (4, "?!"),
    (5, None),
    (6, "again " * 12),
    (None, "nameless riddle"),
]
TEXTS = [
    (
        1,
        f"{generate_text(1, 40)} {' '.join(BENCHMARK_WORDS[3:20])} {generate_text(2, 40)}",
    ),
    (2, ", ".join(BENCHMARK_WORDS[:10]).replace("a", "A")),
    (3, " ".join(BENCHMARK_WORDS[:9])),
    (4, " ".join(BENCHMARK_WORDS[9:18])),
    (5, "short_Éclair-42 but not short éclair 42; SHORT Éclair 42"),
    (6, None),
    (7, ""),
    (8, "again " * 500 + "stop " + "again " * 9),
    (9, f"{generate_text(3, 60_000)} {' '.join(BENCHMARK_WORDS[-10:])}"),
    (10, "a nameless riddle"),
    (10, "a nameless riddle"),
    (None, "short Éclair 42"),
]


def brute_force_contamination(
    text: str | None, items=BENCHMARK_ITEMS, window: int = 10
) -> tuple[int, int, list[str]]:
    def tokenize(raw_text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (raw_text or "").encode().lower())

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(len(item), window)
        ngrams = {
            tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1) if item
        }
        for pos in range(len(tokens) - size + 1):
            if tuple(tokens[pos : pos + size]) in ngrams:
                matched_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.fixture
def benchmark_items(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 1}, {"max_broadcast_bytes": 0}]
)
def test_contamination_matches_brute_force(spark, benchmark_items, options):
    rows = find_contamination(
        create_text_df(spark, TEXTS), benchmark_items, **options
    ).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            row.text
        )
    assert {row.doc_id for row in rows if row.contaminated} == {1, 2, 5, 8, 9, 10, None}


@pytest.mark.parametrize("window", [1, 2, 5, 6, 10])
def test_seed_search_finds_ngrams_at_any_item_offset(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc"[: 2 + n % 2], k=rng.randrange(25)))
        for n in range(120)
    ]
    items = list(enumerate(texts[:60]))
    benchmark = create_df(spark, items, "item_id long, text string")
    documents = create_text_df(spark, enumerate(texts[50:]))
    rows = find_contamination(documents, benchmark, window).collect()
    actual = [(row.n_words, row.n_hit, row.item_ids) for row in rows]
    assert (
        actual == [brute_force_contamination(row.text, items, window) for row in rows]
        and len(rows) == 70
    )


def test_merges_and_removes_contaminated_spans(spark, benchmark_items):
    result_df = find_contamination(
        create_text_df(spark, TEXTS).coalesce(1), benchmark_items
    )
    rows = {row.doc_id: row for row in result_df.collect()}
    assert (
        len(rows[1].spans) == 1
        and rows[1].clean_text == f"{generate_text(1, 40)}  {generate_text(2, 40)}"
    )
    assert rows[5].spans == [(0, 16), (43, 59)]
    assert rows[5].clean_text == " but not short éclair 42; "
    assert (rows[3].clean_text, rows[6].clean_text) == (rows[3].text, "")


def test_empty_tables(spark, benchmark_items):
    assert (
        find_contamination(create_text_df(spark, []), benchmark_items).collect() == []
    )
    result_df = find_contamination(
        create_text_df(spark, TEXTS), benchmark_items.limit(0)
    )
    assert [row.n_hit for row in result_df.collect()] == [0] * len(TEXTS)


def test_preserves_extra_columns_and_overwrites_output_columns(spark, benchmark_items):
    documents = with_conflicting_columns(
        create_text_df(spark, TEXTS[:1]), "n_hit", "spans", "item_id"
    )
    row = find_contamination(
        documents, with_conflicting_columns(benchmark_items, "doc_id")
    ).first()
    assert (row.n_hit, row.item_id, row["a.b c"]) == (17, "mine", "mine")


def test_plan_evaluates_udf_once_without_shuffle(spark, small_dir):
    plan = plan_of(benchmark_contamination(spark, small_dir).filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_report_matches_reference_sql(spark, medium_dir):
    report = benchmark_contamination(spark, medium_dir)
    assert_matches_reference(report, "benchmark_contamination", medium_dir)
    assert report.filter("contaminated").count() > 0
