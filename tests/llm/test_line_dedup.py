from collections import defaultdict

import pytest

from tests.comparing import assert_matches_reference
from tests.llm.corpora import (
    plan_of,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)
from tillbook.llm import line_dedup
from tillbook.llm.line_dedup import (
    LineIndex,
    drop_common_lines,
    hash_lines,
    remove_lines,
)
from tillbook.llm.queries import common_lines

FOOTER = "Made up footer: all rights are reserved."
RARE = generate_text("rare", 20)
TEXTS = [
    (1, f"{generate_text(1, 20)}\n{FOOTER}\n\n{RARE}\n"),
    (2, f" \t{FOOTER.upper()}\r\n{FOOTER}\n{RARE}\n{RARE}"),
    (3, f"{FOOTER}\u00a0\n{RARE}"),
    (4, FOOTER),
    (5, None),
    (6, ""),
    (7, f"{RARE}\n{FOOTER}"),
    (7, f"{RARE}\n{FOOTER}"),
    (8, "\n".join([FOOTER, "short"] * 20_000)),
    (99, f"{FOOTER}\n{FOOTER}"),
    # Covers a 39-code-point (78-byte) line and a line with non-ASCII case changes in one document.
    *(
        (20 + n, f"{'é' * 39}\n{'É' * 40 if n else 'é' * 40}\n{'😀' * 40}")
        for n in range(5)
    ),
]


def brute_force_line_dedup(rows) -> dict[int, tuple[str | None, list[int]]]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line, results = defaultdict(set), {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        retained_lines, dropped_indices = [], []
        for line_idx, line in enumerate((text or "").split("\n")):
            doc_ids = doc_ids_by_line[normalize(line)]
            if (
                len(normalize(line)) >= 40
                and len(doc_ids) >= 5
                and doc_id != max(doc_ids)
            ):
                dropped_indices.append(line_idx)
            else:
                retained_lines.append(line)
        results[doc_id] = (
            "\n".join(retained_lines) if dropped_indices else text
        ), dropped_indices
    return results


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup_matches_brute_force_regardless_of_batch_count(spark, batches):
    rows = drop_common_lines(create_text_df(spark, TEXTS), batches=batches).collect()
    assert len(rows) == len(TEXTS)
    assert {
        row.doc_id: (row.text, row.dropped_lines) for row in rows
    } == brute_force_line_dedup(TEXTS)
    line_counts = {doc_id: (text or "").count("\n") + 1 for doc_id, text in TEXTS}
    assert {row.doc_id: row.n_lines for row in rows} == line_counts


def test_index_compacts_runs_resumes_and_keeps_first_occurrence(spark, folder):
    folder, run_sizes = folder / "it's an index", []
    batches = [
        create_text_df(spark, [(n, f"{FOOTER}\n{generate_text(n, 20)}")])
        for n in range(7)
    ]
    for batch_id, batch in enumerate(batches):
        index = LineIndex(folder, buckets=3 + batch_id, fanout=2)
        index.add(hash_lines(batch, 40), batch_id)
        index.add(hash_lines(batch, 40), batch_id)
        run_sizes.append([len(run) for run in index.runs()])
    assert (
        run_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
        and index.buckets == 3
    )

    def get_deduplicated_text(batch_id: int, min_documents: int) -> str:
        duplicate_lines = index.surplus(
            hash_lines(batches[batch_id], 40), min_documents
        )
        return remove_lines(batches[batch_id], duplicate_lines).first().text

    assert get_deduplicated_text(6, 7) == generate_text(6, 20)
    assert FOOTER in get_deduplicated_text(6, 8) and FOOTER in get_deduplicated_text(
        0, 7
    )
    with pytest.raises(ValueError, match="batch 7"):
        index.add(hash_lines(batches[0], 40), 9)


def test_add_uses_sort_merge_join_without_shuffling_runs(spark, folder, monkeypatch):
    index, plans = LineIndex(folder), []
    lines = hash_lines(create_text_df(spark, TEXTS[:4]), 40)
    original_write = index._write
    monkeypatch.setattr(
        index,
        "_write",
        lambda *args: (plans.append(plan_of(args[0])), original_write(*args)),
    )
    for batch_id in range(3):
        index.add(lines, batch_id)
    anti_joins = [line for line in plans[2].splitlines() if "LeftAnti" in line]
    assert len(anti_joins) == 2 and all("SortMergeJoin" in line for line in anti_joins)
    assert plans[2].count("Exchange") == plans[0].count("Exchange")
    assert "Python" not in plans[2]


def test_duplicate_lookup_does_not_shuffle_or_sort_runs(spark, folder, monkeypatch):
    index, plans = LineIndex(folder), []
    lines = hash_lines(create_text_df(spark, TEXTS[:4]), 40)
    assert index.surplus(lines, 1).collect() == []
    monkeypatch.setattr(line_dedup, "materialize", plan_of)
    for batch_id in range(3):
        index.add(lines, batch_id)
        plans.append(index.surplus(lines, 5))
    assert [plan.count("Bucketed: true") for plan in plans] == [1, 2, 3]
    assert len({(plan.count("Exchange"), plan.count(" Sort [")) for plan in plans}) == 1


def test_empty_tables_null_ids_and_conflicting_columns(spark):
    assert drop_common_lines(create_text_df(spark, [])).collect() == []
    documents = create_text_df(
        spark, [(doc_id, FOOTER) for doc_id in (None, 1, 2, 3, 4, 5)]
    )
    documents = with_conflicting_columns(
        documents, "line", "keeper", "dropped_lines", "n_lines"
    )
    rows = drop_common_lines(documents, batches=1).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [FOOTER, "", "", "", "", FOOTER]
    assert {(row.n_lines, row.keeper, row["a.b c"]) for row in rows} == {
        (1, "mine", "mine")
    }


def test_report_matches_reference_sql(spark, medium_dir):
    report = common_lines(spark, medium_dir)
    assert_matches_reference(report, "common_lines", medium_dir)
    assert report.filter("n_dropped > 0").count() > 0
