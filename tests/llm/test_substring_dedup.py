from hashlib import sha256
from itertools import groupby

import pytest

from tests.comparing import sorted_rows, rows_of
from tests.llm.corpora import (
    generate_text,
    read_parquet_rows,
    create_text_df,
    with_conflicting_columns,
)
from tillbook.llm import substring_dedup
from tillbook.llm.queries import repeated_substrings
from tillbook.llm.substring_dedup import remove_duplicate_substrings

PASSAGE = generate_text("passage", 60)
DIGITS = "".join(str(number) for number in range(100, 140))
TEXTS = [
    (-5, f"{generate_text(1, 50)} {PASSAGE} {generate_text(2, 50)}"),
    (1, f"{PASSAGE} {generate_text(3, 50)} {PASSAGE[:150]}"),
    (2, None),
    (3, ""),
    (4, "x" * 3000),
    (5, "ab" * 51),
    (6, DIGITS[:100]),
    (7, DIGITS[:99]),
    (8, DIGITS[99:]),
    (9, DIGITS),
    # These two texts differ only in the second byte of a UTF-8 character.
    (10, generate_text(4, 30) + "é"),
    (11, generate_text(4, 30) + "è"),
    (12, generate_text(5, 30_000) + generate_text(5, 30_000)[60_000:70_000]),
    (13, generate_text(6, 40)),
    (13, generate_text(6, 40)),
    *(
        (100 + n, f"{generate_text(n, 9)}{PASSAGE[:110]}{generate_text(-n, 9)}")
        for n in range(60)
    ),
    *((2**40 + n, PASSAGE) for n in range(40)),
]


def brute_force_substring_dedup(
    rows, length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        removed = [False] * len(data)
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                removed[offset : offset + length] = [True] * length
            seen.add(data[offset : offset + length])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        )
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], deduplicated
    return results


@pytest.mark.parametrize(
    "length, shard_bytes", [(100, 1 << 19), (100, 1500), (7, 9000), (1, 9000)]
)
def test_spans_match_brute_force(spark, length, shard_bytes):
    rows = remove_duplicate_substrings(
        create_text_df(spark, TEXTS), length, shard_bytes
    ).collect()
    assert len(rows) == len(TEXTS)
    assert {
        row.doc_id: (row.spans, row.kept) for row in rows
    } == brute_force_substring_dedup(TEXTS, length)


def test_line_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    index_shard = substring_dedup._unrepeated_windows

    def index_with_size_limit(shard, window):
        if sum(map(len, shard["bytes"].to_pylist())) > 60_000:
            raise MemoryError("the shard is overfilled")
        return index_shard(shard, window)

    monkeypatch.setattr(substring_dedup, "_unrepeated_windows", index_with_size_limit)
    texts = [
        (n, f"{generate_text(n, 20)} {PASSAGE[:96]} {generate_text(-n, 20)}")
        for n in range(1000)
    ]
    rows = remove_duplicate_substrings(
        create_text_df(spark, texts), shard_bytes=15_000
    ).collect()
    assert {
        row.doc_id: (row.spans, row.kept) for row in rows
    } == brute_force_substring_dedup(texts, 100)


def test_empty_input_and_null_ids_produce_no_duplicates(spark):
    assert remove_duplicate_substrings(create_text_df(spark, [])).collect() == []
    rows = remove_duplicate_substrings(
        create_text_df(spark, [(None, PASSAGE), (1, PASSAGE)])
    ).collect()
    assert [(row.spans, row.kept) for row in rows] == [([], PASSAGE.encode())] * 2


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    documents = with_conflicting_columns(
        create_text_df(spark, [(1, "x" * 150)]), "spans", "kept", "bytes", "key"
    )
    row = remove_duplicate_substrings(documents).first()
    assert (row.spans, row.kept, row.bytes, row["a.b c"]) == (
        [(1, 150)],
        b"x",
        "mine",
        "mine",
    )


def test_report_matches_brute_force(spark, small_dir):
    texts = dict(read_parquet_rows(small_dir, "documents", "doc_id", "text"))
    expected = []
    for doc_id, (spans, deduplicated) in brute_force_substring_dedup(
        texts.items(), 100
    ).items():
        size = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert rows_of(repeated_substrings(spark, small_dir)) == sorted_rows(expected)
