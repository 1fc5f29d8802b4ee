import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    generate_text,
    read_parquet_rows,
    create_text_df,
    with_conflicting_columns,
    words,
)
from tillbook.llm import near_dedup
from tillbook.llm.kernels.prob_minhash import build_shingle_bags, probability_jaccard
from tillbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tillbook.llm.queries import near_duplicates


def replace_random_words(tokens: list[str], seed: int, num_edits: int) -> str:
    positions = random.Random(seed).sample(range(len(tokens)), num_edits)
    return " ".join(
        f"edit{seed}" if pos in positions else word for pos, word in enumerate(tokens)
    )


def brute_force_clusters(rows) -> dict[int, int]:
    texts = dict(rows)
    bags = dict(
        zip(
            texts,
            build_shingle_bags([(text or "").encode() for text in texts.values()], 5),
        )
    )
    clusters = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        min_label, max_label = sorted([clusters[left_id], clusters[right_id]])
        if (
            min_label != max_label
            and probability_jaccard(bags[left_id], bags[right_id]) >= 0.8 - 1e-9
        ):
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return clusters


def compute_clusters(spark, rows, **options) -> dict[int, int]:
    assignments = find_near_duplicate_clusters(
        create_text_df(spark, rows), SimilarityConfig(**options)
    ).collect()
    assert len(assignments) == len(dict(assignments))
    return dict(assignments)


@pytest.mark.parametrize("block_bytes", [2 << 20, 30_000])
def test_clusters_match_brute_force_when_candidate_groups_are_split_into_blocks(
    spark, block_bytes
):
    base = words("base", 200)
    chain = words("chain", 600)
    boilerplate = generate_text("notice", 120)
    texts = [replace_random_words(base, n, n % 9) for n in range(120)]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 400, 10)]
    # These share only boilerplate, except for near-duplicate pairs that differ in the last word.
    texts += [f"{boilerplate} {generate_text(n // 2, 30)} end{n}" for n in range(80)]
    texts += [generate_text(n, 100) for n in range(1000, 1040)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert compute_clusters(
        spark, rows, block_bytes=block_bytes
    ) == brute_force_clusters(rows)


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{n}" for n in range(104)]
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:84])),
        (3, " ".join(tokens[21:])),
    ]
    assert compute_clusters(spark, rows) == {1: 1, 2: 1, 3: 3}


def test_handles_edge_case_rows(spark):
    long_doc_words = words("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "!?"),
        (5, "Two words"),
        (6, "two, WORDS."),
    ]
    rows += [
        (7, "two"),
        (8, generate_text(8, 50)),
        (8, generate_text(8, 50)),
        (None, "two"),
    ]
    rows += [
        (10, " ".join(long_doc_words)),
        (11, replace_random_words(long_doc_words, 1, 300)),
    ]
    rows += [(12, " ".join(long_doc_words[:60_000]) + generate_text(12, 40_000))]
    expected = {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 10: 10, 11: 10, 12: 12}
    assert compute_clusters(spark, rows, block_bytes=100_000) == expected
    assert compute_clusters(spark, []) == {}


@pytest.fixture
def dealt(monkeypatch) -> list[int]:
    """Record input row counts per verification pass: against hub documents, then across blocks."""
    verify, counts = near_dedup._verify, []
    monkeypatch.setattr(
        near_dedup,
        "_verify",
        lambda *args: counts.append(args[0].count()) or verify(*args),
    )
    return counts


def test_verification_scales_linearly_for_template_just_below_threshold(spark, dealt):
    texts = [
        f"{generate_text('template', 170)} {generate_text(n // 2, 30)} end{n}"
        for n in range(1500)
    ]
    clusters = compute_clusters(spark, enumerate(texts), block_bytes=100_000)
    assert clusters == {n: n - n % 2 for n in range(1500)}
    assert dealt[1] < 2 * dealt[0]


def test_verification_scales_linearly_for_skewed_groups_and_shared_boilerplate(
    spark, dealt
):
    base = words("base", 200)
    boilerplate = generate_text("notice", 100)
    texts = [" ".join(base)] * 1000 + [
        replace_random_words(base, n, 2) for n in range(1000)
    ]
    texts += [f"{boilerplate} {generate_text(n, 50)}" for n in range(1000)]
    clusters = compute_clusters(spark, enumerate(texts), block_bytes=100_000)
    assert clusters == {n: 0 if n < 2000 else n for n in range(3000)}
    # Each text belongs to only a few candidate groups, and no cross-block comparison is needed.
    assert dealt[0] < 3 * len(texts) and dealt[1] == 0


def test_keeps_one_complete_row_per_cluster(spark):
    rows = [
        (3, generate_text(1, 50)),
        (2, generate_text(1, 51)),
        (2, generate_text(1, 51)),
        (9, generate_text(2, 50)),
    ]
    documents = with_conflicting_columns(
        create_text_df(spark, rows), "class_id", "hub", "cost"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(deduplicated_df.collect()) == [
        (*rows[n], *["mine"] * 4) for n in (1, 3)
    ]


def test_report_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
    )
    actual = near_duplicates(spark, small_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, label, doc_id == label) for doc_id, label in expected.items()
    )
