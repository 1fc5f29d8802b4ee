import random

import pytest

from tests.comparing import assert_matches_reference, sorted_rows, rows_of
from tests.llm.corpora import create_df, with_conflicting_columns
from tillbook.llm.queries import nearest_embeddings
from tillbook.llm.top_k import PivotIndex, quantize_embeddings

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k: int) -> list[tuple]:
    rows = []
    for query_id, query in dict(queries).items():
        candidates = {
            vec_id: vector for vec_id, vector in vectors if vec_id != query_id
        }
        ranked = sorted(
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in candidates.items()
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted_rows(rows)


def generate_clustered_vectors(count: int, noise: int) -> list[tuple[int, list[int]]]:
    rng = random.Random(0)
    centroids = [[rng.choice([-300, 300]) for _ in range(12)] for _ in range(6)]
    return [
        (n, [x + rng.randint(-noise, noise) for x in centroids[n % 6]])
        for n in range(count)
    ]


@pytest.mark.parametrize("noise", [1, 900])
def test_results_match_brute_force_over_many_shards_and_annuli(spark, noise):
    vectors = generate_clustered_vectors(600, noise) + [
        (n, [300] * 12) for n in range(-300, 0)
    ]
    queries = vectors[::13]
    index = PivotIndex.build(
        create_df(spark, vectors, VECTORS_SCHEMA), sample_rows=100, shard_rows=50
    )
    assert (
        index.entries.groupBy("pivot", "shard").count().filter("count > 50").isEmpty()
    )
    result_df = index.search(
        create_df(spark, queries, VECTORS_SCHEMA), 10, query_rows=20, annulus_rows=7
    )
    assert rows_of(result_df) == brute_force_top_k(vectors, queries, 10)


@pytest.mark.parametrize("scale", [1, 0.01, 1000])
def test_prunes_distant_shards_regardless_of_query_norm(spark, monkeypatch, scale):
    original_visit = PivotIndex._visit
    visit_counts = []
    monkeypatch.setattr(
        PivotIndex,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )
    vectors = generate_clustered_vectors(3000, 20)
    index = PivotIndex.build(create_df(spark, vectors, VECTORS_SCHEMA), shard_rows=100)
    queries = [
        (vec_id, [round(scale * x) for x in vector]) for vec_id, vector in vectors[:30]
    ]
    result_df = index.search(create_df(spark, queries, VECTORS_SCHEMA), 5)
    assert rows_of(result_df) == brute_force_top_k(vectors, queries, 5)
    assert (
        sum(visit_counts)
        < 30 * index.entries.select("pivot", "shard").distinct().count() / 3
    )


def test_handles_small_index_with_ragged_duplicate_and_large_vectors(spark):
    vectors = [(1, []), (2, [0, 0]), (3, [-4]), (4, [1, 2, 3]), (4, [1, 2, 3])]
    vectors += [(5, [2**31 + 1, 1]), (6, [2**31 + 1, 2])]
    queries = [*vectors, (7, [1, 1, 1, 1, 1])]
    index = PivotIndex.build(
        with_conflicting_columns(
            create_df(spark, vectors, VECTORS_SCHEMA), "pivot", "score"
        )
    )
    result_df = index.search(
        with_conflicting_columns(
            create_df(spark, queries, VECTORS_SCHEMA), "query_id", "floor"
        ),
        10,
    )
    assert rows_of(result_df) == brute_force_top_k(vectors, queries, 10)


def test_returns_no_rows_without_usable_vectors_or_queries(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    valid_df = create_df(spark, [(1, [1, 2])], VECTORS_SCHEMA)
    nulls_df = create_df(
        spark, [(2, None), (3, [1, None]), (None, [1, 2])], VECTORS_SCHEMA
    )
    pairs = [
        (empty_df, valid_df),
        (valid_df, empty_df),
        (valid_df, valid_df),
        (nulls_df, valid_df),
        (valid_df, nulls_df),
    ]
    for vectors, queries in pairs:
        assert PivotIndex.build(vectors).search(queries, 3).collect() == []


def test_quantization_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf"), 1.0]]
    rows = [(9, [0.5, -0.0001]), (None, [1.0]), *enumerate(invalid_embeddings)]
    embeddings = with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<float>"), "vector"
    )
    assert quantize_embeddings(embeddings, 1024).collect() == [(9, [512, -1])]


def test_report_matches_reference_sql(spark, medium_dir):
    assert_matches_reference(
        nearest_embeddings(spark, medium_dir), "nearest_embeddings", medium_dir
    )
