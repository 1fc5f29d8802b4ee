"""Test the distributed operators against brute-force Python reference implementations."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, product
from random import Random

import numpy
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, timestamp_micros

from tests.comparing import sorted_rows, rows_of
from tillbook.operators import baskets, keys, ordered
from tillbook.operators.centrality import item_centrality
from tillbook.operators.components import connected_components
from tillbook.operators.precedence import prepare_inequality_join
from tillbook.session import literal_rows

TILE = 32


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that small tables keep multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def random_baskets(seed: int, large: int) -> list[list[str]]:
    """Generate small baskets skewed towards a few items, plus `large` multi-tile baskets."""
    rng = Random(seed)
    items = [f"i{n:03d}" for n in range(150)]
    weights = [1 / (n + 1) for n in range(len(items))]
    small_baskets = [
        set(rng.choices(items, weights, k=rng.randint(1, 6))) for _ in range(200)
    ]
    large_baskets = [rng.sample(items, rng.randint(TILE, 140)) for _ in range(large)]
    return [sorted(basket) for basket in [*small_baskets, *large_baskets, ["alone"]]]


def members(spark, contents: list[list[str]]) -> DataFrame:
    rows = [(f"b{n}", item) for n, basket in enumerate(contents) for item in basket]
    return literal_rows(spark, rows, "basket string, item string")


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_on_matches_native_join(spark, how, nulls_match):
    join_keys = [("a", 1), ("a", 1), ("a", None), (None, None), ("b", 2)]
    left_df = literal_rows(spark, [*join_keys, ("c", 3)], "id string, n int")
    right_df = literal_rows(
        spark, [(*key, "!") for key in join_keys], "id2 string, n2 int, tag string"
    )
    operator = "<=>" if nulls_match else "="
    expected_df = left_df.join(
        right_df, expr(f"id {operator} id2 AND n {operator} n2"), how
    ).drop("id2", "n2")
    renamed_df = right_df.toDF("id", "n", "tag")
    actual_df = keys.join_on(
        left_df, renamed_df, ["id", "n"], how, nulls_match=nulls_match
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_inequality_join_returns_each_pair_once_before_and_after_epoch(spark):
    rng = Random(0)
    epoch_micros = [
        None,
        -(10**16),
        -2,
        -1,
        0,
        1,
        2,
        255,
        256,
        10**15,
        10**15 + 1,
        2 * 10**17,
    ]
    left, right = (
        [
            (rng.choice([None, *"aaaabcd"]), rng.choice(epoch_micros), n)
            for n in range(size)
        ]
        for size in (120, 25)
    )
    expected = [
        (left_no, right_no)
        for (left_key, start, left_no), (right_key, end, right_no) in product(
            left, right
        )
        if None not in (left_key, start, end) and left_key == right_key and start < end
    ]

    def make_df(rows: list[tuple], side: str) -> DataFrame:
        df = literal_rows(spark, rows, f"key string, micros bigint, {side}_no int")
        return df.withColumn(f"{side}_at", timestamp_micros("micros")).drop("micros")

    join = prepare_inequality_join(
        make_df(left, "left"), make_df(right, "right"), "key", "left_at", "right_at"
    )
    assert rows_of(join.pairs().select("left_no", "right_no")) == expected
    counts_df = join.counts(["left_no"]).groupBy("left_no").sum("pairs")
    assert dict(counts_df.collect()) == Counter(left_no for left_no, _ in expected)


def test_running_totals_span_partitions_and_reset_per_group(spark, many_slices):
    rng = Random(1)
    amounts = {
        g: [rng.randint(-5, 9) for _ in range(n)] for g, n in zip("abc", (3, 200, 20))
    }
    rows = [
        (group, n, amount)
        for group in amounts
        for n, amount in enumerate(amounts[group])
    ]
    df = literal_rows(
        spark, rng.sample(rows, len(rows)), "shelf string, n int, amount int"
    )
    actual_df = ordered.running_totals(df, ["shelf"], [col("n")], total=col("amount"))
    expected_totals = [
        total for group in amounts for total in accumulate(amounts[group])
    ]
    assert rows_of(actual_df) == [
        (*row, total) for row, total in zip(rows, expected_totals)
    ]


def test_predecessors_are_found_across_partitions(spark, many_slices):
    numbers = Random(2).sample(range(1000), 100)
    df = literal_rows(spark, zip(numbers), "n int")
    actual_df = ordered.with_predecessor(df, ["n"], "before").select("before.n", "n")
    assert rows_of(actual_df.toDF("before", "n")) == list(
        pairwise([None, *sorted(numbers)])
    )


def test_quantile_scores_count_strictly_smaller_values(spark, many_slices):
    values = [7] * 40 + Random(3).choices(range(-20, 60), k=83)
    actual_df = ordered.quantile_scores(
        literal_rows(spark, zip(values), "n int"), 5, score=col("n")
    )
    expected = [
        (n, 1 + 5 * sum(other < n for other in values) // len(values)) for n in values
    ]
    assert rows_of(actual_df) == sorted(expected)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = Random(4).sample(range(1000, 2000), 400)
    edges = [
        *pairwise(chain),
        *((50, n) for n in range(10, 50)),
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    components = [chain, range(10, 51), (1, 2)]
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    actual_df = connected_components(literal_rows(spark, edges, "a int, b int"))
    assert rows_of(actual_df) == sorted(expected)


@pytest.mark.parametrize(("large", "least"), [(0, 2), (2, 3), (7, 3), (3, 1), (30, 20)])
def test_frequent_pairs_are_exact_for_any_basket_size(spark, large, least):
    contents = random_baskets(seed=large, large=large)
    counts = Counter(pair for basket in contents for pair in combinations(basket, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= least]
    assert rows_of(
        baskets.frequent_pairs(members(spark, contents), least, TILE)
    ) == sorted(expected)


def test_frequent_sets_min_support_is_inclusive(spark):
    contents = random_baskets(seed=5, large=0) + [list("wxyz")] * 4 + [list("uv")] * 3
    itemsets = (
        s for basket in contents for n in range(2, 7) for s in combinations(basket, n)
    )
    expected = [
        (items, count) for items, count in Counter(itemsets).items() if count >= 4
    ]
    assert rows_of(baskets.frequent_sets(members(spark, contents), 4)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    "contents",
    [
        random_baskets(seed=6, large=4),
        [["hub", f"spoke{n}"] for n in range(9)] + [["x", "y"]],
    ],
    ids=["dense", "star"],
)
def test_centrality_matches_exact_pagerank_within_tolerance(spark, contents):
    cooccurrences = defaultdict(Counter)
    for a, b in (pair for basket in contents for pair in combinations(basket, 2)):
        cooccurrences[a][b] += 1
        cooccurrences[b][a] += 1
    items = sorted(cooccurrences)
    weights = numpy.array([[cooccurrences[a][b] for b in items] for a in items])
    coefficients = numpy.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    expected = numpy.linalg.solve(
        coefficients, numpy.full(len(items), 0.15 / len(items))
    )

    actual = rows_of(
        item_centrality(members(spark, contents), damping=0.85, tolerance=0.001)
    )
    assert [row[:3] for row in actual] == [
        (i, len(cooccurrences[i]), cooccurrences[i].total()) for i in items
    ]
    assert [row[3] for row in actual] == pytest.approx(expected, rel=0.001)
