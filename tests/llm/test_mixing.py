from collections import Counter
from fractions import Fraction

import pytest

from corpus_pipeline import interleave_sources
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_df,
    plan_of,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillbook.llm import mixing
from tillbook.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    build_schedule,
    temperature_shares,
    temperature_table,
)
from tillbook.llm.queries import source_mixture

SCHEMA = "doc_id long, source string"


def create_corpus(spark, **sizes: int):
    sources = (source for source, size in sizes.items() for _ in range(size))
    return create_df(spark, enumerate(sources), SCHEMA)


def earliest_deadline_first(shares: dict[str, int], slots: int) -> list[str]:
    total = sum(shares.values())
    block_counts = Counter()
    order = []
    for slot in range(slots):
        eligible_sources = [
            name
            for name, share in shares.items()
            if block_counts[name] * total // share <= slot
        ]
        order.append(
            min(
                eligible_sources,
                key=lambda name: -(-(block_counts[name] + 1) * total // shares[name]),
            )
        )
        block_counts[order[-1]] += 1
    return order


def assert_within_one_block(order: list[str], shares) -> None:
    total = sum(shares.values())
    block_counts = Counter()
    for slots, source in enumerate(order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - Fraction(slots * shares[s], total)) < 1
            for s in shares
        )


@pytest.mark.parametrize(
    "shares",
    [
        {"a": 1},
        {"a": 3, "b": 3, "c": 3},
        {"a": 7, "b": 5, "c": 1},
        # Without release times, deadline ordering would put the large source several blocks ahead.
        {"a": 20, **dict.fromkeys("bcdefghi", 1)},
    ],
)
def test_schedule_matches_sequential_edf_and_stays_within_one_block_of_target(
    spark, shares
):
    documents = create_corpus(spark, **dict.fromkeys(shares, 20))
    rows = (
        build_schedule(documents, shares, block_size=3, slots=100)
        .orderBy("position")
        .collect()
    )
    expected = earliest_deadline_first(shares, 100)
    assert [row.position for row in rows] == list(range(300))
    assert [row.source for row in rows] == [
        source for source in expected for _ in range(3)
    ]
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert_within_one_block(expected, shares)


def test_schedule_covers_all_documents_without_duplicates_per_epoch(spark):
    rows = build_schedule(
        create_corpus(spark, hot=900, small=25), {"hot": 3, "small": 1}
    ).collect()
    assert {row.doc_id for row in rows} == set(range(925))
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    sample_counts = Counter(row.doc_id for row in rows if row.source == "small")
    assert set(sample_counts.values()) <= {11, 12, 13}


def test_order_depends_on_seed_but_not_partitioning(spark):
    documents = create_corpus(spark, a=40, b=40)

    def get_doc_order(df, seed: int) -> list[int]:
        return [
            row.doc_id for row in mix_sources(df, {"a": 1, "b": 1}, seed=seed).collect()
        ]

    assert (
        get_doc_order(documents, 1)
        == get_doc_order(documents.repartition(7), 1)
        != get_doc_order(documents, 2)
    )


def test_handles_edge_case_rows_and_sources(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (2, None, ""),
        (3, "unlisted", "long " * 100_000),
    ]
    rows += [(4, "unwanted", "x"), (None, "a", "x")]
    documents = create_df(spark, rows, f"{SCHEMA}, text string")
    documents = with_conflicting_columns(documents, "position", "lane", "rank")
    shares = {"a": 1, "unwanted": 0, "absent": 5, OTHER_SOURCES: 2}
    mixed_rows = mix_sources(documents, shares, block_size=1).collect()
    assert sorted((row.doc_id, row.source, row.text) for row in mixed_rows) == rows[1:4]
    assert [(row.position, row.lane) for row in mixed_rows] == [
        (0, "mine"),
        (1, "mine"),
        (2, "mine"),
    ]
    assert [
        row.doc_id
        for row in build_schedule(documents, {"a": 1}, block_size=1).collect()
    ] == [1]
    with pytest.raises(ValueError, match="shares"):
        build_schedule(documents, {"a": -1})


def test_empty_corpus_returns_empty_stream(spark):
    assert temperature_shares(create_corpus(spark)) == {}
    assert mix_sources(create_corpus(spark), {}).collect() == []
    assert build_schedule(create_corpus(spark), {"a": 1}, slots=5).collect() == []


def test_temperature_upweights_small_sources_and_preserves_long_tail(spark):
    documents = create_corpus(spark, a=81, b=16, c=2, d=2)
    assert temperature_shares(documents, exponent=0.5) == {
        "a": 1137,
        "b": 505,
        "c": 179,
        "d": 179,
    }
    shares = temperature_shares(documents, exponent=0.5, resolution=150)
    assert shares == {"a": 318, "b": 141, "c": 50, "d": 50}


def test_rare_sources_are_not_oversampled(spark):
    documents = create_corpus(spark, a=3000, b=1998, stray=1, typo=1)
    shares = temperature_shares(documents, exponent=1, resolution=10)
    assert shares == {"a": 150_000, "b": 99_900, "stray": 50, "typo": 50}
    rows = build_schedule(documents, shares).collect()
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == [*range(5000)]
    # A single-document source fills one block, but its document repeats no more than any other.
    assert Counter(row.doc_id for row in rows) == dict.fromkeys(range(5000), 8)
    unit_block_rows = build_schedule(documents, shares, block_size=1).collect()
    assert sorted(row.doc_id for row in unit_block_rows) == [*range(5000)]


def test_many_equal_sized_sources_get_equal_shares(spark, tmp_path):
    documents = create_df(
        spark,
        ((n, "", "xx", f"s{n % 1000}", 0) for n in range(16_000)),
        DOCUMENTS_SCHEMA,
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    data_dir = str(tmp_path)
    for stream in (
        source_mixture(spark, data_dir),
        interleave_sources(spark, documents, data_dir),
    ):
        rows = stream.orderBy("position").collect()
        assert {row.target_weight for row in rows} == {1 / 1000}
        assert sorted(row.doc_id for row in rows) == [*range(16_000)]
        names = sorted(f"s{n}" for n in range(1000))
        assert [(row.source, row.block, row.release, row.deadline) for row in rows] == [
            (name, k, 1000 * k, 1000 * (k + 1))
            for k in (0, 1)
            for name in names
            for _ in range(8)
        ]


def test_long_tail_sources_get_individual_weights_and_stay_within_one_block_of_target(
    spark,
):
    sizes = {
        f"s{n:03d}": max(3000 // n**2, 1 + (n < 100) + (n < 200)) for n in range(1, 301)
    }
    documents = create_corpus(spark, **sizes)
    rows = (
        build_schedule(documents, temperature_table(documents))
        .orderBy("position")
        .collect()
    )
    assert {row.doc_id for row in rows} == set(range(sum(sizes.values())))
    total = sum(size**0.7 for size in sizes.values())
    weights = {name: size**0.7 / total for name, size in sizes.items()}
    assert {row.source: row.target_weight for row in rows} == pytest.approx(
        weights, rel=0.01
    )
    order = [row.source for row in rows[::8]]
    shares = temperature_shares(documents)
    assert order == earliest_deadline_first(shares, len(order))
    assert_within_one_block(order, shares)


@pytest.mark.parametrize(
    "listed",
    [(2, 1, 2, 40, 1, 9), (9001, 4999, 13, 700, 13, 2, 57), (1, 3, 610, 5, 377, 21, 8)],
)
def test_chunked_schedule_matches_sequential_edf(spark, monkeypatch, listed):
    monkeypatch.setattr(mixing, "_MIN_STRETCH", 1)
    shares = dict(zip("abcdefg", listed))
    stream = build_schedule(
        create_corpus(spark, **dict.fromkeys(shares, 3)),
        shares,
        block_size=1,
        slots=16_000,
    )
    order = [row.source for row in stream.orderBy("position").collect()]
    assert order == earliest_deadline_first(shares, 16_000)


def test_report_covers_corpus_at_target_weights(spark, medium_dir):
    report = source_mixture(spark, medium_dir)
    rows = report.orderBy("position").collect()
    assert {(row.doc_id,) for row in rows} == set(
        read_parquet_rows(medium_dir, "documents", "doc_id")
    )
    shares = temperature_shares(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    assert_within_one_block([row.source for row in rows[::8]], shares)
    assert not any(
        keyword in plan_of(report)
        for keyword in ("Python", "Arrow", "RDD", "Cartesian")
    )
