"""Tests for execution plan properties that only matter at scale."""

import re
from math import comb

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, timestamp_seconds, when

from tillbook.entities import ORDER_ITEMS, SalesTables
from tillbook.operators import baskets, centrality, ordered
from tillbook.operators.centrality import item_centrality
from tillbook.operators.history import find_new_rows
from tillbook.operators.precedence import prepare_inequality_join
from tillbook.plans import gold, integrity, silver
from tillbook.sources.csv_files import file_headers, read_lines
from tillbook.sources.raw import read_raw_tables
from tillbook.sources.scratch import materialize

# Lower Spark's size thresholds so that small test tables are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def raw(spark, medium_dir) -> SalesTables:
    return read_raw_tables(spark, medium_dir)


@pytest.mark.parametrize(
    "fact",
    [
        gold.trusted_sales_lines,
        lambda raw: gold.sales_lines(raw.map(silver.silver_rows)),
    ],
    ids=["trusted", "gold"],
)
def test_skew_join_splits_hot_customer_order_and_product_keys(
    raw, configure, capsys, fact
):
    sale = gold.trusted_sales_lines(raw).first()
    bucket = pmod(F.hash("order_id"), lit(3))

    def inject_skew(column: str, target_bucket: int):
        return when(bucket == target_bucket, sale[column]).otherwise(col(column))

    hashed_line_number = (
        1 + pmod(F.hash("order_id", "line_number"), lit(10**9))
    ).cast("string")
    lines_df = raw.order_items.withColumn(
        "line_number", hashed_line_number
    ).withColumns(
        {
            "order_id": inject_skew("order_id", 1),
            "product_id": inject_skew("product_id", 2),
        }
    )
    orders_df = raw.orders.withColumn("customer_id", inject_skew("customer_id", 0))
    skewed = raw._replace(
        orders=materialize(orders_df), order_items=materialize(lines_df)
    )
    configure(LARGE_SCALE_CONF)
    assert (
        executed_plan(gold.product_sales(fact(skewed)), capsys).count("skew=true") == 3
    )


def test_trusted_rows_shuffles_once_and_prunes_lineage_columns(raw, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(silver.trusted_rows(ORDER_ITEMS, raw.order_items), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "source_file" not in plan


def test_core_jobs_avoid_python_udfs_and_forced_broadcasts(
    spark, small_dir, configure, capsys
):
    raw = read_raw_tables(spark, small_dir)
    tables = raw.map(silver.silver_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    jobs = (
        silver.rule_report(raw),
        integrity.integrity_checks(tables),
        gold.sales_lines(tables),
    )
    for job in jobs:
        assert not re.search(
            "Python|Broadcast|Cartesian|Window", executed_plan(job, capsys)
        )


def test_small_load_does_not_shuffle_history(spark, configure, capsys):
    history_df, incoming_df = (
        materialize(spark.range(*bounds)) for bounds in [(300_000,), (-2, 2)]
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    plan = executed_plan(find_new_rows(incoming_df, history_df), capsys)
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)


def test_header_detection_does_not_sort_lines(spark, folder, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("order_id\nO1\n")
    plan = executed_plan(
        file_headers(read_lines(spark, [str(tmp_path)]), folder), capsys
    )
    assert "Sort" not in plan and "partial_min" in plan


def test_integrity_checks_read_each_raw_record_once(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented = raw.map(lambda entity, df: df.mapInArrow(count_rows, df.schema))
    integrity.violations_by_check(integrity.clean_for_checks(instrumented))
    assert rows_read.value == sum(df.count() for df in raw)


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(1000).withColumn("shelf", col("id") % 2)
    plan = executed_plan(
        ordered.top_n_per_group(df, ["shelf"], [col("id")], 3, "rank"), capsys
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_inequality_join_counts_two_sided_hot_key_without_enumerating_pairs(spark):
    size = 50_000
    left_df, right_df = (
        spark.range(size).select(
            lit("hot").alias("key"), timestamp_seconds("id").alias(name)
        )
        for name in ("placed", "created")
    )
    counts_df = prepare_inequality_join(
        left_df, right_df, "key", "placed", "created"
    ).counts()
    assert counts_df.agg(F.sum("pairs")).first()[0] == size * (size - 1) // 2


def create_large_baskets(spark, count: int) -> DataFrame:
    """Create `count` baskets of five billion pairs each, plus one with their first two items."""
    large_df = spark.range(100_000).select(explode(lit(list(range(count)))), "id")
    small_df = spark.range(2).select(lit(count), "id")
    return materialize(large_df.union(small_df).toDF("basket", "item"))


def test_large_baskets_are_not_exploded_into_pairs(spark):
    assert baskets.frequent_pairs(create_large_baskets(spark, 2), 3).collect() == [
        (0, 1, 3)
    ]


def test_frequent_sets_handles_basket_with_many_frequent_items(spark):
    ring_df = spark.range(100_000).selectExpr(
        "id + 2", "explode(array(id, (id + 1) % 100000))"
    )
    basket_items_df = materialize(create_large_baskets(spark, 1).union(ring_df))
    assert baskets.frequent_sets(basket_items_df, 3).collect() == [([0, 1], 3)]


def test_neighbours_in_large_basket_are_counted_without_enumeration(spark):
    ranked_df = item_centrality(
        create_large_baskets(spark, 1), damping=0.85, tolerance=0.001
    )
    assert ranked_df.groupBy("neighbours").count().collect() == [(99_999, 100_000)]


def test_neighbours_in_two_large_baskets_are_counted_in_tiles(
    spark, monkeypatch, capsys
):
    count_neighbours = centrality._with_neighbours

    def explain_and_count(*tables: DataFrame) -> DataFrame:
        count_neighbours(*tables).explain()
        return count_neighbours(*tables)

    monkeypatch.setattr(centrality, "_with_neighbours", explain_and_count)
    basket_items_df = spark.range(20_000).selectExpr(
        "posexplode(array(id, id + 5000)) AS (basket, item)"
    )
    ranked_df = item_centrality(
        materialize(basket_items_df), damping=0.85, tolerance=0.001
    )
    assert dict(ranked_df.groupBy("neighbours").count().collect()) == {
        19_999: 10_000,
        24_999: 15_000,
    }
    assert re.search(r"hashpartitioning\(basket_no#\w+, tile#", capsys.readouterr().out)


@pytest.fixture
def stored_counts(monkeypatch) -> dict[tuple, int]:
    """Track the maximum row count materialized by the basket operators, keyed by column names."""
    counts = {}

    def materialize_and_count(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        columns = tuple(df.columns)
        counts[columns] = max(materialized_df.count(), counts.get(columns, 0))
        return materialized_df

    monkeypatch.setattr(baskets, "materialize", materialize_and_count)
    return counts


def test_large_basket_does_not_make_unrelated_rare_pairs_candidates(
    spark, stored_counts
):
    rare_df = spark.range(1000, 3000).selectExpr("id div 2 AS basket", "id AS item")
    large_df = spark.range(513).selectExpr("0", "id")
    assert (
        baskets.frequent_pairs(materialize(rare_df.union(large_df)), 3).collect() == []
    )
    assert stored_counts["a", "b", "baskets"] == 0


def test_repeated_bundles_are_deduplicated_before_mining(spark, stored_counts):
    bundle_expr = "explode(array_append(sequence(-15L, -1L), id)) AS item"
    basket_items_df = materialize(
        spark.range(10_000).selectExpr("id AS basket", bundle_expr)
    )
    actual_df = baskets.frequent_sets(basket_items_df, 10).groupBy("baskets").count()
    assert actual_df.collect() == [(10_000, 2**15 - 15 - 1)]
    assert stored_counts["basket", "copies", "items"] == comb(15, 7)
