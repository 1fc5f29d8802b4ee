"""Large tables are shuffled once, with minimal data, and are not held in memory during scans."""

from pyspark.sql.functions import col, expr, spark_partition_id

from tests import made_up
from tests.test_history import count_shuffled_rows
from tests.test_scaling import executed_plan
from tillbook.analytics import sales
from tillbook.entities import ORDERS
from tillbook.merges.customer_sales import CustomerSales
from tillbook.models.recommendations import recommend_products
from tillbook.operators.centrality import item_centrality
from tillbook.operators.history import find_new_rows
from tillbook.plans import gold
from tillbook.plans.queries import silver_order_items
from tillbook.plans.silver import silver_rows_with_arrival
from tillbook.quality import records
from tillbook.session import literal_rows
from tillbook.sources.raw import read_raw_tables, stream_raw
from tillbook.sources.scratch import materialize
from tillbook.streaming import monitors

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_centrality_does_not_reshuffle_baskets_each_iteration(spark, configure):
    item_expr = "explode(array(id % 7, 7 + id % 5 * (id % 3))) AS item"
    basket_items = materialize(
        spark.range(20_000).select(col("id").alias("basket"), expr(item_expr))
    )
    configure(NO_BROADCASTS)
    assert (
        count_shuffled_rows(spark, lambda: item_centrality(basket_items, 0.85, 0.001))
        < 6 * 40_000
    )


def test_neighbours_in_both_small_and_large_baskets_count_once(spark):
    baskets = [
        range(20),
        range(10, 40),
        (0, 1),
        (0, 15, 39),
        (0, 50),
        (50, 51),
        (50, 51),
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    ranked = item_centrality(
        literal_rows(spark, rows, "basket int, item int"), 0.85, 0.001
    )
    expected = {
        item: len(set().union(*(b for b in baskets if item in b))) - 1
        for _, item in rows
    }
    assert dict(ranked.select("item", "neighbours").collect()) == expected


def test_sales_cube_computes_subtotals_after_shuffle(spark):
    lines = spark.range(20_000).selectExpr(
        "id AS order_id",
        "id AS customer_id",
        "DATE '2026-01-05' AS order_date",
        *(f"'a' AS {name}" for name in ("country_code", "category", "sales_channel")),
        "1 AS quantity",
        "2.50 AS net_sales_amount",
    )
    lines, cells = materialize(lines), []
    assert (
        count_shuffled_rows(
            spark, lambda: cells.extend(sales.build_sales_cube(lines).collect())
        )
        < 100_000
    )
    assert [cell[4:] for cell in cells] == [(20_000, 20_000, 20_000, 50_000)] * 16


def long_orders(spark, tmp_path):
    """Build synthetic raw tables with 3,000 customers and 10,000 order lines, one of them orphaned."""
    lines = [made_up.line(f"O{n % 10}", n + 1, "P1") for n in range(9_999)]
    shop = made_up.Shop(
        [made_up.customer(f"C{n}") for n in range(3_000)],
        [made_up.product("P1")],
        [made_up.order(f"O{n}", "C1") for n in range(10)],
        [*lines, made_up.line("o1", 1, "P1")],
    )
    return read_raw_tables(spark, shop.save(tmp_path))


def test_missing_parents_shuffles_only_orphan_rows(spark, tmp_path, configure):
    configure(NO_BROADCASTS)
    raw, actual = long_orders(spark, tmp_path), []
    assert (
        count_shuffled_rows(
            spark, lambda: actual.extend(records.missing_parents(raw).collect())
        )
        < 4000
    )
    assert [row[:3] for row in actual] == [("lines_without_orders", "o1", 1)]


def test_find_new_rows_shuffles_large_batch_once(spark, configure):
    existing, incoming = (
        materialize(spark.range(n, n + 40_000, 1, 1)) for n in (0, 39_000)
    )
    configure(NO_BROADCASTS)
    actual = []
    assert (
        count_shuffled_rows(
            spark, lambda: actual.extend(find_new_rows(incoming, existing).collect())
        )
        < 2 * 40_000
    )
    assert sorted(row.id for row in actual) == list(range(40_000, 79_000))


def test_sales_lines_stay_partitioned_by_order_id(spark, small_dir, configure):
    configure(
        {**NO_BROADCASTS, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    lines = gold.trusted_sales_lines(read_raw_tables(spark, small_dir))
    order_partitions = set(lines.select("order_id", spark_partition_id()).collect())
    assert len(order_partitions) == len(dict(order_partitions)) > 0


def test_conflict_monitor_materializes_only_conflicting_orders(
    spark, folder, tmp_path, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        row_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(monitors, "materialize", materialize_spy)
    orders = [
        *(made_up.order(f"O{n}", "C1") for n in range(100)),
        made_up.order("O7", "C2"),
    ]
    made_up.Shop([], [], orders, []).save(tmp_path / "in")
    stream = stream_raw(spark, f"{folder.path}/in/raw_orders.*", ORDERS)
    alerts = monitors.monitor_conflicts(ORDERS, stream, folder / "out").read().collect()
    assert [alert[:2] for alert in alerts] == [("O7", 2)] and row_counts == [2]


def test_recommendations_prune_candidates_before_shuffle(spark, configure):
    product_expr = "int(pow(1000, pmod(hash(id), 10000) / 10000))"
    lines = spark.range(10_000).selectExpr(
        "id div 10 AS customer_id",
        f"{product_expr} AS product_id",
        f"string({product_expr} % 40) AS category",
        "DATE '2026-01-05' AS order_date",
    )
    lines, actual = materialize(lines), []
    configure(NO_BROADCASTS)
    shuffled_rows = count_shuffled_rows(
        spark, lambda: actual.extend(recommend_products(lines, 10, 0).collect())
    )
    assert shuffled_rows < 150_000
    full_rankings = recommend_products(lines, 1000, 0)
    assert sorted(actual) == sorted(full_rankings.filter("list_rank <= 10").collect())


def assert_read_without_hashing(df, capsys) -> None:
    post_shuffle_plan, _, scan_plan = executed_plan(df, capsys).rpartition("Exchange")
    assert "Aggregate" in post_shuffle_plan and "Aggregate" not in scan_plan


def test_line_gaps_avoids_map_side_aggregation(spark, tmp_path, capsys):
    lines = [
        made_up.line("O1", number) for number in (1, 1, 31, 32, 63, 64, 65, 2**31 - 1)
    ]
    raw = read_raw_tables(spark, made_up.Shop([], [], [], lines).save(tmp_path))
    gaps = records.line_gaps(raw.order_items)
    assert_read_without_hashing(gaps, capsys)
    assert gaps.collect() == [("O1", 7, 2**31 - 1, 2**31 - 8)]


def test_near_matching_compares_only_ids_similar_to_missing_keys(spark, tmp_path):
    raw, actual = long_orders(spark, tmp_path), []
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.extend(records.find_parent_near_matches(raw).collect()),
        )
        < 4000
    )
    assert actual == [("lines_without_orders", "o1", 1, "O1", 1)]


def test_deduplication_avoids_map_side_aggregation(spark, small_dir, capsys):
    assert_read_without_hashing(silver_order_items(spark, small_dir), capsys)


def test_product_sales_avoids_map_side_aggregation(spark, capsys):
    columns = (
        "id div 2 AS order_id",
        "'P1' AS product_id",
        "1 AS quantity",
        "1 AS net_sales_amount",
    )
    totals = gold.product_sales(
        materialize(spark.range(1000).selectExpr(*columns)), ["product_id"]
    )
    assert_read_without_hashing(totals, capsys)
    assert totals.collect() == [("P1", 500, 1000, 1000)]


def test_audit_sample_join_does_not_shuffle_lines(spark, configure):
    numeric_columns = (
        "line_number",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
    )
    lines = spark.range(50_000).selectExpr(
        "string(id div 50) AS order_id",
        "DATE '2026-01-05' AS order_date",
        "'WEB' AS sales_channel",
        *(f"id AS {name}" for name in (*numeric_columns, "net_sales_amount")),
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    actual = []
    assert (
        count_shuffled_rows(
            spark, lambda: actual.extend(sales.sample_orders_for_audit(lines).collect())
        )
        < 5000
    )
    assert len(actual) == 20 * 50


def test_silver_rows_with_arrival_avoids_map_side_aggregation(spark, small_dir, capsys):
    assert_read_without_hashing(
        silver_rows_with_arrival(ORDERS, read_raw_tables(spark, small_dir).orders),
        capsys,
    )


def test_order_rates_parse_each_record_once(spark, folder, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for order_id in ("O1", "O2"):
        made_up.Shop([], [], [made_up.order(order_id, "C1")], []).save(
            tmp_path / "in" / order_id
        )
    stream = stream_raw(spark, f"{folder.path}/in/*/raw_orders.*", ORDERS, 1)
    monitors.monitor_order_rates(
        stream.mapInArrow(count_rows, stream.schema), folder / "out"
    )
    assert rows_read.value == 2


def test_large_batch_merge_has_bounded_shuffle_volume(
    spark, folder, tmp_path, configure
):
    def make_batch(start_id: int) -> made_up.Shop:
        ids = [f"O{n}" for n in range(start_id, start_id + 10_000)]
        orders, lines = (
            list(map(factory, ids)) for factory in (made_up.order, made_up.line)
        )
        return made_up.Shop([made_up.customer()], [made_up.product()], orders, lines)

    customer_sales = CustomerSales(folder / "out")
    existing, incoming = (
        read_raw_tables(spark, make_batch(n).save(tmp_path / str(n)))
        for n in (0, 10_000)
    )
    customer_sales.apply(existing)
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    assert count_shuffled_rows(spark, lambda: customer_sales.apply(incoming)) < 100_000
    totals = customer_sales.summary.read().select("order_count", "net_sales_amount")
    assert totals.collect() == [(20_000, 200_000)]
