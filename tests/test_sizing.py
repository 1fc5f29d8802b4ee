"""Task count scales with the input and task size stays bounded, even with few shuffle partitions."""

import re
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import rows_of
from tests.made_up import Shop, line
from tests.test_scaling import executed_plan
from tests.test_shuffles import long_orders
from tillbook.entities import ENTITIES, ORDER_ITEMS
from tillbook.operators import sizing
from tillbook.operators.keys import sole_versions
from tillbook.plans import gold, queries, silver
from tillbook.sources.raw import read_raw
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import SnapshotTable

ROWS_PER_TASK = 1000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(sizing, "_ROWS_PER_TASK", ROWS_PER_TASK)
    configure({"spark.sql.shuffle.partitions": "2"})


def test_product_summary_rebuild_has_bounded_task_size(spark, capsys):
    columns = "hash(id) AS order_id", "id % 999 AS product_id", "1 AS quantity"
    lines = materialize(
        spark.range(40_000).selectExpr(*columns, "id AS net_sales_amount")
    )
    totals = gold.product_sales(lines, ["product_id"])
    assert int(re.search(r"_lot#\w+, (\d+)\)", executed_plan(totals, capsys))[1]) >= 40
    assert totals.agg(F.count("*"), F.sum("units_sold")).first() == (999, 40_000)


def test_only_duplicate_keys_are_sorted_in_large_table(spark, tmp_path, monkeypatch):
    def sole_versions_spy(df, *args):
        row_counts.append(df.count())
        return sole_versions(df, *args)

    row_counts = []
    lines = long_orders(spark, tmp_path).order_items
    conflicting = lines.filter("line_number = '7'").withColumn("quantity", lit("2"))
    raw = materialize(lines.union(conflicting).union(lines.filter("line_number = '8'")))
    monkeypatch.setattr(silver, "sole_versions", sole_versions_spy)
    assert silver.trusted_rows(ORDER_ITEMS, raw).count() == 9_999
    assert row_counts == [4]


def write_raw_tables(folder: Path, count: int) -> str:
    """Write raw tables with ``count`` distinct order lines plus a duplicate of the first."""
    return Shop(
        order_items=[line(f"O{n}", 1, f"P{n}") for n in (0, *range(count))]
    ).save(folder)


def assert_rows_per_task_bounded(folder: Path, expected_total: int) -> None:
    row_counts = [
        pyarrow.parquet.read_metadata(file).num_rows for file in folder.rglob("part-*")
    ]
    assert sum(row_counts) == expected_total and max(row_counts) <= ROWS_PER_TASK


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_deduplication_has_bounded_task_size(spark, tmp_path, count):
    df = queries.silver_order_items(
        spark, write_raw_tables(tmp_path / "50% more+", count)
    )
    df.write.parquet(str(tmp_path / "out"))
    assert_rows_per_task_bounded(tmp_path / "out", count)


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_publish_gate_validates_and_writes_with_bounded_task_size(
    spark, tmp_path, count
):
    data_dir = write_raw_tables(tmp_path / "in", count)
    output = tmp_path / "out"
    results = queries.silver_publish_gate(spark, data_dir, str(output))
    assert ("silver_order_items", count, 0, "", True) in rows_of(results)
    assert_rows_per_task_bounded(output / "silver_order_items", count)


def test_backfill_among_small_loads_is_validated_with_bounded_task_size(
    spark, tmp_path
):
    loads = [[line(f"N{load_index}")] for load_index in range(65)]
    loads[1] = [line(f"O{n}", 1, f"P{n}") for n in range(60_000)]
    data_dir = tmp_path / "in"
    output = tmp_path / "out"
    for entity in ENTITIES:
        table_dir = data_dir / f"raw_{entity.name}.parquet"
        table_dir.mkdir(parents=True)
        for load_index, lines in enumerate(loads if entity is ORDER_ITEMS else [[]]):
            records = Shop(order_items=lines).table(entity)
            pyarrow.parquet.write_table(
                records, table_dir / f"{load_index:02d}.parquet"
            )
    results = queries.silver_publish_gate(spark, str(data_dir), str(output))
    assert ("silver_order_items", 60_064, 0, "", True) in rows_of(results)
    assert_rows_per_task_bounded(output / "silver_order_items", 60_064)


@pytest.mark.parametrize("unread", [0, 1, 69])
def test_partition_estimate_counts_exactly_the_input_files(
    spark, tmp_path, monkeypatch, unread
):
    monkeypatch.setattr(sizing, "_ROWS_PER_TASK", 1)
    monkeypatch.setattr(sizing, "_BYTES_PER_ROW", 1)
    files = [tmp_path / f"{n % 2}0% more+" / f"load {n}.parquet" for n in range(70)]
    for n, file in enumerate(files):
        file.parent.mkdir(exist_ok=True)
        pyarrow.parquet.write_table(pyarrow.table({"id": range(n * n + 1)}), file)
    df = spark.read.parquet(*map(str, files[unread:]))
    assert sizing.estimate_num_partitions(df) == sum(
        file.stat().st_size for file in files[unread:]
    )


@pytest.mark.parametrize(("chosen", "tasks"), [(None, 3), ("16m", 5)])
def test_publish_gate_uses_small_input_splits_unless_overridden(
    spark, tmp_path, monkeypatch, configure, chosen, tasks
):
    def commit_spy(table, df, rules):
        partition_counts.add(
            read_raw(spark, data_dir, ORDER_ITEMS).rdd.getNumPartitions()
        )
        return original_commit(table, df, rules)

    partition_counts = set()
    original_commit = SnapshotTable.commit_if_valid
    monkeypatch.setattr(SnapshotTable, "commit_if_valid", commit_spy)
    monkeypatch.setattr(sizing, "_ROWS_PER_TASK", 500_000)
    data_dir = Shop().save(tmp_path)
    file = tmp_path / "raw_order_items.parquet"
    wide_row_shop = Shop(
        order_items=[line(f"O{n}", source_file="f" * 70_000) for n in range(1100)]
    )
    pyarrow.parquet.write_table(
        wide_row_shop.table(ORDER_ITEMS),
        file,
        100,
        compression="none",
        use_dictionary=False,
    )
    config_key = "spark.sql.files.maxPartitionBytes"
    configure({"spark.sql.files.minPartitionNum": "1", config_key: chosen or "128m"})
    if not chosen:
        spark.conf.unset(config_key)
    results = queries.silver_publish_gate(spark, data_dir)
    assert ("silver_order_items", 1100, 0, "", True) in rows_of(results)
    assert partition_counts == {tasks} and spark.conf.get(config_key, None) == chosen
