"""Test that cost scales with load size, not history size, even for loads too large to broadcast."""

from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.comparing import rows_of
from tests.made_up import Shop, customer, line, order, product
from tillbook.operators import history
from tillbook.plans.integrity import select_affected_rows
from tillbook.session import literal_rows
from tillbook.sources.raw import read_raw_tables
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import AppendTable, DatedTable

ORDER_COUNT = 12_000
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DAYS = [f"2025-{month:02d}-09" for month in range(1, 13)]
INITIAL_LOAD = Shop(
    [customer(f"C{n}") for n in range(ORDER_COUNT // 2)],
    [product(f"P{n}") for n in range(ORDER_COUNT // 2)],
    [
        order(f"O{n}", f"C{n // 2}", order_timestamp=DAYS[n % 12])
        for n in range(ORDER_COUNT)
    ],
    [line(f"O{n}", 1, f"P{n // 2}") for n in range(ORDER_COUNT)],
)
# A sale with all-new keys, a late-arriving line of an existing order, and one duplicate per entity.
INCREMENTAL_LOAD = Shop(
    [customer("CNEW"), INITIAL_LOAD.customers[5]],
    [product("PNEW"), INITIAL_LOAD.products[5]],
    [order("ONEW", "CNEW"), INITIAL_LOAD.orders[5]],
    [line("ONEW", 1, "PNEW"), line("O7", 2), INITIAL_LOAD.order_items[5]],
)


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Run the action and return its total shuffle write records from Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    )


@pytest.fixture
def assert_cheap(spark, configure):
    def check(action: Callable[[], object]) -> None:
        configure(NO_BROADCASTS)
        assert 0 < count_shuffled_rows(spark, action) < ORDER_COUNT / 4

    return check


@pytest.mark.parametrize("max_pages", [1, 100])
def test_lookup_is_exact_regardless_of_filter_saturation(
    spark, configure, monkeypatch, max_pages
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(history, "_MAX_PAGES", max_pages)
    history_df = spark.range(90_000).select(nullif("id", lit(3)).alias("key"))
    incoming_df = history_df.filter("coalesce(key % 3, 0) = 0")
    assert rows_of(
        history.lookup(history_df, "key", incoming_df, incoming_df)
    ) == rows_of(incoming_df)


def test_dated_table_prunes_partitions_to_incoming_months(spark, folder, capsys):
    def make_df(*days: date | None):
        return literal_rows(spark, zip(days), "day date")

    table = DatedTable(folder, make_df().schema, col("day"))
    for batch_df in (
        make_df(date(2026, 1, 5), date(2026, 2, 5), None),
        make_df(),
        make_df(date(2026, 2, 6)),
    ):
        table.add_unseen(batch_df)
    february_df = table.read_near(make_df(date(2026, 2, 28)))
    february_df.explain()
    assert "= 202602)" in capsys.readouterr().out.partition("PartitionFilters")[2]
    assert rows_of(february_df) == [(date(2026, 2, 5),), (date(2026, 2, 6),)]
    incoming_df = make_df(None, date(2026, 1, 5), date(1999, 1, 5))
    assert rows_of(table.lacking(incoming_df)) == [(date(1999, 1, 5),)]


def test_deduplication_reads_only_commits_with_matching_ids(spark, folder):
    table = AppendTable(folder)
    for start in (0, 10, 20):
        table.commit(spark.range(start, start + 10))
    assert rows_of(table.read_near(spark.range(15, 16))) == [
        (n,) for n in range(10, 20)
    ]


def test_large_load_is_not_joined_to_select_affected_rows(spark, tmp_path, configure):
    tables = read_raw_tables(spark, INITIAL_LOAD.save(tmp_path)).map(
        lambda entity, df: entity.clean(df)
    )
    configure(NO_BROADCASTS)
    affected = []
    assert (
        count_shuffled_rows(
            spark, lambda: affected.extend(select_affected_rows(tables, tables))
        )
        < 3 * ORDER_COUNT
    )
    assert [df.count() for df in affected] == [df.count() for df in tables]


def test_deduplication_does_not_shuffle_hot_key_history(spark, assert_cheap):
    def make_df(*bounds: int):
        return materialize(
            spark.range(*bounds).select(lit("hot").alias("order_id"), "id")
        )

    history_df = make_df(ORDER_COUNT)
    incoming_df = make_df(ORDER_COUNT - 1, ORDER_COUNT + 1)
    new_rows = []
    assert_cheap(
        lambda: new_rows.extend(
            history.find_new_rows(incoming_df, history_df).collect()
        )
    )
    assert new_rows == [("hot", ORDER_COUNT)]
