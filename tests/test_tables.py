"""Table commits are atomic, and scratch data stays on shared storage."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.comparing import sorted_rows, rows_of
from tillbook.operators.components import connected_components
from tillbook.operators.rules import Rule, positive
from tillbook.plans.queries import gold_daily_sales
from tillbook.session import TUNING, defaults, apply_default_settings, literal_rows
from tillbook.sources.scratch import materialize, release
from tillbook.sources.tables import AppendTable, KeyedTable, SnapshotTable


def test_failed_write_preserves_previous_snapshot(spark, folder):
    table = SnapshotTable(folder)
    table.commit(spark.range(2))
    failing_expr = when(col("id") < 7, col("id")).otherwise(raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        table.commit(spark.range(8).select(failing_expr.alias("id")))
    assert rows_of(SnapshotTable(folder).read()) == [(0,), (1,)]


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, folder):
    table = SnapshotTable(folder)
    old_snapshot = table.commit(spark.range(2))
    table.commit(spark.range(5))
    assert (old_snapshot.count(), table.read().count()) == (2, 5)


def test_rejected_commit_leaves_no_files(spark, folder, tmp_path):
    rules = [Rule("above_zero", "id", positive)]
    result = SnapshotTable(folder).commit_if_valid(spark.range(-1, 4), rules)
    assert (result.rows, result.violations) == (5, {"above_zero": 2})
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_numbered_commit_is_idempotent(spark, folder):
    table = AppendTable(folder)
    table.commit(spark.range(1), 0, note={"attempt": 1})
    assert table.commit(spark.range(9), 0, note={"attempt": 2}).count() == 1
    assert table.last_note() == {"attempt": 1}


def test_conflicting_concurrent_commit_is_rejected(spark, folder):
    slow_writer = AppendTable(folder)
    staged = slow_writer.stage(spark.range(9))
    AppendTable(folder).commit(spark.range(1))
    with pytest.raises(FileExistsError):
        slow_writer.accept(staged, 0)
    assert slow_writer.read().count() == 1


def test_only_unseen_rows_are_appended(spark, folder):
    table = AppendTable(folder)
    schema = "a string, b string"
    table.add_unseen(literal_rows(spark, [("x", None), (None, None)] * 2, schema))
    # Hashing skips nulls, so the new row (None, "x") collides with the stored row ("x", None).
    incoming = literal_rows(spark, [(None, "x"), (None, None), ("x", "")] * 2, schema)
    assert rows_of(table.add_unseen(incoming)) == [(None, "x"), ("x", "")]
    assert table.read().count() == 4


def test_keyed_table_upserts_match_dict_across_compactions(spark, folder):
    rng, expected = Random(3), {}
    for step in range(8):
        changes = [
            (key, step, rng.random() < 0.3) for key in rng.sample([None, *"abcd"], 3)
        ]
        table = KeyedTable(folder, ["key"], compact_every=3)
        table.upsert(
            literal_rows(spark, changes, "key string, step int, _deleted boolean")
        )
        for key, _, deleted in changes:
            expected[key] = step
            if deleted:
                del expected[key]
        assert rows_of(table.read()) == sorted_rows(expected.items())


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert file.startswith(f"{checkpoint_uri}/")


def test_default_settings_do_not_override_user_config(spark):
    apply_default_settings(spark, {"spark.sql.shuffle.partitions": "999"})
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_jobs_restore_session_config(spark, small_dir):
    session = spark.newSession()
    with defaults(session, TUNING):
        assert all(session.conf.get(name) == value for name, value in TUNING.items())
    gold_daily_sales(session, small_dir)
    assert [name for name in TUNING if session.conf.get(name, None)] == []


def test_scratch_tables_are_deleted_when_no_longer_needed(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    release(materialize(spark.range(3)))
    components = connected_components(
        spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        and components.count() == 301
    )


def test_folder_lists_all_non_hidden_names(folder, tmp_path):
    assert folder.names() == (folder / "absent").names() == []
    visible = ["00000001", "50% of é", "a, b", "two\nlines", "what?#"]
    for name in (*visible, "_drafts", ".partial"):
        (tmp_path / name).mkdir()
    assert folder.names() == visible


def test_table_path_may_contain_glob_characters(spark, folder):
    for index, name in enumerate(["sales[1]", "sales1", "sales*"]):
        AppendTable(folder / name).commit(spark.range(index, index + 1))
        assert rows_of(AppendTable(folder / name).read()) == [(index,)]
