"""CLI tests that run commands in the test Spark session."""

import pytest
from tests.made_up import Shop, line, make_single_sale_shop, product
from tillbook.cli import REPORTS, main
from tillbook.sources.tables import SnapshotTable

SCHEMA_ARGS = (
    "--bronze-schema cli_raw --silver-schema cli_clean --gold-schema cli_sales".split()
)
EXPECTED_COUNT_ARGS = (
    "--customers 1 --products 1 --orders 1 --order-items 1 --completed-orders 1".split()
)


def test_exit_codes_reflect_refresh_and_validation_status(spark, tmp_path, capsys):
    refresh_args = [
        "refresh",
        str(tmp_path / "source"),
        str(tmp_path / "storage"),
        *SCHEMA_ARGS,
    ]
    validate_args = ["validate", *SCHEMA_ARGS, *EXPECTED_COUNT_ARGS, "--net-sales"]
    assert main([*validate_args, "10"]) == 1
    assert "not published" in capsys.readouterr().out

    make_single_sale_shop().export(tmp_path / "source", "1.csv")
    assert main(refresh_args) == 0
    assert (main([*validate_args, "10"]), main([*validate_args, "10.01"])) == (0, 1)
    assert "expected 10.01" in capsys.readouterr().out

    Shop(order_items=[line("O9")]).export(tmp_path / "source", "2.csv")
    assert main(refresh_args) == 1
    assert "lines_without_orders=1" in capsys.readouterr().out


def test_conflicting_records_fail_commands_with_duplicate_key_error(
    spark, tmp_path, capsys
):
    folders = [str(tmp_path / "source"), str(tmp_path / "storage")]
    schema_args = [arg.replace("cli_", "conflict_") for arg in SCHEMA_ARGS]
    make_single_sale_shop().export(tmp_path / "source", "1.csv")
    commands = (
        ["preflight", *folders],
        ["refresh", *folders, *schema_args],
        ["log", folders[1]],
    )
    assert list(map(main, commands)) == [0, 0, 0]
    Shop(products=[product(category="Toys")]).export(tmp_path / "source", "2.csv")
    capsys.readouterr()
    attached_schema_args = [arg.replace("cli_", "attached_") for arg in SCHEMA_ARGS]
    stored_totals_args = [*EXPECTED_COUNT_ARGS, "--products", "2", "--net-sales", "20"]
    for command in (
        *commands,
        [
            "validate",
            "--storage",
            folders[1],
            *attached_schema_args,
            *stored_totals_args,
        ],
    ):
        assert main(command) == 1
        assert "duplicate_product_keys" in (output := capsys.readouterr().out)
    assert "not safe to use" in output and output.count("expected") == 2


def test_report_overwrites_its_output_table(spark, folder, tmp_path):
    for i, shop in enumerate(
        [
            make_single_sale_shop(),
            make_single_sale_shop() + Shop(order_items=[line("O1", 2)]),
        ]
    ):
        data_dir = shop.save(tmp_path / str(i))
        assert (
            main(["report", "gold_daily_sales", data_dir, "--output", folder.path]) == 0
        )
    assert (
        SnapshotTable(folder / "gold_daily_sales").read().first().net_sales_amount == 20
    )
    with pytest.raises(SystemExit, match="2"):
        main(["report", "rule_report", data_dir, "--output", folder.path])


def test_reports_and_streaming_jobs_read_bronze_after_failed_refresh(
    spark, tmp_path, capsys
):
    source = tmp_path / "source"
    storage = str(tmp_path / "storage")
    schema_args = [arg.replace("cli_", "followed_") for arg in SCHEMA_ARGS]
    for order_id in ("FIRST", "SECOND"):
        Shop(order_items=[line(order_id, quantity="several")]).export(
            source, f"{order_id}.csv"
        )
        assert main(["refresh", str(source), storage, *schema_args]) == 1
        assert main(["follow", "incomplete_orders", storage]) == 0
        assert f"{order_id}|no_header" in capsys.readouterr().out
    assert main(["report", "unreadable_value_report", storage]) == 0
    assert "|several|2|2|" in capsys.readouterr().out.replace(" ", "")


def test_reports_file_with_header_drift(spark, tmp_path, capsys):
    make_single_sale_shop().export(tmp_path, "1.csv")
    assert main(["headers", str(tmp_path)]) == 0
    (tmp_path / "orders" / "2.csv").write_text("order_id,coupon\n")
    assert main(["headers", str(tmp_path)]) == 1
    assert "orders/2.csv" in capsys.readouterr().out


def test_saves_report_as_parquet(spark, small_dir, tmp_path):
    assert (
        main(["report", "rule_report", small_dir, "--save", str(tmp_path / "rules")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "rules")).count() == 26


@pytest.mark.parametrize("command", [["refresh"], ["report", "rule_report"]])
def test_missing_directory_is_a_usage_error(spark, tmp_path, capsys, command):
    folders = [str(tmp_path / "mistyped"), str(tmp_path / "storage")]
    with pytest.raises(SystemExit, match="2"):
        main([*command, *folders][:3])
    assert "does not exist" in capsys.readouterr().err


def test_help_explains_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    output = capsys.readouterr().out
    assert all(
        name in output and report.__doc__ in output for name, report in REPORTS.items()
    )
