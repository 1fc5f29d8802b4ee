"""Tests for ingesting landed CSV files into Bronze. The files and their defects are synthetic."""

import gzip
import json
import os
from pathlib import Path

import pytest

from tests.comparing import rows_of
from tests.stopping import SimulatedFailure, stopped_before_commit
from tillbook.entities import PRODUCTS
from tillbook.quality.files import header_drift
from tillbook.streaming.bronze import BronzeTable, ingest_all

HEADER = "product_id,product_name,category,list_price,currency"


@pytest.fixture
def land(tmp_path):
    def write(path: str, *lines: str) -> Path:
        file = tmp_path / "source" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("".join(f"{line}\n" for line in lines).encode())
        return file

    return write


@pytest.fixture
def ingest(folder):
    """Provide a function that starts a new ingestion from persisted state and returns the table."""

    def run(**options):
        table = BronzeTable(folder / "storage", PRODUCTS)
        table.ingest(folder / "source", **options)
        return table.read()

    return run


def test_preserves_raw_strings_and_adds_lineage(land, ingest):
    land("products/a b+c%20é.csv", HEADER, ' 007 ,"Mug, ""XL""",,"",eur')
    (row,) = ingest().collect()
    assert row[:6] == (" 007 ", 'Mug, "XL"', None, None, "eur", None)
    assert row.source_file == "products/a b+c%20é.csv"
    assert row.ingested_at is not None


def test_maps_columns_by_each_file_header(land, ingest):
    land("products/plain.csv", HEADER, "P1,Mug,Home,1,EUR")
    land(
        "products/2026/reordered.csv",
        ",".join(HEADER.split(",")[::-1]),
        "EUR,1,Home,Mug,P1",
    )
    land(
        "products/windows.csv",
        f"\N{BYTE ORDER MARK}{HEADER}\r",
        "\r",
        "P1,Mug,Home,1,EUR\r",
    )
    land("products/late_header.csv", "", "  ", HEADER, "P1,Mug,Home,1,EUR", "")
    products_df = ingest().select(*PRODUCTS.silver_columns)
    assert rows_of(products_df) == [("P1", "Mug", "Home", "1", "EUR", None)] * 4


def test_schema_mismatches_are_captured_in_rescued_data(land, ingest):
    land(
        "products/ragged.csv",
        HEADER,
        "long,Mug,Home,1,EUR,more",
        "short,Mug",
        "comma,,,,,",
    )
    land("products/wider.csv", f"{HEADER},colour", "filled,,,,,red", "unfilled,,,,,")
    land("products/renamed.csv", "product_id,Category", "renamed,Home")
    land("products/narrow.csv", "product_id", "narrow")
    payloads = ingest().select("product_id", "_rescued_data").collect()
    assert {
        product_id: payload and json.loads(payload) for product_id, payload in payloads
    } == {
        "long": {"_c5": "more", "_record": "long,Mug,Home,1,EUR,more"},
        "short": {"_record": "short,Mug"},
        "comma": {"_record": "comma,,,,,"},
        "filled": {"colour": "red"},
        "unfilled": None,
        "renamed": {"Category": "Home"},
        "narrow": None,
    }


def test_drops_only_first_header_when_file_is_split_across_tasks(
    land, ingest, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    land("products/big.csv", *[""] * 400, *[HEADER, "P1,Mug,Home,1,EUR"] * 50)
    assert rows_of(ingest().groupBy("product_id").count()) == [
        ("P1", 50),
        ("product_id", 49),
    ]


def test_compressed_files_are_read(land, ingest):
    land("products/packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nP1,,,,\n".encode())
    )
    assert rows_of(ingest().select("product_id")) == [("P1",)]


def test_each_path_is_ingested_once_regardless_of_age_or_modification(land, ingest):
    land("products/first.csv", HEADER, "P1,,,,")
    ingest()
    land("products/first.csv", HEADER, "EDITED,,,,")
    os.utime(land("products/old_copy.csv", HEADER, "P1,,,,"), (1, 1))
    ingest()
    assert rows_of(ingest().select("product_id")) == [("P1",), ("P1",)]


def test_batch_retry_with_different_splits_ingests_exactly_once(
    land, ingest, configure
):
    for name in "abc":
        land(f"products/{name}.csv", HEADER, *(f"{name}{n},,,," for n in range(20)))
    with stopped_before_commit("bronze_products/00000000"):
        ingest(files_per_batch=2)
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    expected = sorted((f"{name}{n}",) for name in "abc" for n in range(20))
    assert rows_of(ingest().select("product_id")) == expected


def test_batch_committed_before_failure_is_not_duplicated(land, ingest):
    def simulate_failure() -> None:
        raise SimulatedFailure

    for name in "ab":
        land(f"products/{name}.csv", HEADER, f"{name},,,,")
    with pytest.raises(SimulatedFailure):
        ingest(files_per_batch=1, after_batch=simulate_failure)
    assert rows_of(ingest().select("product_id")) == [("a",), ("b",)]


def test_ingest_all_reports_row_counts_for_new_files_only(land, folder):
    land("products/earlier.csv", HEADER, "P1,,,,")
    ingest_all(folder / "source", folder / "storage")
    land("products/header_only.csv", HEADER)
    land("orders/new.csv", "order_id", "O1", "", "O1")
    land("elsewhere/ignored.csv", "order_id", "O1")
    report_df = ingest_all(folder / "source", folder / "storage")
    assert rows_of(report_df) == [
        ("orders/new.csv", 2),
        ("products/header_only.csv", 0),
    ]


def test_header_drift_is_reported_before_ingestion(land, folder):
    land("products/blank.csv", "")
    land("products/changed.csv", "z,product_id,category,Currency,list_price,z")
    land("products/good.csv", "", f'\N{BYTE ORDER MARK}{HEADER},"product_id"\r')
    land("products/swapped.csv", "product_name,product_id,category,list_price,currency")
    assert rows_of(header_drift(folder / "source").drop("entity")) == [
        ("products/blank.csv", HEADER, "", False, False),
        ("products/changed.csv", "product_name,currency", "z,Currency", False, False),
        ("products/good.csv", "", "", False, True),
        ("products/swapped.csv", "", "", True, False),
    ]


def test_header_drift_reads_only_headers_and_includes_hidden_and_empty_files(
    land, folder
):
    land("products/_draft.csv", HEADER)
    land("products/deep/.partial.csv", "product_id")
    land("products/empty.csv")
    # Deliberately truncated so that reading the whole file would fail.
    truncated_gzip = gzip.compress(f"{HEADER}\n".encode() + os.urandom(1 << 20))[:-1000]
    land("products/cut.csv.gz").write_bytes(truncated_gzip)
    assert rows_of(header_drift(folder / "source").select("file_path", "conforms")) == [
        ("products/_draft.csv", True),
        ("products/cut.csv.gz", True),
        ("products/deep/.partial.csv", False),
        ("products/empty.csv", False),
    ]
