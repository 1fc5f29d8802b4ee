"""Map reports to their DuckDB reference SQL, and test reports that have none on empty input."""

from pathlib import Path

import pytest

from tests.comparing import assert_columns
from tillbook.cli import REPORTS
from tillbook.definitions import defined_names

COLUMNS_FILE = Path(__file__).with_name("report_columns.toml")
# An incremental merge produces the same table as the equivalent full-refresh query.
DEFINITIONS = {name: name for name in REPORTS if name in defined_names()} | {
    "merge_customer_sales": "gold_customer_sales",
    "upsert_latest_orders": "latest_orders",
    "merge_customer_history": "customer_history",
}


@pytest.mark.parametrize(
    "report", [name for name in REPORTS if name not in DEFINITIONS]
)
def test_reports_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, report
):
    result = REPORTS[report](spark, empty_dir)
    assert_columns(result, report, COLUMNS_FILE)
    assert result.collect() == []
