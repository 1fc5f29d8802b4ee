"""End-to-end refresh tests, from CSV files to published datasets. The input data is synthetic."""

from uuid import uuid4

import pytest

from tests.comparing import rows_of
from tests.made_up import Shop, customer, line, order, product
from tillbook.plans import gold
from tillbook.plans.run_log import RefreshReport
from tillbook.plans.validation import Expected
from tillbook.sources.catalog import Namespace
from tillbook.sources.tables import SnapshotTable

SECOND_SALE = Shop(orders=[order("O2")], order_items=[line("O2", unit_price="5")])


def new_namespace() -> Namespace:
    suffix = uuid4().hex[:8]
    return Namespace("spark_catalog", f"1_{suffix}", f"2_{suffix}", f"3_{suffix}")


def names_with_status(report: RefreshReport, status: str) -> list[str]:
    return [
        name for name, outcome in report.outcomes.items() if outcome.status == status
    ]


@pytest.mark.parametrize(
    "definition", ["(id bigint)", "(id int) TBLPROPERTIES (quality = 'gold')"]
)
def test_publish_does_not_replace_table_not_owned_by_tillbook(
    spark, folder, definition
):
    namespace = new_namespace()
    table = SnapshotTable(folder)
    namespace.create_schemas(spark)
    spark.sql(f"CREATE TABLE {namespace.name_of('gold_ids')} {definition}")
    table.commit(spark.range(3))
    with pytest.raises(FileExistsError, match="not published by tillbook"):
        namespace.publish("gold_ids", table, "Some ids")
    assert namespace.read(spark, "gold_ids").count() == 0
