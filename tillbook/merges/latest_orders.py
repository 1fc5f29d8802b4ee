"""The latest version of each order, for sources that update an order by resending it.

This is the opt-in alternative to treating a second version as a conflict.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from tillbook.entities import LINEAGE_COLUMNS, ORDERS
from tillbook.operators.keys import aggregate_by_key
from tillbook.operators.rules import concat_matching_names
from tillbook.operators.shaping import where_parsed
from tillbook.sources.folders import Folder
from tillbook.sources.tables import AppendTable, KeyedTable

# Deduplication keeps each order's valid record that sorts highest by these columns.
_PRECEDENCE = (
    "ingested_at",
    "source_file",
    "order_status",
    "order_timestamp",
    "customer_id",
    "sales_channel",
    "currency",
)


class LatestOrders:
    """Stores the ``current`` orders, and the ``rejected`` records with the rules they failed.

    Precedence depends only on record contents, so loads can be replayed or arrive out of order.
    """

    def __init__(self, folder: Folder):
        self.current = KeyedTable(folder / "latest_orders", ORDERS.key)
        self.rejected = AppendTable(folder / "rejected_orders")

    def apply(self, load: DataFrame) -> None:
        """Upsert a load of raw records, inserting new orders and updating superseded ones."""
        records = ORDERS.clean(load, *LINEAGE_COLUMNS)
        reasons = concat_matching_names(
            {rule.name: rule.broken for rule in ORDERS.rules}
        )
        invalid = where_parsed(records, ORDERS.breaks_a_rule).withColumn(
            "reasons", reasons
        )
        self.rejected.add_unseen(invalid)

        valid = where_parsed(records, ~ORDERS.breaks_a_rule)
        latest = aggregate_by_key(
            valid, ORDERS.key, F.max(struct(*_PRECEDENCE)).alias("record")
        )
        if self.current.commits():
            existing = self.current.lookup("order_id", records)
            existing = existing.select("order_id", struct(*_PRECEDENCE).alias("stored"))
            supersedes = isnull("stored") | (col("record") > col("stored"))
            latest = latest.join(existing, "order_id", "left").filter(supersedes)
        changes = latest.select("order_id", "record.*")
        self.current.upsert(changes.select(*ORDERS.fields, *LINEAGE_COLUMNS))
