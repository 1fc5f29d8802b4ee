"""Incremental maintenance of the customer summary, upserting only customers affected by a load.

Counts and sums are additive across order IDs, so only the affected orders are aggregated, before
and after the load, and the delta is applied to their customers' stored rows. Even for a hot key
with a third of all orders, the cost of a load depends only on that customer's new orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.entities import SalesTables
from tillbook.operators.shaping import stack
from tillbook.plans import gold
from tillbook.plans.silver import SilverTables, State
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import release
from tillbook.sources.tables import KeyedTable

_SUMMARY = "gold_customer_sales"


class CustomerSales:
    """Stores the summary together with the Silver rows of all loads applied so far.

    The summary checkpoints the Silver commits it includes. If a run fails between the Silver and
    summary writes, the next :meth:`apply` call catches up, whichever load it receives.
    """

    def __init__(self, folder: Folder):
        self.silver = SilverTables(folder)
        self.summary = KeyedTable(folder / _SUMMARY, gold.CUSTOMER_KEY)

    def apply(self, load: SalesTables) -> None:
        """Merge one load of raw records. Idempotent: replayed records have no effect."""
        self.silver.absorb(dict(load.items()))
        if checkpoint := self.summary.last_note():
            self._catch_up(checkpoint)
        else:
            self._store(gold.summarise(_SUMMARY, self.silver.read(), stored=True))

    def _catch_up(self, checkpoint: State) -> None:
        new_rows = self.silver.read_after(checkpoint)
        before = gold.find_affected_orders(
            self.silver.read_through(checkpoint), new_rows
        )
        after = SalesTables(*map(stack, zip(before, new_rows)))
        # Silver is append-only, so no rows are deleted and first/last dates never need retracting.
        negated = {name: col(name) * -1 for name in ("order_count", "net_sales_amount")}
        partial_summaries = [
            self.summary.lookup("customer_id", after.orders),
            gold.summarise(_SUMMARY, before, stored=True).withColumns(negated),
            gold.summarise(_SUMMARY, after, stored=True),
        ]
        self._store(gold.merge_summaries(partial_summaries))
        release(*before)

    def _store(self, changes: DataFrame) -> None:
        self.summary.upsert(changes, note=self.silver.state())
