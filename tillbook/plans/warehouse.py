"""Storage layout and catalog registration for the 13 datasets."""

from pyspark.sql import SparkSession

from tillbook.entities import ENTITIES
from tillbook.plans.gold import FACT_DATASET, SUMMARIES, fact_table
from tillbook.plans.integrity import INTEGRITY_DATASET
from tillbook.plans.silver import SilverTables
from tillbook.sources.catalog import Namespace, layer_of
from tillbook.sources.folders import Folder
from tillbook.sources.generations import list_generations, start_generation
from tillbook.sources.tables import SnapshotTable
from tillbook.streaming.bronze import BronzeTable

# Dataset names mapped to their catalog comments, in build order.
DATASETS = {
    **{
        e.bronze_name: f"Every record landed in {e.name}/, as text, with lineage"
        for e in ENTITIES
    },
    **{
        e.silver_name: f"Distinct cleaned {e.name}; every row keeps every rule"
        for e in ENTITIES
    },
    INTEGRITY_DATASET: "Violations of the checks across Silver tables; published only when zero",
    FACT_DATASET: "Sales fact: lines of completed orders, each rounded to cents",
    "gold_daily_sales": "Orders, units and revenue per UTC day, channel and currency",
    "gold_product_sales": "Orders, units and revenue per product and currency",
    "gold_customer_sales": "Orders, first and last order date, and revenue per customer",
}


class Warehouse:
    """One generation of the stored datasets."""

    def __init__(self, folder: Folder, namespace: Namespace):
        self.spark = folder.spark
        self.namespace = namespace
        self.bronze = {entity: BronzeTable(folder, entity) for entity in ENTITIES}
        self.silver = SilverTables(folder)
        self.integrity = SnapshotTable(folder / INTEGRITY_DATASET)
        self.fact = fact_table(folder)
        self.summaries = {name: SnapshotTable(folder / name) for name in SUMMARIES}
        self.tables = {
            **{entity.bronze_name: self.bronze[entity] for entity in ENTITIES},
            **{entity.silver_name: self.silver[entity] for entity in ENTITIES},
            INTEGRITY_DATASET: self.integrity,
            FACT_DATASET: self.fact,
            **self.summaries,
        }

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        storage: str,
        namespace: Namespace,
        *,
        afresh: bool = False,
    ) -> "Warehouse":
        """Open the latest generation in ``storage``; create one if none exists or ``afresh`` is set."""
        root = Folder(spark, storage).absolute()
        existing = list_generations(root)
        return cls(
            existing[0] if existing and not afresh else start_generation(root),
            namespace,
        )

    def publish(self, dataset: str) -> None:
        self.namespace.publish(dataset, self.tables[dataset], DATASETS[dataset])


def register_datasets(
    spark: SparkSession, storage: str, namespace: Namespace = Namespace()
) -> None:
    """Register the last good version of each stored dataset that is missing from the catalog.

    A session without a metastore starts with an empty catalog, and needs this to read the
    datasets that an earlier session published.
    """
    namespace.create_schemas(spark)
    missing = [name for name in DATASETS if not namespace.is_published(spark, name)]
    for generation in list_generations(Folder(spark, storage).absolute()):
        warehouse = Warehouse(generation, namespace)
        for name in list(missing):
            table = warehouse.tables[name]
            if table.folder.exists() if layer_of(name) == "bronze" else table.commits():
                warehouse.publish(name)
                missing.remove(name)
