"""Publishing stored tables under ``catalog.schema.dataset``, with one schema per layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import AppendTable, SnapshotTable

LAYERS = ("bronze", "silver", "gold")


def layer_of(dataset: str) -> str:
    """Return the layer prefix of a dataset name."""
    return dataset.partition("_")[0]


@dataclass(frozen=True)
class Namespace:
    """The catalog and the three layer schemas that datasets are published to."""

    catalog: str = "spark_catalog"
    bronze_schema: str = "10_bronze"
    silver_schema: str = "20_silver"
    gold_schema: str = "30_gold"

    def name_of(self, dataset: str) -> str:
        """Return the dataset's fully qualified name, quoted for use in SQL."""
        return f"{self._schema_of(layer_of(dataset))}.{_quote_identifier(dataset)}"

    def create_schemas(self, spark: SparkSession) -> None:
        for layer in LAYERS:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema_of(layer)}")

    def is_published(self, spark: SparkSession, dataset: str) -> bool:
        return spark.catalog.tableExists(self.name_of(dataset))

    def read(self, spark: SparkSession, dataset: str) -> DataFrame:
        return spark.table(self.name_of(dataset))

    def location_of(self, spark: SparkSession, dataset: str) -> str:
        table_info = spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name_of(dataset)}"
        ).collect()
        return next(row.data_type for row in table_info if row.col_name == "Location")

    def publish(
        self, dataset: str, table: AppendTable | SnapshotTable, comment: str
    ) -> None:
        """Register the table's current location under the dataset name in one catalog operation.

        An existing table with a different quality tag or schema was not published by tillbook, and
        raises ``FileExistsError``.
        """
        spark = table.folder.spark
        name = self.name_of(dataset)
        location = _quote_literal(table.location.path)
        schema = table.schema or table.read().schema
        if self.is_published(spark, dataset):
            quality_tag = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                "quality"
            )
            existing_schema = spark.table(name).schema.simpleString()
            if (quality_tag, existing_schema) != (
                layer_of(dataset),
                schema.simpleString(),
            ):
                raise FileExistsError(
                    f"{name} exists and was not published by tillbook"
                )
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
            f" OPTIONS (recursiveFileLookup true) LOCATION {location} COMMENT {_quote_literal(comment)}"
            f" TBLPROPERTIES (quality = {_quote_literal(layer_of(dataset))})"
        )

    def _schema_of(self, layer: str) -> str:
        schemas = dict(
            zip(LAYERS, (self.bronze_schema, self.silver_schema, self.gold_schema))
        )
        return f"{_quote_identifier(self.catalog)}.{_quote_identifier(schemas[layer])}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
