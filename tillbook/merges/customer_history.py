"""Customer versions and their validity periods, as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, struct

from tillbook.entities import CUSTOMERS, LINEAGE_COLUMNS
from tillbook.operators.history import lookup
from tillbook.operators.keys import aggregate_by_key
from tillbook.operators.shaping import where_parsed
from tillbook.sources.folders import Folder
from tillbook.sources.tables import DELETED, AppendTable, KeyedTable

_TRACKED_COLUMNS = [name for name in CUSTOMERS.fields if name not in CUSTOMERS.key]
_PERIOD_KEY = ["customer_id", "valid_from"]


class CustomerHistory:
    """Stores validity ``periods`` and the valid observations (``sightings``) they derive from.

    Periods collapse consecutive identical records. Retaining the observations allows late-arriving
    or replayed loads to be merged at the correct point in a customer's history.
    """

    def __init__(self, folder: Folder):
        self.sightings = AppendTable(folder / "customer_sightings")
        self.periods = KeyedTable(folder / "customer_history", _PERIOD_KEY)

    def apply(self, load: DataFrame) -> None:
        """Merge a load of raw records, closing superseded periods and opening new ones."""
        self.sightings.add_unseen(get_valid_observations(load))
        if checkpoint := self.periods.last_note():
            new_rows = self.sightings.read_after(checkpoint["sightings"])
            changes = _diff_periods(
                self.periods.lookup("customer_id", new_rows),
                build_validity_periods(
                    lookup(self.sightings.read(), "customer_id", new_rows)
                ),
            )
        else:
            changes = build_validity_periods(self.sightings.read())
        self.periods.upsert(changes, note={"sightings": self.sightings.last_commit()})


def get_valid_observations(raw: DataFrame) -> DataFrame:
    """Return the cleaned customer records that pass validation, with their lineage columns."""
    return where_parsed(
        CUSTOMERS.clean(raw, *LINEAGE_COLUMNS), ~CUSTOMERS.breaks_a_rule
    )


def build_validity_periods(observations: DataFrame) -> DataFrame:
    """Return one row per period in which a customer's tracked columns were unchanged.

    Records are deduplicated per customer and ingestion time, keeping the maximum by source file
    and then by value. This limits each window partition to one row per ingestion, regardless of
    how many records the customer has.
    """
    record = struct("source_file", struct(*_TRACKED_COLUMNS).alias("version"))
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    deduplicated = aggregate_by_key(
        observations.withColumnRenamed("ingested_at", "valid_from"),
        _PERIOD_KEY,
        F.max(record)["version"].alias("version"),
    )
    return (
        deduplicated.withColumn("version_before", lag("version").over(customer_window))
        .filter(~col("version").eqNullSafe(col("version_before")))
        .withColumn("valid_to", lead("valid_from").over(customer_window))
        .select(
            *_PERIOD_KEY,
            "valid_to",
            isnull("valid_to").alias("is_current"),
            "version.*",
        )
    )


def _diff_periods(stored: DataFrame, desired: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn the stored periods into the desired ones."""
    attributes = struct(*desired.drop(*_PERIOD_KEY).columns)
    return (
        desired.select(*_PERIOD_KEY, attributes.alias("wanted"))
        .join(
            stored.select(*_PERIOD_KEY, attributes.alias("stored")), _PERIOD_KEY, "full"
        )
        .filter(~col("wanted").eqNullSafe(col("stored")))
        .select(*_PERIOD_KEY, "wanted.*", isnull("wanted").alias(DELETED))
    )
