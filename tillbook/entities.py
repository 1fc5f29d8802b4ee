"""Schemas, cleaning functions, keys and validation rules for the four retail source entities."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillbook.functions import parsing
from tillbook.operators.rules import (
    Rule,
    absent,
    violates_any,
    not_empty,
    one_of,
    positive,
    present,
    matches_like,
    within,
)

RESCUED_DATA_COLUMN = "_rescued_data"
LINEAGE_COLUMNS = ("source_file", "ingested_at")

# Allowed values for categorical columns, and a minimal email format check.
COUNTRIES = ("NL", "DE", "BE", "FR")
STATUSES = ("COMPLETED", "CANCELLED", "PENDING")
CHANNELS = ("WEB", "MOBILE", "STORE")
CURRENCY = "EUR"
EMAIL_PATTERN = "%_@_%._%"

COMPLETED, CANCELLED, PENDING = STATUSES

VALID_EMAIL = Rule("valid_email", "email", matches_like(EMAIL_PATTERN))
_VALID_CURRENCY = Rule("valid_currency", "currency", one_of(CURRENCY))
_VALID_SOURCE_SCHEMA = Rule("valid_source_schema", RESCUED_DATA_COLUMN, absent)


@dataclass(frozen=True, eq=False)
class Entity:
    """A source entity definition. ``fields`` maps each source column to its cleaning function."""

    name: str
    key: tuple[str, ...]
    fields: Mapping[str, Callable[[Column], Column]]
    rules: tuple[Rule, ...]

    @property
    def bronze_name(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_name(self) -> str:
        return f"silver_{self.name}"

    @property
    def bronze_schema(self) -> StructType:
        """The Bronze schema: source columns as strings, then rescued data and lineage columns."""
        string_fields = [
            StructField(name, StringType())
            for name in (*self.silver_columns, "source_file")
        ]
        return StructType([*string_fields, StructField("ingested_at", TimestampType())])

    @property
    def silver_columns(self) -> list[str]:
        return [*self.fields, RESCUED_DATA_COLUMN]

    @cached_property
    def cleaned(self) -> dict[str, Column]:
        """The cleaning expression for each source column, aliased to the original name."""
        return {
            name: clean_fn(col(name)).alias(name)
            for name, clean_fn in self.fields.items()
        }

    @cached_property
    def uniform_key(self) -> tuple[Column, Column]:
        """The key in a schema shared by all entities: ``key_id`` and a nullable ``line_number``."""
        line_number = col(self.key[1]) if len(self.key) > 1 else lit(None).cast("int")
        return col(self.key[0]).alias("key_id"), line_number.alias("line_number")

    @cached_property
    def breaks_a_rule(self) -> Column:
        """Whether a cleaned record violates at least one validation rule."""
        return violates_any(self.rules)

    def clean(self, raw_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Convert raw records to the Silver schema plus ``passthrough_cols``, keeping duplicates."""
        return raw_df.select(
            *self.cleaned.values(), RESCUED_DATA_COLUMN, *passthrough_cols
        )


def _not_empty_rules(*columns: str) -> list[Rule]:
    return [Rule(f"valid_{column}", column, not_empty) for column in columns]


def _positive_value_rules(*columns: str) -> list[Rule]:
    return [Rule(f"valid_{column}", column, positive) for column in columns]


CUSTOMERS = Entity(
    name="customers",
    key=("customer_id",),
    fields={
        "customer_id": parsing.trimmed,
        "customer_name": parsing.trimmed,
        "email": parsing.lower_case,
        "country_code": parsing.upper_case,
        "city": parsing.trimmed,
        "created_at": parsing.instant,
    },
    rules=(
        *_not_empty_rules("customer_id", "customer_name"),
        VALID_EMAIL,
        Rule("valid_country", "country_code", one_of(*COUNTRIES)),
        Rule("valid_created_at", "created_at", present),
        _VALID_SOURCE_SCHEMA,
    ),
)

PRODUCTS = Entity(
    name="products",
    key=("product_id",),
    fields={
        "product_id": parsing.trimmed,
        "product_name": parsing.trimmed,
        "category": parsing.trimmed,
        "list_price": parsing.price,
        "currency": parsing.upper_case,
    },
    rules=(
        *_not_empty_rules("product_id", "product_name", "category"),
        Rule("valid_price", "list_price", positive),
        _VALID_CURRENCY,
        _VALID_SOURCE_SCHEMA,
    ),
)

ORDERS = Entity(
    name="orders",
    key=("order_id",),
    fields={
        "order_id": parsing.trimmed,
        "customer_id": parsing.trimmed,
        "order_timestamp": parsing.instant,
        "order_status": parsing.upper_case,
        "sales_channel": parsing.upper_case,
        "currency": parsing.upper_case,
    },
    rules=(
        *_not_empty_rules("order_id", "customer_id"),
        Rule("valid_order_time", "order_timestamp", present),
        Rule("valid_status", "order_status", one_of(*STATUSES)),
        Rule("valid_channel", "sales_channel", one_of(*CHANNELS)),
        _VALID_CURRENCY,
        _VALID_SOURCE_SCHEMA,
    ),
)

ORDER_ITEMS = Entity(
    name="order_items",
    key=("order_id", "line_number"),
    fields={
        "order_id": parsing.trimmed,
        "line_number": parsing.whole_number,
        "product_id": parsing.trimmed,
        "quantity": parsing.whole_number,
        "unit_price": parsing.price,
        "discount_pct": parsing.percentage,
    },
    rules=(
        *_not_empty_rules("order_id", "product_id"),
        *_positive_value_rules("line_number", "quantity", "unit_price"),
        Rule("valid_discount", "discount_pct", within(0, 100)),
        _VALID_SOURCE_SCHEMA,
    ),
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)


class SalesTables(NamedTuple):
    """One DataFrame per entity, all at the same stage: raw, Silver or trusted."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def build(cls, get_table: Callable[[Entity], DataFrame]) -> "SalesTables":
        return cls(*map(get_table, ENTITIES))

    def of(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)

    def items(self) -> Iterator[tuple[Entity, DataFrame]]:
        return zip(ENTITIES, self)

    def map(self, transform: Callable[[Entity, DataFrame], DataFrame]) -> "SalesTables":
        return SalesTables(*(transform(entity, df) for entity, df in self.items()))
