"""Raw test records. All names, addresses, sales and corrupted values are synthetic."""

import csv
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow
import pyarrow.parquet
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.entities import (
    CHANNELS,
    COUNTRIES,
    ENTITIES,
    STATUSES,
    Entity,
    SalesTables,
)

FIRST_LOAD = datetime(2026, 1, 2, 2, tzinfo=UTC)

_UPLOAD_SCHEMA = pyarrow.schema(
    {
        "file_path": pyarrow.string(),
        "delivery_no": pyarrow.int32(),
        "line_no": pyarrow.int64(),
        "line_text": pyarrow.string(),
        "modified_at": pyarrow.timestamp("us", "UTC"),
    }
)


def make_lineage(load_day: float) -> dict:
    """Return the lineage columns for a record ingested ``load_day`` days after the first load."""
    return {
        "source_file": f"{load_day}.csv",
        "ingested_at": FIRST_LOAD + timedelta(days=load_day),
    }


def customer(customer_id: str | None = "C1", **changes) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": f"Buyer {customer_id}",
        "email": f"{customer_id}@example.com".lower(),
        "country_code": "NL",
        "city": "Delft",
        "created_at": "2025-01-01T00:00:00Z",
        **make_lineage(0),
        **changes,
    }


def product(product_id: str | None = "P1", **changes) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Thing {product_id}",
        "category": "Garden",
        "list_price": "12.00",
        "currency": "EUR",
        **make_lineage(0),
        **changes,
    }


def order(
    order_id: str | None = "O1", customer_id: str | None = "C1", **changes
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_timestamp": "2026-01-01T12:00:00Z",
        "order_status": "COMPLETED",
        "sales_channel": "WEB",
        "currency": "EUR",
        **make_lineage(0),
        **changes,
    }


def line(
    order_id: str | None = "O1", number: int = 1, product_id="P1", **changes
) -> dict:
    return {
        "order_id": order_id,
        "line_number": str(number),
        "product_id": product_id,
        "quantity": "1",
        "unit_price": "10.00",
        "discount_pct": "0",
        **make_lineage(0),
        **changes,
    }


@dataclass
class Shop:
    """A test dataset of raw shop records and lines from uploaded CSV files."""

    customers: list[dict] = field(default_factory=list)
    products: list[dict] = field(default_factory=list)
    orders: list[dict] = field(default_factory=list)
    order_items: list[dict] = field(default_factory=list)
    uploads: list[dict] = field(default_factory=list)

    def __add__(self, other: "Shop") -> "Shop":
        return Shop(
            **{name: rows + vars(other)[name] for name, rows in vars(self).items()}
        )

    def of(self, entity: Entity) -> list[dict]:
        return getattr(self, entity.name)

    def table(self, entity: Entity) -> pyarrow.Table:
        return pyarrow.Table.from_pylist(
            self.of(entity), to_arrow_schema(entity.bronze_schema)
        )

    def raw(self, spark: SparkSession) -> SalesTables:
        return SalesTables.build(
            lambda e: spark.createDataFrame(self.table(e), e.bronze_schema)
        )

    def save(self, data_dir: Path) -> str:
        """Write the raw tables as Parquet and return the directory as a string to pass to jobs."""
        data_dir.mkdir(parents=True, exist_ok=True)
        for entity in ENTITIES:
            pyarrow.parquet.write_table(
                self.table(entity), data_dir / f"raw_{entity.name}.parquet"
            )
        uploads = pyarrow.Table.from_pylist(self.uploads, _UPLOAD_SCHEMA)
        pyarrow.parquet.write_table(uploads, data_dir / "landing_csv.parquet")
        return str(data_dir)

    def export(self, source_dir: Path, file_name: str) -> None:
        """Write one source CSV file for each entity that has records."""
        for entity in filter(self.of, ENTITIES):
            (source_dir / entity.name).mkdir(parents=True, exist_ok=True)
            with open(
                source_dir / entity.name / file_name, "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(file, entity.fields, extrasaction="ignore")
                writer.writeheader()
                writer.writerows(self.of(entity))

    def deal(self, num_batches: int, seed: int = 0) -> list["Shop"]:
        """Randomly split the records into batches, ignoring ingestion time."""
        shuffled = [Random(seed).sample(self.of(e), len(self.of(e))) for e in ENTITIES]
        return [
            Shop(*(rows[i::num_batches] for rows in shuffled))
            for i in range(num_batches)
        ]


def make_single_sale_shop() -> Shop:
    """Build the smallest valid dataset: one order line worth ten euros."""
    return Shop([customer()], [product()], [order()], [line()])


def make_dirty_shop() -> Shop:
    """Build eight months of sales with hot keys, data quality issues and rule edge cases."""
    rng = Random(7)
    shop = _make_skewed_shop(rng)
    for entity in ENTITIES:
        _corrupt_records(shop.of(entity), entity, rng)
    return shop + _make_edge_cases() + Shop(uploads=_make_uploads())


def _make_skewed_shop(rng: Random) -> Shop:
    """Build a skewed dataset.

    ``C0`` has about a third of the orders and ``P0`` about a third of the order lines.
    Five orders have 150 lines each.
    """

    def sample_skewed_key(prefix: str, count: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count)}"

    shop = Shop()
    for n in range(60):
        attributes = {
            "country_code": rng.choice(COUNTRIES),
            "email": f"box{rng.randrange(90)}@example.com",
            "customer_name": f"Zoë {rng.choice(['van', 'VAN'])} {rng.randrange(70)}",
            "city": rng.choice(["Delft", "DELFT", "Gent", None, ""]),
        }
        shop.customers.append(
            customer(f"C{n}", **attributes, **make_lineage(rng.choice([0, 0, 40])))
        )
    for n in range(90):
        shop.products.append(
            product(f"P{n}", category=rng.choice(["Toys", "toys", "Garden"]))
        )
    for n in range(700):
        day = rng.randrange(240)
        ordered_at = FIRST_LOAD + timedelta(days=day - 1, minutes=rng.randrange(1440))
        header = {
            "order_timestamp": ordered_at.isoformat(),
            "order_status": (
                rng.choices(STATUSES, [8, 1, 1])[0] if n > 4 else "COMPLETED"
            ),
            "sales_channel": rng.choice(CHANNELS),
        }
        load_day = day - day % 10 + 10
        shop.orders.append(
            order(
                f"O{n}", sample_skewed_key("C", 60), **header, **make_lineage(load_day)
            )
        )
        for number in range(1, (150 if n < 5 else rng.randint(1, 4)) + 1):
            pricing = {
                "quantity": str(rng.randint(1, 4)),
                "unit_price": rng.choice(["0.05", "9.95", "9.95", "120.00"]),
                "discount_pct": rng.choice(["0", "0", "12.5", "50", "100"]),
            }
            lineage = make_lineage(load_day + rng.choice([0] * 12 + [-10, 0.5, 30]))
            shop.order_items.append(
                line(f"O{n}", number, sample_skewed_key("P", 85), **pricing, **lineage)
            )
    return shop


_BAD_VALUES = [
    *(
        None,
        None,
        "",
        "  ",
        "two",
        "2.0",
        "-1",
        "0",
        "3000000000",
        "12,95",
        "0.004",
        "1e2",
    ),
    *("31/01/2026 10:00", "2026-02-30T10:00:00Z", "2026-03-01"),
    *("c1", "P1\t", "O1\N{NO-BREAK SPACE}", "🙂"),
]
_PAYLOADS = [
    "{}",
    '{"a": 1, "a": 2}',
    '{"\\u0061": null, "b": {"c": 1}}',
    '{"a": "cut',
    "[1]",
]


def _corrupt_records(records: list[dict], entity: Entity, rng: Random) -> None:
    """Inject duplicates, whitespace padding, rescued data and invalid values in place.

    The first five records are left clean because they hold the hot keys.
    """
    for record in rng.sample(records[5:], len(records) // 4):
        column = rng.choice(list(entity.fields))
        reingested = {**record, **make_lineage(rng.randrange(0, 260, 10))}
        match rng.randrange(5):
            case 0:
                records += [record, reingested]
            case 1:
                records.append(
                    {**reingested, column: record[column] and f" {record[column]}  "}
                )
            case 2:
                records.append({**reingested, column: rng.choice(_BAD_VALUES)})
            case 3:
                record["_rescued_data"] = rng.choice(_PAYLOADS)
            case 4:
                record[column] = rng.choice(_BAD_VALUES)
    records += [make_lineage(0), make_lineage(20)]


def _make_edge_cases() -> Shop:
    timestamps = [
        f"2026-02-01 10:{minute}" for minute in ("00", "00", "10", "20:00.001")
    ]
    return Shop(
        customers=[
            customer(None),
            customer(""),
            customer("CLATE", created_at="2026-01-01T13:00:00+01:00"),
            customer("CLATE", created_at="2026-01-01 12:00:01"),
            *(
                customer("CMOVES", city=city, **make_lineage(n * 90))
                for n, city in enumerate("ABA")
            ),
            customer("CMOVES", city=None, **make_lineage(90)),
        ],
        products=[product(""), product("PTWO"), product("PTWO", list_price="13")],
        orders=[
            order(None),
            order("", ""),
            order("OBIG", "C0"),
            order("OEARLY", "CLATE"),
            order("OEMPTY", "C0"),
            order("OMIDNIGHT", "C0", order_timestamp="2026-03-01T00:30:00+02:00"),
            *(
                order("OTHRICE", sales_channel=c, **make_lineage(n // 2))
                for n, c in enumerate(CHANNELS)
            ),
            *(
                order(f"OD{n}", "C0", order_timestamp=ts)
                for n, ts in enumerate(timestamps)
            ),
        ],
        order_items=[
            line(None),
            line("", 1, ""),
            line("OBIG", 1, "P0", quantity="2147483647", unit_price="99999999.99"),
            line("OEARLY", 1, "PTWO"),
            line(
                "OMIDNIGHT",
                1,
                "P0",
                quantity="+02",
                unit_price="9.955",
                discount_pct="100.004",
            ),
            line("OMIDNIGHT", 4, "P0"),
            line("OMIDNIGHT", 2147483647, "p0 "),
            line("ONOWHERE"),
            line("OTHRICE", quantity="-1", unit_price="0.05", discount_pct="50"),
            *(
                line(f"OD{n}", 1 + (n + k) % 2, f"P{k}")
                for n in range(len(timestamps))
                for k in (0, 1)
            ),
        ],
    )


def _make_uploads() -> list[dict]:
    contents = {
        ("orders/once.csv", 1): ["head", "a"],
        ("orders/shuffled.csv", 1): ["head", "a", "b"],
        ("orders/shuffled.csv", 2): ["head", "other"],
        ("orders/shuffled.csv", 3): ["head", "b", "a"],
        ("orders/edited.csv", 2): ["head", "a", "a", "a", ""],
        ("orders/edited.csv", 3): ["head", "a", "A"],
    }
    return [
        {
            "file_path": path,
            "delivery_no": delivery_no,
            "line_no": line_no,
            "line_text": text,
        }
        for (path, delivery_no), lines in contents.items()
        for line_no, text in enumerate(lines, 1)
    ]
