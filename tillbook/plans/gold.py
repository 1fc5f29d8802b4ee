"""Gold layer: the sales fact table and its three summary tables.

Revenue includes completed orders only, using the line's price and the order's currency.
Each line is rounded to cents before aggregation, so all four tables reconcile to the cent.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.entities import (
    COMPLETED,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SalesTables,
)
from tillbook.functions import money
from tillbook.functions.dates import utc_date
from tillbook.operators.history import lookup, narrow, build_key_splitter
from tillbook.operators.keys import join_on
from tillbook.operators.shaping import stack
from tillbook.operators.sizing import spread
from tillbook.plans.integrity import select_full_orders
from tillbook.plans.silver import SilverTables, State, trusted_rows
from tillbook.session import run_in_parallel
from tillbook.sources.folders import Folder
from tillbook.sources.raw import has_raw_tables, read_raw_tables
from tillbook.sources.scratch import materialize, release
from tillbook.sources.tables import DatedTable, SnapshotTable

FACT_DATASET = "gold_sales_lines"
TRUSTED_DATASET = "trusted_sales_lines"

_CUSTOMER = ("customer_id", "customer_name", "country_code")
_PRODUCT = ("product_id", "product_name", "category")
_PRICING = ("quantity", "unit_price", "discount_pct")

FACT_COLUMNS = (
    *ORDER_ITEMS.key,
    "order_date",
    *_CUSTOMER,
    *_PRODUCT,
    "sales_channel",
    "currency",
    *_PRICING,
    "net_sales_amount",
)
_FACT_TYPES = {
    "line_number": "int",
    "order_date": "date",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "discount_pct": "decimal(5,2)",
    "net_sales_amount": money.LINE_AMOUNT_TYPE,
}
DAILY_KEY = ("order_date", "sales_channel", "currency")
PRODUCT_KEY = (*_PRODUCT, "currency")
CUSTOMER_KEY = (*_CUSTOMER, "currency")

# Aggregate function used to merge each measure across partial summaries.
_MERGE_AGGREGATES = {
    "order_count": F.sum,
    "units_sold": F.sum,
    "first_order_date": F.min,
    "last_order_date": F.max,
    "net_sales_amount": money.total,
}
# Measures that scale when join fan-out duplicates a line.
_FANOUT_MEASURES = ("units_sold", "net_sales_amount")
# Salt buckets per product, to spread a skewed product's lines across tasks.
_BUCKETS_PER_PRODUCT = 32
# Line numbers aggregated per task for a very large order.
_LINES_PER_BUCKET = 4096


def fact_table(parent: Folder) -> DatedTable:
    """Return the appendable sales fact table under ``parent``."""
    schema = ", ".join(
        f"{name} {_FACT_TYPES.get(name, 'string')}" for name in FACT_COLUMNS
    )
    return DatedTable(
        parent / FACT_DATASET, StructType.fromDDL(schema), col("order_date")
    )


def completed_orders(orders: DataFrame) -> DataFrame:
    """Filter to completed orders and add the UTC ``order_date``."""
    completed = orders.filter(col("order_status") == COMPLETED)
    return completed.withColumn("order_date", utc_date("order_timestamp"))


def line_amount() -> Column:
    """Return a line's net amount, or null if an input is null or the amount overflows its type."""
    return money.net_amount(*map(col, _PRICING)).try_cast(money.LINE_AMOUNT_TYPE)


def join_sales_lines(tables: SalesTables) -> DataFrame:
    """Join completed order lines to their order, customer and product columns.

    Orders are joined to customers and lines to products first, so the widest rows are never
    shuffled and each order's lines end up co-located. No broadcast hints are used, since all four
    tables grow with the business.
    """
    headers = join_on(completed_orders(tables.orders), tables.customers, "customer_id")
    lines = join_on(tables.order_items, tables.products.drop("currency"), "product_id")
    return join_on(lines, headers, "order_id").withColumn(
        "net_sales_amount", line_amount()
    )


def sales_lines(tables: SalesTables) -> DataFrame:
    """Build the fact table: completed order lines with their customer, product and net amount.

    Orphaned lines are dropped, and conflicting versions of a parent cause join fan-out. The
    integrity checks catch both cases.
    """
    return join_sales_lines(tables).select(*FACT_COLUMNS)


def sales_by_order(tables: SalesTables, **amounts: Column) -> DataFrame:
    """Return each completed order row that has sales, with ``amounts`` summed over its fact rows.

    The amounts are line-level expressions, defaulting to ``quantity`` and ``net_sales_amount``.
    Fan-out from conflicting parents is applied as a multiplier, without generating duplicate rows.
    """
    amounts = amounts or _default_amounts()
    order_sales = join_on(
        _with_customer_copies(tables), _sum_lines_by_order(tables, amounts), "order_id"
    )
    return order_sales.withColumns(
        _scale_by_copies({name: col(name) for name in amounts})
    )


def summarise(name: str, tables: SalesTables, *, stored: bool = False) -> DataFrame:
    """Compute one of the ``SUMMARIES`` without the cost of join fan-out from conflicting keys.

    ``stored`` tables are cheap to read twice, which saves the customer summary a shuffle of lines.
    """

    def join_dimension(
        agg_df: DataFrame, dim_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        joined = join_on(_count_copies(dim_df, *columns), agg_df, columns[0])
        fanout = col("copies")
        totals = {
            n: (col(n) * fanout).cast(dtype)
            for n, dtype in agg_df.dtypes
            if n in _FANOUT_MEASURES
        }
        return joined.withColumns(totals).drop("copies")

    if SUMMARIES[name] is daily_sales:
        return daily_sales(sales_by_order(tables))
    if SUMMARIES[name] is customer_sales:
        amounts = (
            _sum_lines_by_bucket(tables)
            if stored
            else _sum_lines_by_order(tables, _default_amounts())
        )
        order_sales = join_on(completed_orders(tables.orders), amounts, "order_id")
        agg_df = customer_sales(order_sales, ["customer_id", "currency"])
        return join_dimension(agg_df, tables.customers, _CUSTOMER)
    headers = _with_customer_copies(tables).groupBy("order_id", "currency")
    lines = join_on(
        _priced_lines(tables), headers.agg(F.sum("copies").alias("copies")), "order_id"
    )
    agg_df = product_sales(
        lines.withColumns(_scale_by_copies(_default_amounts())),
        ["product_id", "currency"],
    )
    return join_dimension(agg_df, tables.products, _PRODUCT)


def _default_amounts() -> dict[str, Column]:
    return {name: col(name) for name in ("quantity", "net_sales_amount")}


def _priced_lines(tables: SalesTables) -> DataFrame:
    return tables.order_items.withColumn("net_sales_amount", line_amount())


def _count_copies(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def _scale_by_copies(amounts: Mapping[str, Column]) -> dict[str, Column]:
    return {name: amount * col("copies") for name, amount in amounts.items()}


def _sum_lines_by_order(
    tables: SalesTables, amounts: Mapping[str, Column]
) -> DataFrame:
    """Sum line amounts by order id, weighting each line by its product's version count."""
    lines = join_on(
        _priced_lines(tables),
        _count_copies(tables.products, "product_id"),
        "product_id",
    )
    return lines.groupBy("order_id").agg(
        *(F.sum(v).alias(n) for n, v in _scale_by_copies(amounts).items())
    )


def _sum_lines_by_bucket(tables: SalesTables) -> DataFrame:
    """Sum revenue like :func:`_sum_lines_by_order`, splitting very large orders across rows.

    Only missing or duplicated products change a sum. These are few enough to broadcast regardless
    of catalog size, so the lines are shuffled only by order.
    """
    lines = _priced_lines(tables).filter(isnotnull("product_id"))
    product_refs = [
        lines.select("product_id", lit(0).alias("copies")),
        tables.products.select("product_id", lit(1).alias("copies")),
    ]
    version_counts = (
        stack(product_refs).groupBy("product_id").agg(F.sum("copies").alias("copies"))
    )
    weighted = join_on(
        lines, materialize(version_counts.filter("copies != 1")), "product_id", "left"
    )
    fanout = coalesce("copies", lit(1))
    amounts = weighted.filter(fanout > 0).select(
        "order_id",
        expr(f"line_number div {_LINES_PER_BUCKET} AS _lot"),
        (col("net_sales_amount") * fanout).alias("amount"),
    )
    buckets = spread(amounts, "order_id", "_lot").groupBy("order_id", "_lot")
    return buckets.agg(F.sum("amount").alias("net_sales_amount")).drop("_lot")


def _with_customer_copies(tables: SalesTables) -> DataFrame:
    version_counts = _count_copies(tables.customers, "customer_id")
    return join_on(completed_orders(tables.orders), version_counts, "customer_id")


def sales_since(
    silver: SilverTables,
    state: State,
    build_sales: Callable[[SalesTables], DataFrame] = sales_lines,
) -> DataFrame:
    """Return the sales added since ``state``, including from late-arriving or conflicting parents.

    Each is emitted once, attributed to the first new row of its line, order, customer and product.
    """
    if not state:
        return build_sales(silver.read())
    added = silver.read_after(state)
    changed = {entity for entity, df in added.items() if not df.isEmpty()}
    # A literal false filter marks a table as empty, so the optimizer prunes its history lookups.
    added = added.map(lambda entity, df: df.filter(lit(entity in changed)))
    previous = _find_join_candidates(silver.read_through(state), added)
    current = SalesTables(*map(stack, zip(previous, added)))
    late_headers = narrow(added.orders, "order_id", previous.order_items)
    delta_inputs = {
        ORDER_ITEMS: current._replace(order_items=added.order_items),
        ORDERS: current._replace(order_items=previous.order_items, orders=late_headers),
        CUSTOMERS: previous._replace(
            customers=added.customers, products=current.products
        ),
        PRODUCTS: previous._replace(products=added.products),
    }
    return stack(
        build_sales(tables)
        for entity, tables in delta_inputs.items()
        if entity in changed or entity is ORDER_ITEMS
    )


def _find_join_candidates(existing: SalesTables, added: SalesTables) -> SalesTables:
    """Return the existing rows that can join to an added row, plus a few false positives."""
    order_ids = materialize(_orders_with_new_parents(existing, added))
    lines = materialize(lookup(existing.order_items, "order_id", order_ids))
    release(order_ids)
    orders = narrow(existing.orders, "order_id", added.order_items, lines)
    customers = narrow(existing.customers, "customer_id", added.orders, orders)
    products = narrow(existing.products, "product_id", added.order_items, lines)
    return SalesTables(customers, products, orders, lines)


def find_affected_orders(existing: SalesTables, added: SalesTables) -> SalesTables:
    """Return all existing rows and parents of the orders whose sales an added row may change.

    The result is materialized and may include a few extra orders, each in full.
    """
    order_ids = materialize(_orders_with_new_parents(existing, added))
    affected = select_full_orders(
        existing, [order_ids, added.order_items], added.orders, added.order_items
    )
    release(order_ids)
    return affected


def _orders_with_new_parents(existing: SalesTables, added: SalesTables) -> DataFrame:
    """Return the ids of orders whose existing lines may have a new header, customer or product."""
    affected_orders = lookup(existing.orders, "customer_id", added.customers)
    affected_lines = lookup(existing.order_items, "product_id", added.products)
    return stack(
        df.select("order_id") for df in (added.orders, affected_orders, affected_lines)
    )


def trusted_sales_lines(raw: SalesTables, *extra_columns: str) -> DataFrame:
    """Build the fact table from valid, conflict-free rows: no nulls, euros only, no duplicates.

    ``extra_columns`` lists additional order, customer or product columns to keep.
    """
    # No valid price overflows below this quantity, so the filter can short-circuit the arithmetic.
    no_overflow = "quantity < 100000000 OR net_sales_amount IS NOT NULL"
    return (
        join_sales_lines(raw.map(trusted_rows))
        .filter(no_overflow)
        .select(*FACT_COLUMNS, *extra_columns)
    )


def read_trusted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trusted fact table from raw tables in ``data_dir``, or fall back to its snapshot."""
    snapshot = SnapshotTable(Folder(spark, data_dir) / TRUSTED_DATASET)
    if snapshot.commits() and not has_raw_tables(spark, data_dir):
        return snapshot.read()
    return trusted_sales_lines(read_raw_tables(spark, data_dir))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by day, channel and currency."""
    return lines.groupBy(*DAILY_KEY).agg(order_count(), units_sold(), revenue())


def product_sales(lines: DataFrame, key: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Aggregate orders, units and revenue by product. Order counts are non-additive across products.

    Nearly every line is a distinct (product, order) pair, so map-side aggregation does not help.
    Each product is salted by order id into a few buckets, whose counts are additive.
    """
    salted = lines.withColumn(
        "_lot", pmod(xxhash64("order_id"), lit(_BUCKETS_PER_PRODUCT))
    )
    buckets = spread(salted, key[0], "_lot").groupBy(*key, "_lot")
    return merge_summaries(
        [buckets.agg(order_count(), units_sold(), revenue()).drop("_lot")]
    )


def customer_sales(lines: DataFrame, key: Sequence[str] = CUSTOMER_KEY) -> DataFrame:
    """Aggregate orders, first and last order date, and revenue by customer."""
    return lines.groupBy(*key).agg(
        order_count(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        revenue(),
    )


SUMMARIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gold_daily_sales": daily_sales,
    "gold_product_sales": product_sales,
    "gold_customer_sales": customer_sales,
}
GOLD_DATASETS = (FACT_DATASET, *SUMMARIES)


def extend_summary(
    name: str, stored: DataFrame, added: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the ``stored`` summary incrementally updated with the ``added`` fact rows.

    ``existing`` must contain the earlier fact rows of the orders in ``added``. If a group already
    counted an order, its id is set to null so its new lines update every measure except the count.
    """
    key = [column for column in stored.columns if column not in _MERGE_AGGREGATES]
    counted_orders = existing.select(
        *key, "order_id", lit(True).alias("is_counted")
    ).distinct()
    new_lines = join_on(
        added, counted_orders, [*key, "order_id"], "left", nulls_match=True
    ).withColumn("order_id", when(isnull("is_counted"), col("order_id")))
    affected, unaffected = build_key_splitter(key[0], added)(stored)
    return stack([unaffected, merge_summaries([affected, SUMMARIES[name](new_lines)])])


def merge_summaries(partials: Sequence[DataFrame]) -> DataFrame:
    """Merge partial summaries into one. Their order counts must be additive."""
    key = [column for column in partials[0].columns if column not in _MERGE_AGGREGATES]
    measures = (
        _MERGE_AGGREGATES[name](name).alias(name)
        for name in partials[0].drop(*key).columns
    )
    return stack(partials).groupBy(*key).agg(*measures)


def store_gold(silver: SalesTables, output: Folder) -> dict[str, DataFrame]:
    """Overwrite the four Gold tables and return them. The joins run only once."""
    fact = SnapshotTable(output / FACT_DATASET).commit(sales_lines(silver))

    def write_summary(name: str) -> DataFrame:
        return SnapshotTable(output / name).commit(SUMMARIES[name](fact))

    return dict(
        zip(
            GOLD_DATASETS,
            [fact, *run_in_parallel(output.spark, write_summary, SUMMARIES)],
        )
    )


def order_count() -> Column:
    return count_distinct("order_id").alias("order_count")


def units_sold() -> Column:
    return F.sum("quantity").alias("units_sold")


def revenue() -> Column:
    return money.total("net_sales_amount").alias("net_sales_amount")
