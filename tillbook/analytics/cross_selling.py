"""Market basket analysis. A basket is the set of distinct products in one order."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, try_divide

from tillbook.operators.baskets import (
    frequent_pairs,
    frequent_sets,
    item_counts,
    with_item_counts,
)
from tillbook.operators.centrality import item_centrality
from tillbook.sources.scratch import materialize


def compute_pair_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least ``min_orders`` orders."""
    basket_items = _members(lines)
    pairs = with_item_counts(
        frequent_pairs(basket_items, min_orders), item_counts(basket_items)
    )
    pair_count = col("baskets")
    count_a = col("with_a")
    count_b = col("with_b")
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_count.alias("pair_orders"),
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count / count_a * _count_baskets(basket_items) / count_b).alias("lift"),
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 10, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Find all itemsets of two or more products that meet both ``min_orders`` and ``min_support``."""
    basket_items = _members(lines)
    basket_count = _count_baskets(basket_items)
    return frequent_sets(
        basket_items, max(min_orders, ceil(basket_count * min_support))
    ).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def compute_copurchase_pagerank(
    lines: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph to identify central products."""
    ranked = item_centrality(_members(lines), damping, tolerance)
    return ranked.toDF("product_id", "neighbour_count", "total_weight", "rank_score")


def _members(lines: DataFrame) -> DataFrame:
    return materialize(
        lines.select("order_id", "product_id").toDF("basket", "item").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()
