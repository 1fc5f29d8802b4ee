"""Exact item co-occurrence statistics for baskets of any size.

The operators take ``basket_items``: a materialized table with one row per ``basket`` and ``item``.
A basket of n items has O(n^2) pairs, so they avoid enumerating the pairs of the largest baskets and
never collect a basket into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    desc,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    xxhash64,
)

from tillbook.operators.keys import join_on, semi_join
from tillbook.operators.ordered import top_n_per_group
from tillbook.operators.shaping import stack
from tillbook.sources.scratch import materialize, materialize_with_count, release


def item_counts(basket_items: DataFrame) -> DataFrame:
    """Return the number of baskets containing each item as ``(item, baskets)``."""
    return basket_items.groupBy("item").agg(count("*").alias("baskets"))


def with_item_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``with_a`` and ``with_b``, the number of baskets containing each item of a pair."""
    for side in ("a", "b"):
        pairs = join_on(pairs, counts.toDF(side, f"with_{side}"), side)
    return pairs


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = 512
) -> DataFrame:
    """Return ``(a, b, baskets)`` with ``a < b`` for each pair in at least ``min_baskets`` baskets.

    Uses prefix filtering: if each item defers fewer than ``min_baskets`` of its largest baskets, a
    frequent pair still co-occurs in a basket that neither item deferred. Deferred baskets generate
    no candidates; they are only looked up to complete the counts of pairs found elsewhere.
    A basket is large if it exceeds ``tile_size`` items, which also roughly bounds the join fan-out.
    """
    sizes = basket_items.groupBy("basket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    large = materialize(join_on(basket_items, sizes.filter("tiles > 1"), "basket"))
    largest_first = [desc("tiles"), col("basket")]
    deferred = top_n_per_group(large, ["item"], largest_first, min_baskets - 1, "place")
    small = join_on(
        basket_items, large.select("basket").distinct(), "basket", "left_anti"
    )
    prefix_rows = stack(
        [
            small.withColumn("tiles", lit(1)),
            large.join(deferred, ["basket", "item"], "left_anti"),
        ]
    )
    deferred_counts = deferred.groupBy("item").agg(count("*").alias("spared"))
    prefix_rows = join_on(prefix_rows, deferred_counts, "item", "left").fillna(
        {"spared": 0}
    )
    candidate_pairs = materialize(_count_pairs(prefix_rows, min_baskets))

    def find_deferred_matches(side: str, other_side: str) -> DataFrame:
        candidates = join_on(
            candidate_pairs, deferred.select(col("item").alias(side), "basket"), side
        )
        other_items = large.select(col("item").alias(other_side), "basket")
        return join_on(
            candidates, other_items, [other_side, "basket"], "left_semi"
        ).drop("baskets")

    deferred_matches = stack(
        [find_deferred_matches("a", "b"), find_deferred_matches("b", "a")]
    ).distinct()
    return (
        stack(
            [
                candidate_pairs,
                deferred_matches.select("a", "b", lit(1).alias("baskets")),
            ]
        )
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def frequent_sets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``(items, baskets)`` for each itemset of size 2+ in at least ``min_baskets`` baskets.

    Itemsets grow by one item per iteration, from least to most frequent. An item is a candidate only
    if it forms a frequent pair with the last item, and only baskets containing the itemset are
    checked. Baskets with the same candidate items are deduplicated first, so the cost of a bundle
    does not depend on how often it sells.
    """
    counts = materialize(
        item_counts(basket_items).filter(col("baskets") >= min_baskets)
    )
    frequent_items = materialize(join_on(basket_items, counts, "item", "left_semi"))
    items_by_support = expr("if(with_a <= with_b, array(a, b), array(b, a)) AS items")
    counted_pairs = with_item_counts(
        frequent_pairs(frequent_items, min_baskets), counts
    )
    pairs = materialize(counted_pairs.select(items_by_support, "baskets"))
    extensions = pairs.selectExpr("items[0] AS last", "items[1] AS next")
    unique_baskets = _deduplicate_baskets(
        semi_join(frequent_items, pairs.select(explode("items").alias("item")), "item")
    )
    release(counts, frequent_items)

    levels, to_release = [pairs], []
    supporting_baskets = _find_supporting_baskets(
        pairs,
        unique_baskets.withColumn("items", array("item")).drop("item"),
        unique_baskets,
    )
    while True:
        extended = join_on(
            levels[-1].withColumn("last", element_at("items", -1)), extensions, "last"
        )
        candidates = extended.select(concat("items", array("next")).alias("items"))
        supporting_baskets = materialize(
            _find_supporting_baskets(candidates, supporting_baskets, unique_baskets)
        )
        release(*to_release)
        to_release = [supporting_baskets]
        itemsets = supporting_baskets.groupBy("items").agg(
            F.sum("copies").alias("baskets")
        )
        itemsets, num_itemsets = materialize_with_count(
            itemsets.filter(col("baskets") >= min_baskets)
        )
        levels.append(itemsets)
        if not num_itemsets:
            release(supporting_baskets, unique_baskets)
            return stack(levels).withColumn("items", sort_array("items"))


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate baskets by content and materialize their rows with a count of ``copies``.

    Baskets are fingerprinted by four independent sums of 32-bit hashes to avoid collecting items.
    """
    hashes = [shiftright(xxhash64(lit(seed), "item"), 32) for seed in range(4)]
    fingerprints = basket_items.groupBy("basket").agg(
        array(*map(F.sum, hashes)).alias("content")
    )
    agg_exprs = F.min("basket").alias("basket"), count("*").alias("copies")
    representatives = fingerprints.groupBy("content").agg(*agg_exprs).drop("content")
    return materialize(join_on(basket_items, representatives, "basket"))


def _find_supporting_baskets(
    itemsets: DataFrame, prefix_baskets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return the baskets containing each itemset, given those containing all but its last item."""
    prefix = F.slice("items", 1, size("items") - 1).alias("prefix")
    split_itemsets = itemsets.select(
        "items", prefix, element_at("items", -1).alias("item")
    )
    candidates = join_on(
        prefix_baskets.withColumnRenamed("items", "prefix"), split_itemsets, "prefix"
    )
    matches = join_on(candidates, basket_items, ["basket", "item"], "left_semi")
    return matches.select("basket", "copies", "items")


def _count_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Count the pairs that could reach ``min_baskets`` once deferred (``spared``) baskets are added.

    Large baskets are split into tiles to distribute the self-join across tasks.
    """
    num_tiles = col("tiles")
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    left = basket_items.select("basket", all_tiles, "item", "spared")
    right = basket_items.select(
        "basket", pmod(xxhash64("item"), num_tiles), "item", "spared"
    )
    return (
        left.toDF("basket", "tile", "a", "spared_a")
        .join(right.toDF("basket", "tile", "b", "spared_b"), ["basket", "tile"])
        .filter("a < b")
        .groupBy("a", "b")
        .agg(count("*").alias("baskets"), expr("max(spared_a + spared_b) AS spared"))
        .filter(col("baskets") + col("spared") >= min_baskets)
        .drop("spared")
    )
