"""Item centrality in the basket co-occurrence graph.

Two items are neighbours if they share a basket, and the edge weight is the number of shared baskets.
A basket of n items produces O(n^2) edges. Edges from small baskets are built once and cached, so only
scores are shuffled. Larger baskets propagate scores through their n basket-item links instead.
"""

from math import inf, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
)

from tillbook.operators.keys import join_on, group_by_high_cardinality
from tillbook.operators.shaping import stack
from tillbook.sources.scratch import materialize, materialize_with_metrics, release

_SMALL_BASKET = 16
_WORD_BITS = 64
_MASKS_PER_TILE = 16


def item_centrality(
    basket_items: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return ``(item, neighbours, weight, score)`` for each item with at least one neighbour.

    ``basket_items`` has one row per ``basket`` and ``item``. ``score`` is the weighted PageRank,
    with a relative error of at most ``tolerance`` for every item.
    """
    # Use numeric surrogate keys from here on. They are materialized so task retries cannot change them.
    surrogate_key = monotonically_increasing_id()
    is_large = col("size") > _SMALL_BASKET
    sizes = (
        basket_items.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    baskets = materialize(sizes.withColumn("basket_no", surrogate_key))
    memberships = materialize(join_on(basket_items, baskets, "basket").drop("basket"))
    items, totals = materialize_with_metrics(
        memberships.groupBy("item").agg(
            count_if(is_large).alias("large_baskets"),
            F.sum(col("size") - 1).alias("weight"),
            F.max("size").alias("largest_size"),
            max_by("basket_no", "size").alias("largest_no"),
        )
        # Give the items of a large basket adjacent keys so that they share bitmasks.
        .repartitionByRange("largest_no", "item")
        .sortWithinPartitions("largest_no", "item")
        .withColumn("item_no", surrogate_key),
        items=count("*"),
        weight=F.sum("weight"),
    )
    links = materialize(
        join_on(memberships, items, "item").select("basket_no", "size", "item_no")
    )
    large_links = materialize(links.filter(is_large).drop("size"))
    # Each task emits a partial sum for nearly every item per iteration, so use one partition per core.
    num_partitions = basket_items.sparkSession.sparkContext.defaultParallelism
    edges = (
        _build_edges(links.filter(~is_large))
        .repartition(num_partitions, "item_no")
        .persist()
    )
    try:
        # Populate the cache so that the planner knows its partitioning.
        edges.count()
        neighbour_counts = materialize(_with_neighbours(edges, large_links, items))
        ranked = _pagerank(edges, large_links, items, totals, damping, tolerance)
    finally:
        edges.unpersist()
    release(baskets, memberships, links, large_links)
    scored = neighbour_counts.join(ranked.select("item_no", "score"), "item_no")
    return scored.select("item", "neighbours", "weight", "score")


def _build_edges(links: DataFrame) -> DataFrame:
    """Return ``(item_no, other_no, times)`` edges in both directions for items that share baskets."""
    baskets = group_by_high_cardinality(links, "basket_no").agg(
        collect_list("item_no").alias("items")
    )
    pairs = baskets.withColumn("a", explode("items")).select(
        "a", explode("items").alias("b")
    )
    counts = group_by_high_cardinality(pairs.filter("a < b"), "a", "b").count()
    both_directions = "stack(2, a, b, b, a) AS (item_no, other_no)"
    return counts.selectExpr(both_directions, "count AS times")


def _pagerank(
    edges: DataFrame,
    links: DataFrame,
    items: DataFrame,
    totals: dict,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Compute PageRank by power iteration; each item contributes ``score / weight`` to its neighbours.

    The contribution update is a contraction with factor ``damping`` in the maximum norm, so the
    largest change bounds every item's remaining error and provides the stopping criterion. The bound
    holds from any starting point, so Chebyshev acceleration can be applied once convergence slows.
    """
    if not totals["items"]:
        return items.withColumn("score", lit(0.0))
    teleport = (1 - damping) / totals["items"]
    weight = col("weight")
    contrib = col("offer")
    prev_contrib = col("earlier")
    static_cols = ["item_no", "large_baskets", "weight"]
    initial_contrib = teleport / weight + damping / totals["weight"]
    state = items.select(
        *static_cols, initial_contrib.alias("offer"), initial_contrib.alias("earlier")
    )
    score = teleport + damping * (col("received") - col("large_baskets") * contrib)
    next_contrib = col("score") / weight
    optimal_relaxation = 2 / (1 + sqrt(1 - damping**2))
    relaxation, prev_change, to_release = 1.0, inf, []
    while True:
        received = _sum_contributions(edges, links, state.select("item_no", "offer"))
        ranked, metrics = materialize_with_metrics(
            state.join(received, "item_no").select(
                *state.columns, score.alias("score")
            ),
            change=F.max(F.abs(next_contrib - contrib)),
            smallest=F.min(next_contrib),
        )
        release(*to_release)
        to_release = [ranked]
        error_bound = metrics["change"] * damping / (1 - damping)
        if error_bound <= tolerance * (metrics["smallest"] - error_bound):
            return ranked
        if metrics["change"] > prev_change * sqrt(optimal_relaxation - 1):
            relaxation = optimal_relaxation
        prev_change = metrics["change"]
        accelerated = prev_contrib + relaxation * (next_contrib - prev_contrib)
        state = ranked.select(
            *static_cols, accelerated.alias("offer"), contrib.alias("earlier")
        )


def _sum_contributions(
    edges: DataFrame, links: DataFrame, contribs: DataFrame
) -> DataFrame:
    """Sum each item's incoming contributions. Large-basket sums include the item's own contribution."""
    edge_contribs = edges.join(contribs.hint("shuffle_hash"), "item_no")
    basket_sums = (
        join_on(links, contribs, "item_no")
        .groupBy("basket_no")
        .agg(F.sum("offer").alias("sum"))
    )
    parts = [
        edge_contribs.selectExpr("other_no AS item_no", "times * offer AS sum"),
        join_on(links, basket_sums, "basket_no").select("item_no", "sum"),
    ]
    return stack(parts).groupBy("item_no").agg(F.sum("sum").alias("received"))


def _word_and_bit(id_col: str) -> tuple[Column, Column]:
    word = call_function("div", col(id_col), lit(_WORD_BITS)).alias("word")
    bit_offset = (col(id_col) % _WORD_BITS).cast("int")
    return word, call_function("shiftleft", lit(1).cast("bigint"), bit_offset).alias(
        "mask"
    )


def _with_neighbours(edges: DataFrame, links: DataFrame, items: DataFrame) -> DataFrame:
    """Add each item's exact distinct neighbour count, which is its edge count if it has no large basket.

    Otherwise its largest basket is counted by size alone, so one huge basket has linear cost. Its
    edges and other large baskets are ORed into bitmasks of 64 items each, and any bits not set for
    the largest basket are added to the count. A second huge basket with the same n items still costs
    n^2 / 64 masks, so each basket's masks are split into tiles and distributed across tasks.
    """
    word, bit = _word_and_bit("item_no")
    has_large = col("large_baskets") > 0
    largest_by_item = items.filter(has_large).select("item_no", "largest_no")
    masks = materialize(links.groupBy("basket_no", word).agg(bit_or(bit).alias("mask")))
    largest_masks = masks.withColumnsRenamed(
        {"basket_no": "largest_no", "mask": "in_largest"}
    )
    extra_bits = col("mask").bitwiseAND(bitwise_not(coalesce("in_largest", lit(0))))
    links_with_largest = join_on(links, largest_by_item, "item_no")
    tile_counts = masks.groupBy("basket_no").agg(
        ceil(count("*") / _MASKS_PER_TILE).alias("tiles")
    )
    multi_tile_baskets = materialize(tile_counts.filter("tiles > 1"))

    def assign_tiles(df: DataFrame, tile_expr: str) -> DataFrame:
        with_tile_counts = join_on(df, multi_tile_baskets, "basket_no", "left").fillna(
            {"tiles": 1}
        )
        return with_tile_counts.withColumn("tile", expr(tile_expr)).drop("tiles")

    tiled_links = assign_tiles(
        links_with_largest.filter("basket_no != largest_no"),
        "explode(sequence(0, tiles - 1))",
    )
    tiled_masks = assign_tiles(masks, "pmod(xxhash64(word), tiles)").hint("merge")
    edges_with_largest = edges.join(largest_by_item.hint("shuffle_hash"), "item_no")
    neighbour_masks = [
        tiled_links.join(tiled_masks, ["basket_no", "tile"]).select(
            *largest_by_item.columns, "word", "mask"
        ),
        edges_with_largest.select(*largest_by_item.columns, *_word_and_bit("other_no")),
    ]
    merged_masks = (
        stack(neighbour_masks)
        .groupBy(*largest_by_item.columns, "word")
        .agg(bit_or("mask").alias("mask"))
    )
    extra_counts = (
        join_on(merged_masks, largest_masks, ["largest_no", "word"], "left")
        .groupBy("item_no")
        .agg(F.sum(bit_count(extra_bits)).alias("others"))
    )
    degrees = edges.groupBy("item_no").agg(count("*").alias("degree"))
    degree_from_masks = col("largest_size") - 1 + coalesce("others", lit(0))
    with_counts = items.join(extra_counts, "item_no", "left").join(
        degrees, "item_no", "left"
    )
    return with_counts.withColumn(
        "neighbours", when(has_large, degree_from_masks).otherwise(col("degree"))
    )
