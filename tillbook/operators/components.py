"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration draws a new pseudo-random order and merges every node into the minimum of itself and its
neighbours. This shrinks the graph by a constant factor regardless of topology, so even a long chain
takes a logarithmic number of iterations, each cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillbook.operators.keys import join_on, aggregate_by_key
from tillbook.sources.scratch import materialize, materialize_with_count, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node linked to another node by an edge ``(a, b)``.

    Each component is identified by its smallest node.
    """
    mappings: list[DataFrame] = []
    edges, num_edges = _normalize_edges(edges)
    while num_edges or not mappings:
        mappings.append(materialize(_merge_targets(edges, seed=len(mappings))))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        prev_edges = edges
        edges, num_edges = _normalize_edges(contracted)
        release(prev_edges)

    # Compose the mappings in reverse so each join is only as large as that iteration's graph.
    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        roots = _relabel_nodes(mapping, "target", roots)
    roots = materialize(roots)
    release(edges, *mappings)
    components = aggregate_by_key(
        roots, ["target"], F.min("node").alias("component"), count("*").alias("size")
    )
    return join_on(roots, components, "target").drop("target")


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize_with_count(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, target)`` by taking two hops, each to the neighbourhood's lowest-hash node."""
    a, b = (
        struct(
            xxhash64(lit(seed), endpoint).alias("place"), col(endpoint).alias("node")
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("offer")
    )
    one_hop = aggregate_by_key(
        candidates, ["node"], F.min("offer")["node"].alias("target")
    )
    return _relabel_nodes(one_hop, "target", one_hop)


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``mapping``, if it has one."""
    targets = mapping.select(col("node").alias(column), col("target").alias("_next"))
    joined = join_on(df, targets, column, "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
