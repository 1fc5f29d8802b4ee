"""Exact top-k inner-product search with a pivot-distance index.

Based on Jagadish, Ooi, Tan, Yu and Zhang, "iDistance" (2005). Vectors are keyed by their nearest
pivot and their distance from it, so a range of the sorted index is an annulus around a pivot. By
the triangle inequality, a query at distance d from the pivot is at least
gap = max(inner - d, d - outer) from the annulus, so its score there is at most
(|q|^2 + max |x|^2 - gap^2) / 2. The score is also bounded by dot(q, p) + |q| * outer, which stays
tight regardless of the query's norm.

The smaller bound is used for pruning at two levels. Spark routes each query to its most promising
shard first, and then only to shards that could improve its results. Within a shard, a query scans
annuli in descending order of upper bound, and stops at the first that cannot affect its top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.columns import integer_divide
from tillbook.llm.kernels.arrays import (
    to_list_array,
    counts_to_group_ids,
    concat_ranges,
)
from tillbook.operators.keys import join_on
from tillbook.operators.ordered import top_n_per_group
from tillbook.sources.scratch import materialize, materialize_with_count, release

_NO_LOWER_BOUND = np.iinfo(np.int64).min
# Relative tolerance added to the upper bounds to absorb floating-point rounding errors.
_BOUND_TOLERANCE = 1e-6
_SHARD_KEYS = ["pivot", "shard"]


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)`` with floor(scale * x) for each component x of ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


@dataclass(frozen=True)
class PivotIndex:
    """Integer vectors sorted by pivot and distance, in shards of bounded size."""

    pivots: np.ndarray
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_pivots: int = 256,
        sample_rows: int = 10_000,
        shard_rows: int = 16_384,
    ) -> "PivotIndex":
        """Build an index over the distinct ``(vec_id, vector)`` rows.

        The pivots are k-means centroids of at most ``sample_rows`` vectors. They only affect how
        much a search can prune. Vectors are zero-padded to the largest dimension. Rows containing
        any null are ignored, both here and in queries.
        """
        vectors = _drop_incomplete_vectors(vectors)
        n_vectors, n_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
        sample = (
            vectors.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()["vector"]
        )
        n_pivots = min(max_pivots, math.isqrt(n_vectors) // 4 + 1)
        pivots = _fit_centroids(
            _to_padded_matrix(sample, n_dims or 1).astype(float), n_pivots
        )

        min_distance = array_min("distances")
        keyed = (
            vectors.distinct()
            .withColumn("distances", _pivot_distances(pivots))
            .select(
                (array_position("distances", min_distance) - 1)
                .cast("int")
                .alias("pivot"),
                min_distance.alias("distance"),
                "vec_id",
                "vector",
            )
        )
        keyed = materialize(keyed.withColumn("square", _squared_norm()))
        # The sort key includes the id, so even identical vectors can be spread across shards.
        sort_keys = "pivot", "distance", "vec_id"
        ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        shard_id = integer_divide(monotonically_increasing_id(), shard_rows)
        entries = materialize(ordered.withColumn("shard", shard_id))
        release(keyed)
        return cls(pivots, entries)

    def search(
        self,
        queries: DataFrame,
        k: int,
        query_rows: int = 4096,
        annulus_rows: int = 256,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top inner products per query.

        ``queries`` has ``(vec_id, vector)`` rows, and a query never matches its own id. Ties go to
        the smaller id, and queries are deduplicated. Scores are exact, but clamped to the 64-bit
        range. Each task processes one shard and about ``query_rows`` queries. Other columns are
        ignored, and the result is empty if there are no vectors or no queries.
        """
        shard_stats = self.entries.groupBy(*_SHARD_KEYS).agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("square").alias("longest"),
        )
        shard_stats = materialize(shard_stats)
        valid_queries = (
            _drop_incomplete_vectors(queries).toDF("query_id", "vector").distinct()
        )
        derived_columns = {
            "distances": _pivot_distances(self.pivots),
            "square": _squared_norm(),
        }
        valid_queries, n_queries = materialize_with_count(
            valid_queries.withColumns(derived_columns)
        )
        # There are few pivots, so salt the join key by replicating the shard stats per query block.
        n_blocks = n_queries // query_rows + 1
        salted_shards = shard_stats.withColumn(
            "listing", explode(expr(f"sequence(0, {n_blocks - 1})"))
        )

        distance = col("distance")
        gap = greatest(col("inner") - distance, distance - col("outer"), lit(0.0))
        pivot_sq_norm = lit((self.pivots**2).sum(axis=1).tolist())[col("pivot")]
        annulus = pivot_sq_norm, col("outer"), col("longest")
        upper_bound = least(
            *_score_upper_bounds(col("square"), distance, gap, *annulus)
        )

        def route_to_shards(df: DataFrame) -> DataFrame:
            exploded_distances = posexplode("distances").alias("pivot", "distance")
            salt = pmod(xxhash64("query_id"), n_blocks).alias("listing")
            query_pivots = df.select("*", salt, exploded_distances).drop("distances")
            return query_pivots.join(salted_shards, ["pivot", "listing"])

        def find_top_k(probes: DataFrame, *prior_results: DataFrame) -> DataFrame:
            candidates = self._visit(probes, k, query_rows, annulus_rows)
            for prior in prior_results:
                candidates = candidates.unionByName(prior.drop("rank"))
            return top_n_per_group(
                candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
            )

        nearest_probes = route_to_shards(
            valid_queries.withColumn("least", array_min("distances"))
        )
        nearest_probes = nearest_probes.filter("distance = least")
        initial_probes = top_n_per_group(
            nearest_probes,
            ["query_id"],
            [upper_bound.desc(), *_SHARD_KEYS],
            1,
            "choice",
        )
        initial_probes = materialize(
            initial_probes.withColumn("floor", lit(_NO_LOWER_BOUND))
        )
        initial_results = materialize(find_top_k(initial_probes))

        lower_bounds = initial_results.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        searched_shards = initial_probes.select(
            "query_id", struct(*_SHARD_KEYS).alias("home")
        )
        with_bounds = valid_queries.join(searched_shards, "query_id").join(
            lower_bounds, "query_id", "left"
        )
        with_bounds = with_bounds.withColumn(
            "floor", coalesce("floor", lit(_NO_LOWER_BOUND))
        )
        should_probe = (struct(*_SHARD_KEYS) != col("home")) & (
            upper_bound >= col("floor")
        )
        remaining_probes = materialize(
            route_to_shards(with_bounds).filter(should_probe)
        )
        release(shard_stats, valid_queries, initial_probes)
        return find_top_k(remaining_probes, initial_results).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _visit(
        self, probes: DataFrame, k: int, query_rows: int, annulus_rows: int
    ) -> DataFrame:
        """Return the top ``k`` matches scoring at least ``floor`` for each (query, shard) probe."""
        block_counts = probes.groupBy(*_SHARD_KEYS).agg(
            ceil(count("*") / query_rows).alias("blocks")
        )
        pivot_sq_norms = (self.pivots**2).sum(axis=1)

        def group_by_block(df: DataFrame, block: Column, *columns: str) -> GroupedData:
            with_block = join_on(df, block_counts, _SHARD_KEYS).withColumn(
                "block", block
            )
            group_keys = [*_SHARD_KEYS, "block"]
            return with_block.select(
                *group_keys, "vector", "square", "distance", *columns
            ).groupBy(*group_keys)

        def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            pivot_sq_norm = pivot_sq_norms[shard["pivot"][0].as_py()]
            return _expand_annuli(
                queries, shard.sort_by("distance"), pivot_sq_norm, k, annulus_rows
            )

        query_groups = group_by_block(
            probes, pmod(xxhash64("query_id"), "blocks"), "query_id", "floor"
        )
        index_groups = group_by_block(
            self.entries, explode(expr("sequence(0, blocks - 1)")), "vec_id"
        )
        return query_groups.cogroup(index_groups).applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        )


def _drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select("vec_id", "vector").dropna().filter(forall("vector", isnotnull))
    )


def _expand_annuli(
    queries: pa.Table, shard: pa.Table, pivot_sq_norm: float, k: int, annulus_rows: int
) -> pa.Table:
    vectors = _to_padded_matrix(shard["vector"])
    query_vectors = _to_padded_matrix(queries["vector"], vectors.shape[1])[
        :, : vectors.shape[1]
    ]
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    radius = shard["distance"].to_numpy()
    distance = queries["distance"].to_numpy()[:, None]
    starts = np.arange(0, len(vec_ids), annulus_rows)
    outer_radius = np.maximum.reduceat(radius, starts)
    query_sq_norm = queries["square"].to_numpy()[:, None]
    gaps = np.maximum(radius[starts] - distance, distance - outer_radius).clip(0)
    max_sq_norm = np.maximum.reduceat(shard["square"].to_numpy(), starts)
    upper_bounds = np.minimum(
        *_score_upper_bounds(
            query_sq_norm, distance, gaps, pivot_sq_norm, outer_radius, max_sq_norm
        )
    )

    lower_bounds = queries["floor"].to_numpy().copy()
    top_scores = np.full((len(query_vectors), k), _NO_LOWER_BOUND)
    top_ids = np.zeros((len(query_vectors), k), np.int64)
    for next_annulus in np.argsort(-upper_bounds, axis=1).T:
        is_active = (
            upper_bounds[np.arange(len(query_vectors)), next_annulus] >= lower_bounds
        )
        if not is_active.any():
            break
        for annulus in np.unique(next_annulus[is_active]):
            query_idx = np.flatnonzero(is_active & (next_annulus == annulus))
            rows = slice(starts[annulus], starts[annulus] + annulus_rows)
            scores = _inner_products(query_vectors[query_idx], vectors[rows])
            scores[
                (scores < lower_bounds[query_idx, None])
                | (vec_ids[rows] == query_ids[query_idx, None])
            ] = _NO_LOWER_BOUND
            has_candidates = (scores > _NO_LOWER_BOUND).any(axis=1)
            query_idx = query_idx[has_candidates]
            scores = scores[has_candidates]
            candidate_ids = np.hstack(
                [top_ids[query_idx], np.broadcast_to(vec_ids[rows], scores.shape)]
            )
            scores = np.hstack([top_scores[query_idx], scores])
            top_k_idx = np.lexsort((candidate_ids, ~scores))[:, :k]
            top_scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
            top_ids[query_idx] = np.take_along_axis(candidate_ids, top_k_idx, axis=1)
            lower_bounds[query_idx] = np.maximum(
                lower_bounds[query_idx], top_scores[query_idx, -1]
            )
    is_match = top_scores > _NO_LOWER_BOUND
    result_query_ids = np.repeat(query_ids, is_match.sum(axis=1))
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": top_ids[is_match],
            "score": top_scores[is_match],
        }
    )


def _score_upper_bounds(
    query_sq_norm, distance, gap, pivot_sq_norm, outer_radius, max_sq_norm
) -> tuple:
    """Return two upper bounds on a query's score in an annulus. Accepts Columns or NumPy arrays."""
    slack = _BOUND_TOLERANCE * (query_sq_norm + max_sq_norm + distance * distance)
    pivot_score = (query_sq_norm + pivot_sq_norm - distance * distance) / 2
    return (
        query_sq_norm + max_sq_norm - gap * gap
    ) / 2 + slack, pivot_score + query_sq_norm**0.5 * outer_radius + slack


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    float_operands = left.astype(float), right.astype(float)
    if (
        math.prod(np.abs(operand).max() for operand in float_operands) * left.shape[1]
        < 2**53
    ):
        return (float_operands[0] @ float_operands[1].T).astype(np.int64)
    # Sums this large lose precision as doubles, so use Python's arbitrary-precision integers.
    exact = left.astype(object) @ right.astype(object).T
    return exact.clip(_NO_LOWER_BOUND + 1, -_NO_LOWER_BOUND - 1).astype(np.int64)


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _pivot_distances(pivots: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def pivot_distances(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, pivots.shape[1]).astype(float)
        padded_pivots = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
        return to_list_array(
            np.arange(len(points) + 1) * len(pivots),
            _distances(points, padded_pivots).ravel(),
        )

    return pivot_distances("vector")


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * points @ centroids.T
    )
    return np.sqrt(sq_distances.clip(0))


def _fit_centroids(
    points: np.ndarray, n_clusters: int, n_iterations: int = 8
) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:n_clusters]
    for _ in range(n_iterations):
        labels = _distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return centroids


def _to_padded_matrix(
    column: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Convert a column of integer lists to a zero-padded matrix with one row per list."""
    vectors = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[counts_to_group_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
