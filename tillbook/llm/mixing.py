"""Interleave sources so that every prefix of the stream has the target mix. Uses only DataFrames.

The stream is a sequence of slots, each holding one block of documents from one source. Following
proportionate fairness (Baruah, Cohen, Plaxton and Varvel, 1996), block k of a source with weight w
is released at slot floor(k / w) and due before slot ceil((k + 1) / w), and each slot is assigned
the released block with the earliest deadline. After any t slots, a source's block count therefore
differs from t * w by less than one.

With integer shares, the schedule repeats with a period equal to their sum. Only one period is
simulated slot by slot, in segments that run in parallel. Sources with equal shares have the same
releases and deadlines, so they are scheduled round-robin in one group (a ``lane``), and the cost of
a step does not depend on their number. Each stream position is then mapped to its document with
arithmetic and joins.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    least,
    lit,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.columns import join_results, evaluate_once, integer_divide
from tillbook.operators.keys import join_on
from tillbook.operators.ordered import running_totals
from tillbook.session import literal_rows
from tillbook.sources.scratch import materialize

# Key for the combined share of all unlisted sources, including the null source.
OTHER_SOURCES = None
_MIN_STRETCH = 256

# A mapping from source to share, or a DataFrame with ``source`` and ``share`` columns.
Shares = Mapping[str | None, int] | DataFrame


def temperature_table(
    documents: DataFrame,
    exponent: float = 0.7,
    *,
    resolution: int = 2000,
    min_share: int = 50,
) -> DataFrame:
    """Compute a ``share`` per ``source``, including null, proportional to ``count ** exponent``.

    An exponent below 1 upsamples small sources. The shares sum to about ``resolution``, or more if
    needed for the smallest to reach ``min_share``, so by default rounding error is at most 1%.
    All shares are scaled by the same factor: raising only the small ones would repeat an outlier
    document over a fixed fraction of the stream, regardless of the stream's length.
    """
    sizes = materialize(documents.groupBy("source").agg(F.count("*").alias("size")))
    # Collects one row per distinct size, which is fewer than sqrt(2n) rows for n documents.
    weights = [
        (size**exponent, n) for size, n in sizes.groupBy("size").count().collect()
    ]
    total_weight = math.fsum(weight * n for weight, n in weights)
    scale = (
        max(resolution / total_weight, min_share / min(weights)[0]) if weights else 0
    )
    share = rint(F.pow("size", lit(exponent)) * scale).cast("long")
    return sizes.select("source", share.alias("share"))


def temperature_shares(
    documents: DataFrame, exponent: float = 0.7, **options: int
) -> dict[str | None, int]:
    """Collect ``temperature_table`` into a dict, largest first, for inspection or manual tuning."""
    shares_df = temperature_table(documents, exponent, **options)
    return dict(shares_df.orderBy(desc("share"), "source").collect())


def mix_sources(documents: DataFrame, shares: Shares, **options: int) -> DataFrame:
    """Return documents in training order, adding or replacing the ``build_schedule`` columns."""
    schedule = build_schedule(documents, shares, **options).drop("source")
    unique_docs = documents.dropDuplicates(["doc_id"])
    return join_results(unique_docs, schedule, "doc_id", "inner").orderBy("position")


def build_schedule(
    documents: DataFrame,
    shares: Shares,
    block_size: int = 8,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per zero-based ``position`` of a stream that interleaves ``source`` values.

    A source's ``target_weight`` is its fraction of the total ``shares``. Its documents are shuffled
    using ``seed`` and emitted ``block_size`` at a time, with a new ``epoch`` starting when they are
    exhausted. The stream has ``slots`` blocks; by default, enough for every document to appear. The
    other columns are ``slot``, ``block``, ``release``, ``deadline``, ``doc_id`` and ``source``.

    Deadline ties go to the source listed first; a DataFrame is ordered by share descending, size
    descending, then name. A source is excluded if its share is 0, or if it is unlisted and there
    is no ``OTHER_SOURCES`` entry. The share of a listed source with no documents is ignored.
    Rows with the same id are treated as one document, rows with a null id are dropped, and text is
    not used. Empty input returns no rows.
    """
    spark = documents.sparkSession
    shares_df = _build_shares_df(spark, shares)
    if block_size < 1 or not shares_df.filter("share < 0").isEmpty():
        raise ValueError("give a positive block size, and shares of 0 or more")
    valid_docs = documents.filter(col("doc_id").isNotNull())
    doc_sources = valid_docs.groupBy("doc_id").agg(F.min("source").alias("source"))
    doc_sources = doc_sources.withColumn("name", col("source").cast("string"))
    doc_sources = join_on(
        doc_sources, shares_df.select("name", "owner"), "name", "left"
    )
    doc_sources = doc_sources.select(
        "doc_id", "source", coalesce("owner", lit("")).alias("owner")
    )
    random_order = [xxhash64(lit(seed), "doc_id"), col("doc_id")]
    ranked = materialize(
        running_totals(doc_sources, ["owner"], random_order, rank=lit(1))
    )

    sources = ranked.groupBy("owner").agg(F.count("*").alias("size"))
    sources = sources.join(shares_df.filter("share > 0").drop("name"), "owner")
    largest_first = [desc("size"), col("owner")]
    sources = running_totals(sources, ["lane"], largest_first, member=lit(1))
    # Collects one row per mapping entry, or per distinct share if ``shares`` is a DataFrame.
    aggs = F.count("*").alias("members"), F.max("size").alias("size")
    lanes = sorted(sources.groupBy("lane", "share").agg(*aggs).collect())
    period = sum(lane.share * lane.members for lane in lanes) or 1
    if slots is None or not lanes:
        block_counts = ((-(-lane.size // block_size), lane.share) for lane in lanes)
        slots = max(
            (-(-count * period // share) for count, share in block_counts), default=0
        )
    assignments = _assign_slots(spark, lanes, period, min(slots, period))
    assignments = materialize(join_on(assignments, sources, ["lane", "member"]))

    slot = col("slot")
    block = col("block")
    share = col("share")
    source_offset = block * block_size + col("position") % block_size
    positions = (
        spark.range(slots * block_size)
        .select(
            col("id").alias("position"),
            integer_divide(col("id"), block_size).alias("slot"),
        )
        .join(assignments, slot % period == col("phase"))
        .withColumn("block", integer_divide(slot, period) * share + col("turn"))
        .withColumn("rank", source_offset % col("size") + 1)
    )
    return positions.join(ranked, ["owner", "rank"]).select(
        "position",
        "slot",
        "doc_id",
        "source",
        (share / period).alias("target_weight"),
        "block",
        _release_slot(block, share, period).alias("release"),
        _deadline_slot(block, share, period).alias("deadline"),
        integer_divide(source_offset, col("size")).alias("epoch"),
    )


def _build_shares_df(spark: SparkSession, shares: Shares) -> DataFrame:
    """Normalize ``shares`` to ``(name, share, lane, owner)``.

    ``owner`` is a non-null join key for the source; it is the empty string for ``OTHER_SOURCES``.
    """
    if isinstance(shares, DataFrame):
        shares_df = shares.groupBy(col("source").cast("string").alias("name"))
        shares_df = shares_df.agg(F.sum("share").alias("share")).withColumn(
            "lane", -col("share")
        )
        if dict(shares_df.dtypes)["share"] != "bigint":
            raise ValueError("give shares as whole numbers")
    else:
        rows = (
            (name, share, index) for index, (name, share) in enumerate(shares.items())
        )
        shares_df = literal_rows(spark, rows, "name string, share long, lane long")
    return shares_df.withColumn("owner", coalesce(concat(lit("="), "name"), lit("")))


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return integer_divide(block * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return integer_divide((block + 1) * period + share - 1, share)


def _count_released_before(slot: Column, share: Column, period: int) -> Column:
    return integer_divide(slot * share + (period - 1), period)


def _assign_slots(
    spark: SparkSession, lanes: Sequence[Row], period: int, slots: int
) -> DataFrame:
    """Return ``(phase, lane, member, turn)``: the source and block for each of the first slots."""
    structs_sql = ", ".join(
        f"struct({lane.lane}L, {lane.share}L, {lane.members}L)" for lane in lanes
    )
    lane_array = expr(f"array({structs_sql})").cast(
        "array<struct<lane:long,share:long,members:long>>"
    )
    segment_size = max(_MIN_STRETCH, len(lanes))

    def fill_slot(state: Column, slot: Column) -> Column:
        def get_priority(served: Column, index: Column) -> Column:
            share = lane_array[index]["share"]
            block = integer_divide(served, lane_array[index]["members"])
            priority = struct(
                _deadline_slot(block, share, period).alias("due"), index.alias("number")
            )
            return when(_release_slot(block, share, period) <= slot, priority)

        def assign_to_lane(index: Column) -> Column:
            lane = lane_array[index]
            served_before = state["served"][index]
            assignment = struct(
                slot.alias("phase"),
                lane["lane"].alias("lane"),
                (served_before % lane["members"] + 1).alias("member"),
                integer_divide(served_before, lane["members"]).alias("turn"),
            )
            served = transform(
                state["served"], lambda n, i: n + (i == index).cast("int")
            )
            assignments = concat(state["turns"], array(assignment))
            return struct(served.alias("served"), assignments.alias("turns"))

        return evaluate_once(
            array_min(transform(state["served"], get_priority))["number"],
            assign_to_lane,
        )

    first_segment = spark.range(min(slots, 1), numPartitions=1).toDF("start")
    first_segment = first_segment.withColumn(
        "served", array_repeat(lit(0).cast("long"), len(lanes))
    )
    starts = spark.range(segment_size, max(slots, segment_size), segment_size).toDF(
        "start"
    )
    segments = first_segment.unionByName(
        _count_served_before(starts, lane_array, period, segment_size)
    )
    empty_assignments = array().cast(
        "array<struct<phase:long,lane:long,member:long,turn:long>>"
    )
    phases = sequence("start", least(col("start") + segment_size, lit(slots)) - 1)
    final_state = aggregate(
        phases, struct("served", empty_assignments.alias("turns")), fill_slot
    )
    return segments.select(inline(final_state["turns"]))


def _count_served_before(
    starts: DataFrame, lanes: Column, period: int, segment_size: int
) -> DataFrame:
    """Return ``(start, served)``: each lane's slot count before ``start``, without simulation.

    Only the latest blocks of each lane can still be pending. The lowest-priority blocks are served
    only when nothing else is pending, so their pending count is the minimum, over all earlier
    slots, of the backlog at that slot plus the number of them released since. Adding one lane at a
    time gives the count for each lane.
    """
    latest_blocks = col("latest")
    zero = lit(0).cast("long")

    def add_lane(state: Column, lane: Column) -> Column:
        def update_bound(bound: Column, release: Column) -> Column:
            return bound + when(release < lane["release"], lane["members"]).otherwise(0)

        def update_state(bounds: Column) -> Column:
            pending = array_min(bounds) - array_min(state["bounds"])
            served = (lane["block"] + 1) * lane["members"] - pending
            served_count = struct(
                lane["number"].alias("number"), served.alias("served")
            )
            served_counts = concat(state["tallies"], array(served_count))
            return struct(bounds.alias("bounds"), served_counts.alias("tallies"))

        releases = array_prepend(latest_blocks["release"], zero - 1)
        return evaluate_once(
            zip_with(state["bounds"], releases, update_bound), update_state
        )

    # The first bound is for the start of the stream, where there is no backlog.
    initial_state = struct(
        array_prepend(latest_blocks["backlog"], zero).alias("bounds"),
        array().cast("array<struct<number:int,served:long>>").alias("tallies"),
    )
    by_deadline = struct("due", "number", "members", "block", "release", "backlog")
    served = sort_array(aggregate(latest_blocks, initial_state, add_lane)["tallies"])[
        "served"
    ]
    # Segments are small but compute-heavy, so their partitions must not be coalesced by size.
    num_partitions = int(starts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _get_latest_blocks(starts, lanes, period, segment_size)
        .repartition(num_partitions, "start")
        .groupBy("start")
        .agg(sort_array(collect_list(by_deadline), asc=False).alias("latest"))
        .select("start", served.alias("served"))
    )


def _get_latest_blocks(
    starts: DataFrame, lanes: Column, period: int, segment_size: int
) -> DataFrame:
    """Return each lane's last block released before ``start`` and the minimum ``backlog`` since.

    Every slot is filled, so the backlog is the number of released blocks minus elapsed slots.
    """
    start = col("start")

    def compute_backlog(slot: Column) -> Column:
        def add_released(acc: Column, lane: Column) -> Column:
            return acc + lane["members"] * _count_released_before(
                slot, lane["share"], period
            )

        return aggregate(lanes, -slot, add_released)

    def build_blocks(backlogs: Column) -> Column:
        def build_latest_block(lane: Column, index: Column) -> Column:
            block = _count_released_before(start, lane["share"], period) - 1
            release = _release_slot(block, lane["share"], period)
            lookback = least(start - release, lit(segment_size)).cast("int")
            return struct(
                index.alias("number"),
                lane["members"].alias("members"),
                block.alias("block"),
                release.alias("release"),
                _deadline_slot(block, lane["share"], period).alias("due"),
                array_min(F.slice(backlogs, -lookback, lookback)).alias("backlog"),
            )

        return transform(lanes, build_latest_block)

    previous_backlogs = transform(
        sequence(start - (segment_size - 1), start), compute_backlog
    )
    # Each window partition has at most one row per segment.
    since_release = Window.partitionBy("number", "block").orderBy("start")
    latest_blocks = starts.select(
        "start", inline(evaluate_once(previous_backlogs, build_blocks))
    )
    return latest_blocks.withColumn("backlog", F.min("backlog").over(since_release))
