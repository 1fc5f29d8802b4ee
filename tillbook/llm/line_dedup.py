"""Remove boilerplate: long lines that occur in many documents. Uses only DataFrame functions.

Documents are processed in batches, and a ``LineIndex`` stores their line hashes in sorted runs.
Finding duplicates shuffles only hashes and line numbers; text is shuffled once, to remove lines.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.columns import ascii_lower, join_results, evaluate_once
from tillbook.operators.keys import join_on
from tillbook.operators.shaping import stack
from tillbook.session import defaults
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import materialize, release, scratch_folder

# Use 128 bits because 64-bit line hashes would collide on a large corpus.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_WHITESPACE = " \t\n\x0b\x0c\r"
# Each run has one sorted file per bucket. This lets Spark use that ordering instead of re-sorting.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def drop_common_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Remove common lines from ``text``, keeping each only in the largest ``doc_id`` that has it.

    Text is split on line feeds. A line's deduplication key is the line with surrounding ASCII
    whitespace trimmed and A-Z lowercased. A line is dropped if its key has at least ``min_length``
    code points and occurs in at least ``min_documents`` documents. Adds or replaces ``n_lines``
    (the original line count) and ``dropped_lines`` (zero-based line numbers). The result does not
    depend on the number of ``batches``.

    Null or empty text counts as one empty line, and text with no dropped lines is returned
    unchanged. Rows with the same id are treated as one document and all get its result. Rows with
    a null id are not counted and keep all their lines. Processing time is linear in text length.
    Empty input returns no rows.
    """
    spark = documents.sparkSession
    lines = materialize(hash_lines(documents, min_length))
    folder = scratch_folder(spark, "lines")
    index = LineIndex(folder)
    # A line is kept in the first batch that contains it, so process the largest ids first.
    batch_id_col = _descending_batch_id(lines, batches)
    for batch_id in range(batches):
        index.add(lines.filter(batch_id_col == batch_id), batch_id)
    lines_to_drop = index.surplus(lines, min_documents)
    release(lines)
    folder.discard()
    return remove_lines(documents, lines_to_drop)


def hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return ``(doc_id, line_no, hash_high, hash_low)`` for lines whose key is long enough."""
    lines = documents.select(
        "doc_id", posexplode(_split_lines()).alias("line_no", "line")
    )
    stripped = btrim("line", lit(_WHITESPACE))
    eligible = lines.filter(
        col("doc_id").isNotNull() & (length(stripped) >= min_length)
    )
    hashes = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return eligible.withColumn("key", ascii_lower(stripped)).select(
        "doc_id", "line_no", *hashes
    )


def remove_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Remove the lines returned by ``LineIndex.surplus`` from the documents."""

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped_lines")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    is_unchanged = col("dropped_lines").isNull()
    return join_results(documents, lines_to_drop, "doc_id").withColumns(
        {
            "text": when(is_unchanged, col("text")).otherwise(
                evaluate_once(_split_lines(), rebuild_text)
            ),
            "n_lines": size(_split_lines()).cast("long"),
            "dropped_lines": coalesce("dropped_lines", array().cast("array<int>")),
        }
    )


class LineIndex:
    """An index of line hashes, stored as leveled runs in a folder that persists across sessions.

    A run is a table bucketed and sorted by hash, so it is merge-joined to a batch without a
    shuffle. ``documents`` counts the documents containing each line, and the first run to contain
    a line records its ``keeper``, the document that retains it. A level-n run covers
    ``fanout ** n`` batches, and ``fanout`` runs of one level are compacted into one run of the
    next, so each batch is joined to a logarithmic number of runs.

    Runs are written atomically and are immutable. Runs superseded by compaction are no longer read.
    """

    def __init__(self, folder: Folder, buckets: int | None = None, fanout: int = 4):
        self.folder = folder
        self.spark = folder.spark
        self.fanout = fanout
        stored_buckets = [
            self._folder_of(run).read_note()["buckets"] for run in self.runs()[:1]
        ]
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = (
            stored_buckets[0] if stored_buckets else buckets or shuffle_partitions
        )

    def runs(self) -> list[range]:
        """Return the range of batch ids covered by each active run, oldest first."""
        end_by_start: dict[int, int] = {}
        for name in self.folder.names():
            start, end = map(int, name.split("-"))
            end_by_start[start] = max(end, end_by_start.get(start, end))
        runs, start = [], 0
        while start in end_by_start:
            runs.append(range(start, end_by_start[start]))
            start = end_by_start[start]
        return runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index the ``hash_lines`` output for new documents. Idempotent for each ``batch_id``."""
        runs = self.runs()
        next_batch_id = runs[-1].stop if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(f"batch {next_batch_id} must come before batch {batch_id}")
        if batch_id == next_batch_id:
            aggs = count_distinct("doc_id").alias("documents"), F.max("doc_id").alias(
                "keeper"
            )
            batch = (
                lines.groupBy(*_HASH_COLUMNS)
                .agg(*aggs)
                .repartition(self.buckets, *_HASH_COLUMNS)
            )
            unseen = batch.drop("documents")
            for run in runs:
                unseen = unseen.join(
                    self._read(run).hint("merge"), _HASH_COLUMNS, "left_anti"
                )
            entries = batch.drop("keeper").join(
                unseen.hint("merge"), _HASH_COLUMNS, "left"
            )
            self._write(entries, range(batch_id, batch_id + 1))
        self._compact()

    def surplus(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Return ``(doc_id, dropped_lines)`` for currently common lines outside their ``keeper``.

        Only ``lines`` is shuffled, regardless of the index size. The result is materialized.
        """
        common_lines = self._totals(lines).filter(col("documents") >= min_documents)
        duplicates = join_on(lines, common_lines, _HASH_COLUMNS).filter(
            "doc_id != keeper"
        )
        line_numbers = sort_array(collect_set("line_no")).alias("dropped_lines")
        with defaults(self.spark, _SORTED_BUCKET_SCAN_CONF):
            return materialize(duplicates.groupBy("doc_id").agg(line_numbers))

    def _totals(self, lines: DataFrame) -> DataFrame:
        """Look up ``documents`` and ``keeper`` across all runs for each distinct line hash."""
        hashes = (
            lines.select(*_HASH_COLUMNS)
            .distinct()
            .repartition(self.buckets, *_HASH_COLUMNS)
        )
        totals = hashes.withColumns({"so_far": lit(0), "named": lit(None).cast("long")})
        running_count = (col("so_far") + coalesce("documents", lit(0))).alias("so_far")
        for run in self.runs():
            totals = totals.join(self._read(run).hint("merge"), _HASH_COLUMNS, "left")
            totals = totals.select(
                *_HASH_COLUMNS,
                running_count,
                coalesce("named", "keeper").alias("named"),
            )
        return totals.toDF(*_HASH_COLUMNS, "documents", "keeper")

    def _compact(self) -> None:
        latest_runs = self.runs()[-self.fanout :]
        if len(latest_runs) == self.fanout and len(latest_runs[0]) == len(
            latest_runs[-1]
        ):
            aggs = F.sum("documents").alias("documents"), F.max("keeper").alias(
                "keeper"
            )
            # Grouping directly by the bucket columns would make Spark 4.1 aggregate each run of
            # the union separately, so group by a struct.
            summed = stack(map(self._read, latest_runs)).groupBy(
                struct(*_HASH_COLUMNS).alias("hash")
            )
            summed = summed.agg(*aggs).select("hash.*", "documents", "keeper")
            merged = summed.repartition(self.buckets, *_HASH_COLUMNS)
            self._write(merged, range(latest_runs[0].start, latest_runs[-1].stop))
            self._compact()

    def _write(self, entries: DataFrame, run: range) -> None:
        staging_folder = (self.folder / "_drafts").draft("run")
        table_name = _unique_table_name()
        entries = entries.withColumn("keeper", col("keeper").cast("long"))
        writer = (
            entries.write.format("parquet")
            .bucketBy(self.buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with defaults(self.spark, _SORTED_BUCKET_SCAN_CONF):
            writer.saveAsTable(table_name, path=staging_folder.path)
        self.spark.sql(f"DROP TABLE {table_name}")
        staging_folder.write_note({"buckets": self.buckets})
        staging_folder.rename_to(self._folder_of(run))

    def _read(self, run: range) -> DataFrame:
        table_name = _unique_table_name()
        bucket_columns = ", ".join(_HASH_COLUMNS)
        self.spark.sql(
            f"CREATE TABLE {table_name} (hash_high long, hash_low long, documents long, keeper long)"
            f" USING parquet CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns})"
            f" INTO {self.buckets} BUCKETS LOCATION {{path}}",
            path=self._folder_of(run).path,
        )
        entries = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return entries

    def _folder_of(self, run: range) -> Folder:
        return self.folder / f"{run.start:08d}-{run.stop:08d}"


def _unique_table_name() -> str:
    # Bucketing requires a catalog table. The table is external, so dropping it keeps the files.
    return f"line_run_{uuid4().hex}"


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _descending_batch_id(lines: DataFrame, batches: int) -> Column:
    """Assign lines to roughly equal batches by ``doc_id`` range; batch 0 has the largest ids."""
    quantiles = [i / batches for i in range(batches)]
    bounds = (lines.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])[1:]
    return sum(((col("doc_id") <= bound).cast("int") for bound in bounds), lit(0))
