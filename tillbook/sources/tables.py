"""Plain Parquet tables with atomic commits, using the write-audit-publish pattern.

A table is a folder of numbered, immutable commits. Spark stages each commit under a hidden name,
and a single rename publishes it. Readers never see a partial commit, a crash needs no recovery,
and commits are never deleted. This requires storage with atomic folder renames, as streaming
checkpoints do, and a single writer per table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, regexp_extract, xxhash64, year
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tillbook.operators.history import lookup, find_new_rows
from tillbook.operators.keys import join_on, deduplicate
from tillbook.operators.rules import Rule, Verdict
from tillbook.operators.shaping import stack
from tillbook.sources.folders import Draft, Folder

NO_COMMIT = -1
DELETED = "_deleted"
_MONTH = "stored_month"
# For a table up to this many times the size of a load, a full scan is cheaper than pruning commits.
_FULL_SCAN_MAX_LOADS = 8


class Table:
    """A table of numbered commits. Subclasses define how commits combine into its content.

    ``schema`` is required only if the table is read before its first commit.
    """

    def __init__(self, folder: Folder, schema: StructType | None = None):
        self.folder = folder
        self.schema = schema

    def commits(self) -> list[int]:
        return [int(name) for name in self.folder.names() if name.isdecimal()]

    def last_commit(self) -> int:
        return max(self.commits(), default=NO_COMMIT)

    def has_commit(self, commit_id: int) -> bool:
        return self._commit_folder(commit_id).exists()

    def last_note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there is none."""
        return self._commit_folder(self.last_commit()).read_note()

    def commit(
        self, df: DataFrame, commit_id: int | None = None, note: dict | None = None
    ) -> DataFrame:
        """Write rows as the next commit, or under an explicit id such as a streaming batch id.

        An existing commit with that id is left unchanged, so replaying a batch is idempotent.
        Returns the rows stored in the commit.
        """
        if commit_id is None:
            commit_id = self.last_commit() + 1
        elif self.has_commit(commit_id):
            return self.read_commits(commit_id)
        self.accept(self.stage(df), commit_id, note)
        return self.read_commits(commit_id)

    def commit_if_valid(
        self, df: DataFrame, rules: Sequence[Rule], note: dict | None = None
    ) -> Verdict:
        """Commit only if all rows pass every rule. The DataFrame is evaluated once."""
        commit_id = self.last_commit() + 1
        observation = Observation()
        draft = self.stage(df.observe(observation, *Verdict.measures(rules)))
        verdict = Verdict.from_measures(observation.get)
        if verdict.passed:
            self.accept(draft, commit_id, note)
        else:
            draft.discard()
        return verdict

    def read_commits(self, *commit_ids: int) -> DataFrame:
        return self._scan(commit_ids)

    def stage(self, df: DataFrame) -> Draft:
        """Write rows to a staging folder that is hidden from the table's readers."""
        draft = (self.folder / "_drafts").draft("rows")
        self._write(df, draft.path)
        self.schema = df.schema
        return draft

    def accept(self, draft: Draft, commit_id: int, note: dict | None = None) -> None:
        """Publish a staged draft under ``commit_id``, which must not exist yet."""
        if note:
            draft.write_note(note)
        draft.rename_to(self._commit_folder(commit_id))

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _scan(
        self, commit_ids: Iterable[int], *partition_fields: StructField
    ) -> DataFrame:
        spark = self.folder.spark
        if self.schema is None:
            self.schema = spark.read.parquet(
                self._commit_folder(self.last_commit()).pattern
            ).schema
        reader = spark.read.schema(StructType([*self.schema, *partition_fields]))
        # Each commit is the root of its own partition folders.
        reader = reader.option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(
            *(self._commit_folder(commit_id).pattern for commit_id in commit_ids)
        )

    def _commit_folder(self, commit_id: int) -> Folder:
        return self.folder / f"{commit_id:08d}"


class SnapshotTable(Table):
    """A table in which each commit is a full snapshot that replaces the previous one."""

    @property
    def location(self) -> Folder:
        return self._commit_folder(self.last_commit())

    def read(self) -> DataFrame:
        return self.read_commits(self.last_commit())


class AppendTable(Table):
    """An append-only table in which each commit adds rows."""

    @property
    def location(self) -> Folder:
        return self.folder

    def read(self) -> DataFrame:
        return self.read_commits(*self.commits())

    def read_through(self, last_id: int) -> DataFrame:
        """Read the table as of the given commit, inclusive."""
        return self.read_commits(
            *(commit_id for commit_id in self.commits() if commit_id <= last_id)
        )

    def read_after(self, last_id: int) -> DataFrame:
        """Read the rows appended after the given commit."""
        return self.read_commits(
            *(commit_id for commit_id in self.commits() if commit_id > last_id)
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read a subset of the table that contains every possible duplicate of a row in ``df``.

        Prunes to the commits that share an id (the first column) with ``df``. Only the id column is
        scanned in other commits. A table not much larger than ``df`` is read in full.
        """
        if self.read().count() <= _FULL_SCAN_MAX_LOADS * df.count():
            return self.read()
        id_column = df.columns[0]
        source_commit = regexp_extract("_metadata.file_path", r"/(\d+)/[^/]+$", 1).cast(
            "int"
        )
        ids = self.read().select(id_column, source_commit.alias("_commit"))
        matching_commits = (
            lookup(ids, id_column, df).select("_commit").distinct().collect()
        )
        return self.read_commits(
            *sorted(commit_id for (commit_id,) in matching_commits)
        )

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that are not already in the table."""
        return (
            find_new_rows(df, self.read_near(df)) if self.commits() else deduplicate(df)
        )

    def add_unseen(self, df: DataFrame, commit_id: int | None = None) -> DataFrame:
        """Commit and return the distinct rows of ``df`` that are not already in the table."""
        return self.commit(self.lacking(df), commit_id)


class DatedTable(AppendTable):
    """An append-only table partitioned by the month of a ``date`` derived from each row.

    Partition pruning lets a load read only the months it touches. ``schema`` is required because an
    empty commit has no data files.
    """

    def __init__(self, folder: Folder, schema: StructType, date: Column):
        super().__init__(folder, schema)
        self._month = year(date) * 100 + F.month(date)

    def read_commits(self, *commit_ids: int) -> DataFrame:
        return self._with_months(commit_ids).drop(_MONTH)

    def read_near(self, df: DataFrame, last_id: int | None = None) -> DataFrame:
        """Read the month partitions that ``df`` touches, optionally as of commit ``last_id``."""
        months = [month for (month,) in df.select(self._month).distinct().collect()]
        partition_filter = col(_MONTH).isin(months) | isnull(_MONTH) & lit(
            None in months
        )
        commit_ids = (
            commit_id
            for commit_id in self.commits()
            if last_id is None or commit_id <= last_id
        )
        return self._with_months(commit_ids).filter(partition_filter).drop(_MONTH)

    def _with_months(self, commit_ids: Iterable[int]) -> DataFrame:
        return self._scan(commit_ids, StructField(_MONTH, IntegerType()))

    def _write(self, df: DataFrame, path: str) -> None:
        df.withColumn(_MONTH, self._month).write.partitionBy(_MONTH).parquet(path)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, using null-safe key equality.

    A commit stores only its inserts, updates and deletes, so its cost scales with the changes.
    Readers merge them onto the latest snapshot. Every ``compact_every`` commits, the table is
    compacted into a new snapshot.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: StructType | None = None,
        compact_every: int = 16,
    ):
        tombstone_field = StructField(DELETED, BooleanType())
        super().__init__(folder, schema and StructType([*schema, tombstone_field]))
        self.key = list(key)
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        return self._overlay(self._layers()).drop(DELETED)

    def lookup(self, key: str, batch_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``batch_df`` on one of the table's key columns."""
        numbered_layers = (
            df.withColumn("_layer", lit(n)) for n, df in enumerate(self._layers())
        )
        matched_df = self._newest(lookup(stack(numbered_layers), key, batch_df))
        return matched_df.filter(~col(DELETED)).drop(DELETED)

    def upsert(
        self, changes: DataFrame, commit_id: int | None = None, note: dict | None = None
    ) -> None:
        """Upsert ``changes``, which must be unique by key. A true ``_deleted`` deletes the key."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        depth = self.last_note().get("depth", 0)
        if depth >= self.compact_every:
            changes = self._overlay([*self._layers(), changes])
            depth = 0
        self.commit(changes, commit_id, {**(note or {}), "depth": depth + 1})

    def _layers(self) -> list[DataFrame]:
        """Return the latest snapshot and the deltas committed since, oldest first."""
        active_commits = self.commits()[-self.last_note().get("depth", 0) :]
        return [self.read_commits(commit_id) for commit_id in active_commits] or [
            self.read_commits()
        ]

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        snapshot_df, *deltas = layers
        if deltas:
            changes = stack(
                layer.withColumn("_layer", lit(n)) for n, layer in enumerate(deltas)
            )
            unchanged_df = join_on(
                snapshot_df, changes, self.key, "left_anti", nulls_match=True
            )
            snapshot_df = unchanged_df.unionByName(self._newest(changes))
        return snapshot_df.filter(~col(DELETED))

    def _newest(self, layers: DataFrame) -> DataFrame:
        # A key has at most one row per layer, so ``compact_every`` bounds the window size.
        key_window = Window.partitionBy(xxhash64(*self.key), *self.key)
        with_age = layers.withColumn(
            "_age", F.max("_layer").over(key_window) - col("_layer")
        )
        return with_age.filter("_age = 0").drop("_layer", "_age")
