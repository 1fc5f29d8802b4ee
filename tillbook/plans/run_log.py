"""Run log that records each update's outcome, so readers can tell if the datasets are safe to use.

An update writes one entry at the start, with every dataset unfinished, and another at the end.
Entries are atomic and immutable, so an interrupted update is never reported as successful.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    explode,
    map_keys,
    sort_array,
    when,
)

from tillbook.plans.integrity import INTEGRITY_DATASET
from tillbook.plans.warehouse import DATASETS
from tillbook.sources.folders import Folder

UPDATED = "updated"
FAILED = "failed"
SKIPPED = "skipped"
UNFINISHED = "unfinished"

_ENTRY = "entry.json"
_COUNTS = "map<string,bigint>"
_ENTRY_SCHEMA = (
    "update_no int, ended boolean, logged_at timestamp,"
    f" outcomes map<string,struct<status:string,violations:{_COUNTS}>>, failed_checks {_COUNTS}"
)


@dataclass(frozen=True)
class Outcome:
    """The update result for one dataset. ``violations`` maps each failed rule to its row count."""

    status: str
    violations: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class RefreshReport:
    """The outcomes of all 13 datasets and the violation counts of failed integrity checks.

    ``ignored_files`` were not read because their names begin with ``_`` or ``.``.
    """

    outcomes: Mapping[str, Outcome]
    failed_checks: Mapping[str, int] = field(default_factory=dict)
    ignored_files: Sequence[str] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return all(outcome.status == UPDATED for outcome in self.outcomes.values())

    def __str__(self) -> str:
        lines = [f"update {'succeeded' if self.succeeded else 'failed'}"]
        for dataset, outcome in self.outcomes.items():
            counts = dict(outcome.violations)
            if dataset == INTEGRITY_DATASET:
                counts |= self.failed_checks
            details = ", ".join(f"{name}={count}" for name, count in counts.items())
            lines.append(f"  {dataset:<24} {outcome.status:<8} {details}".rstrip())
        lines += (
            f"  ignored because of its name: {path}" for path in self.ignored_files
        )
        return "\n".join(lines)


class RunLog:
    """A storage folder's update history, numbered from 1. A full refresh does not reset it."""

    def __init__(self, storage: Folder):
        self.folder = storage / "run_log"

    def start(self) -> int:
        """Log the start of an update and return its number."""
        names = self.folder.names()
        update_no = int(names[-1].partition("-")[0]) + 1 if names else 1
        self._add(
            update_no,
            RefreshReport(dict.fromkeys(DATASETS, Outcome(UNFINISHED))),
            ended=False,
        )
        return update_no

    def finish(self, update_no: int, report: RefreshReport) -> None:
        self._add(update_no, report, ended=True)

    def last(self) -> RefreshReport | None:
        """Return the latest update's report, finished or not, or None if the log is empty."""
        if not (names := self.folder.names()):
            return None
        entry = (self.folder / names[-1]).read_note(_ENTRY)
        outcomes = {
            dataset: Outcome(**outcome)
            for dataset, outcome in entry["outcomes"].items()
        }
        return RefreshReport(outcomes, entry["failed_checks"], entry["ignored_files"])

    def read(self) -> DataFrame:
        """Return the ``outcome`` and any failure reasons per ``update_no`` and ``dataset``.

        ``content_update_no`` is the update whose data was visible to readers afterwards.
        ``last_good_update_no`` is the latest update up to that point that updated every dataset.
        """
        paths = [self.folder.pattern] if self.folder.exists() else []
        reader = self.folder.spark.read.schema(_ENTRY_SCHEMA)
        entries = reader.json(paths, recursiveFileLookup=True)
        # Window partitions are small: 26 rows by update, or one row per update by dataset.
        by_update = Window.partitionBy("update_no")
        by_dataset = Window.partitionBy("dataset").orderBy("update_no")
        update_no = col("update_no")
        is_updated = col("result.status") == UPDATED
        is_integrity = col("dataset") == INTEGRITY_DATASET
        reasons = when(is_integrity, col("failed_checks")).otherwise(
            col("result.violations")
        )
        return (
            entries.withColumn("has_ended", F.max("ended").over(by_update))
            .filter("ended = has_ended")
            .select("*", explode("outcomes").alias("dataset", "result"))
            .withColumn("succeeded", bool_and(is_updated).over(by_update))
            .select(
                update_no,
                "dataset",
                col("result.status").alias("outcome"),
                array_join(sort_array(map_keys(reasons)), ",").alias("reasons"),
                F.max(when(is_updated, update_no))
                .over(by_dataset)
                .alias("content_update_no"),
                col("succeeded").alias("update_succeeded"),
                F.max(when(col("succeeded"), update_no))
                .over(by_dataset)
                .alias("last_good_update_no"),
                "logged_at",
            )
        )

    def _add(self, update_no: int, report: RefreshReport, ended: bool) -> None:
        entry = {
            "update_no": update_no,
            "ended": ended,
            "logged_at": datetime.now(UTC).isoformat(),
        }
        staging_dir = (self.folder / "_drafts").draft("entry")
        staging_dir.write_note(entry | asdict(report), _ENTRY)
        staging_dir.rename_to(
            self.folder / f"{update_no:08d}-{'ended' if ended else 'began'}"
        )
