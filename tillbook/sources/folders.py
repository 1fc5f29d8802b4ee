"""Folder operations using the Hadoop FileSystem API, which supports any storage Spark can read."""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_METADATA_FILE = "_note.json"


@dataclass(frozen=True)
class Folder:
    """A folder on shared storage, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def pattern(self) -> str:
        """The path with glob metacharacters escaped, so that it matches literally."""
        return re.sub(r"([][{}*?\\])", r"\\\1", self.path)

    def absolute(self) -> "Folder":
        """Return this folder with a fully qualified path, including the scheme."""
        return Folder(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries that Spark does not treat as hidden."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        entries = self.file_system.listStatus(self.hadoop_path)
        # Fetch the listing as one string, since every call into the JVM is a round trip.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_of(self, names: set[str]) -> int:
        """Return the total size of the named entries in bytes.

        If multiple names cover all visible entries, the whole folder is measured in one call, which
        also counts hidden entries.
        """
        is_whole_folder = len(names) > 1 and names == set(self.names())
        paths = [self] if is_whole_folder else (self / name for name in names)
        return sum(
            self.file_system.getContentSummary(p.hadoop_path).getLength() for p in paths
        )

    def hidden_paths(self) -> list[str]:
        """Recursively list the entries that Spark treats as hidden, relative to this folder."""

        def glob_status(pattern: str) -> JavaObject:
            return (
                self.file_system.globStatus(Folder(self.spark, pattern).hadoop_path)
                or []
            )

        root, paths = self.absolute(), []
        level_pattern = root.pattern
        while len(glob_status(f"{level_pattern}/*")):
            paths += (
                entry.getPath().toString()
                for entry in glob_status(f"{level_pattern}/[_.]*")
            )
            level_pattern += "/*"
        return sorted(path.removeprefix(f"{root.path}/") for path in paths)

    def write_note(self, metadata: dict, name: str = _METADATA_FILE) -> None:
        """Write a small JSON metadata file to the folder, hidden from data readers by default."""
        stream = self.file_system.create((self / name).hadoop_path, False)
        try:
            stream.write(bytearray(json.dumps(metadata), "utf-8"))
        finally:
            stream.close()

    def read_note(self, name: str = _METADATA_FILE) -> dict:
        """Read the folder's JSON metadata file, or return an empty dict if there is none."""
        if not (self / name).exists():
            return {}
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def draft(self, prefix: str) -> "Draft":
        """Return a uniquely named staging subfolder."""
        return Draft(self.spark, (self / f"{prefix}-{uuid4().hex}").path)


class Draft(Folder):
    """A staging folder owned by this run. No other folders are ever renamed or deleted."""

    def rename_to(self, target: Folder) -> None:
        """Atomically rename this folder to ``target``, failing if the target exists."""
        if target.exists():
            raise FileExistsError(
                f"{target.path} exists; is another job writing this table?"
            )
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def discard(self) -> None:
        self.file_system.delete(self.hadoop_path, True)

    def discard_on_exit(self) -> None:
        self.file_system.deleteOnExit(self.hadoop_path)
