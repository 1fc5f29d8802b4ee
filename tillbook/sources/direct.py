"""Shared storage access for Python tasks, which have no Hadoop client of their own."""

import io
import re
import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLANK_LINE = re.compile(rb"(\xef\xbb\xbf)? *\r*\n?")


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location (not percent-encoded) to a PyArrow file system and path."""
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    if "://" in location:
        return fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
        )
    return fs.LocalFileSystem(), location


def list_all_files(filesystem: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    """List the files at or below a path, sorted by path and excluding Hadoop checksum files."""
    if (root := filesystem.get_file_info(path)).is_file:
        return [root]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    files = (
        e for e in entries if e.is_file and not re.fullmatch(r"\..+\.crc", e.base_name)
    )
    return sorted(files, key=lambda file: file.path)


def list_visible_files(filesystem: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    """List the files from ``list_all_files`` that Spark does not treat as hidden."""
    files = list_all_files(filesystem, path)
    return [
        file
        for file in files
        if not re.search("(^|/)[_.]", file.path.removeprefix(path))
    ]


def read_first_non_blank_line(filesystem: fs.FileSystem, path: str) -> bytes | None:
    """Return a file's first non-blank line without reading the rest, even if it is compressed."""
    with io.BufferedReader(filesystem.open_input_stream(path)) as reader:
        non_blank_lines = (
            line.removesuffix(b"\n")
            for line in reader
            if not _BLANK_LINE.fullmatch(line)
        )
        return next(non_blank_lines, None)
