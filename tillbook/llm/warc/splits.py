"""Input partition planning for WARC archives: combine small files and split large ones.

A payload may itself be an archive, so scanning for record boundaries is unreliable. Instead, the
writer stores a sparse index of record offsets in a hidden sidecar file. Planning needs only file
names and sizes; each task rounds both ends of its byte range up to the next indexed offsets.
"""

import io
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyarrow import fs

from tillbook.llm.kernels.arrays import chunk_slices
from tillbook.llm.warc.records import CorruptArchiveError, Record, read_records
from tillbook.sources.direct import list_all_files, list_visible_files


class Split(NamedTuple):
    """A half-open byte range of a file."""

    path: str
    start: int
    stop: int
    file_size: int

    def records(self, filesystem: fs.FileSystem) -> Iterator[Record]:
        """Yield this split's records. Splits that partition a file yield each record once."""
        with io.BufferedReader(filesystem.open_input_file(self.path), 1 << 18) as file:
            is_whole_file = self.stop - self.start == self.file_size
            yield from (
                read_records(file)
                if is_whole_file
                else read_records(file, *self._ends(filesystem))
            )

    def _ends(self, filesystem: fs.FileSystem) -> list[int]:
        with filesystem.open_input_stream(offsets_path(self.path)) as index_file:
            offsets = [int(line) for line in index_file.read().split()]
        if offsets[:1] != [0] or offsets[-1] != self.file_size:
            raise CorruptArchiveError("the file does not match its list of offsets")
        return [
            offsets[bisect_left(offsets, bound)] for bound in (self.start, self.stop)
        ]


def plan_partitions(
    filesystem: fs.FileSystem, path: str, partition_bytes: int
) -> list[list[Split]]:
    """Group file splits into partitions of at most ``partition_bytes``.

    Files without an offset index cannot be split and may exceed the limit.
    """
    is_file = filesystem.get_file_info(path).is_file
    index_candidates = (
        [filesystem.get_file_info(offsets_path(path))]
        if is_file
        else list_all_files(filesystem, path)
    )
    existing_paths, splits = {
        file.path for file in index_candidates if file.is_file
    }, []
    for file in list_visible_files(filesystem, path):
        split_points = range(partition_bytes, file.size, partition_bytes)
        bounds = [
            0,
            *(split_points if offsets_path(file.path) in existing_paths else []),
            file.size,
        ]
        splits += (
            Split(file.path, *byte_range, file.size) for byte_range in pairwise(bounds)
        )
    sizes = (split.stop - split.start for split in splits)
    return [
        splits[partition_slice]
        for partition_slice in chunk_slices(sizes, partition_bytes)
    ]


def write_offsets(filesystem: fs.FileSystem, path: str, offsets: Sequence[int]) -> None:
    """Write the index of split offsets, from 0 to the file size, for the archive at ``path``."""
    with filesystem.open_output_stream(offsets_path(path)) as index_file:
        index_file.write("".join(f"{offset}\n" for offset in offsets).encode())


def offsets_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/_{name}.offsets"
