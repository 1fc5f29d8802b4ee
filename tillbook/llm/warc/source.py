"""The ``warc`` data source: ``read_warc`` and ``write_warc``."""

import json
import operator
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.warc.records import CorruptArchiveError, Record, compress_record
from tillbook.llm.warc.splits import Split, offsets_path, plan_partitions, write_offsets
from tillbook.sources.direct import file_system
from tillbook.sources.folders import Folder

# Maps each header column to its standard WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "long",
    "headers": "map<string,string>",
    "file": "string",
    "payload": "binary",
}

_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1 << 10
_SPLIT_BYTES = 1 << 20
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
    more_headers: Mapping[str, str] | None = None,
    **options: int,
) -> DataFrame:
    """Read the plain or gzipped WARC files at or under ``path``, one row per record.

    Predicates in ``where`` on header columns and ``content_length`` are pushed down and evaluated
    before the payload is read. Payloads are decoded only if requested in ``columns``. Pushdown
    requires ``spark.sql.python.filterPushdown.enabled``, which this function enables.

    Missing headers are null. The ``headers`` column holds all headers, keyed by lowercase name.
    ``more_headers`` defines additional header columns, e.g. ``{"ip": "WARC-IP-Address"}``.

    Each task reads about ``partition_bytes``: several small files, or a split of a large file
    written by ``write_warc``. Other files are not splittable. A corrupt file fails the read with
    an error that includes its path.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    extra_headers = dict(more_headers or {})
    if conflicts := sorted(extra_headers.keys() & COLUMN_TYPES.keys()):
        raise ValueError(f"every archive has the columns {conflicts} already")
    fields = dict.fromkeys(
        [*HEADER_COLUMNS, *extra_headers, "content_length", *columns]
    )
    types = COLUMN_TYPES | dict.fromkeys(extra_headers, "string")
    reader = spark.read.format("warc").schema(
        ", ".join(f"{name} {types[name]}" for name in fields)
    )
    reader = reader.options(more_headers=json.dumps(extra_headers), **options)
    records = reader.load(Folder(spark, path).absolute().path).where(where)
    # Spark 4.1 reuses one reader per loaded DataFrame, so a filter pushed down for one query would
    # also drop rows from another. This always-true predicate blocks pushdown of later filters.
    return records.where(spark_partition_id() >= 0).select(*columns)


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append WARC files of about ``file_bytes`` to ``path``, gzipped per record at ``level``.

    Each row supplies a binary ``block`` and, optionally, header columns and additional ``headers``.
    Null headers are omitted. Files stay hidden until all tasks succeed, so executor loss cannot
    drop or duplicate records. Split offsets are indexed about every ``split_bytes``.
    """
    records.sparkSession.dataSource.register(WarcSource)
    location = Folder(records.sparkSession, path).absolute().path
    records.write.format("warc").mode("append").options(**options).save(location)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 32 << 20))
        headers = HEADER_COLUMNS | json.loads(self.options.get("more_headers", "{}"))
        return WarcReader(self.options["path"], schema, headers, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to")
        file_bytes = int(self.options.get("file_bytes", 1 << 30))
        level = int(self.options.get("level", 3))
        split_bytes = int(self.options.get("split_bytes", _SPLIT_BYTES))
        return WarcWriter(self.options["path"], file_bytes, level, split_bytes)


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        location: str,
        schema: StructType,
        headers: Mapping[str, str],
        partition_bytes: int,
    ):
        self.location = location
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.headers = {column: name.lower() for column, name in headers.items()}
        self.filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        pushdown_columns = [*self.headers, "content_length"]
        self.filters = [f for f in filters if _is_supported_filter(f, pushdown_columns)]
        return [f for f in filters if not _is_supported_filter(f, pushdown_columns)]

    def partitions(self) -> list[datasource.InputPartition]:
        split_groups = plan_partitions(
            *file_system(self.location), self.partition_bytes
        )
        # Use plain tuples to avoid serializing a copy of the reader code with every partition.
        return [
            datasource.InputPartition([*map(tuple, splits)])
            for splits in split_groups or [[]]
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._rows(Split(*split)) for split in partition.value
        ):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, split: Split) -> Iterator[dict]:
        filesystem, _ = file_system(self.location)
        include_payload = "payload" in self.schema.names
        try:
            for record in split.records(filesystem):
                row = self._header_columns(record) | {"file": split.path}
                if all(_evaluate_filter(f, row) for f in self.filters):
                    yield (
                        row | {"payload": record.payload()} if include_payload else row
                    )
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{split.path}: {error}") from error

    def _header_columns(self, record: Record) -> dict:
        row = {
            column: record.headers.get(name) for column, name in self.headers.items()
        }
        return row | {"content_length": record.length, "headers": record.headers}


def _is_supported_filter(
    predicate: datasource.Filter, columns: Collection[str]
) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_supported_filter(predicate.child, columns)
    is_supported = isinstance(
        predicate, (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    )
    return is_supported and ".".join(predicate.attribute) in columns


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null is null."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(
        self,
        location: str,
        file_bytes: int,
        level: int,
        split_bytes: int = _SPLIT_BYTES,
    ):
        self.location, self.level = location, level
        self.file_bytes = file_bytes
        self.split_bytes = split_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, folder = file_system(self.location)
        filesystem.create_dir(folder)
        members, names = self._members(iterator), []
        for first_member in members:
            names.append(f"part-{uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{folder}/.{names[-1]}", None, 1 << 20
            ) as file:
                offsets = self._fill(file, chain([first_member], members))
            write_offsets(filesystem, f"{folder}/{names[-1]}", offsets)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, folder = file_system(self.location)
        filesystem.create_dir(folder)
        for name in _written_file_names(messages):
            filesystem.move(f"{folder}/.{name}", f"{folder}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, folder = file_system(self.location)
        for name in _written_file_names(messages):
            filesystem.delete_file(f"{folder}/.{name}")
            filesystem.delete_file(offsets_path(f"{folder}/{name}"))

    def _fill(self, file: pa.NativeFile, members: Iterator[bytes]) -> list[int]:
        """Write gzip members until the file reaches its target size; return its split offsets."""
        offsets, bytes_written = [0], 0
        for member in members:
            if bytes_written >= offsets[-1] + self.split_bytes:
                offsets.append(bytes_written)
            bytes_written += file.write(member)
            if bytes_written >= self.file_bytes:
                break
        return [*offsets, bytes_written]

    def _members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            header_items = [
                (name, row.get(column)) for column, name in HEADER_COLUMNS.items()
            ]
            header_items += row.get("headers") or []
            headers = {name: value for name, value in header_items if value is not None}
            yield compress_record(headers, row["block"] or b"", self.level)


def _written_file_names(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]
