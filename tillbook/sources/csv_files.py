"""Readers for the landing folder: one subfolder of CSV files per entity, each file with a header.

Spark's CSV reader maps fields by position, so an export with reordered columns would silently swap
values. Files are instead read as lines of text, which keeps large files splittable. One pass finds
each file's header; a second maps every record to the declared columns by name.
"""

from collections.abc import Iterable
from functools import cache

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    current_timestamp,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    url_decode,
    when,
)

from tillbook.entities import RESCUED_DATA_COLUMN, Entity
from tillbook.functions.csv_text import strip_bom_and_cr, is_blank, split_fields
from tillbook.operators.keys import join_on
from tillbook.session import literal_rows
from tillbook.sources.direct import (
    list_all_files,
    file_system,
    read_first_non_blank_line,
)
from tillbook.sources.folders import Folder
from tillbook.sources.raw import file_stream_options


def landing_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve the landing folder. It must exist, so that a typo is not mistaken for empty input."""
    folder = Folder(spark, path).absolute()
    if not folder.exists():
        raise FileNotFoundError(f"the source folder {folder.path} does not exist")
    return folder


def stream_lines(folder: Folder, files_per_batch: int) -> DataFrame:
    """Stream the lines of each file that arrives in a folder."""
    reader = folder.spark.readStream.options(**file_stream_options(files_per_batch))
    return _with_file_metadata(reader.text(folder.path, lineSep="\n"))


def list_landed_files(folder: Folder, source: Folder) -> DataFrame:
    """List ``(path, source_file)`` for each file a stream would discover, without opening it."""
    paths = [folder.pattern] if folder.exists() else []
    files_df = folder.spark.read.format("binaryFile").load(
        paths, recursiveFileLookup=True
    )
    return files_df.select("path", _relative_path(source, col("_metadata.file_path")))


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the given files as lines of text."""
    return _with_file_metadata(
        spark.read.text([Folder(spark, path).pattern for path in paths], lineSep="\n")
    )


def read_headers(source: Folder, subfolders: Iterable[str]) -> DataFrame:
    """Return ``(source_file, header)`` for every file in the subfolders, including hidden files.

    Executors read each file only as far as its first non-blank line.
    """
    location = source.absolute().path
    filesystem, root = file_system(location)
    root = root.rstrip("/") + "/"
    existing_folders = (name for name in subfolders if (source / name).exists())
    files = (
        file
        for name in existing_folders
        for file in list_all_files(filesystem, root + name)
    )
    paths_df = literal_rows(
        source.spark, ([f.path.removeprefix(root)] for f in files), "path string"
    )

    @arrow_udf("binary")
    def read_first_lines(paths: pyarrow.Array) -> pyarrow.Array:
        filesystem, _ = file_system(location)
        lines = [
            read_first_non_blank_line(filesystem, root + path)
            for path in paths.to_pylist()
        ]
        return pyarrow.array(lines, pyarrow.binary())

    repartitioned = paths_df.repartition(source.spark.sparkContext.defaultParallelism)
    # Mark the UDF nondeterministic so Spark does not reread a file for each reference to "line".
    headers = repartitioned.withColumn(
        "line", read_first_lines.asNondeterministic()("path").cast("string")
    )
    headers = headers.withColumn("line", strip_bom_and_cr(col("line")))
    return headers.select("path", coalesce(_fields(), array())).toDF(
        "source_file", "header"
    )


def file_headers(lines: DataFrame, source: Folder) -> DataFrame:
    """Return each file's path relative to ``source`` and the header on its first non-blank line."""
    first_line = F.min(when(_is_non_blank(), struct("split_start", "line_id", "line")))
    # Adding an object aggregate (here an empty list) makes Spark use ObjectHashAggregate for each
    # file's running minimum. With the minimum alone, it would sort all lines.
    empty_header = collect_list(lit(None).cast("string"))
    return (
        _with_line_id(lines)
        .groupBy("file_uri")
        .agg(first_line.alias("first"), empty_header.alias("no_names"))
        .select("file_uri", "first.*", "no_names")
        .select(
            "file_uri",
            _relative_path(source, col("file_uri")),
            coalesce(_fields(), "no_names").alias("header"),
            col("line_id").alias("header_line_id"),
        )
    )


def parse_records(lines: DataFrame, headers: DataFrame, entity: Entity) -> DataFrame:
    """Parse the lines of one micro-batch into the entity's Bronze schema.

    ``headers`` must come from the same batch, because only the line id within the batch
    distinguishes a header from a record with the same text.
    """
    return (
        join_on(
            _with_line_id(lines),
            headers.withColumn("places", _column_positions(entity)),
            "file_uri",
        )
        .filter(expr("line_id != header_line_id") & _is_non_blank())
        .withColumn("fields", _fields())
        .select(*_bronze_columns(entity))
    )


# Cache the next four expressions: every batch needs them, and building them takes many JVM calls.
@cache
def _is_non_blank() -> Column:
    return ~is_blank(col("line"))


@cache
def _fields() -> Column:
    return split_fields(col("line"))


@cache
def _column_positions(entity: Entity) -> Column:
    """Return the zero-based header position of each declared column, or -1 if it is missing."""
    return array(
        *(array_position("header", name).cast("int") - 1 for name in entity.fields)
    )


@cache
def _bronze_columns(entity: Entity) -> tuple[Column, ...]:
    line, fields, header, positions = map(col, ("line", "fields", "header", "places"))
    return (
        *(
            nullif(get(fields, positions[index]), lit("")).alias(name)
            for index, name in enumerate(entity.fields)
        ),
        _rescued_data(line, fields, header, positions).alias(RESCUED_DATA_COLUMN),
        col("source_file"),
        current_timestamp().alias("ingested_at"),
    )


def _rescued_data(
    line: Column, fields: Column, header: Column, positions: Column
) -> Column:
    """Return data that does not match the schema as a JSON object, or null if there is none.

    An undeclared field is keyed by its header name, and a field beyond the header by ``_c`` plus
    its position. A record with the wrong field count is also stored in full under ``_record``.
    """

    def to_json_member(name: Column, value: Column) -> Column:
        # Members are concatenated as text, because a map would raise an error on duplicate keys.
        return btrim(to_json(create_map(name, value)), lit("{}"))

    def rescue_field(value: Column, index: Column) -> Column:
        name = coalesce(get(header, index), concat(lit("_c"), index))
        return when(
            ~array_contains(positions, index) & (value != ""),
            to_json_member(name, value),
        )

    field_count_mismatch = size(fields) != size(header)
    header_matches_schema = (size(header) == size(positions)) & (
        array_min(positions) >= 0
    )
    members = concat_ws(
        ",",
        transform(fields, rescue_field),
        when(field_count_mismatch, to_json_member(lit("_record"), line)),
    )
    payload = concat(lit("{"), nullif(members, lit("")), lit("}"))
    return when(field_count_mismatch | ~header_matches_schema, payload)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_block_start").alias("split_start"),
        strip_bom_and_cr(col("value")).alias("line"),
    )


def _with_line_id(lines: DataFrame) -> DataFrame:
    # Lines come directly from a file scan, so their ids are deterministic across task retries.
    return lines.withColumn("line_id", monotonically_increasing_id())


def _relative_path(root: Folder, uri: Column) -> Column:
    encoded_path = regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    prefix = root.absolute().hadoop_path.toUri().getPath().rstrip("/") + "/"
    return substr(path, lit(len(prefix) + 1)).alias("source_file")
