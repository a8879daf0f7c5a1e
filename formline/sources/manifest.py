"""Group a feed's files by schema, inspecting them on the executors.

Tasks read only the Parquet footer or CSV header. The driver collects just the distinct schemas and, if there are
several, the directories containing each. Individual file paths are collected only for directories with mixed schemas.
"""

import logging
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from formline.operators.joins import join_on
from formline.sources.folders import Location
from formline.workspace import Scratch

log = logging.getLogger(__name__)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_URI_PATTERN = re.compile(r"([\w+.-]+):(?://([^/]*))?(/.*)", re.DOTALL)

# Matches the first non-blank line, allowing line breaks inside quotes.
_HEADER_PATTERN = re.compile(rb'[\r\n]*+((?:"[^"]*+"|[^"\r\n]++)*+)[\r\n]')
_HEADER_BYTES = 2**13
_HADOOP_ONLY_CODECS = (".deflate", ".snappy", ".lz4")

_MANIFEST_SCHEMA = "path string, layout string"


@dataclass(frozen=True)
class FileSet:
    """Input paths, the reader options for file discovery, and the seasons used to prune `year=` partitions."""

    spark: SparkSession
    paths: list[str]
    options: dict[str, str] = field(default_factory=dict)
    seasons: Collection[int] | None = None

    @property
    def reader(self) -> DataFrameReader:
        return self.spark.read.options(**self.options)

    def load(self, file_format: str, **options: str) -> DataFrame:
        """Load the files using a format with no `year` data column, so the season filter only prunes partitions."""
        df = self.reader.load(self.paths, file_format, **options)
        should_filter = self.seasons is not None and "year" in df.columns
        return (
            df.filter(F.col("year").isin(list(self.seasons))) if should_filter else df
        )


class SchemaGroup(NamedTuple):
    """Files that share a schema, and the path of one sample file."""

    files: FileSet
    example: str


def resolve_feed_files(
    spark: SparkSession, path: str, seasons: Collection[int] | None = None
) -> FileSet:
    """Resolve a feed's path to a `FileSet`, pruning `year=` partitions outside `seasons` before listing files."""
    partition_dirs = [] if seasons is None else Location(spark, path).names("year=*")
    if not partition_dirs:
        return FileSet(spark, [path], seasons=seasons)
    selected_dirs = {f"year={season}" for season in seasons}
    return FileSet(
        spark,
        [f"{path}/{name}" for name in partition_dirs if name in selected_dirs],
        {"basePath": path},
        seasons,
    )


def group_files_by_schema(files: FileSet, file_format: str) -> list[SchemaGroup]:
    """Group Parquet or CSV files by schema, ordered by each group's first file path."""
    if not files.paths:
        return []
    if (
        len(files.paths) == 1
        and not files.options
        and Location(files.spark, files.paths[0]).is_file()
    ):
        return [SchemaGroup(files, files.paths[0])]

    with Scratch(files.spark) as scratch:
        manifest_df = scratch.stage(
            _manifest_from_range_reads(files, file_format, _read_file_schema)
        )
        if None in (sample_paths := first_file_per_schema(manifest_df)):
            log.warning(
                "Tasks cannot read a part of %s, so its feed is read in full to check it",
                sample_paths[None],
            )
            manifest_df = scratch.stage(_manifest_from_full_reads(files, file_format))
            sample_paths = first_file_per_schema(manifest_df)
        if len(sample_paths) < 2:
            return [
                SchemaGroup(files, sample_path) for sample_path in sample_paths.values()
            ]
        paths_by_schema = _paths_by_schema(manifest_df, files)

    # Disable recursive lookup so each directory covers only the files directly inside it.
    options = (files.options or {"basePath": files.paths[0]}) | {
        "recursiveFileLookup": "false"
    }
    return [
        SchemaGroup(
            FileSet(
                files.spark, sorted(map(_escape_glob, paths_by_schema[schema])), options
            ),
            sample_path,
        )
        for schema, sample_path in sorted(
            sample_paths.items(), key=lambda entry: entry[1]
        )
    ]


def build_schema_manifest(files: FileSet, file_format: str) -> DataFrame:
    """Return each Parquet or CSV file's `path` and schema (`layout`, null if corrupt or unreadable by Arrow)."""

    def try_read_schema(*args) -> str | None:
        try:
            return _read_file_schema(*args)
        except (OSError, pa.ArrowException):
            return None

    return _manifest_from_range_reads(files, file_format, try_read_schema)


def first_file_per_schema(manifest_df: DataFrame) -> dict[str | None, str]:
    """Map each schema to its first file's glob-escaped path. Skip blank files, which have no schema or rows."""
    first_files_df = (
        manifest_df.filter("NOT layout <=> ''").groupBy("layout").agg(F.min("path"))
    )
    return {schema: _escape_glob(path) for schema, path in first_files_df.collect()}


def decoded_file_path() -> Column:
    """Return each row's source file path, URL-decoded to match file listings."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def read_header(stream: pa.NativeFile) -> str:
    """Read the header line of a CSV file without reading far past it."""
    buffer = b""
    while not (header_match := _HEADER_PATTERN.match(buffer)) and (
        chunk := stream.read(max(len(buffer), _HEADER_BYTES))
    ):
        buffer += chunk
    return (header_match[1] if header_match else buffer.strip(b"\r\n")).decode(
        errors="replace"
    )


def read_footer(file: pa.NativeFile) -> str:
    """Return the schema in a Parquet file's footer as a string."""
    schema = pq.read_metadata(file).schema
    return "; ".join(
        f"{c.path} {c.physical_type} {c.logical_type} {c.max_definition_level}"
        for c in schema
    )


def _manifest_from_range_reads(
    files: FileSet, file_format: str, read_schema: Callable
) -> DataFrame:
    """Return each file's schema, or null if Arrow cannot open it. Listing the paths does not read file contents."""

    def extract_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stores = {}
        for batch in batches:
            try:
                yield _to_manifest_batch(
                    batch, "path", lambda path: read_schema(path, file_format, stores)
                )
            except (OSError, pa.ArrowException):
                yield _to_manifest_batch(batch, "path", lambda path: None)
                return

    listing_df = (
        files.load("binaryFile")
        .select("path")
        .coalesce(files.spark.sparkContext.defaultParallelism)
    )
    return listing_df.mapInArrow(extract_schemas, _MANIFEST_SCHEMA)


def _read_file_schema(
    path: str, file_format: str, stores: dict[str, tuple[FileSystem, str]]
) -> str | None:
    scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups("")
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in stores:
        stores[base_uri] = FileSystem.from_uri(base_uri)
    fs, root = stores[base_uri]
    if file_format == "parquet":
        with fs.open_input_file(root.rstrip("/") + uri_path) as file:
            return read_footer(file)
    if path.endswith(_HADOOP_ONLY_CODECS):
        return None
    with fs.open_input_stream(root.rstrip("/") + uri_path) as stream:
        return read_header(stream)


def _manifest_from_full_reads(files: FileSet, file_format: str) -> DataFrame:
    """Build the manifest with Spark's own readers, which support any file system but not range reads."""
    if file_format == "csv":
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        ).alias("place")
        lines_df = (
            files.load("text")
            .filter("value != ''")
            .select(decoded_file_path().alias("path"), "value", position)
        )
        return lines_df.groupBy("path").agg(F.min_by("value", "place").alias("layout"))

    def extract_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_manifest_batch(
                batch, "footer", lambda footer: read_footer(pa.BufferReader(footer))
            )
            for batch in batches
        )

    # A Parquet file ends with the footer, a 4-byte little-endian footer length, and a 4-byte magic number.
    footer_length = F.conv(
        F.hex(
            F.concat(*(F.substring("content", -offset, 1) for offset in range(5, 9)))
        ),
        16,
        10,
    ).cast("long")
    footer = F.substr("content", -F.least(footer_length + 8, "length").cast("int"))
    return (
        files.load("binaryFile")
        .select("path", footer.alias("footer"))
        .mapInArrow(extract_schemas, _MANIFEST_SCHEMA)
    )


def _to_manifest_batch(
    batch: pa.RecordBatch, column: str, read_schema: Callable
) -> pa.RecordBatch:
    schemas = pa.array(
        [read_schema(value) for value in batch[column].to_pylist()], pa.string()
    )
    return pa.record_batch([batch["path"], schemas], ["path", "layout"])


def _paths_by_schema(manifest_df: DataFrame, files: FileSet) -> dict[str, list[str]]:
    """Map each schema to its directories, or to files where a directory has mixed schemas or explicit file inputs."""
    listing_df = manifest_df.withColumn(
        "folder", F.regexp_replace("path", r"/[^/]*\z", "")
    )
    is_explicit_path = F.col("path").isin(
        [Location(files.spark, path).address() for path in files.paths]
    )
    can_read_whole_dir = (F.min("layout") == F.max("layout")) & ~F.bool_or(
        is_explicit_path
    )
    flagged_df = join_on(
        listing_df,
        listing_df.groupBy("folder").agg(can_read_whole_dir.alias("is_whole")),
        ["folder"],
    )
    read_path = F.when(F.col("is_whole"), F.col("folder")).otherwise(F.col("path"))
    return dict(flagged_df.groupBy("layout").agg(F.collect_set(read_path)).collect())


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
