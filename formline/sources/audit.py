"""Report all schema drift between a feed's landed files and its declared schema, per file.

Readers fail on the first invalid file. The audit continues, so one run lists everything that must be fetched again.
Tasks read only the footer of a Parquet file and the header line of a CSV file. JSON is scanned once.
"""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
)

from formline.operators.joins import join_on
from formline.operators.json_keys import MALFORMED, ROOT, profile_keys
from formline.operators.reshape import flat_name, union_by_name
from formline.sources.csv_files import read_csv
from formline.sources.manifest import (
    FileSet,
    build_schema_manifest,
    first_file_per_schema,
    decoded_file_path,
)
from formline.sources.schemas import LONG, SPARSE_KEYS, TEXT, struct
from formline.sources.tables import create_empty_df, create_local_df
from formline.workspace import stage

FINDINGS_SCHEMA = struct(
    file=TEXT, path=TEXT, problem=TEXT, expected=TEXT, found=TEXT, n_values=LONG
)

UNREADABLE, _UNTYPED = "unreadable", "untyped"

_KINDS = {
    StructType: "object",
    ArrayType: "list",
    StringType: "text",
    IntegralType: "whole",
    FractionalType: "decimal",
    BooleanType: "flag",
    NullType: "null",
    TimestampNTZType: "timestamp",
}


def audit_files(
    files_by_format: Mapping[str, FileSet],
    schema: StructType,
    sparse_keys: Collection[str] = SPARSE_KEYS,
) -> DataFrame:
    """Return one `FINDINGS_SCHEMA` row per file, field path and problem. Requires at least one format.

    Declared fields are reported as `missing` or `other_type`, extra fields as `undeclared`, and corrupt files or JSON
    lines as `unreadable`. Only the outermost undeclared field is reported, and flattened names match their nested
    equivalents. For JSON, `n_values` counts the occurrences of the problem, and a key is not reported missing if it
    is in `sparse_keys` or if no line contains its parent object. Partition columns derived from directory names, such
    as `year=2023`, are not reported missing either. CSV column types are not checked.
    """
    spark = next(iter(files_by_format.values())).spark
    field_dfs = [
        (
            _json_fields(files)
            if file_format == "json"
            else _fields_from_file_schemas(files, file_format)
        ).withColumn("format", F.lit(file_format))
        for file_format, files in files_by_format.items()
        if files.paths
    ]
    if not field_dfs:
        return create_empty_df(spark, FINDINGS_SCHEMA)

    declared_fields = list(_walk_fields(schema))
    expected_kinds = F.create_map(
        *(
            F.lit(item)
            for _, path, kind in declared_fields
            for item in (flat_name([path]), kind)
        )
    )
    fields = union_by_name(field_dfs).withColumn(
        "expected", F.try_element_at(expected_kinds, _flatten_path("path"))
    )
    kind, expected = F.col("kind"), F.col("expected")
    is_widened = (kind == "whole") & (expected == "decimal")
    is_datetime_string = (
        (F.col("format") == "json")
        & (kind == "text")
        & expected.isin("date", "timestamp")
    )
    problem = (
        F.when(kind.isin(MALFORMED, UNREADABLE), UNREADABLE)
        .when(
            expected.isNull()
            & F.isnotnull(F.try_element_at(expected_kinds, _flatten_path("parent"))),
            "undeclared",
        )
        .when(
            (kind != expected)
            & ~(kind.isin("null", _UNTYPED) | is_widened | is_datetime_string),
            "other_type",
        )
    )
    mismatches = fields.withColumns({"problem": problem, "found": kind}).filter(
        F.isnotnull("problem")
    )
    partition_fields = [
        f"{ROOT}.{name}"
        for files in files_by_format.values()
        for name in _partition_columns(files)
    ]
    missing = _find_missing_fields(fields, declared_fields, sparse_keys).filter(
        ~F.col("path").isin(partition_fields)
    )
    return union_by_name([mismatches, missing]).select(*FINDINGS_SCHEMA.names)


def _partition_columns(files: FileSet) -> list[str]:
    return files.load("text").drop("value").columns if files.paths else []


def _flatten_path(path_column: str) -> Column:
    return F.translate(path_column, ".", "_")


def _walk_fields(
    data_type: DataType, path: str = ROOT, parent: str | None = None
) -> Iterator[tuple]:
    """Recursively yield (parent, path, kind) for a data type and all of its nested types."""
    matching_kinds = (
        kind for type_class, kind in _KINDS.items() if isinstance(data_type, type_class)
    )
    yield parent, path, next(matching_kinds, data_type.simpleString())
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_fields(field.dataType, f"{path}.{field.name}", path)
    elif isinstance(data_type, ArrayType):
        yield from _walk_fields(data_type.elementType, f"{path}[]", path)


def _json_fields(files: FileSet) -> DataFrame:
    """Profile the JSON keys of each file.

    The reader accepts NaN and infinities as numbers, quoted or not, so they are replaced with null first.
    """
    non_finite_pattern = r'(?<=[^\\]":)\s*("?)(?:NaN|-?Infinity)\1(?=\s*[,}])'
    lines = files.load("text").filter(r"value RLIKE r'\S'")
    lines = lines.select(
        decoded_file_path().alias("file"),
        F.regexp_replace("value", non_finite_pattern, "null").alias("value"),
    )
    return profile_keys(lines, "value", ["file"])


def _fields_from_file_schemas(files: FileSet, file_format: str) -> DataFrame:
    """List each file's fields by reading one sample file per distinct schema and joining back to the manifest."""

    def read_fields(sample_file: str) -> Iterator[tuple]:
        if file_format == "parquet":
            return _walk_fields(files.spark.read.parquet(sample_file).schema)
        header_schema = read_csv(files.spark, sample_file, line_ending=None).schema
        return (
            (parent, path, _UNTYPED) for parent, path, _ in _walk_fields(header_schema)
        )

    manifest = stage(build_schema_manifest(files, file_format))
    sample_files = first_file_per_schema(manifest.dropna())
    rows = [
        (schema_key, *field)
        for schema_key, sample_file in sample_files.items()
        for field in read_fields(sample_file)
    ]
    rows.append((None, None, ROOT, UNREADABLE))
    fields = create_local_df(
        files.spark, rows, "layout string, parent string, path string, kind string"
    )
    schema_hash = F.sha1("layout").alias("layout")
    file_schemas = manifest.select(F.col("path").alias("file"), schema_hash)
    fields = fields.withColumn("layout", schema_hash)
    return join_on(file_schemas, fields, ["layout"]).withColumn(
        "n_values", F.lit(None).cast(LONG)
    )


def _find_missing_fields(
    fields: DataFrame, declared_fields: list[tuple], sparse_keys: Collection[str]
) -> DataFrame:
    """Return the required fields missing from each file.

    Only declared paths are collected per file, so the schema bounds the size of each array.
    """
    known_fields = fields.filter(
        F.isnotnull("expected") & ~F.col("kind").isin(MALFORMED, UNREADABLE)
    )
    paths_by_file = known_fields.groupBy("file", "format").agg(
        F.collect_set(_flatten_path("path")).alias("present"),
        F.collect_set(F.when(F.col("kind") == "object", _flatten_path("path"))).alias(
            "objects"
        ),
    )
    expected_fields = F.array(
        *(
            F.struct(*map(F.lit, field))
            for field in declared_fields[1:]
            if not field[1].endswith("[]")
        )
    )
    expected_paths = paths_by_file.select(
        "*", F.inline(expected_fields).alias("parent", "path", "expected")
    )
    has_parent = F.array_contains("objects", _flatten_path("parent"))
    is_sparse = _flatten_path("path").isin(
        [flat_name([ROOT, name]) for name in sparse_keys]
    )
    is_column = (F.col("expected") != "object") & (
        has_parent | ~F.col("path").contains("[]")
    )
    is_required = F.when(F.col("format") == "json", has_parent & ~is_sparse).otherwise(
        is_column
    )
    missing = expected_paths.filter(
        is_required & ~F.array_contains("present", _flatten_path("path"))
    )
    return missing.select("file", "path", F.lit("missing").alias("problem"), "expected")
