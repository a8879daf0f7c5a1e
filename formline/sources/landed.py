"""Load landed files as flat, typed tables. Types are declared, never inferred from the data.

No single file is assumed to represent a feed's schema. Files are grouped by schema, each group is validated and
cast separately, and the groups are unioned by column name.
"""

import re
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StructType,
)

from formline.functions.sql_text import quoted
from formline.operators.columns import require_columns, with_expressions
from formline.operators.reshape import flat_name, flat_schema, flatten, union_by_name
from formline.sources.csv_files import read_csv
from formline.sources.folders import Location
from formline.sources.json_lines import read_json_lines
from formline.sources.manifest import FileSet, resolve_feed_files, group_files_by_schema
from formline.sources.schemas import (
    SPARSE_KEYS,
    TEXT,
    conform_to_schema,
    struct,
    field_types,
)
from formline.sources.tables import create_empty_df

FORMATS = ("parquet", "json", "csv")

_SEASON_IN_NAME = re.compile(r"(?:^|[a-z][=_])(-?\d+)(?:\.|$)", re.IGNORECASE)
_FORMAT_IN_NAME = rf"\.({'|'.join(FORMATS)})l?(?:\.\w+)?$"


def read_landed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    seasons: Collection[int] | None = None,
    multi_line: bool = True,
    sparse_keys: Collection[str] = SPARSE_KEYS,
) -> DataFrame:
    """Load Parquet, JSON Lines or CSV as a flat table, failing if any file is missing a declared column.

    NaN becomes null. Undeclared fields from any file pass through, with their stored type for Parquet and as strings
    otherwise. An undeclared field in an array of structs becomes a separate array with the same element order.
    A JSON field, nested or not, counts as present if any line in the file has the key, even with a null value;
    `sparse_keys` are optional. In CSV, an empty field is null and `""` is an empty string. If no field contains a
    line break, disable `multi_line` to make large files splittable. `year=` partitions outside `seasons` are pruned.
    """
    files = resolve_feed_files(spark, path, seasons)
    if file_format == "parquet":
        dfs = _read_parquet_by_schema(files)
    elif file_format == "json":
        dfs = [read_json_lines(files, schema, sparse_keys)] if files.paths else []
    elif file_format == "csv":
        dfs = _read_csv_by_header(files, schema, multi_line)
    else:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return _filter_seasons(
        _union_with_type_widening(
            spark, [conform_to_schema(flatten(df), schema) for df in dfs], schema
        ),
        seasons,
    )


def read_drifted_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    seasons: Collection[int] | None = None,
) -> DataFrame:
    """Read Parquet files with schema drift, such as one file per season, and cast them to the flattened `schema`.

    Spark's schema merging fails on conflicts such as int vs. double or boolean, so each schema group
    is cast by column name instead. Missing columns are filled with null.
    """
    dfs = _read_parquet_by_schema(resolve_feed_files(spark, folder, seasons))
    typed_dfs = [_cast_by_name(flatten(df), flat_schema(schema)) for df in dfs]
    return _filter_seasons(_union_with_type_widening(spark, typed_dfs, schema), seasons)


def list_landed_seasons(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """Map each season to its paths, parsing names such as `2023`, `season=2023` or `fixtures_2023.csv`."""
    paths_by_season = defaultdict(list)
    for name in Location(spark, folder).names():
        if name.startswith(("_", ".")):
            continue
        if not (season_match := _SEASON_IN_NAME.search(name)):
            raise ValueError(f"{folder}/{name} is not named after a season")
        paths_by_season[int(season_match[1])].append(f"{folder}/{name}")
    return dict(paths_by_season)


def list_season_files(
    spark: SparkSession, folder: str, seasons: Collection[int] | None = None
) -> dict[str, FileSet]:
    """Group the files from `list_landed_seasons` by format, optionally filtered to `seasons`."""
    paths_by_season = list_landed_seasons(spark, folder)
    selected_paths = [
        path
        for season, paths in paths_by_season.items()
        if seasons is None or season in seasons
        for path in paths
    ]
    return (
        _group_by_format(
            FileSet(spark, selected_paths, {"recursiveFileLookup": "true"}), folder
        )
        if selected_paths
        else {}
    )


def read_season_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    required_columns: Collection[str],
    seasons: Collection[int] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read per-season files (see `list_landed_seasons`) in any mix of formats and schemas as the flattened `schema`.

    Files outside `seasons` are neither listed nor opened. The read fails if a Parquet or CSV file is missing any of
    the `required_columns`. Other missing columns are null, as are keys omitted from a JSON line.
    """
    readers = {
        "parquet": _read_parquet_by_schema,
        "csv": lambda files: _read_csv_by_header(files, schema, multi_line),
        "json": lambda files: [
            files.reader.json(files.paths, schema=schema, mode="FAILFAST")
        ],
    }
    files_by_format = list_season_files(spark, folder, seasons)
    dfs = [
        flatten(df)
        for file_format, files in files_by_format.items()
        for df in readers[file_format](files)
    ]
    for df in dfs:
        require_columns(df, required_columns)
    typed_dfs = [_cast_by_name(df, flat_schema(schema)) for df in dfs]
    return _filter_seasons(_union_with_type_widening(spark, typed_dfs, schema), seasons)


def _filter_seasons(df: DataFrame, seasons: Collection[int] | None) -> DataFrame:
    return df if seasons is None else df.filter(F.col("year").isin(list(seasons)))


def _union_with_type_widening(
    spark: SparkSession, dfs: list[DataFrame], schema: StructType
) -> DataFrame:
    """Union by name. If an undeclared column's types conflict, widen them if all numeric, otherwise cast to string."""
    types_by_column = defaultdict(set)
    for field in (
        field for df in dfs for field in df.schema if field.dataType != NullType()
    ):
        types_by_column[field.name].add(
            "number"
            if isinstance(field.dataType, NumericType)
            else field.dataType.simpleString()
        )

    def cast_conflicts_to_string(df: DataFrame) -> DataFrame:
        casts = {
            name: f"string({quoted(name)})"
            for name in df.columns
            if len(types_by_column[name]) > 1
        }
        return with_expressions(df, casts) if casts else df

    return (
        union_by_name(map(cast_conflicts_to_string, dfs))
        if dfs
        else create_empty_df(spark, flat_schema(schema))
    )


def _group_by_format(files: FileSet, folder: str) -> dict[str, FileSet]:
    """Group the entries of `folder` by file format, collecting entry names and extensions rather than every path."""
    relative_path = F.substr(
        "path", F.lit(len(Location(files.spark, folder).address()) + 2)
    )
    listing_df = files.load("binaryFile").coalesce(
        files.spark.sparkContext.defaultParallelism
    )
    formats_df = listing_df.groupBy(F.regexp_extract("path", _FORMAT_IN_NAME, 1)).agg(
        F.min("path"),
        F.collect_set(F.substring_index(relative_path, "/", 1)),
        F.collect_set(F.regexp_extract("path", _FORMAT_IN_NAME, 0)),
    )
    files_by_format = {}
    for file_format, sample_path, entries, extensions in sorted(formats_df.collect()):
        if not file_format:
            raise ValueError(
                f"{sample_path} is in none of the formats {', '.join(FORMATS)}"
            )
        options = files.options | {"pathGlobFilter": f"*{{{','.join(extensions)}}}"}
        files_by_format[file_format] = FileSet(
            files.spark, [f"{folder}/{entry}" for entry in sorted(entries)], options
        )
    return files_by_format


def _read_parquet_by_schema(files: FileSet) -> list[DataFrame]:
    return [
        group.reader.schema(files.spark.read.parquet(sample_path).schema).parquet(
            *group.paths
        )
        for group, sample_path in group_files_by_schema(files, "parquet")
    ]


def _read_csv_by_header(
    files: FileSet, schema: StructType, multi_line: bool
) -> list[DataFrame]:
    declared_types = field_types(flat_schema(schema))
    dfs = []
    dialect = {"null_as": "", "line_ending": None, "multi_line": multi_line}
    for group, sample_path in group_files_by_schema(files, "csv"):
        header = read_csv(files.spark, sample_path, **dialect).columns
        file_schema = struct(
            **{name: declared_types.get(flat_name([name]), TEXT) for name in header}
        )
        dfs.append(
            read_csv(files.spark, group.paths, file_schema, **dialect, **group.options)
        )
    return dfs


def _cast_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to `schema`, with null for missing columns. Fail the job rather than truncate a fraction to an integer."""
    source_types, columns = field_types(df.schema), []
    for name, data_type in field_types(schema).items():
        expr = quoted(name) if name in source_types else "NULL"
        if isinstance(source_types.get(name), FractionalType) and isinstance(
            data_type, IntegralType
        ):
            expr = f"IF({expr} % 1 <> 0, raise_error(concat('Not a whole number: ', {expr})), {expr})"
        columns.append(f"CAST({expr} AS {data_type.simpleString()}) AS {quoted(name)}")
    return df.selectExpr(*columns)
