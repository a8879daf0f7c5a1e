"""CSV I/O that round-trips strings, including quotes, commas, line breaks, surrounding whitespace and empty strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formline.functions.text import MISSING_TEXT
from formline.sources.folders import overwrite_writer

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a field equal to `nullValue` as null even when it is quoted. When nulls are written as empty fields,
# the reader is given this sentinel instead, which never occurs in a file, so that "" stays an empty string.
_NULL_SENTINEL = "\0null\0"


def write_csv(df: DataFrame, path: str, null_as: str = MISSING_TEXT) -> None:
    """Write a directory of CSV part files with headers, overwriting any previous export."""
    overwrite_writer(df, path).options(**_DIALECT, lineSep="\n", nullValue=null_as).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    null_as: str = MISSING_TEXT,
    line_ending: str | None = "\n",
    multi_line: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV files with headers. Without a schema, every column is a string.

    The read fails on a malformed row or on headers that differ between files. If `line_ending` is None,
    it is detected per file. Strings equal to a non-empty `null_as` are read as null. With `multi_line`,
    fields may contain line breaks, but files are not splittable, so each is read by a single task.
    """
    reader = spark.read.options(
        **_DIALECT,
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
        **options,
    )
    return reader.csv(
        path, schema=schema, nullValue=null_as or _NULL_SENTINEL, lineSep=line_ending
    )
