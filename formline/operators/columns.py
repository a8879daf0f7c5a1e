"""Select, rename and transform columns. An unknown column name raises an error instead of being silently ignored."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from formline.functions.sql_text import nan_as_null, quoted


class SchemaError(ValueError):
    """Raised when a column is missing, has the wrong type or would be duplicated."""


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise `SchemaError` if any of the given columns is missing."""
    existing = set(rows.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise `SchemaError` on duplicate names, ignoring case as Spark does."""
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise SchemaError(f"Column names collide: {', '.join(duplicates)}")


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order."""
    require_columns(rows, names)
    return rows.selectExpr(*map(quoted, names))


def select_as(rows: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Select and alias columns; `sources` maps each alias to its source column."""
    require_columns(rows, sources.values())
    return rows.selectExpr(
        *(f"{quoted(source)} AS {quoted(name)}" for name, source in sources.items())
    )


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, preserving their order; `new_names` maps each current name to its new one."""
    require_columns(rows, new_names)
    names = [new_names.get(name, name) for name in rows.columns]
    require_distinct_names(names)
    return rows.toDF(*names)


def with_literal_column(rows: DataFrame, name: str, value: object) -> DataFrame:
    """Add a constant column, typically to identify each row's source after a union."""
    return rows.withColumn(name, F.lit(value))


def with_expressions(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns and append new ones, like `withColumns` but with SQL expression strings."""
    select_exprs = {name: quoted(name) for name in rows.columns}
    select_exprs.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return rows.selectExpr(*select_exprs.values())


def columns_of_type(rows: DataFrame, dtype: type[DataType]) -> list[str]:
    """Return the names of all columns of the given type, such as `StringType`."""
    return [field.name for field in rows.schema if isinstance(field.dataType, dtype)]


def transform_columns_by_type(
    rows: DataFrame, dtype: type[DataType], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply `func` to every column of the given type."""
    return _transform_columns(rows, columns_of_type(rows, dtype), func)


def transform_columns_by_prefix(
    rows: DataFrame, prefixes: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply `func` once to every column whose name starts with any of `prefixes`, even if several match."""
    return _transform_columns(
        rows, [name for name in rows.columns if name.startswith(tuple(prefixes))], func
    )


def fill_zero(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace null and NaN with 0 ("0" for strings, false for booleans), except in the `keep` columns."""
    require_columns(rows, keep)
    fill_exprs = {
        field.name: f"coalesce({nan_as_null(quoted(field.name), field.dataType)}, "
        f"CAST(0 AS {field.dataType.simpleString()}))"
        for field in rows.schema
        if field.name not in keep
        and isinstance(field.dataType, (NumericType, StringType, BooleanType))
    }
    return with_expressions(rows, fill_exprs)


def _transform_columns(
    rows: DataFrame, names: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns({name: func(F.col(quoted(name))) for name in names})
