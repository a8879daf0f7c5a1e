"""Reshaping DataFrames: flattening structs, packing and unpacking arrays, unpivoting and unioning."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from formline.functions.sql_text import nan_as_null, quoted
from formline.operators.columns import require_columns, require_distinct_names

ArrayLayout = Mapping[str, Sequence[str]]


def flat_name(path: Sequence[str]) -> str:
    """Join a nested field's path with underscores. Dots in already flattened names become underscores too."""
    return "_".join(path).replace(".", "_")


def flat_schema(schema: StructType) -> StructType:
    """Return the schema that `flatten` produces. Raises if flattened field names collide."""
    flattened = StructType(
        [
            StructField(flat_name(path), data_type)
            for path, data_type in _iter_leaf_fields(schema)
        ]
    )
    require_distinct_names(flattened.names)
    return flattened


def flatten(rows: DataFrame) -> DataFrame:
    """Flatten struct fields into top-level columns and convert NaN to null. Arrays are left unchanged."""
    names = flat_schema(rows.schema).names
    exprs = [
        nan_as_null(".".join(map(quoted, path)), data_type)
        for path, data_type in _iter_leaf_fields(rows.schema)
    ]
    return rows.selectExpr(
        *(f"{expr} AS {quoted(name)}" for expr, name in zip(exprs, names))
    )


def pack(
    rows: DataFrame, layout: ArrayLayout, null_with: Mapping[str, str] | None = None
) -> DataFrame:
    """Pack columns into arrays, placing each array at the position of its first source column.

    `null_with` maps an array name to a column; the whole array is null wherever that column is null.
    """
    source_cols = {name for names in layout.values() for name in names}
    require_columns(rows, sorted(source_cols))
    select_exprs = {
        name: quoted(name) for name in rows.columns if name not in source_cols
    }
    for array_col, names in layout.items():
        expr = f"array({', '.join(map(quoted, names))})"
        if null_with and array_col in null_with:
            expr = f"IF({quoted(null_with[array_col])} IS NULL, NULL, {expr})"
        select_exprs[names[0]] = f"{expr} AS {quoted(array_col)}"
    return rows.selectExpr(
        *(select_exprs[name] for name in rows.columns if name in select_exprs)
    )


def unpack(rows: DataFrame, layout: ArrayLayout) -> DataFrame:
    """Expand each array into one column per element, preserving column order. The inverse of `pack`."""
    require_columns(rows, layout)
    select_exprs = []
    for column in rows.columns:
        elements = [
            f"{quoted(column)}[{i}] AS {quoted(name)}"
            for i, name in enumerate(layout.get(column, ()))
        ]
        select_exprs.extend(elements or [quoted(column)])
    return rows.selectExpr(*select_exprs)


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `columns` into rows of `slot` (the column index) and `value` (a nullable double).

    Grouping by an integer is much cheaper than by a name; use `map_index_to_name` to restore the names afterwards.
    """
    require_columns(rows, columns)
    id_cols = [quoted(name) for name in keep]
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted = rows.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (slot, value)"
    )
    return unpivoted.selectExpr(*id_cols, "slot", f"{nan_as_null('value')} AS value")


def build_column_index(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one row per column index (`slot`), so that results can include columns with no data."""
    return spark.range(len(columns), numPartitions=1).selectExpr("int(id) AS slot")


def map_index_to_name(
    rows: DataFrame, names: Sequence[str], output_col: str, index_col: str = "slot"
) -> DataFrame:
    """Replace an index column with the corresponding entry of `names`."""
    return rows.withColumn(
        index_col, F.get(F.lit(list(names)), F.col(index_col))
    ).withColumnRenamed(index_col, output_col)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _iter_leaf_fields(
    struct: StructType, parents: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*parents, field.name))
        else:
            yield (*parents, field.name), field.dataType
