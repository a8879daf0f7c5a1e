"""Parse and validate JSON Lines, and detect undeclared fields, in a single scan.

For each line, the scan extracts the declared values, the keys of every declared object, and any undeclared entries
in those objects. All three are staged as Parquet columns. Validation reads only the keys, which are repetitive and
compress well, and downstream jobs benefit from column pruning on every read.
"""

import re
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from formline.functions.sql_text import quoted
from formline.operators.columns import SchemaError, require_distinct_names
from formline.operators.reshape import flat_name, flat_schema
from formline.sources.manifest import FileSet
from formline.sources.schemas import TEXT, array_element_struct, struct
from formline.workspace import stage

KeyPath = tuple[str, ...]

# Trailing path segment that represents every element of an array.
_ARRAY_ELEMENT = "[]"

_TYPED = "_typed"
_RECORD = "_record"
_FILE = "_file"
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}


def read_json_lines(
    files: FileSet, schema: StructType, sparse_keys: Collection[str] = ()
) -> DataFrame:
    """Read the declared fields, the partition columns, and any undeclared fields under their flattened names.

    Each declared key must appear in at least one line of every file, unless its flattened name is in `sparse_keys`
    or its parent object is null throughout the file. This also applies to objects inside arrays.
    A malformed line or a type mismatch fails the read. Undeclared values are cast to strings, preserving their
    array and object nesting.
    """
    lines_df = files.load("text").filter(r"value RLIKE r'\S'")
    partition_names = [name for name in lines_df.columns if name != "value"]
    data_schema = StructType(
        [field for field in schema if field.name not in partition_names]
    )
    objects = dict(_walk_structs(data_schema))
    partition_cols = [quoted(name) for name in partition_names]
    # Variant exposes the keys, but its casts truncate 61.5 to 61, and guarding them costs more than this typed parse.
    parsed_df = lines_df.select(
        F.from_json("value", data_schema, _FAILFAST_OPTIONS).alias(_TYPED),
        F.from_json("value", "variant", _FAILFAST_OPTIONS).alias(_RECORD),
        F.col("_metadata.file_path").alias(_FILE),
        *partition_cols,
    )
    entries_df = parsed_df.selectExpr(
        "*", *(f"{_entries(path)} AS _entries_{n}" for n, path in enumerate(objects))
    )

    columns = [_TYPED, _FILE, *partition_cols]
    for n, (path, fields) in enumerate(objects.items()):
        known = ", ".join(
            map(
                _sql_string_literal,
                fields.names if path else [*fields.names, *partition_names],
            )
        )
        keys_sql, extras_sql = (
            _array_keys_and_extras_sql
            if _ARRAY_ELEMENT in path
            else _object_keys_and_extras_sql
        )(f"_entries_{n}", known)
        columns += [f"{keys_sql} AS _keys_{n}", f"{extras_sql} AS _others_{n}"]
    staged_df = stage(entries_df.selectExpr(*columns))

    _require_keys(staged_df, objects, sparse_keys)
    undeclared = list(_find_undeclared_fields(staged_df, list(objects)))
    require_distinct_names(
        [
            *flat_schema(data_schema).names,
            *partition_names,
            *(name for name, _ in undeclared),
        ]
    )
    extra_cols = (f"{value} AS {quoted(name)}" for name, value in undeclared)
    return staged_df.selectExpr(f"{_TYPED}.*", *partition_cols, *extra_cols)


def _walk_structs(
    schema: StructType, path: KeyPath = ()
) -> Iterator[tuple[KeyPath, StructType]]:
    yield path, schema
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _walk_structs(field.dataType, (*path, field.name))
        elif element_schema := array_element_struct(field.dataType):
            yield (*path, field.name, _ARRAY_ELEMENT), element_schema


def _object_keys_and_extras_sql(entries: str, known: str) -> tuple[str, str]:
    """Build SQL for an object's keys and for its entries outside the `known` keys (null if there are none)."""
    extras_sql = _undeclared_entries_sql(entries, known)
    return (
        f"to_json(map_keys({entries}))",
        f"IF(size({extras_sql}) > 0, to_variant_object({extras_sql}), NULL)",
    )


def _array_keys_and_extras_sql(objects: str, known: str) -> tuple[str, str]:
    """Build SQL for the distinct keys across an array of objects and for each object's undeclared entries."""
    non_null_sql = f"filter({objects}, item -> item IS NOT NULL)"
    keys_sql = (
        f"array_distinct(flatten(transform({non_null_sql}, item -> map_keys(item))))"
    )
    extras_sql = (
        f"transform({objects}, item -> {_undeclared_entries_sql('item', known)})"
    )
    return (
        f"IF(size({non_null_sql}) > 0, to_json({keys_sql}), NULL)",
        f"IF(exists({extras_sql}, item -> size(item) > 0), to_variant_object({extras_sql}), NULL)",
    )


def _undeclared_entries_sql(entries: str, known: str) -> str:
    return f"map_filter({entries}, (name, value) -> name NOT IN ({known}))"


def _require_keys(
    df: DataFrame, objects: dict[KeyPath, StructType], sparse_keys: Collection[str]
) -> None:
    required_exprs = [
        f"array({', '.join(_sql_string_literal(name) for name in fields.names if flat_name([*path, name]) not in sparse_keys)})"
        for path, fields in objects.items()
    ]
    key_lists = F.array(*(f"_keys_{n}" for n in range(len(objects))))
    key_lists_df = (
        df.select(_FILE, F.posexplode(key_lists).alias("object", "keys"))
        .dropna()
        .distinct()
    )
    keys_df = key_lists_df.select(
        _FILE,
        "object",
        F.explode_outer(F.from_json("keys", "array<string>")).alias("key"),
    )
    required_keys = F.expr(f"array({', '.join(required_exprs)})[object]")
    present_keys = F.collect_set(
        F.when(F.array_contains(required_keys, F.col("key")), F.col("key"))
    )
    missing_df = keys_df.groupBy(_FILE, "object").agg(
        F.array_except(required_keys, present_keys).alias("absent")
    )
    if (
        violation := missing_df.filter("size(absent) > 0")
        .orderBy(_FILE, "object")
        .first()
    ):
        file, object_index, missing_keys = violation
        names = (
            ".".join([*list(objects)[object_index], name]).replace(
                f".{_ARRAY_ELEMENT}", _ARRAY_ELEMENT
            )
            for name in missing_keys
        )
        raise SchemaError(f"Missing fields in {file}: {', '.join(names)}")


def _find_undeclared_fields(
    df: DataFrame, paths: list[KeyPath]
) -> Iterator[tuple[str, str]]:
    """Yield the flattened name and SQL expression of each undeclared key found in a declared object."""
    variant_ddls = df.selectExpr(
        *(f"schema_of_variant_agg(_others_{n})" for n in range(len(paths)))
    ).first()
    for n, (path, ddl) in enumerate(zip(paths, variant_ddls)):
        if ddl != "VOID":
            extras_type = _to_string_type(
                DataType.fromDDL(
                    re.sub(r"(`[^`]*`)|OBJECT<", lambda m: m[1] or "STRUCT<", ddl)
                )
            )
            parent_path, extras_struct = (
                (path[:-1], extras_type.elementType)
                if _ARRAY_ELEMENT in path
                else (path, extras_type)
            )
            for name in extras_struct.names:
                yield flat_name(
                    [*parent_path, name]
                ), f"CAST(_others_{n} AS {_sql_type(extras_type)}).{quoted(name)}"


def _to_string_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType) and data_type.names:
        return struct(
            **{field.name: _to_string_type(field.dataType) for field in data_type}
        )
    return (
        ArrayType(_to_string_type(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else TEXT
    )


def _sql_type(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quoted(field.name)}: {_sql_type(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_sql_type(data_type.elementType)}>"
    return data_type.simpleString()


def _entries(path: KeyPath) -> str:
    json_path = "".join(f'["{name}"]' for name in path if name != _ARRAY_ELEMENT)
    target_type = (
        "array<map<string, variant>>"
        if _ARRAY_ELEMENT in path
        else "map<string, variant>"
    )
    return f"variant_get({_RECORD}, {_sql_string_literal('$' + json_path)}, '{target_type}')"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
