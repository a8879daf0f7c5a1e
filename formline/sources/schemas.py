"""Declared feed schemas and helpers for enforcing them."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from formline.functions.sql_text import quoted
from formline.metrics import FEED_FIELDS
from formline.operators.columns import (
    SchemaError,
    require_columns,
    require_distinct_names,
)
from formline.operators.reshape import flat_name, flat_schema

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Source types that may be cast to each declared type. In ANSI mode, an overflow fails the job.
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": _INTEGER_TYPES | {"float"},
    "timestamp_ntz": {"timestamp"},
}


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def field_types(schema: StructType, without: str | None = None) -> dict[str, DataType]:
    """Map field names to data types, for use as keyword arguments to `struct`."""
    return {field.name: field.dataType for field in schema if field.name != without}


def array_element_struct(data_type: DataType | None) -> StructType | None:
    """Return the element schema of an array of structs, or None for any other type."""
    is_struct_array = isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    )
    return data_type.elementType if is_struct_array else None


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate that a flat DataFrame has every declared column, then cast and reorder them, with extra columns last.

    Structs in a declared array are conformed too, and each of their extra fields becomes a separate array column.
    """
    declared_types = field_types(flat_schema(schema))
    require_columns(df, declared_types)
    source_types = field_types(df.schema)
    columns = [
        (name, _cast_to_declared_sql(quoted(name), name, source_types[name], data_type))
        for name, data_type in declared_types.items()
    ]
    columns += [
        (name, quoted(name)) for name in source_types if name not in declared_types
    ]
    if columns == [(name, quoted(name)) for name in source_types]:
        return df
    for name in (
        name for name in declared_types if array_element_struct(source_types[name])
    ):
        extras = [
            extra
            for extra in array_element_struct(source_types[name]).names
            if extra not in array_element_struct(declared_types[name]).names
        ]
        columns += [
            (flat_name([name, extra]), f"{quoted(name)}.{quoted(extra)}")
            for extra in extras
        ]
    require_distinct_names([name for name, _ in columns])
    return df.selectExpr(*(f"{expr} AS {quoted(name)}" for name, expr in columns))


def _cast_to_declared_sql(
    expr: str, field_path: str, source_type: DataType, declared_type: DataType
) -> str:
    actual = source_type.simpleString()
    expected = declared_type.simpleString()
    if actual == expected:
        return expr
    if array_element_struct(source_type) and array_element_struct(declared_type):
        source_fields = field_types(array_element_struct(source_type))
        field_exprs = []
        for name, data_type in field_types(array_element_struct(declared_type)).items():
            if name not in source_fields:
                raise SchemaError(f"Missing field: {field_path}[].{name}")
            field_expr = _cast_to_declared_sql(
                f"item.{quoted(name)}",
                f"{field_path}[].{name}",
                source_fields[name],
                data_type,
            )
            field_exprs.append(f"{field_expr} AS {quoted(name)}")
        return f"transform({expr}, item -> IF(item IS NULL, NULL, struct({', '.join(field_exprs)})))"
    if actual != "void" and actual not in _COMPATIBLE_TYPES.get(expected, ()):
        raise SchemaError(f"Column {field_path} is {actual}, expected {expected}")
    return f"CAST({expr} AS {expected})"


def _nested_metric_types(parent: str) -> dict[str, DataType]:
    paths = (name.rpartition("_") for name in FEED_FIELDS)
    return {leaf: DOUBLE for prefix, _, leaf in paths if prefix == parent}


FIXTURES = struct(
    id=LONG,
    year=INT,
    round=INT,
    localtime=TEXT,
    venue=TEXT,
    hteam=TEXT,
    ateam=TEXT,
    hscore=INT,
    ascore=INT,
    hgoals=INT,
    agoals=INT,
    hbehinds=INT,
    abehinds=INT,
    is_grand_final=INT,
    is_final=INT,
    competition=TEXT,
    complete=INT,
    updated=TIMESTAMP,
)

FIXTURE_UPDATES = struct(update_id=LONG, **field_types(FIXTURES), received=TIMESTAMP)

FIXTURE_DUMPS = struct(line_id=LONG, season=INT, body=TEXT)

# Schema of the payload in a dump line's `body`.
DUMPED_FIXTURES = struct(**field_types(FIXTURES, without="updated"), tz=TEXT)

_CLUB = struct(team=struct(name=TEXT, club=struct(name=TEXT)))
_PERSON = {"playerId": TEXT, "givenName": TEXT, "surname": TEXT, "captain": FLAG}

# Fields that are present in the player feed but never populated.
UNUSED_PLAYER_FIELDS = [
    "gamesPlayed",
    "superGoals",
    "ranking",
    "lastUpdated",
    "goalEfficiency",
    "shotEfficiency",
    "interchangeCounts",
]

PLAYER_STATS = struct(
    providerId=TEXT,
    year=INT,
    utcStartTime=TEXT,
    status=TEXT,
    compSeason=struct(shortName=TEXT),
    round=struct(name=TEXT, roundNumber=INT),
    venue=struct(name=TEXT),
    home=_CLUB,
    away=_CLUB,
    team=struct(name=TEXT),
    teamId=TEXT,
    teamStatus=TEXT,
    player=struct(
        **_PERSON,
        jumperNumber=INT,
        playerJumperNumber=INT,
        photoURL=TEXT,
        player=struct(position=TEXT, player=struct(**_PERSON, playerJumperNumber=INT)),
    ),
    **dict.fromkeys(UNUSED_PLAYER_FIELDS, TEXT),
    **_nested_metric_types(""),
    clearances=struct(**_nested_metric_types("clearances")),
    extendedStats=struct(**_nested_metric_types("extendedStats")),
)

MATCH_RESULTS = struct(
    id=LONG,
    year=INT,
    venue=struct(name=TEXT, state=TEXT),
    weather=struct(kind=TEXT, tempInCelsius=DOUBLE, description=TEXT),
    periods=ArrayType(
        struct(periodNumber=INT, hgoals=INT, agoals=INT, hbehinds=INT, abehinds=INT)
    ),
)

TEAM_ALIASES = struct(alias_name=TEXT, canonical_name=TEXT)

VENUE_REGIONS = struct(rule_id=LONG, venue=TEXT, region=TEXT)

# Flattened fields used to build the feature table, required in every season's files.
REQUIRED_FIXTURE_FIELDS = "id year round localtime venue hteam ateam hscore ascore is_grand_final is_final".split()
REQUIRED_PLAYER_FIELDS = [
    "year",
    "round_roundNumber",
    "team_name",
    "teamStatus",
    *FEED_FIELDS,
]

# Flattened names of keys that are null for entire seasons, and so may be missing from JSON that omits nulls.
SPARSE_KEYS = [
    *UNUSED_PLAYER_FIELDS,
    "extendedStats",
    "extendedStats_centreBounceAttendances",
    "extendedStats_kickins",
    "extendedStats_kickinsPlayon",
]
