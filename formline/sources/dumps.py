"""Parse raw fixture dump lines, whose JSON schema varies by season, into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, VariantType

from formline.functions.sql_text import quoted
from formline.sources.schemas import (
    DUMPED_FIXTURES,
    FIXTURE_DUMPS,
    TEXT,
    struct,
    field_types,
)

# The seasons for which the fixture feed has data.
FIRST_SEASON = 1899
LAST_SEASON = 2025

REJECTED_LINES_SCHEMA = struct(**field_types(FIXTURE_DUMPS), reason=TEXT)
OUT_OF_RANGE = "season_out_of_range"

# Spark's parser stops after the first JSON value and ignores trailing content. To detect that, each body is parsed
# as the first element of an array that ends in a marker; the body is valid only if the marker is the next element.
# The marker holds the body's hash, which the body itself cannot contain.
_END_MARKER_FIELD = "_end_of_body"
_WRAPPED_BODY_SCHEMA = ArrayType(
    struct(
        **dict.fromkeys(DUMPED_FIXTURES.names, VariantType()),
        **{_END_MARKER_FIELD: TEXT},
    )
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_lines(
    lines: DataFrame, first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON
) -> DataFrame:
    """Parse each line into typed fixture columns, with a `reason` if it is rejected. Supports streaming DataFrames.

    Integer fields accept 65, 65.0 or "65", and string fields accept JSON strings; any other value becomes null.
    Only rejected lines keep their `body`.
    """
    wrapped_body = F.concat(
        F.lit("["),
        "body",
        F.lit(f',{{"{_END_MARKER_FIELD}":"'),
        F.sha1("body"),
        F.lit('"}]'),
    )
    parsed = lines.select(
        *FIXTURE_DUMPS.names,
        F.from_json(wrapped_body, _WRAPPED_BODY_SCHEMA, _STRICT_JSON).alias("parts"),
    )
    is_complete = f"size(parts) = 2 AND get(parts, 1).{_END_MARKER_FIELD} = sha1(body)"
    records = parsed.withColumn(
        "record", F.expr(f"IF({is_complete}, get(parts, 0), NULL)")
    )
    typed = records.selectExpr(
        *FIXTURE_DUMPS.names,
        "record IS NULL AS malformed",
        *map(_try_cast_sql, DUMPED_FIXTURES),
    )
    validated = typed.withColumn(
        "reason", _rejection_reason(first_season, last_season)
    ).drop("malformed")
    return validated.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the fixtures from valid lines, each with its `line_id`."""
    return parsed.filter(F.col("reason").isNull()).select(
        *DUMPED_FIXTURES.names, "line_id"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines in their raw form, each with its rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *REJECTED_LINES_SCHEMA.names
    )


def _try_cast_sql(field: StructField) -> str:
    value_sql = f"record.{quoted(field.name)}"
    string_sql = f"CAST({value_sql} AS STRING)"
    if field.dataType == TEXT:
        return f"IF(schema_of_variant({value_sql}) = 'STRING', {string_sql}, NULL) AS {quoted(field.name)}"
    # Casting to string drops trailing fractional zeros in plain notation; scientific notation always yields a decimal point.
    digits_sql = rf"regexp_substr({string_sql}, r'\A-?[0-9]+\z')"
    return f"try_cast({digits_sql} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"


def _rejection_reason(first_season: int, last_season: int) -> Column:
    return (
        F.when(~F.col("season").between(first_season, last_season), OUT_OF_RANGE)
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("malformed"), "not_a_json_object")
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("year").isNull(), "no_year")
        .when(~F.col("year").eqNullSafe(F.col("season")), "wrong_year")
    )
