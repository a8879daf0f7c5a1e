"""Missing value checks. Nulls, NaNs and fields of a null struct count as missing; empty strings do not."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.sql_text import quoted
from formline.operators.reshape import flatten, map_index_to_name


def any_missing(df: DataFrame) -> DataFrame:
    """Return a single row whose `has_missing` column indicates whether any value is missing."""
    flat_df = flatten(df)
    return flat_df.agg(
        F.coalesce(F.bool_or(_is_incomplete(flat_df)), F.lit(False)).alias(
            "has_missing"
        )
    )


def has_missing(df: DataFrame) -> bool:
    """Eagerly check whether any value is missing, stopping the scan at the first incomplete row."""
    flat_df = flatten(df)
    return not flat_df.filter(_is_incomplete(flat_df)).isEmpty()


def count_missing(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `present` and `missing` values per group and leaf field in a single scan."""
    flat_df = flatten(df)
    non_null_counts = F.expr(
        f"array({', '.join(f'count({quoted(name)})' for name in flat_df.columns)})"
    )
    totals = flat_df.groupBy(*by).agg(
        F.count("*").alias("_rows"), non_null_counts.alias("_counts")
    )
    per_field = totals.select(
        *by, "_rows", F.posexplode("_counts").alias("slot", "present")
    )
    counts_df = per_field.withColumn("missing", F.col("_rows") - F.col("present")).drop(
        "_rows"
    )
    return map_index_to_name(counts_df, flat_df.columns, "column_name")


def flag_empty_columns(df: DataFrame) -> DataFrame:
    """Return the counts for each leaf field, with `is_empty` flagging fields whose values are all missing."""
    return count_missing(df).withColumn("is_empty", F.col("present") == 0)


def _is_incomplete(flat_df: DataFrame) -> Column:
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in flat_df.columns))
