"""Grouped sums and means that propagate nulls: by default, any missing input makes the result null.

Aggregation has three steps: `partial_totals`, any number of `merge_totals`, and `finalize_totals`.
Partial totals are additive, so they can be regrouped under corrected keys or updated incrementally
with later batches without rescanning the raw rows.

Missing inputs are converted to NaN, which propagates through the sum. This needs one aggregation buffer
per measure rather than a sum and a count, and keeps 61 measures within whole-stage code generation.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.sql_text import nan_as_null, null_as_nan, quoted
from formline.operators.columns import require_columns, with_expressions

SUM = "sum"
MEAN = "mean"
ROW_COUNT = "row_count"


class Measure(NamedTuple):
    """An aggregation spec: output column, source column and aggregate function (`SUM` or `MEAN`)."""

    name: str
    source: str
    how: str


def partial_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    skip_nulls: bool = False,
) -> DataFrame:
    """Compute each group's `row_count` and an additive partial total for each measure."""
    require_columns(df, [*keys, *(measure.source for measure in measures)])
    agg_exprs = {ROW_COUNT: "count(1)"}
    for measure in measures:
        source = quoted(measure.source)
        value = nan_as_null(f"double({source})") if skip_nulls else null_as_nan(source)
        agg_exprs[measure.name] = f"sum({value})"
        if skip_nulls and measure.how == MEAN:
            agg_exprs[_value_count_column(measure)] = f"count({value})"
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in agg_exprs.items())
    )


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the partial totals by key."""
    total_columns = [quoted(name) for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in total_columns)
    )


def finalize_totals(
    totals: DataFrame, measures: Sequence[Measure], count_as: str | None = None
) -> DataFrame:
    """Convert merged totals to sums and means. If `count_as` is set, keep the row count under that name."""
    count_columns = {_value_count_column(measure) for measure in measures}.intersection(
        totals.columns
    )
    final_exprs = {}
    for measure in measures:
        value = nan_as_null(quoted(measure.name))
        divisor = (
            _value_count_column(measure)
            if _value_count_column(measure) in count_columns
            else ROW_COUNT
        )
        final_exprs[measure.name] = (
            f"try_divide({value}, {quoted(divisor)})" if measure.how == MEAN else value
        )
    result_df = with_expressions(totals, final_exprs)
    if count_as:
        return result_df.withColumnRenamed(ROW_COUNT, count_as).drop(*count_columns)
    return result_df.drop(ROW_COUNT, *count_columns)


def aggregate_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    skip_nulls: bool = False,
) -> DataFrame:
    """Return one row per group with its measures as doubles. Groups with null keys are included."""
    return finalize_totals(partial_totals(df, keys, measures, skip_nulls), measures)


def group_sum(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], skip_nulls: bool = False
) -> DataFrame:
    """Compute the sum of each column per group."""
    return aggregate_measures(
        df, keys, [Measure(name, name, SUM) for name in columns], skip_nulls
    )


def group_mean(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], skip_nulls: bool = False
) -> DataFrame:
    """Compute the unweighted mean of each column per group."""
    return aggregate_measures(
        df, keys, [Measure(name, name, MEAN) for name in columns], skip_nulls
    )


def _value_count_column(measure: Measure) -> str:
    return f"_values_{measure.name}"
