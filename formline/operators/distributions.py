"""Column distribution statistics. Results with one row per column store the column name in `metric`."""

from collections.abc import Mapping, Sequence
from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.sql_text import nan_as_null, quoted
from formline.operators.columns import select_columns
from formline.operators.reshape import (
    build_column_index,
    map_index_to_name,
    unpivot_columns,
    union_by_name,
)
from formline.operators.selection import compute_log_bins, find_values_at_ranks
from formline.sources.tables import create_local_df
from formline.workspace import Scratch, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_SUMMARY = """metric string, minimum double, q1 double, median double, mean double, q3 double, maximum double,
    missing long"""

# A KLL sketch of this size has a worst-case rank error of about 0.04 percent.
SKETCH_SIZE = 8192
_SKETCHES_PER_MERGE = 256

# A HyperLogLog sketch with 2**14 buckets has a standard error of about 0.8 percent.
_LOG_NUM_BUCKETS = 14


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's minimum, exact interpolated quartiles, mean, maximum and missing value count.

    Spark's `percentile` collects all of a column's distinct values in one task. This instead finds the values
    around each quartile with a few counting passes over a staged copy of the columns, without sorting.
    """
    with Scratch(df.sparkSession) as scratch:
        df = scratch.stage(select_columns(df, columns))
        bins = compute_log_bins(df, columns)
        non_null_bins = bins[bins["low"].notna()].groupby("slot")
        counts = non_null_bins["size"].sum()
        missing_counts = bins[bins["low"].isna()].set_index("slot")["size"]
        positions = {
            slot: [(count - 1) * q for q in (0, *QUARTILES.values(), 1)]
            for slot, count in counts.items()
        }
        ranks = {
            (slot, fn(pos))
            for slot, pos_list in positions.items()
            for pos in pos_list
            for fn in (floor, ceil)
        }
        values = find_values_at_ranks(df, columns, bins, ranks)

    def interpolate(slot: int, pos: float) -> float:
        lower = values[slot, floor(pos)]
        upper = values[slot, ceil(pos)]
        return lower if lower == upper else lower * (1 - pos % 1) + upper * (pos % 1)

    def compute_stats(slot: int) -> list[float | None]:
        if slot not in positions:
            return [None] * 6
        minimum, q1, median, q3, maximum = (
            interpolate(slot, pos) for pos in positions[slot]
        )
        return [
            minimum,
            q1,
            median,
            sum(non_null_bins.get_group(slot)["total"]) / counts[slot],
            q3,
            maximum,
        ]

    summaries = [
        (name, *compute_stats(slot), missing_counts.get(slot, 0))
        for slot, name in enumerate(columns)
    ]
    return create_local_df(df.sparkSession, summaries, _SUMMARY)


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Estimate quartiles per group with a bounded-size KLL sketch. The count, minimum and maximum are exact.

    Sketches are merged in two stages, so no task has to merge one from every partition of a large group.
    """
    value_exprs = (nan_as_null(f"double({quoted(name)})") for name in columns)
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double({value}, {SKETCH_SIZE})" for value in value_exprs
    )
    merged_df = (
        df.withColumn("_shard", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy(*by, "_shard")
        .agg(F.expr(f"array({sketches_sql}) AS sketches"))
        .select(*by, F.posexplode("sketches").alias("slot", "sketch"))
        .groupBy(*by, "slot")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
    )
    quantiles = [
        F.when(
            F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))
        ).alias(name)
        for name, q in {"minimum": 0.0, **QUARTILES, "maximum": 1.0}.items()
    ]
    return map_index_to_name(
        merged_df.select(*by, "slot", "n", *quantiles), columns, "metric"
    )


def approx_distinct(
    df: DataFrame, sources: Mapping[str, str], by: str, count_as: str
) -> DataFrame:
    """Compute exact row counts and approximate distinct counts per group, plus a grand total row where `by` is null.

    `sources` maps each output name to its input column. The total merges the group sketches, so one scan is enough.
    """
    # Hash the values first because the sketch ignores empty strings.
    hashes = {
        name: F.when(F.col(column).isNotNull(), F.xxhash64(column))
        for name, column in sources.items()
    }
    sketch_aggs = [
        F.hll_sketch_agg(hashes[name], _LOG_NUM_BUCKETS).alias(name) for name in sources
    ]
    sketches = materialize(
        df.groupBy(by).agg(F.count("*").alias(count_as), *sketch_aggs)
    )
    total_df = sketches.agg(
        F.coalesce(F.sum(count_as), F.lit(0)).alias(count_as),
        *(F.hll_union_agg(name).alias(name) for name in sources),
    )
    return union_by_name([sketches, total_df]).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sources}
    )


def dispersion(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics comparing each column to a Poisson distribution, whose `dispersion` (variance / mean) is 1."""
    value = F.col("value")
    moments = (
        union_by_name(
            [unpivot_columns(df, columns), build_column_index(df.sparkSession, columns)]
        )
        .groupBy("slot")
        .agg(
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.var_samp(value).alias("variance"),
            F.try_divide(F.var_samp(value), F.avg(value)).alias("dispersion"),
            F.when(F.min(value) < F.max(value), F.skewness(value)).alias("skewness"),
            F.try_divide(F.count_if(value == 0), F.count(value)).alias("zero_share"),
        )
    )
    return map_index_to_name(moments, columns, "metric")
