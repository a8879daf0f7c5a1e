"""Histograms for multiple columns at once, returned as a DataFrame of bins."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.reshape import (
    build_column_index,
    map_index_to_name,
    unpivot_columns,
)
from formline.workspace import materialize

# Values are rounded to this precision, so that floating-point error in a sum cannot move one across a bin edge.
DECIMALS = 6

# The bin width is a power of ten times the first factor whose threshold the normalised raw width exceeds.
_WIDTH_FACTORS = (
    (Fraction("7"), 10),
    (Fraction("2.8"), 5),
    (Fraction("1.4"), 2),
    (Fraction("0"), 1),
)


def compute_bin_edges(count: int, min_val: float, max_val: float) -> list[float]:
    """Return equally spaced, round-number edges covering the range in about log2(count) + 1 bins (Sturges' rule)."""
    if min_val == max_val:
        return [min_val, max_val]
    low = Fraction(repr(min_val))
    high = Fraction(repr(max_val))
    raw_width = (high - low) / ((count - 1).bit_length() + 1)
    exponent = len(str(raw_width.numerator)) - len(str(raw_width.denominator))
    power = next(
        p
        for p in (Fraction(10) ** exponent, Fraction(10) ** (exponent - 1))
        if p <= raw_width
    )
    width = power * next(
        factor for threshold, factor in _WIDTH_FACTORS if raw_width / power > threshold
    )
    return [
        float(step * width)
        for step in range(math.floor(low / width), math.ceil(high / width) + 1)
    ]


def histogram(
    rows: DataFrame, columns: Sequence[str], edges: Sequence[float] | None = None
) -> DataFrame:
    """Count the finite values per column and bin, including empty bins.

    Bins are right-closed intervals, (lower, upper]; the first also includes its lower edge.
    Edges are computed per column by `compute_bin_edges` unless `edges` is given, which must then cover all values.
    """
    scale = 10**DECIMALS
    finite_df = unpivot_columns(materialize(rows.select(*columns)), columns).filter(
        F.abs("value") < math.inf
    )
    rounded_df = finite_df.withColumn("value", F.rint(F.col("value") * scale) / scale)
    column_stats = (
        rounded_df.groupBy("slot")
        .agg(F.count("*"), F.min("value"), F.max("value"))
        .collect()
    )
    if edges and any(
        min_val < edges[0] or max_val > edges[-1]
        for _, _, min_val, max_val in column_stats
    ):
        raise ValueError("The edges do not cover all values")
    edges_by_slot = {
        slot: edges or compute_bin_edges(*stats) for slot, *stats in column_stats
    }

    bin_edges = F.get(
        F.expr(_edge_arrays_sql(edges_by_slot, len(columns))), F.col("slot")
    )
    num_edges_below = F.size(F.filter(bin_edges, lambda edge: edge < F.col("value")))
    binned_df = rounded_df.select(
        "slot",
        F.greatest(num_edges_below, F.lit(1)).alias("bin"),
        F.lit(1).alias("hit"),
    )
    non_empty_columns_df = build_column_index(rows.sparkSession, columns).filter(
        F.size(bin_edges) > 1
    )
    all_bins_df = non_empty_columns_df.select(
        "slot",
        F.explode(F.sequence(F.lit(1), F.size(bin_edges) - 1)).alias("bin"),
        F.lit(0).alias("hit"),
    )
    counts_df = (
        binned_df.union(all_bins_df)
        .groupBy("slot", "bin")
        .agg(F.sum("hit").alias("frequency"))
    )
    histogram_df = counts_df.select(
        "slot",
        "bin",
        F.get(bin_edges, F.col("bin") - 1).alias("lower_edge"),
        F.get(bin_edges, F.col("bin")).alias("upper_edge"),
        "frequency",
    )
    return map_index_to_name(histogram_df, columns, "metric")


def _edge_arrays_sql(edges_by_slot: Mapping[int, Sequence[float]], slots: int) -> str:
    edge_lists = (
        ", ".join(f"{float(edge)!r}D" for edge in edges_by_slot.get(slot, ()))
        for slot in range(slots)
    )
    return f"CAST(array({', '.join(f'array({edges})' for edges in edge_lists)}) AS ARRAY<ARRAY<DOUBLE>>)"
