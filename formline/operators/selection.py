"""Exact order statistics for many columns, computed by iterative histogram refinement instead of sorting.

Each pass bins the values in a range and records each bin's count, min and max. The counts identify the bin containing
a target rank, and its min and max become the next range. The first pass uses logarithmic bins, so an outlier cannot
force all other values into one bin, and each later pass resolves eleven more bits. This takes at most six passes
regardless of row count. Only per-bin aggregates are shuffled and collected.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.reshape import unpivot_columns

BINS = 2**11
_BINS_PER_DOUBLING = 16

# (column index, 0-based position of the target value in sorted order)
Rank = tuple[int, int]


class _Range(NamedTuple):
    slot: int
    low: float
    high: float


def compute_log_bins(rows: DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    """Return ascending logarithmic bins per column index (`slot`), with their `size`, `total`, `low` and `high`.

    Missing values are counted in a final bin with no bounds.
    """
    value = F.col("value")
    log_bin = F.struct(
        F.signum(value), F.rint(F.log2(F.abs(value)) * _BINS_PER_DOUBLING)
    )
    return _counted(unpivot_columns(rows, columns), "slot", log_bin)


def find_values_at_ranks(
    rows: DataFrame,
    columns: Sequence[str],
    initial_bins: pd.DataFrame,
    ranks: Collection[Rank],
    num_bins: int = BINS,
) -> dict[Rank, float]:
    """Return the value at each rank, given the output of `compute_log_bins`. All ranks share each pass over `rows`."""
    results, histograms = {}, dict(iter(initial_bins.groupby("slot")))
    pending = {rank: rank for rank in ranks}
    while True:
        ranges, next_pending = {}, {}
        for rank, (group, offset) in pending.items():
            sizes, lows, highs = (
                histograms[group][name].to_numpy() for name in ("size", "low", "high")
            )
            bin_index = sizes.cumsum().searchsorted(offset, "right")
            offset = offset - sizes[:bin_index].sum()
            low = float(lows[bin_index])
            high = float(highs[bin_index])
            if low == high or offset in (0, sizes[bin_index] - 1):
                results[rank] = high if offset else low
            else:
                next_pending[rank] = (
                    ranges.setdefault(_Range(rank[0], low, high), len(ranges)),
                    offset,
                )
        if not next_pending:
            return results
        pending, histograms = next_pending, dict(
            iter(
                _compute_equal_width_bins(
                    rows, columns, list(ranges), num_bins
                ).groupby("part")
            )
        )


def _compute_equal_width_bins(
    rows: DataFrame, columns: Sequence[str], ranges: list[_Range], num_bins: int
) -> pd.DataFrame:
    """Return equal-width bins per range index (`part`). Columns that are already resolved are not read again."""
    col_indices = sorted({value_range.slot for value_range in ranges})
    values_sql = ", ".join(
        f"({i}, {col_indices.index(slot)}, {low!r}D, {high!r}D)"
        for i, (slot, low, high) in enumerate(ranges)
    )
    ranges_df = rows.sparkSession.sql(
        f"VALUES {values_sql} AS parts(part, slot, start, stop)"
    )
    # Safe to broadcast: there is at most one range per target rank.
    cells = unpivot_columns(rows, [columns[slot] for slot in col_indices]).join(
        F.broadcast(ranges_df), "slot"
    )
    bin_index = F.expr(f"floor((value - start) / (stop - start) * {num_bins})")
    return _counted(cells.where("value BETWEEN start AND stop"), "part", bin_index)


def _counted(cells: DataFrame, group: str, place: Column) -> pd.DataFrame:
    aggregations = {
        "size": F.count("*"),
        "total": F.sum("value"),
        "low": F.min("value"),
        "high": F.max("value"),
    }
    histogram = cells.groupBy(group, place).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        histogram.select(group, *aggregations)
        .toArrow()
        .to_pandas()
        .sort_values([group, "low"])
    )
