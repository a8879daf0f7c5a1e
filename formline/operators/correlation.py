"""Single-pass Pearson correlations for many column pairs, using pairwise-complete observations.

Each task reduces its partition to a few small matrices, so the per-row work is matrix multiplication
and only one row per task and pair is shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.sql_text import null_as_nan, quoted
from formline.operators.reshape import map_index_to_name

_MOMENTS_SCHEMA = (
    "a int, b int, n long, scatter_ab double, "
    "mean_a double, scatter_aa double, least_a double, greatest_a double, "
    "mean_b double, scatter_bb double, least_b double, greatest_b double"
)


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return `column_a`, `column_b`, `n` and `correlation` (null if either column is constant) for each pair."""
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    slots = np.array(
        [[columns.index(name) for name in pair] for pair in pairs], dtype=np.int32
    )
    values_df = df.selectExpr(
        f"array({', '.join(null_as_nan(quoted(name)) for name in columns)}) AS cells"
    )
    # Add an all-NaN row so that every pair appears, with n = 0, even if the input is empty.
    nan_row_df = df.sparkSession.sql(
        f"SELECT array_repeat(double('NaN'), {len(columns)}) AS cells"
    )
    moments = values_df.union(nan_row_df).mapInArrow(
        partial(_compute_partition_moments, slots=slots), _MOMENTS_SCHEMA
    )

    window = Window.partitionBy("a", "b")
    n = F.col("n")
    means = {
        var: F.try_divide(
            F.sum(n * F.col(f"mean_{var}")).over(window), F.sum(n).over(window)
        )
        for var in "ab"
    }
    offsets = {
        f"offset_{var}": F.col(f"mean_{var}") - global_mean
        for var, global_mean in means.items()
    }

    def comoment(x: str, y: str) -> Column:
        return F.sum(
            F.col(f"scatter_{x}{y}") + n * F.col(f"offset_{x}") * F.col(f"offset_{y}")
        )

    both_vary = (F.min("least_a") < F.max("greatest_a")) & (
        F.min("least_b") < F.max("greatest_b")
    )
    corr = F.when(
        both_vary,
        F.try_divide(
            comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
        ),
    )
    corr_df = (
        moments.withColumns(offsets)
        .groupBy("a", "b")
        .agg(F.sum(n).alias("n"), corr.alias("correlation"))
    )
    return map_index_to_name(
        map_index_to_name(corr_df, columns, "column_a", "a"), columns, "column_b", "b"
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    # Entry [i, j] of each matrix is a statistic of column i over the rows where column j is also present.
    num_cols = slots.max() + 1
    counts, sums, sum_squares, cross_products = np.zeros((4, num_cols, num_cols))
    mins = np.full((num_cols, num_cols), np.inf)
    maxs = np.full((num_cols, num_cols), -np.inf)
    shift = np.full(num_cols, np.nan)
    for batch in batches:
        values = batch.column(0).flatten().to_numpy().reshape(-1, num_cols)
        is_valid = ~np.isnan(values)
        # Shift each column by one of its own values to avoid catastrophic cancellation in the sums of squares.
        shift = np.where(
            np.isnan(shift), values[is_valid.argmax(axis=0), np.arange(num_cols)], shift
        )
        shifted = np.where(is_valid, values - shift, 0.0)
        weights = is_valid.astype(float)
        counts += weights.T @ weights
        sums += shifted.T @ weights
        sum_squares += (shifted**2).T @ weights
        cross_products += shifted.T @ shifted
        # Min and max are only used to detect constant columns, so stop updating them once a column varies.
        for column in np.flatnonzero((mins >= maxs).any(axis=0)):
            is_constant = mins[:, column] >= maxs[:, column]
            pair_values = values[np.ix_(is_valid[:, column], is_constant)]
            mins[is_constant, column] = np.fmin(
                mins[is_constant, column], np.fmin.reduce(pair_values, initial=np.inf)
            )
            maxs[is_constant, column] = np.fmax(
                maxs[is_constant, column], np.fmax.reduce(pair_values, initial=-np.inf)
            )

    means = sums / np.maximum(counts, 1)
    a, b = slots.T
    result = {
        "a": a,
        "b": b,
        "n": counts[a, b].astype(np.int64),
        "scatter_ab": (cross_products - means * sums.T)[a, b],
    }
    for var, indices in (("a", (a, b)), ("b", (b, a))):
        result[f"mean_{var}"] = (means + np.nan_to_num(shift)[:, None])[indices]
        result[f"scatter_{var}{var}"] = (sum_squares - means * sums)[indices]
        result[f"least_{var}"], result[f"greatest_{var}"] = mins[indices], maxs[indices]
    yield pa.RecordBatch.from_pydict(result)
