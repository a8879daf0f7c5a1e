"""Lags, running means and rolling means over many columns at once.

Operators with the same `partition_by` and `order_by` share one shuffle and one sort. Each group is processed
by a single task, which suits tables with a row per team and round. If group size is unbounded,
run the operator through `apply_window_in_blocks`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.sql_text import nan_as_null, null_as_nan, quoted
from formline.operators.columns import with_expressions
from formline.operators.ordering import Desc, order_clause
from formline.operators.reshape import union_by_name
from formline.operators.skew import find_skewed_groups


def lag_columns(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Lag each column by one row, with null in a group's first row. Without a prefix, columns are overwritten."""
    window = _window_clause(partition_by, order_by)
    return with_expressions(
        rows,
        {prefix + name: f"lag({quoted(name)}) OVER ({window})" for name in columns},
    )


def count_so_far(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    output: str,
    start: int = 1,
) -> DataFrame:
    """Number the rows of each group from `start`."""
    return with_expressions(
        rows,
        {
            output: f"row_number() OVER ({_window_clause(partition_by, order_by)}) + {start - 1}L"
        },
    )


def cumulative_mean(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    prefix: str = "cum_",
    skip_nulls: bool = False,
) -> DataFrame:
    """Add each column's cumulative mean within its group, including the current row.

    The mean is null from the first missing value onwards, unless `skip_nulls` is set.
    """
    window = f"{_window_clause(partition_by, order_by)} ROWS UNBOUNDED PRECEDING"
    convert_missing = nan_as_null if skip_nulls else null_as_nan
    means = {
        prefix
        + name: nan_as_null(f"avg({convert_missing(quoted(name))}) OVER ({window})")
        for name in columns
    }
    return with_expressions(rows, means)


def running_sums(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    array: str,
    length: int,
    output: str,
) -> DataFrame:
    """Add the element-wise cumulative sum of an array column within its group, including the current row."""
    window = f"{_window_clause(partition_by, order_by)} ROWS UNBOUNDED PRECEDING"
    sums = ", ".join(
        f"sum({quoted(array)}[{i}]) OVER ({window})" for i in range(length)
    )
    return with_expressions(rows, {output: f"array({sums})"})


def rolling_mean(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    width: int = 3,
    prefix: str = "avg_",
) -> DataFrame:
    """Add each column's mean over the current and `width - 1` preceding rows; null unless all `width` values exist."""
    if width < 1:
        raise ValueError("width must be at least 1")
    window = _window_clause(partition_by, order_by)

    def build_mean_expr(name: str) -> str:
        lags = [
            f"lag({quoted(name)}, {offset}) OVER ({window})"
            for offset in range(width - 1, 0, -1)
        ]
        return nan_as_null(f"({' + '.join(['0D', *lags, quoted(name)])}) / {width}")

    return with_expressions(
        rows, {prefix + name: build_mean_expr(name) for name in columns}
    )


def apply_window_in_blocks(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    operator: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame],
    lookback: int,
    block_rows: int = 50_000,
) -> DataFrame:
    """Apply a window operator that looks back at most `lookback` rows to groups of any size.

    Sampling one in `block_rows` rows gives the block boundaries for skewed groups; other groups form a single block.
    Each block is padded with preceding rows that are dropped afterwards, so boundaries do not affect the result.
    The table is shuffled once, with no global row numbering or materialisation. The sort order must have no ties.
    """
    skewed_groups = find_skewed_groups(rows, partition_by, order_by, block_rows)
    if not skewed_groups.sizes:
        return operator(rows, partition_by, order_by)
    is_skewed = skewed_groups.holds(partition_by)
    block_keys = [*partition_by, "_block"]
    block_index = _find_block_index(
        skewed_groups.samples,
        sum(skewed_groups.sizes.values()),
        [*partition_by, *order_by],
    )
    blocks_df = rows.withColumn("_block", F.when(is_skewed, block_index).otherwise(0))

    reverse_order = (
        f"{quoted(name)} {'ASC' if isinstance(name, Desc) else 'DESC'} NULLS FIRST"
        for name in order_by
    )
    reverse_row_number = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, block_keys))} ORDER BY {', '.join(reverse_order)})"
    tail_rows = (
        blocks_df.filter(is_skewed)
        .withColumn("_from_end", F.expr(reverse_row_number))
        .filter(f"_from_end <= {lookback}")
    )
    # Replicate each tail row to the blocks of the next `lookback` tail rows, so the overlap can span short blocks.
    lead_exprs = (
        f"lead(_block, {offset}) OVER ({_window_clause(partition_by, order_by)})"
        for offset in range(lookback + 1)
    )
    tail_rows = tail_rows.withColumn(
        "_borrowers",
        F.expr(f"array_except(array({', '.join(lead_exprs)}), array(_block, NULL))"),
    )
    overlap_rows = tail_rows.withColumn("_block", F.explode("_borrowers")).drop(
        "_borrowers"
    )

    result = operator(union_by_name([blocks_df, overlap_rows]), block_keys, order_by)
    return result.filter("_from_end IS NULL").drop("_block", "_from_end")


def _find_block_index(
    boundaries: Column, num_boundaries: int, order_by: Sequence[str]
) -> Column:
    """Count the sorted `boundaries` at or before each row, using binary search."""

    def is_at_or_after(boundary: Column) -> Column:
        condition = F.lit(True)
        for name in reversed(order_by):
            value = F.col(quoted(name))
            bound = boundary[str(name)]
            is_after = F.coalesce(
                value < bound if isinstance(name, Desc) else value > bound,
                value.isNull(),
            )
            condition = F.when(value.eqNullSafe(bound), condition).otherwise(is_after)
        return boundary.isNotNull() & condition

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            is_at_or_after(F.get(boundaries, index + step - 1)), index + step
        ).otherwise(index)

    steps = [2**bit for bit in reversed(range(num_boundaries.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance) if steps else F.lit(0)


def _window_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    if not partition_by:
        raise ValueError(
            "A window needs partition columns; without them the whole table lands in one task"
        )
    return f"PARTITION BY {', '.join(map(quoted, partition_by))} ORDER BY {order_clause(order_by)}"
