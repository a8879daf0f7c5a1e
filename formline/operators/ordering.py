"""Sorting, row numbering, running totals and ranking that never process a large group in a single task.

A sort order is a list of column names, each ascending unless wrapped in `Desc`. Nulls always sort last.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formline.functions.sql_text import quoted
from formline.operators.joins import join_on
from formline.workspace import materialize, stage

# `monotonically_increasing_id` stores the row index in this many lower bits and the partition ID in the upper bits.
_PARTITION_BIT = 33


class Desc(str):
    """The name of a column that sorts in descending order."""


def order_clause(order_by: Sequence[str]) -> str:
    """Render a sort order as the body of a SQL ORDER BY clause."""
    return ", ".join(
        f"{quoted(name)} {'DESC' if isinstance(name, Desc) else 'ASC'} NULLS LAST"
        for name in order_by
    )


def sort_keys(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to Column sort expressions."""
    return [
        (F.desc_nulls_last if isinstance(name, Desc) else F.asc_nulls_last)(
            quoted(name)
        )
        for name in order_by
    ]


def sort_rows(
    df: DataFrame, order_by: Sequence[str], position_col: str = "sort_position"
) -> DataFrame:
    """Sort globally and prepend a consecutive, 1-based row number.

    Order is preserved across and within partitions, so output files are sorted too.
    """
    return number_rows(df, order_by, position_col, materialize)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    position_col: str,
    persist_fn: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Prepend a global, 1-based row number. The output row order depends on `persist_fn`.

    Each range partition is numbered independently; only one count per partition is collected to compute offsets.
    """
    sorted_df = persist_fn(
        df.orderBy(*sort_keys(order_by)).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("_serial", _PARTITION_BIT).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return sorted_df.select(
        (offset + F.col("_serial") % 2**_PARTITION_BIT).alias(position_col), "*"
    ).drop("_serial")


def add_preceding_sum(
    df: DataFrame,
    value_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows of each group. The sort order must have no ties."""
    return add_preceding_aggregates(df, {output_col: value_col}, partition_by, order_by)


def add_preceding_aggregates(
    df: DataFrame,
    sum_cols: Mapping[str, str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    greatest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the sums of `sum_cols` and the maxima of `greatest` over the preceding rows of each group.

    Both map output names to input columns. Range partitioning splits large groups across partitions.
    Each partition computes its own running aggregates and combines them with those of the preceding partitions.
    """
    greatest = greatest or {}
    repartitioned = df.repartitionByRange(*sort_keys([*partition_by, *order_by]))
    staged = stage(repartitioned.withColumn("_piece", F.spark_partition_id()))
    partition_keys = [*partition_by, "_piece"]
    partition_totals = staged.groupBy(*partition_keys).agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items()),
        *(F.max(column).alias(name) for name, column in greatest.items()),
    )
    preceding_partitions = _preceding_rows_window(partition_by, ["_piece"])
    preceding_rows = _preceding_rows_window(partition_keys, order_by)
    prefix_aggs = partition_totals.select(
        *partition_keys,
        *(_sum_over(name, preceding_partitions).alias(name) for name in sum_cols),
        *(F.max(name).over(preceding_partitions).alias(name) for name in greatest),
    )
    sums = {
        name: F.col(name) + _sum_over(column, preceding_rows)
        for name, column in sum_cols.items()
    }
    maxima = {
        name: F.greatest(name, F.max(column).over(preceding_rows))
        for name, column in greatest.items()
    }
    return (
        join_on(staged, prefix_aggs, partition_keys)
        .withColumns(sums | maxima)
        .drop("_piece")
    )


def rank_within(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Rank rows within groups of any size. As with SQL RANK, ties share a rank and leave a gap."""
    df = materialize(df)
    keys = [*partition_by, *map(str, order_by)]
    tie_counts = df.groupBy(*keys).agg(F.count("*").alias("_tied"))
    preceding_counts = add_preceding_sum(
        tie_counts, "_tied", partition_by, order_by, "_ahead"
    )
    return join_on(
        df,
        preceding_counts.select(
            *keys, (F.col("_ahead") + 1).cast("int").alias(output_col)
        ),
        keys,
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*sort_keys(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over(column: str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))
