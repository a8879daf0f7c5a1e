"""Null-safe equi-joins, structured so that Spark can apply its skew join optimisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.sql_text import quoted
from formline.operators.columns import rename_columns, require_columns
from formline.operators.reshape import union_by_name


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`, preserving the left column order.

    Put the potentially skewed side on the left. Null-safe join keys force a separate shuffle on both
    sides, even when `right` was just grouped by `keys`, and adaptive query execution needs those
    shuffles to split a skewed partition.
    """
    require_columns(left, keys)
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(rename_columns(right, right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def right_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Perform a null-safe right outer join. Left columns come first; overlapping non-key columns get suffixes.

    Spark cannot split a hot key on the left of a right outer join, so this unions an inner join with
    the unmatched right rows. Both inputs are read twice; materialize any that is expensive to compute.
    """
    overlapping_columns = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    if overlapping_columns:
        left = rename_columns(
            left, {name: name + suffixes[0] for name in overlapping_columns}
        )
        right = rename_columns(
            right, {name: name + suffixes[1] for name in overlapping_columns}
        )
    matched_df = join_on(left, right, keys)
    unmatched_df = join_on(right, left.select(*keys).distinct(), keys, "anti")
    return union_by_name([matched_df, unmatched_df])
