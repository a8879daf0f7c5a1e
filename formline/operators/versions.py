"""Deduplicating and upserting versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.sql_text import quoted
from formline.operators.joins import join_on
from formline.operators.reshape import union_by_name


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by `version_cols` with nulls treated as oldest.

    Uses an aggregate rather than a window, so keys with many versions are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("newest")
    )
    return latest.select(
        *(name if name in keys else f"newest.{quoted(name)}" for name in df.columns)
    )


def upsert_latest(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert `updates` into `existing`, keeping the latest record per key. Rows with no update pass through unsorted."""
    updated_keys = updates.select(*keys).distinct()
    candidates = union_by_name([join_on(existing, updated_keys, keys, "semi"), updates])
    return union_by_name(
        [
            join_on(existing, updated_keys, keys, "anti"),
            get_latest_per_key(candidates, keys, version_cols),
        ]
    )
