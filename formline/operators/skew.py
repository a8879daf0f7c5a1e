"""Skew detection: finding groups too large for a single task using deterministic, hash-based sampling."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formline.functions.sql_text import quoted
from formline.operators.ordering import sort_keys

# Maximum number of keys collected to the driver. Larger samples are downsampled uniformly.
MAX_SAMPLES = 2**14


class SkewedGroups(NamedTuple):
    """The sample count of each skewed group, keyed by `group_hash`, and those groups' sorted `samples`."""

    sizes: dict[int, int]
    samples: Column

    def holds(self, group_cols: Sequence[str]) -> Column:
        """Return a predicate matching rows in a skewed group, or a literal false if no group is skewed."""
        hashes = ", ".join(f"{hash_value}L" for hash_value in self.sizes)
        return F.expr(f"{group_hash(group_cols)} IN ({hashes})" if hashes else "false")


def group_hash(group_cols: Sequence[str]) -> str:
    """Return SQL that hashes the group key. Collisions only affect how groups are split; they never merge groups."""
    return f"xxhash64({', '.join(map(quoted, group_cols))})"


def find_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    rows_per_sample: int,
) -> SkewedGroups:
    """Sample about one in `rows_per_sample` rows and return the groups sampled more than once.

    Scans the key columns once and shuffles only the sample. `order_by` should uniquely identify rows in a group.
    """
    keys = [*group_cols, *order_by]
    keys_df = df.selectExpr(*map(quoted, keys))
    sampled = keys_df.filter(f"{group_hash(keys)} % {rows_per_sample} = 0").orderBy(
        F.expr(group_hash(keys))
    )
    sorted_sample = sampled.limit(MAX_SAMPLES).orderBy(*sort_keys(keys))
    sample_rows = sorted_sample.selectExpr(
        group_hash(group_cols), "to_json(struct(*))"
    ).collect()
    sizes = {
        hash_value: size
        for hash_value, size in Counter(
            hash_value for hash_value, _ in sample_rows
        ).items()
        if size > 1
    }
    samples_json = ", ".join(
        key_json for hash_value, key_json in sample_rows if hash_value in sizes
    )
    return SkewedGroups(
        sizes, F.from_json(F.lit(f"[{samples_json}]"), ArrayType(keys_df.schema))
    )
