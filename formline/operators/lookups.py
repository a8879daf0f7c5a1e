"""Standardising names through lookup tables: team aliases and venue regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formline.functions.sql_text import quoted
from formline.operators.columns import columns_of_type
from formline.operators.joins import join_on
from formline.workspace import stage

# The alias table grows with the number of teams, so broadcast it only if its estimated size is within this limit.
MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 64


def canonical_name(
    rows: DataFrame, aliases: DataFrame, column: str, output_col: str | None = None
) -> DataFrame:
    """Replace values in `column` that match an `alias_name` with its `canonical_name`, non-recursively.

    The result is written to `output_col` if given. Spark picks the join strategy based on the size of `aliases`.
    """
    lookup = aliases.selectExpr("alias_name AS _alias", "canonical_name AS _canonical")
    joined = rows.join(lookup, F.expr(f"{quoted(column)} = _alias"), "left")
    return joined.withColumn(
        output_col or column, F.coalesce("_canonical", quoted(column))
    ).drop("_alias", "_canonical")


def canonical_names(
    rows: DataFrame,
    aliases: DataFrame,
    columns: Sequence[str] | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Resolve aliases in multiple columns, defaulting to all string columns.

    A small alias table is broadcast to avoid a shuffle. Otherwise, a single pass finds the aliases used in each
    column. Each subset is broadcast if it fits, so only columns with many aliases need a shuffle join.
    """
    columns = columns_of_type(rows, StringType) if columns is None else columns
    if not columns or fits_broadcast(aliases, max_broadcast_bytes):
        for column in columns:
            rows = canonical_name(rows, F.broadcast(aliases), column)
        return rows

    distinct_values = rows.select(
        F.posexplode(F.array(*map(quoted, columns))).alias("slot", "alias_name")
    ).distinct()
    used_aliases = stage(distinct_values.join(aliases, "alias_name"), "slot")
    for col_index, size_bytes in sorted(
        used_aliases.groupBy("slot").agg(_total_bytes()).collect()
    ):
        lookup = used_aliases.filter(F.col("slot") == col_index)
        rows = canonical_name(
            rows,
            F.broadcast(lookup) if size_bytes <= max_broadcast_bytes else lookup,
            columns[col_index],
        )
    return rows


def attach_region(rows: DataFrame, venue_rules: DataFrame) -> DataFrame:
    """Add `region` from the rule with the lowest `rule_id` that matches `venue` exactly, or null if none does."""
    first_rules = venue_rules.groupBy("venue").agg(
        F.min_by("region", "rule_id").alias("region")
    )
    return join_on(rows, first_rules, ["venue"], "left")


def fits_broadcast(aliases: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the alias table's estimated size is small enough to broadcast."""
    return (aliases.agg(_total_bytes()).first()[0] or 0) <= max_bytes


def _total_bytes() -> Column:
    return F.sum(
        F.octet_length("alias_name")
        + F.octet_length("canonical_name")
        + _BYTES_PER_ENTRY
    )
