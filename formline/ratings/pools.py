"""Partition a rating problem into independent subproblems.

A pool is a connected component of the match graph. Teams in different pools cannot affect each other's ratings.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.components import connected_components
from formline.operators.joins import join_on

# Approximate number of matches a task holds in memory.
MATCHES_PER_BLOCK = 1_000_000

POOL_COLUMN = "pool"
WORK_UNIT_COLUMN = "_unit"


def with_pool(matches: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add the `pool` of each match between two distinct teams. Pools are computed separately per `group_keys` group."""

    def build_node_id(team_column: str) -> Column:
        return F.concat_ws(" ", *group_keys, team_column)

    components = connected_components(
        matches.select(
            build_node_id("hteam").alias("a"), build_node_id("ateam").alias("b")
        )
    )
    return join_on(
        matches.withColumn("node", build_node_id("hteam")),
        components.toDF("node", POOL_COLUMN),
        ["node"],
    ).drop("node")


def assign_work_unit(
    df: DataFrame, block: Column, match_count: int, block_matches: int
) -> Column:
    """Hash each pool's blocks into work units so that small blocks share one. `match_count` covers all pools."""
    num_units = 4 * max(
        math.ceil(match_count / block_matches),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return F.pmod(F.xxhash64(POOL_COLUMN, block), F.lit(num_units))
