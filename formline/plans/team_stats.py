"""Aggregate player rows to one row per year, round, team and side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.text import in_set
from formline.metrics import FULL_PROFILE
from formline.operators.aggregate import (
    Measure,
    finalize_totals,
    merge_totals,
    partial_totals,
)
from formline.operators.lookups import (
    MAX_BROADCAST_BYTES,
    canonical_name,
    fits_broadcast,
)
from formline.operators.reshape import union_by_name
from formline.operators.sides import SIDE, SIDE_LABELS, TEAM_ROUND, unpivot_sides
from formline.sources.tables import create_local_df
from formline.workspace import stage


def with_team_keys(players: DataFrame) -> DataFrame:
    """Rename the flattened feed's key columns to `round` and `team`, without resolving team aliases."""
    return players.withColumnsRenamed(
        {"round_roundNumber": "round", "team_name": "team"}
    )


def filter_valid_sides(players: DataFrame) -> DataFrame:
    """Rename the key columns and keep player rows whose side is exactly home or away."""
    return with_team_keys(players).filter(in_set(F.col(SIDE), SIDE_LABELS))


def filter_players_for_matches(
    players: DataFrame, aliases: DataFrame, matches: DataFrame, team: str
) -> DataFrame:
    """Keep player rows for `team`, for its opponents in the corresponding rounds of `matches`, or with a null team.

    The filter runs before aggregation, so it matches both canonical team names and their aliases.
    """
    opponent_keys = (
        unpivot_sides(matches, ["year", "round"])
        .filter(F.col("team") != team)
        .drop(SIDE)
    )
    any_round_keys = create_local_df(
        players.sparkSession,
        [(team, True), (None, True)],
        "team string, any_round boolean",
    )
    canonical_keys = union_by_name([opponent_keys, any_round_keys])
    alias_keys = canonical_keys.join(
        aliases, F.col("team") == F.col("canonical_name")
    ).withColumn("team", F.col("alias_name"))
    filter_keys = stage(
        canonical_keys.union(alias_keys.select(*canonical_keys.columns)).distinct()
    )
    join_condition = "p.team <=> s.team AND (s.any_round OR (p.year <=> s.year AND p.round <=> s.round))"
    return (
        filter_valid_sides(players)
        .alias("p")
        .join(filter_keys.alias("s"), F.expr(join_condition), "semi")
    )


def team_totals(
    players: DataFrame,
    aliases: DataFrame,
    measures: Sequence[Measure] = FULL_PROFILE,
    skip_nulls: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute additive totals per `TEAM_ROUND`, using canonical team names.

    Player rows are aggregated map-side, so only partial totals are shuffled. If the alias table is too large
    to broadcast, rows are first aggregated by raw team name and aliases are resolved on those totals.
    """
    valid_players = filter_valid_sides(players)
    if fits_broadcast(aliases, max_broadcast_bytes):
        return partial_totals(
            canonical_name(valid_players, F.broadcast(aliases), "team"),
            TEAM_ROUND,
            measures,
            skip_nulls,
        )
    totals_by_raw_name = partial_totals(valid_players, TEAM_ROUND, measures, skip_nulls)
    return merge_totals(canonical_name(totals_by_raw_name, aliases, "team"), TEAM_ROUND)


def aggregate_team_stats(
    players: DataFrame,
    aliases: DataFrame,
    measures: Sequence[Measure] = FULL_PROFILE,
    skip_nulls: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Aggregate measures per side and round. Any null input makes its measure null unless `skip_nulls` is set."""
    return finalize_totals(
        team_totals(players, aliases, measures, skip_nulls), measures, count_as
    )
