"""Team statistics based on each player's career history, tracked across clubs by player id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.clock import round_index
from formline.metrics import FULL_PROFILE
from formline.operators.aggregate import MEAN, Measure
from formline.operators.joins import join_on
from formline.operators.lookups import canonical_name
from formline.operators.sides import TEAM_ROUND
from formline.plans.team_stats import (
    filter_valid_sides,
    aggregate_team_stats,
    with_team_keys,
)
from formline.workspace import stage

PLAYER = "player_playerId"

# Identifies one side of one match. Including the feed's match id avoids skew from rows with a null team.
_LINEUP_KEYS = ["providerId", *TEAM_ROUND]

# A row needs both a player id and a round index to be ordered within a career.
_HAS_PLAYER_AND_ROUND = f"{PLAYER} IS NOT NULL AND moment IS NOT NULL"


def experienced_team_stats(
    players: DataFrame, aliases: DataFrame, measures: Sequence[Measure] = FULL_PROFILE
) -> DataFrame:
    """Average each metric per side and round over the players who appeared in an earlier round.

    Debuts and player counts use only the key columns. Rows with a null player id are counted but never joined.
    The rest are anti-joined to one small debutant array per lineup; lineups without debutants have no such row.
    If the arrays are too large to broadcast, the join partitions by lineup, so player rows are shuffled only once
    and aggregated directly after the join.
    """
    appearances = _with_round_index(players).filter(_HAS_PLAYER_AND_ROUND)
    debuts = appearances.groupBy(PLAYER).agg(F.min("moment").alias("moment"))
    lineups = filter_valid_sides(appearances)
    debut_rows = join_on(
        lineups.select(*_LINEUP_KEYS, PLAYER, "moment"),
        debuts,
        [PLAYER, "moment"],
        "semi",
    )
    debutants = debut_rows.groupBy(*_LINEUP_KEYS).agg(
        F.collect_set(PLAYER).alias("debutants")
    )
    is_debut = " AND ".join(
        [
            *(f"p.{key} <=> d.{key}" for key in _LINEUP_KEYS),
            f"array_contains(debutants, {PLAYER})",
        ]
    )
    experienced = lineups.alias("p").join(
        stage(debutants).alias("d"), F.expr(is_debut), "anti"
    )
    mean_measures = [measure._replace(how=MEAN) for measure in measures]
    means = aggregate_team_stats(
        experienced, aliases, mean_measures, count_as="experienced_rows"
    )
    player_counts = aggregate_team_stats(
        players, aliases, measures=(), count_as="player_rows"
    )
    return join_on(player_counts, means, TEAM_ROUND, "left").fillna(
        0, "experienced_rows"
    )


def compute_lineup_form(
    players: DataFrame, aliases: DataFrame, rating_column: str = "ratingPoints"
) -> DataFrame:
    """Compute the mean and maximum of the players' prior career average ratings, per side and round.

    Ratings are pre-aggregated per player and round, so each window partition holds one row per round
    even if many players share an id.
    """
    appearances = _with_round_index(players)
    keys = [PLAYER, "moment"]
    round_totals = (
        appearances.filter(_HAS_PLAYER_AND_ROUND)
        .groupBy(*keys)
        .agg(F.sum(rating_column).alias("sum"), F.count(rating_column).alias("n"))
    )
    prior_window = (
        Window.partitionBy(PLAYER)
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_mean = F.try_divide(
        F.sum("sum").over(prior_window), F.sum("n").over(prior_window)
    )
    career_means = round_totals.select(*keys, prior_mean.alias("prior"))

    lineups = filter_valid_sides(appearances).select(*TEAM_ROUND, *keys)
    totals_by_raw_name = (
        join_on(lineups.filter(_HAS_PLAYER_AND_ROUND), career_means, keys, "left")
        .unionByName(
            lineups.filter(f"NOT ({_HAS_PLAYER_AND_ROUND})"), allowMissingColumns=True
        )
        .groupBy(*TEAM_ROUND)
        .agg(
            F.count("*").alias("rows"),
            F.count("prior").alias("rated"),
            F.sum("prior").alias("total"),
            F.max("prior").alias("best"),
        )
    )
    return (
        canonical_name(totals_by_raw_name, aliases, "team")
        .groupBy(*TEAM_ROUND)
        .agg(
            F.sum("rows").alias("player_rows"),
            F.sum("rated").alias("rated_rows"),
            F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_prior_rating"),
            F.max("best").alias("best_prior_rating"),
        )
    )


def _with_round_index(players: DataFrame) -> DataFrame:
    return with_team_keys(players).withColumn(
        "moment", round_index(F.col("year"), F.col("round"))
    )
