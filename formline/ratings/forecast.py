"""Monte Carlo simulation of the rest of a season, using Elo win probabilities.

Each pairing samples its results from an RNG seeded by its key, so both teams get the same results even in
different tasks. This lets a competition be partitioned into blocks of teams. The first pass finds each run's top
point totals and merges them across blocks; the second regenerates the results and compares each team to those totals.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.joins import join_on
from formline.operators.sides import HOME, SIDE, unpivot_sides
from formline.plans.fixtures import IS_PLAYED
from formline.plans.standings import POINTS_FOR_DRAW, POINTS_FOR_WIN
from formline.ratings.elo import elo_ratings
from formline.workspace import stage

# With this many runs, Hoeffding's inequality bounds the probability of an estimation error above 0.02 by 1e-11.
SIMULATION_RUNS = 2**15

# Approximate number of teams whose point totals (one per run) a task holds in memory.
TEAMS_PER_BLOCK = 256

_TOP_PLACES = 4
_BLOCKS_PER_MERGE = 32
_TEAM_KEY = ["competition", "team"]
_BLOCK_KEY = ["competition", "block"]
_TOP_POINTS_SCHEMA = "competition string, block long, leaders binary"


def forecast_season(
    fixtures: DataFrame,
    season: int,
    runs: int = SIMULATION_RUNS,
    block_teams: int = TEAMS_PER_BLOCK,
) -> DataFrame:
    """Return the current record, expected points and finishing probabilities per competition and team.

    Finals are excluded, simulated matches never end in a draw, and teams tied on points share the higher rank.
    `expected_points` is exact. `p_first` and `p_top_four` are deterministic fractions of `runs`,
    so a guaranteed or impossible finish gets exactly 1 or 0.
    """
    sides = stage(_deduplicated_match_sides(fixtures, season))
    win_probability = F.when(F.col("is_home"), F.col("home_expected")).otherwise(
        1 - F.col("home_expected")
    )
    # Sum as decimals so that the result does not depend on row order.
    expected_wins = F.sum(
        (F.col("remaining") * win_probability).cast("decimal(28,15)")
    ).cast("double")
    standings = sides.groupBy(*_TEAM_KEY).agg(
        *(F.sum(name).alias(name) for name in ("played", "remaining", "ladder_points")),
        (F.sum("ladder_points") + POINTS_FOR_WIN * expected_wins).alias(
            "expected_points"
        ),
    )
    return standings.join(
        _estimate_finish_probabilities(sides, runs, block_teams), _TEAM_KEY
    )


def _deduplicated_match_sides(fixtures: DataFrame, season: int) -> DataFrame:
    """Return one home and one away row per round and pairing, aggregating duplicate fixtures."""
    regular_season = fixtures.where(F.col("year") == season).where(
        "competition IS NOT NULL AND NOT is_final <=> 1"
    )
    rated_matches = elo_ratings(fixtures.where(F.col("year") <= season)).where(
        F.col("year") == season
    )
    pairing_key = ["competition", "round", "hteam", "ateam"]
    home_score = F.col("hscore")
    away_score = F.col("ascore")
    draw_points = POINTS_FOR_DRAW * F.count_if(home_score == away_score)
    pairings = (
        regular_season.join(rated_matches.select("id", "home_expected"), "id")
        .groupBy(*pairing_key)
        .agg(
            F.count_if(F.expr(IS_PLAYED)).alias("played"),
            F.count_if(~F.expr(IS_PLAYED)).alias("remaining"),
            F.min("home_expected").alias("home_expected"),
            (POINTS_FOR_WIN * F.count_if(home_score > away_score) + draw_points).alias(
                "home_points"
            ),
            (POINTS_FOR_WIN * F.count_if(away_score > home_score) + draw_points).alias(
                "away_points"
            ),
        )
    )
    shared_columns = [
        "competition",
        "played",
        "remaining",
        "home_expected",
        F.xxhash64(*pairing_key).alias("seed"),
    ]
    sides = unpivot_sides(
        pairings, shared_columns, {"ladder_points": ("home_points", "away_points")}
    )
    return sides.withColumn("is_home", F.col(SIDE) == HOME.label).drop(SIDE)


def _estimate_finish_probabilities(
    sides: DataFrame, runs: int, block_teams: int
) -> DataFrame:
    def compute_top_points(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, _serialize_top_points(_simulate_final_points(block, runs)[1]))]
        )

    def merge_top_points(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (
                    *key,
                    _serialize_top_points(
                        _deserialize_top_points(blocks["leaders"], runs)
                    ),
                )
            ]
        )

    def compute_probabilities(
        key: tuple, block: pd.DataFrame, competition_top_points: pd.DataFrame
    ) -> pd.DataFrame:
        (teams, points), top_points = _simulate_final_points(
            block, runs
        ), _deserialize_top_points(competition_top_points["leaders"], runs)
        p_first, p_top_four = (
            (points >= cutoff).mean(axis=1)
            for cutoff in (top_points[-1], top_points[0])
        )
        return pd.DataFrame(
            {
                "competition": key[0],
                "team": teams,
                "p_first": p_first,
                "p_top_four": p_top_four,
            }
        )

    block_counts = stage(
        sides.groupBy("competition").agg(
            F.ceil(F.count_distinct("team") / block_teams).alias("blocks")
        )
    )
    bucketed_sides = join_on(sides, block_counts, ["competition"]).withColumn(
        "block", F.pmod(F.xxhash64("team"), "blocks")
    )
    # Each row is only a few bytes but needs thousands of random samples, so AQE must not coalesce partitions by size.
    num_partitions = int(sides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = bucketed_sides.repartition(num_partitions, *_BLOCK_KEY).groupBy(
        *_BLOCK_KEY
    )

    top_points, unmerged_count = (
        blocks.applyInPandas(compute_top_points, _TOP_POINTS_SCHEMA),
        block_counts.agg(F.max("blocks")).first()[0] or 1,
    )
    while unmerged_count > 1:
        merge_groups = top_points.withColumn(
            "block", F.floor(F.col("block") / _BLOCKS_PER_MERGE)
        ).groupBy(*_BLOCK_KEY)
        top_points, unmerged_count = merge_groups.applyInPandas(
            merge_top_points, _TOP_POINTS_SCHEMA
        ), math.ceil(unmerged_count / _BLOCKS_PER_MERGE)

    all_blocks = block_counts.select(
        "competition",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    competition_top_points = all_blocks.join(
        top_points.drop("block").hint("merge"), "competition"
    ).groupBy(*_BLOCK_KEY)
    output_schema = "competition string, team string, p_first double, p_top_four double"
    return blocks.cogroup(competition_top_points).applyInPandas(
        compute_probabilities, output_schema
    )


def _simulate_final_points(
    sides: pd.DataFrame, runs: int
) -> tuple[pd.Index, np.ndarray]:
    """Return a block's teams and their simulated final points as an array of shape (teams, runs)."""
    codes, teams = pd.factorize(sides["team"])
    wins = np.zeros((len(teams), runs), np.int64)
    for code, side in zip(codes, sides.itertuples()):
        if side.remaining:
            home_wins = np.random.default_rng(side.seed % 2**64).binomial(
                side.remaining, side.home_expected, runs
            )
            wins[code] += home_wins if side.is_home else side.remaining - home_wins
    current_points = np.bincount(
        codes, sides["ladder_points"].to_numpy(float), len(teams)
    ).astype(np.int64)
    return teams, current_points[:, None] + POINTS_FOR_WIN * wins


def _serialize_top_points(points: np.ndarray) -> bytes:
    """Serialize the highest point totals of each run, in ascending order."""
    return np.sort(points, axis=0)[-_TOP_PLACES:].tobytes()


def _deserialize_top_points(serialized_points: pd.Series, runs: int) -> np.ndarray:
    return np.frombuffer(b"".join(serialized_points), np.int64).reshape(-1, runs)
