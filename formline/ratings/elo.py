"""Elo ratings carried through all seasons.

Each round depends on the one before, so the parallelism lies across pools of linked teams and inside a round.
Every pool's history is cut into spans: as many whole rounds as fit a task, or one large round that many tasks share.
The n-th spans of all pools are replayed together, and a table of what each team has gained is carried to the next.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.clock import round_index
from formline.operators.joins import join_on
from formline.operators.reshape import union_by_name
from formline.operators.sides import SIDES, unpivot_sides
from formline.plans.fixtures import HAS_ROUND, HAS_TWO_TEAMS
from formline.ratings.pools import (
    MATCHES_PER_BLOCK,
    POOL_COLUMN,
    WORK_UNIT_COLUMN,
    assign_work_unit,
    with_pool,
)
from formline.workspace import Scratch, stage

START_RATING = 1500.0
K_FACTOR = 20.0

# A lead of this many rating points means odds of ten to one.
SCALE = 400.0


def expected_result(home_rating, away_rating):
    """The home team's expected result, from 0 to 1, for ratings given as columns or as arrays."""
    return 1 / (1 + 10 ** ((away_rating - home_rating) / SCALE))


def elo_ratings(
    fixtures: DataFrame,
    k_factor: float = K_FACTOR,
    block_matches: int = MATCHES_PER_BLOCK,
) -> DataFrame:
    """Both teams' ratings before the round of each fixture, played or not, and the expected result.

    After a round, each played match moves `k_factor` times its surprise from one team to the other.
    """
    kept = ["id", "year", "round", "hteam", "ateam"]
    matches = fixtures.where(f"{HAS_ROUND} AND {HAS_TWO_TEAMS}").select(
        *kept,
        round_index(F.col("year"), F.col("round")).alias("moment"),
        ((F.signum(F.col("hscore").cast("long") - F.col("ascore")) + 1) / 2).alias(
            "result"
        ),
        F.lit(START_RATING).alias("home_rating"),
        F.lit(START_RATING).alias("away_rating"),
    )
    expected = expected_result(F.col("home_rating"), F.col("away_rating"))
    rated = _compute_pre_match_ratings(matches, k_factor, block_matches)
    return rated.select(
        *kept, "home_rating", "away_rating", expected.alias("home_expected")
    )


def _compute_pre_match_ratings(
    matches: DataFrame, k_factor: float, block_matches: int
) -> DataFrame:
    """Bring each match's two ratings from the start up to its own round."""
    spans = stage(_with_spans(stage(with_pool(matches)), block_matches), "span")
    sizes = sorted(spans.groupBy("span").count().collect())
    rated = [matches.limit(0)]
    gains = _rating_changes(matches.limit(0), k_factor)
    earlier = Scratch(matches.sparkSession)
    for span, size in sizes:
        current = _apply_rating_changes(gains, spans.where(F.col("span") == span))
        units = current.select(
            *matches.columns,
            assign_work_unit(current, F.col("block"), size, block_matches).alias(
                WORK_UNIT_COLUMN
            ),
        )
        rated.append(
            stage(
                units.groupBy(WORK_UNIT_COLUMN).applyInPandas(
                    lambda unit: _replay_matches(unit, k_factor), matches.schema
                )
            )
        )
        if span < len(sizes):
            scratch = Scratch(matches.sparkSession)
            totals = gains.union(_rating_changes(rated[-1], k_factor)).groupBy("team")
            with earlier:
                gains, earlier = (
                    scratch.stage(totals.agg(F.sum("gain").alias("gain"))),
                    scratch,
                )
    earlier.discard()
    return union_by_name(rated)


def _with_spans(pooled: DataFrame, block_matches: int) -> DataFrame:
    """Add each match's `span`, from 1 in its pool, and its `block` in that span. No span is less than a round."""
    rounds = pooled.groupBy(POOL_COLUMN, "moment").count()
    history = Window.partitionBy(POOL_COLUMN)
    before = F.sum("count").over(history.orderBy("moment")) - F.col("count")
    rounds = rounds.withColumn("filled", F.floor(before / block_matches))
    rounds = rounds.withColumn("blocks", F.ceil(F.col("count") / block_matches))
    span = F.dense_rank().over(history.orderBy("filled", F.col("blocks") > 1))
    placed = join_on(
        pooled,
        rounds.select(POOL_COLUMN, "moment", "blocks", span.alias("span")),
        [POOL_COLUMN, "moment"],
    )
    return placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks")


def _rating_changes(rated: DataFrame, k_factor: float) -> DataFrame:
    gain = k_factor * (
        F.col("result") - expected_result(F.col("home_rating"), F.col("away_rating"))
    )
    exchanged = rated.withColumns({"home_gain": gain, "away_gain": -gain})
    return unpivot_sides(exchanged, [], {"gain": ("home_gain", "away_gain")}).select(
        "team", "gain"
    )


def _apply_rating_changes(gains: DataFrame, matches: DataFrame) -> DataFrame:
    """Add what each team has gained so far to its ratings in `matches`."""
    for side in SIDES:
        rating = f"{side.label}_rating"
        joined = join_on(matches, gains.toDF(side.team, "gain"), [side.team], "left")
        matches = joined.withColumn(
            rating, F.col(rating) + F.coalesce("gain", F.lit(0.0))
        ).drop("gain")
    return matches


def _replay_matches(unit: pd.DataFrame, k_factor: float) -> pd.DataFrame:
    matches = unit.drop(columns=WORK_UNIT_COLUMN).sort_values(["moment", "id"])
    codes, teams = pd.factorize(pd.concat([matches["hteam"], matches["ateam"]]))
    playing = codes.reshape(2, -1)
    before = matches[["home_rating", "away_rating"]].to_numpy(copy=True).T
    results = matches["result"].to_numpy(dtype=float)
    ratings = np.empty(len(teams))
    ratings[playing] = before
    for rows in np.split(
        np.arange(len(matches)), np.flatnonzero(np.diff(matches["moment"])) + 1
    ):
        before[:, rows] = ratings[playing[:, rows]]
        surprise = results[rows] - expected_result(*before[:, rows])
        gain = k_factor * np.where(np.isnan(surprise), 0.0, surprise)
        np.add.at(ratings, playing[:, rows], [gain, -gain])
    return matches.assign(home_rating=before[0], away_rating=before[1])
