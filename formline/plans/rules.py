"""Data quality rules for fixture and player rows. Each check adds a `rules` column listing the row's violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.clock import match_date
from formline.functions.outcomes import points
from formline.functions.text import in_set
from formline.metrics import FULL_PROFILE
from formline.operators.joins import join_on
from formline.operators.sides import SIDE, SIDE_LABELS, SIDES, unpivot_sides
from formline.operators.sieve import hash_columns, split_by_bloom_filter
from formline.workspace import stage

# Metrics for which negative values are valid.
SIGNED_METRICS = ("dream_team_points", "rating_points", "metres_gained")


def check_fixtures(fixtures: DataFrame) -> DataFrame:
    """Flag fixtures that would produce incorrect labels or joins. An unplayed fixture is not a violation."""
    team_rounds = unpivot_sides(fixtures, ["id", "year", "round"]).filter(
        "round IS NOT NULL AND team IS NOT NULL"
    )
    duplicate_keys = _find_keys_having(
        team_rounds, ["year", "round", "team"], F.min("id") != F.max("id")
    )
    flagged = fixtures
    for side in SIDES:
        keys = ["year", "round", side.team]
        flagged = join_on(
            flagged, duplicate_keys.toDF(*keys, f"{side.label}_repeated"), keys, "left"
        )

    col = F.col
    rules = {
        "missing_key": col("round").isNull()
        | col("hteam").isNull()
        | col("ateam").isNull(),
        "same_team": col("hteam") == col("ateam"),
        "bad_localtime": match_date(col("localtime")).isNull(),
        "half_scored": col("hscore").isNull() != col("ascore").isNull(),
        "negative_score": F.least("hscore", "ascore") < 0,
        "score_mismatch": (col("hscore") != points(col("hgoals"), col("hbehinds")))
        | (col("ascore") != points(col("agoals"), col("abehinds"))),
        "repeated_slot": col("home_repeated") | col("away_repeated"),
    }
    return flagged.withColumn("rules", _violated_rules(rules)).drop(
        "home_repeated", "away_repeated"
    )


def check_players(players: DataFrame) -> DataFrame:
    """Flag flattened player rows with invalid keys or metric values. A null metric is not a violation."""
    keys = ["providerId", "player_playerId"]
    duplicate_keys = _find_keys_having(
        players.filter("player_playerId IS NOT NULL"), keys, F.count("*") > 1
    )
    # Even a low duplicate rate can yield too many keys to broadcast, so join only the Bloom filter's candidates.
    non_duplicates, candidates = split_by_bloom_filter(
        players, keys, duplicate_keys.select(hash_columns(keys))
    )
    candidates = join_on(
        candidates, duplicate_keys.toDF(*keys, "is_repeated"), keys, "left"
    )
    flagged = non_duplicates.withColumn("is_repeated", F.lit(False)).unionByName(
        candidates
    )

    col = F.col
    non_negative_columns = [
        measure.source for measure in FULL_PROFILE if measure.name not in SIGNED_METRICS
    ]
    rules = {
        "no_round": col("round_roundNumber").isNull(),
        "no_team": col("team_name").isNull(),
        "no_player": col("player_playerId").isNull(),
        "bad_side": ~in_set(col(SIDE), SIDE_LABELS),
        "negative_value": F.least(*non_negative_columns) < 0,
        "time_over_100": col("timeOnGroundPercentage") > 100,
        "disposals_mismatch": col("disposals") != col("kicks") + col("handballs"),
        "clearances_mismatch": col("clearances_totalClearances")
        != col("clearances_centreClearances") + col("clearances_stoppageClearances"),
        "repeated_player": col("is_repeated"),
    }
    return flagged.withColumn("rules", _violated_rules(rules)).drop("is_repeated")


def _find_keys_having(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    # Staging gives the planner the result's size, so the wide rows are shuffled only if the keys cannot be broadcast.
    return stage(df.groupBy(*keys).agg(condition.alias("applies")).filter("applies"))


def _violated_rules(rules: Mapping[str, Column]) -> Column:
    return F.array_remove(
        F.array(
            *(
                F.when(is_violated, name).otherwise("")
                for name, is_violated in rules.items()
            )
        ),
        "",
    )
