"""Features derived from fixtures only: rolling goals, head-to-head records, rest days and travel."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.operators.joins import join_on
from formline.operators.ordering import Desc
from formline.operators.sides import HOME, unpivot_sides
from formline.operators.windows import apply_window_in_blocks, lag_columns, rolling_mean
from formline.plans.fixtures import HAS_ROUND, HAS_TWO_TEAMS, IS_PLAYED, with_start

HOME_OR_AWAY = "home_or_away"

# Matches on the same date sort home first, then by id.
DATE_ORDER = ["date", Desc(HOME_OR_AWAY), "id"]


def build_team_matches(fixtures: DataFrame) -> DataFrame:
    """Unpivot fixtures to one row per side, with the team, its goals and the match date."""
    sides = unpivot_sides(
        with_start(fixtures),
        ["date", "id"],
        {"goals": ("hgoals", "agoals")},
        HOME_OR_AWAY,
    )
    return sides.select("team", "goals", "date", HOME_OR_AWAY, "id")


def compute_rolling_goals(fixtures: DataFrame, width: int = 3) -> DataFrame:
    """Average each team's goals over its last `width` played matches, across seasons, including the current match."""
    window_fn = partial(rolling_mean, columns=["goals"], width=width)
    rolling_goals = apply_window_in_blocks(
        build_team_matches(fixtures.filter(IS_PLAYED)),
        ["team"],
        DATE_ORDER,
        window_fn,
        lookback=width - 1,
    )
    return rolling_goals.select(
        "team", "goals", "date", HOME_OR_AWAY, "avg_goals", "id"
    )


def compute_head_to_head(fixtures: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each fixture's teams over all prior rounds, regardless of venue.

    Results are pre-aggregated per round, relative to the team whose name sorts first, so each window
    partition holds one row per round even if a pair has duplicate fixtures.
    """
    keys = ["first_team", "second_team", "year", "round"]
    home_is_first = F.col("hteam") < F.col("ateam")
    margin_sign = F.when(home_is_first, 1).otherwise(-1)
    matchups = fixtures.filter(f"{HAS_ROUND} AND {HAS_TWO_TEAMS}").withColumns(
        {
            "first_team": F.least("hteam", "ateam"),
            "second_team": F.greatest("hteam", "ateam"),
        }
    )
    margin = (F.col("hscore").cast("long") - F.col("ascore")) * margin_sign
    agg_exprs = {
        "meetings": F.count(margin),
        "first_wins": F.count_if(margin > 0),
        "second_wins": F.count_if(margin < 0),
        "draws": F.count_if(margin == 0),
        "lead": F.sum(margin),
    }
    round_totals = matchups.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    prior_window = (
        Window.partitionBy(*keys[:2])
        .orderBy(*keys[2:])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = round_totals.select(
        *keys,
        *(
            F.coalesce(F.sum(name).over(prior_window), F.lit(0)).alias(name)
            for name in agg_exprs
        ),
    )
    return join_on(matchups, prior_totals, keys).select(
        "id",
        "hteam",
        "ateam",
        "meetings",
        F.when(home_is_first, F.col("first_wins"))
        .otherwise(F.col("second_wins"))
        .alias("hteam_wins"),
        F.when(home_is_first, F.col("second_wins"))
        .otherwise(F.col("first_wins"))
        .alias("ateam_wins"),
        "draws",
        F.try_divide(F.col("lead") * margin_sign, "meetings").alias("mean_margin"),
    )


def compute_rest_and_travel(matches: DataFrame) -> DataFrame:
    """Compute rest days for each side of a cleaned match, and flag teams playing outside their home region.

    A team's home region is the most frequent region of its home matches that year, with ties broken alphabetically.
    """
    season_keys = ["year", "team"]
    sides = unpivot_sides(
        matches, ["id", "year", "date", "region"], side_column=HOME_OR_AWAY
    )
    valid_sides = sides.filter("team IS NOT NULL AND date IS NOT NULL")
    home_regions = (
        valid_sides.filter(F.col(HOME_OR_AWAY) == HOME.label)
        .groupBy(*season_keys)
        .agg(F.mode("region", deterministic=True).alias("home_region"))
    )
    window_fn = partial(lag_columns, columns=["date"], prefix="previous_")
    lagged = apply_window_in_blocks(
        valid_sides, season_keys, DATE_ORDER, window_fn, lookback=1
    )
    return join_on(lagged, home_regions, season_keys, "left").select(
        "id",
        HOME_OR_AWAY,
        "year",
        "team",
        "date",
        F.datediff("date", "previous_date").alias("rest_days"),
        "region",
        "home_region",
        (F.col("region") != F.col("home_region")).alias("travelled"),
    )
