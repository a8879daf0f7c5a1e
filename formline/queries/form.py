"""Queries for team form by round."""

from pyspark.sql import DataFrame, SparkSession

from formline.metrics import FULL_PROFILE, METRICS, select_measures
from formline.operators.aggregate import aggregate_measures
from formline.operators.lookups import canonical_name
from formline.operators.reshape import pack
from formline.operators.sides import HOME, SIDE, TEAM_ROUND, filter_side
from formline.operators.windows import lag_columns
from formline.plans import form
from formline.plans.team_stats import filter_valid_sides, aggregate_team_stats
from formline.queries.shared_sql import (
    FORM,
    FORM_FROM_CELLS,
    SEASON_ORDER,
    TEAM_CELLS,
    team_cells_cte,
)
from formline.sources.feeds import open_feeds


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's pre-match form: the 61 metrics from its previous match and their cumulative means."""
    feeds = open_feeds(spark, folder)
    return form.team_form(aggregate_team_stats(feeds.players, feeds.aliases))


TEAM_FORM_SQL = f"WITH {FORM} SELECT * FROM form"


def team_form_unbiased(spark: SparkSession, folder: str) -> DataFrame:
    """Return pre-match form that skips nulls and omits the initial zero, to avoid biasing the means downward."""
    feeds = open_feeds(spark, folder)
    return form.compute_unbiased_form(
        aggregate_team_stats(feeds.players, feeds.aliases, skip_nulls=True)
    )


UNBIASED_FORM_SQL = f"""WITH {TEAM_CELLS}
SELECT year, round, team, teamStatus, prior_matches, list(previous ORDER BY slot) AS metrics,
       list(running ORDER BY slot) AS cum_metrics
FROM (
    SELECT *, count(*) OVER earlier AS prior_matches, lag(lenient) OVER ({SEASON_ORDER}) AS previous,
           avg(lenient) OVER earlier AS running
    FROM team_cells WINDOW earlier AS ({SEASON_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY ALL"""


def late_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Compute form by raw team name and resolve aliases afterwards, so each raw name has a separate history."""
    feeds = open_feeds(spark, folder)
    form_by_raw_name = form.team_form(
        aggregate_measures(filter_valid_sides(feeds.players), TEAM_ROUND, FULL_PROFILE)
    )
    resolved = canonical_name(
        form_by_raw_name.withColumnRenamed("team", "feed_name"),
        feeds.aliases,
        "feed_name",
        "team",
    )
    return resolved.select(
        "year", "round", "feed_name", "team", SIDE, "metrics", "cum_metrics"
    )


FORM_RENAMED_LATE_SQL = f"""WITH {team_cells_cte("team_name")}, {FORM_FROM_CELLS}
SELECT year, round, team AS feed_name, coalesce(canonical_name, team) AS team, teamStatus, metrics, cum_metrics
FROM form LEFT JOIN team_aliases ON alias_name = team"""


def lag_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 61 metrics from each team's previous match in the same season, preserving nulls."""
    feeds = open_feeds(spark, folder)
    stats = aggregate_team_stats(feeds.players, feeds.aliases)
    return pack(
        lag_columns(stats, form.TEAM_SEASON, form.ROUND_ORDER, METRICS),
        {"metrics": METRICS},
    )


PREVIOUS_METRICS_SQL = f"""WITH {TEAM_CELLS}
SELECT year, round, team, teamStatus, list(previous ORDER BY slot) AS metrics
FROM (SELECT *, lag(value) OVER ({SEASON_ORDER}) AS previous FROM team_cells) GROUP BY ALL"""


def cumulative_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return season-to-date means of all metrics after each round, propagating nulls."""
    feeds = open_feeds(spark, folder)
    return form.compute_season_to_date(
        aggregate_team_stats(feeds.players, feeds.aliases)
    )


SEASON_TO_DATE_SQL = f"""WITH {TEAM_CELLS}
SELECT year, round, team, teamStatus, matches, list(running ORDER BY slot) AS cum_metrics
FROM (
    SELECT *, count(*) OVER w AS matches,
           CASE WHEN count(value) OVER w = count(*) OVER w THEN avg(value) OVER w END AS running
    FROM team_cells WINDOW w AS ({SEASON_ORDER} ROWS UNBOUNDED PRECEDING))
GROUP BY ALL"""

_ROLLING_MEAN_SQL = "CASE WHEN count(value) OVER w = 3 THEN avg(value) OVER w END"
_ROLLING_WINDOW_SQL = "WINDOW w AS (PARTITION BY team, slot ORDER BY year, round NULLS LAST, teamStatus DESC ROWS 2 PRECEDING)"


def rolling_team_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return three-match rolling means of all 61 metrics, across seasons, including the current match."""
    feeds = open_feeds(spark, folder)
    rolling_stats = form.add_rolling_stats(
        aggregate_team_stats(feeds.players, feeds.aliases)
    )
    return pack(
        rolling_stats, {"roll_metrics": [f"roll_{name}" for name in METRICS]}
    ).select(*TEAM_ROUND, "roll_metrics")


ROLLING_TEAM_METRICS_SQL = f"""WITH {TEAM_CELLS}
SELECT year, round, team, teamStatus, list(rolled ORDER BY slot) AS roll_metrics
FROM (SELECT *, {_ROLLING_MEAN_SQL} AS rolled FROM team_cells {_ROLLING_WINDOW_SQL}) GROUP BY ALL"""


def rolling_mean(
    spark: SparkSession, folder: str, metric: str = "disposals"
) -> DataFrame:
    """Return `metric` per side and round, along with the team's three-match rolling mean."""
    feeds = open_feeds(spark, folder)
    return form.add_rolling_stats(
        aggregate_team_stats(feeds.players, feeds.aliases, select_measures(metric)),
        prefix="avg_",
    )


ROLLING_DISPOSALS_SQL = f"""WITH {TEAM_CELLS}
SELECT year, round, team, teamStatus, value AS disposals, {_ROLLING_MEAN_SQL} AS avg_disposals
FROM team_cells WHERE metric = 'disposals' {_ROLLING_WINDOW_SQL}"""


def rolling_home_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's three-match rolling mean of goals, using home matches only."""
    feeds = open_feeds(spark, folder)
    rolling_stats = form.add_rolling_stats(
        filter_side(
            aggregate_team_stats(
                feeds.players, feeds.aliases, select_measures("goals")
            ),
            HOME,
        )
    )
    return rolling_stats.selectExpr(
        "year",
        "round",
        "team AS hteam",
        "goals AS ht_goals",
        "roll_goals AS avg_ht_goals",
    )


ROLLING_HOME_GOALS_SQL = f"""WITH {TEAM_CELLS}
SELECT year, round, team AS hteam, value AS ht_goals, {_ROLLING_MEAN_SQL} AS avg_ht_goals
FROM team_cells WHERE metric = 'goals' AND teamStatus = 'home' {_ROLLING_WINDOW_SQL}"""
