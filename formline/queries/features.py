"""Feature queries that combine matches with both teams' pre-match form."""

from pyspark.sql import DataFrame, SparkSession

from formline.jobs import features as jobs
from formline.metrics import BASIC_PROFILE, measure_names
from formline.plans import features
from formline.plans.team_stats import aggregate_team_stats
from formline.queries.loading import CSV_ROUND_TRIP_COLUMNS
from formline.queries.shared_sql import (
    FEATURES,
    FEATURES_FROM_DATED,
    MERGED_FIXTURES,
    SIDES,
    TEAM_CELLS,
    TEAM_STATS,
    dated_cte,
    format_sql_list,
)
from formline.sources.feeds import open_feeds
from formline.sources.tables import distinct_partition_values
from formline.workspace import materialize, new_folder_path


def match_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 262-column feature table partitioned by season, and read it back with form packed into four arrays."""
    table = jobs.build_match_features(
        open_feeds(spark, folder), new_folder_path(spark, "features")
    )
    return features.pack_form(table.read())


MATCH_FEATURES_SQL = f"WITH {FEATURES} SELECT * FROM features"


def season_feature_export(
    spark: SparkSession, folder: str, season: int = 2023
) -> DataFrame:
    """Export one season's features as CSV, and read them back with form packed into four arrays."""
    exported = jobs.export_season_features(
        open_feeds(spark, folder), new_folder_path(spark, "export"), season
    )
    return features.pack_form(exported)


EXPORTED_SEASON_FEATURES_SQL = (
    f"WITH {FEATURES} SELECT {CSV_ROUND_TRIP_COLUMNS} FROM features WHERE year = 2023"
)


def refresh_match_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table, apply the fixture updates and read it back."""
    feeds = open_feeds(spark, folder)
    output_path = new_folder_path(spark, "features")
    form = materialize(jobs.compute_team_form(feeds))
    jobs.build_match_features(feeds, output_path, form)
    return features.pack_form(
        jobs.refresh_match_features(feeds, output_path, form=form).read()
    )


REFRESHED_FEATURES_SQL = f"""WITH {MERGED_FIXTURES}, {dated_cte("merged_fixtures")}, {FEATURES_FROM_DATED}
SELECT * FROM features"""


def form_differentials(spark: SparkSession, folder: str) -> DataFrame:
    """Return home form minus away form for each metric before each match."""
    feeds = open_feeds(spark, folder)
    return features.compute_form_differentials(
        feeds.fixtures, jobs.compute_team_form(feeds)
    )


FORM_DIFFERENTIALS_SQL = f"""WITH {FEATURES}
SELECT id, year, round, hteam, ateam, hdiff, home_win,
       list_transform(metrics_x, lambda home, slot: home - metrics_y[slot]) AS diff_metrics,
       list_transform(cum_metrics_x, lambda home, slot: home - cum_metrics_y[slot]) AS diff_cum_metrics
FROM features WHERE id IS NOT NULL"""


def upcoming_match_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return both teams' form as of each unplayed match, reading player rows only for those matches' seasons."""
    feeds = open_feeds(spark, folder)
    upcoming = features.filter_upcoming_fixtures(feeds.fixtures).select(
        "id", "year", "round", "hteam", "ateam"
    )
    players = feeds.for_seasons(distinct_partition_values(upcoming)).players
    return features.attach_form_as_of(
        upcoming, aggregate_team_stats(players, feeds.aliases)
    )


UPCOMING_FEATURES_SQL = f"""WITH {SIDES}, {TEAM_CELLS},
upcoming AS (
    SELECT *, unnest(generate_series(1, 61)) AS slot FROM sides
    WHERE hscore IS NULL AND ascore IS NULL AND round IS NOT NULL AND hteam IS NOT NULL AND ateam IS NOT NULL),
so_far AS (
    SELECT id, u.year, u.round, u.team, u.teamStatus, u.slot, count(c.slot) AS prior_matches,
           last(coalesce(value, 0) ORDER BY c.round, c.teamStatus DESC) AS latest,
           coalesce(sum(value), 0) / (count(c.slot) + 1) AS running
    FROM upcoming u
    LEFT JOIN team_cells c ON c.year = u.year AND c.team = u.team AND c.slot = u.slot AND c.round < u.round
    GROUP BY ALL),
side_form AS (
    SELECT id, year, round, team, teamStatus, prior_matches, list(latest ORDER BY slot) AS metrics,
           list(running ORDER BY slot) AS cum_metrics
    FROM so_far GROUP BY ALL)
SELECT id, h.year, h.round, h.team AS hteam, a.team AS ateam,
       h.prior_matches AS prior_matches_x, h.metrics AS metrics_x, h.cum_metrics AS cum_metrics_x,
       a.prior_matches AS prior_matches_y, a.metrics AS metrics_y, a.cum_metrics AS cum_metrics_y
FROM side_form h JOIN side_form a USING (id) WHERE h.teamStatus = 'home' AND a.teamStatus = 'away'"""

_CONCEDED_MEASURES = BASIC_PROFILE[1:]


def conceded_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean goals, behinds, kicks, handballs and disposals each team conceded earlier in the season."""
    feeds = open_feeds(spark, folder)
    return features.compute_conceded_form(
        feeds.fixtures,
        aggregate_team_stats(feeds.players, feeds.aliases, _CONCEDED_MEASURES),
    )


CONCEDED_FORM_SQL = f"""WITH {SIDES}, {TEAM_STATS},
allowed AS (
    SELECT id, s.teamStatus, s.year, s.round, s.team, other.metrics[2:6] AS totals
    FROM sides s
    JOIN team_stats own USING (year, round, team, teamStatus)
    JOIN team_stats other
      ON other.year = s.year AND other.round = s.round AND other.team = opponent AND other.teamStatus <> s.teamStatus)
SELECT s.id, s.teamStatus, s.year, s.round, s.team, count(e.id) AS prior_matches,
       {format_sql_list("avg(e.totals[{slot}]) AS conceded_{name}", measure_names(_CONCEDED_MEASURES))}
FROM allowed s LEFT JOIN allowed e ON e.year = s.year AND e.team = s.team AND e.round < s.round GROUP BY ALL"""
