"""Team statistics per round, and matches joined to their own match statistics.

None of these statistics is available before the match, so using them as predictive features would leak the outcome.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formline.jobs.features import HYBRID_LAYOUT, export_match_stats, get_team_matches
from formline.jobs.team_tables import write_sorted_team_stats
from formline.metrics import (
    BASIC_PROFILE,
    FULL_PROFILE,
    HYBRID_PROFILE,
    MEANS_PROFILE,
    METRICS,
    measure_names,
    select_measures,
)
from formline.operators import aggregate, joins, sides
from formline.operators.reshape import pack, union_by_name
from formline.plans import features, lineups
from formline.plans.fixtures import preprocess_fixtures
from formline.plans.team_stats import aggregate_team_stats
from formline.queries.loading import CSV_ROUND_TRIP_COLUMNS
from formline.queries.shared_sql import (
    FLAT_PLAYERS,
    MATCHES,
    PLAYER_CELLS,
    PLAYERS,
    SIDES,
    TEAM_STATS,
    format_sql_list,
    null_safe_join_condition,
    join_both_sides_sql,
)
from formline.sources.feeds import Feeds, open_feeds
from formline.workspace import materialize, new_folder_path


def _packed_stats(feeds: Feeds, measures: Sequence[aggregate.Measure]) -> DataFrame:
    return pack(
        aggregate_team_stats(feeds.players, feeds.aliases, measures),
        {"metrics": measure_names(measures)},
    )


def _union_sides(stats: DataFrame) -> DataFrame:
    stats = materialize(stats)
    unioned = union_by_name(sides.select_side(stats, side) for side in sides.SIDES)
    keys = ["year", "round", "hteam", "ateam", sides.SIDE]
    return unioned.select(*keys, *unioned.drop(*keys).columns)


def team_stats_full(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all 61 player metrics per side and round, summing counts and averaging rates."""
    return _packed_stats(open_feeds(spark, folder), FULL_PROFILE)


FULL_TEAM_STATS_SQL = (
    f"WITH {TEAM_STATS} SELECT year, round, team, teamStatus, metrics FROM team_stats"
)


def team_stats_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-player averages of all 61 metrics for each home team and round."""
    return sides.select_side(
        _packed_stats(open_feeds(spark, folder), MEANS_PROFILE), sides.HOME
    )


HOME_TEAM_MEANS_SQL = f"""WITH {TEAM_STATS}
SELECT year, round, team AS hteam, teamStatus, means AS ht_metrics FROM team_stats WHERE teamStatus = 'home'"""


def team_stats_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Sum goals, behinds, kicks and handballs, average the other metrics, and union home and away rows by name."""
    return _union_sides(_packed_stats(open_feeds(spark, folder), HYBRID_PROFILE))


HYBRID_TEAM_STATS_SQL = f"""WITH {TEAM_STATS}
SELECT year, round, team AS hteam, NULL AS ateam, teamStatus, hybrid AS ht_metrics, NULL AS at_metrics
FROM team_stats WHERE teamStatus = 'home'
UNION ALL
SELECT year, round, NULL, team, teamStatus, NULL, hybrid FROM team_stats WHERE teamStatus = 'away'"""


def team_stats_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the six basic statistics per side and round, and union home and away rows by name."""
    feeds = open_feeds(spark, folder)
    return _union_sides(
        aggregate_team_stats(feeds.players, feeds.aliases, BASIC_PROFILE)
    )


_HOME_BASIC = format_sql_list(
    "h.metrics[{slot}] AS ht_{name}", measure_names(BASIC_PROFILE)
)
_AWAY_BASIC = format_sql_list(
    "a.metrics[{slot}] AS at_{name}", measure_names(BASIC_PROFILE)
)

BASIC_TEAM_STATS_SQL = f"""WITH {TEAM_STATS}
SELECT year, round, team AS hteam, NULL AS ateam, teamStatus, {_HOME_BASIC} FROM team_stats h WHERE teamStatus = 'home'
UNION ALL BY NAME
SELECT year, round, team AS ateam, teamStatus, {_AWAY_BASIC} FROM team_stats a WHERE teamStatus = 'away'"""

_MATCH_SIDE = ["year", "providerId", sides.SIDE]
_COUNTS = ["goals", "behinds", "kicks", "handballs", "disposals"]
_RATES = ["timeOnGroundPercentage", "disposalEfficiency", "goalAccuracy"]


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the basic counts per match and side in the player feed. A sum is null if any player's value is null."""
    return aggregate.group_sum(open_feeds(spark, folder).players, _MATCH_SIDE, _COUNTS)


SIDE_SUMS_SQL = f"""WITH {FLAT_PLAYERS}
SELECT year, providerId, teamStatus,
       {format_sql_list("CASE WHEN count({name}) = count(*) THEN sum({name}) END AS {name}", _COUNTS)}
FROM flat_players GROUP BY year, providerId, teamStatus"""


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Average the basic rates per match and side in the player feed. A mean is null if any player's value is null."""
    return aggregate.group_mean(open_feeds(spark, folder).players, _MATCH_SIDE, _RATES)


SIDE_MEANS_SQL = f"""WITH {FLAT_PLAYERS}
SELECT year, providerId, teamStatus,
       {format_sql_list("CASE WHEN count({name}) = count(*) THEN avg({name}) END AS {name}", _RATES)}
FROM flat_players GROUP BY year, providerId, teamStatus"""


def sort_team_round(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full team statistics sorted by team, year and round, and read the files back."""
    return write_sorted_team_stats(
        team_stats_full(spark, folder), new_folder_path(spark, "published")
    )


SORTED_TEAM_STATS_SQL = f"""
SELECT row_number() OVER (ORDER BY team NULLS LAST, year, round NULLS LAST, teamStatus DESC) AS sort_position, *
FROM ({FULL_TEAM_STATS_SQL})"""


def experienced_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-player team averages, excluding players in their debut round."""
    feeds = open_feeds(spark, folder)
    return pack(
        lineups.experienced_team_stats(feeds.players, feeds.aliases),
        {"mean_metrics": METRICS},
    )


_IS_EARLIER = """e.player_id = p.player_id AND e.round IS NOT NULL AND p.round IS NOT NULL
    AND (e.year < p.year OR e.year = p.year AND e.round < p.round)"""

EXPERIENCED_TEAM_STATS_SQL = f"""WITH {PLAYER_CELLS},
veterans AS (
    SELECT DISTINCT player_id, year, round, true AS experienced FROM players p
    WHERE EXISTS (SELECT 1 FROM players e WHERE {_IS_EARLIER})),
means AS (
    SELECT year, round, team, teamStatus, slot, count(*) AS player_rows, count(experienced) AS experienced_rows,
           CASE WHEN count(value) FILTER (experienced) = count(experienced)
                THEN avg(value) FILTER (experienced) END AS mean
    FROM player_cells LEFT JOIN veterans USING (player_id, year, round)
    WHERE teamStatus IN ('home', 'away') GROUP BY year, round, team, teamStatus, slot)
SELECT year, round, team, teamStatus, player_rows, experienced_rows, list(mean ORDER BY slot) AS mean_metrics
FROM means GROUP BY ALL"""


def lineup_form(spark: SparkSession, folder: str) -> DataFrame:
    """Rate each lineup by its players' career-average rating points before the match."""
    feeds = open_feeds(spark, folder)
    return lineups.compute_lineup_form(feeds.players, feeds.aliases)


LINEUP_FORM_SQL = f"""WITH {PLAYERS}
SELECT year, round, team, teamStatus, count(*) AS player_rows, count(career) AS rated_rows,
       avg(career) AS mean_prior_rating, max(career) AS best_prior_rating
FROM (SELECT *, (SELECT avg(e.ratingPoints) FROM players e WHERE {_IS_EARLIER}) AS career FROM side_players p)
GROUP BY ALL"""


def right_join(spark: SparkSession, folder: str) -> DataFrame:
    """Right-join the cleaned matches to the home sides' basic statistics, keeping unmatched statistics."""
    feeds = open_feeds(spark, folder)
    home_stats = sides.select_side(
        aggregate_team_stats(feeds.players, feeds.aliases, BASIC_PROFILE), sides.HOME
    )
    matches = preprocess_fixtures(feeds.fixtures, feeds.venue_rules)
    return joins.right_join(
        matches, materialize(home_stats), ["year", "round", "hteam"]
    )


HOME_STATS_WITH_MATCH_SQL = f"""WITH {MATCHES}, {TEAM_STATS}
SELECT m.* REPLACE (h.year AS year, h.round AS round, h.team AS hteam), h.teamStatus, {_HOME_BASIC}
FROM matches m RIGHT JOIN (SELECT * FROM team_stats WHERE teamStatus = 'home') h
  ON {null_safe_join_condition("m", "h", "year", "round")} AND m.hteam IS NOT DISTINCT FROM h.team"""


def attach_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Join each cleaned match to both sides' player row counts and total player goals."""
    feeds = open_feeds(spark, folder)
    stats = aggregate_team_stats(
        feeds.players, feeds.aliases, select_measures("goals"), count_as="player_rows"
    )
    return sides.attach_sides(
        preprocess_fixtures(feeds.fixtures, feeds.venue_rules), stats, sides.suffixed
    )


MATCH_GOALS_SQL = f"WITH {MATCHES}, {TEAM_STATS}" + join_both_sides_sql(
    "team_stats",
    "h.player_rows AS player_rows_x, h.metrics[2] AS goals_x",
    "a.player_rows AS player_rows_y, a.metrics[2] AS goals_y",
)


def match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Join each cleaned match to both sides' six basic statistics."""
    feeds = open_feeds(spark, folder)
    stats = aggregate_team_stats(feeds.players, feeds.aliases, BASIC_PROFILE)
    return sides.attach_sides(
        preprocess_fixtures(feeds.fixtures, feeds.venue_rules), stats, sides.prefixed
    )


MATCH_STATS_SQL = f"WITH {MATCHES}, {TEAM_STATS}" + join_both_sides_sql(
    "team_stats", _HOME_BASIC, _AWAY_BASIC
)


def filter_team(spark: SparkSession, folder: str, team: str = "Quillmere") -> DataFrame:
    """Return the `match_stats` rows where `team` is the home or away side."""
    return get_team_matches(open_feeds(spark, folder), team)


ONE_TEAMS_MATCHES_SQL = (
    f"SELECT * FROM ({MATCH_STATS_SQL}) WHERE 'Quillmere' IN (hteam, ateam)"
)


def match_hybrid_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each match with both sides' hybrid statistics as 140-column CSV, and read it back into arrays."""
    exported = export_match_stats(
        open_feeds(spark, folder), new_folder_path(spark, "export")
    )
    return pack(exported, HYBRID_LAYOUT, null_with={"ht_metrics": "teamStatus_x"})


EXPORTED_HYBRID_STATS_SQL = f"""WITH {MATCHES}, {TEAM_STATS}
SELECT {CSV_ROUND_TRIP_COLUMNS} FROM ({join_both_sides_sql("team_stats", "h.hybrid AS ht_metrics", "a.hybrid AS at_metrics")})"""


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per fixture and side, with its win label and hybrid statistics."""
    feeds = open_feeds(spark, folder)
    return features.attach_labels(feeds.fixtures, _packed_stats(feeds, HYBRID_PROFILE))


LABELLED_SIDES_SQL = f"""WITH {SIDES}, {TEAM_STATS}
SELECT id, s.teamStatus, s.year, s.round, s.team, win, hybrid AS metrics
FROM sides s LEFT JOIN team_stats t ON {null_safe_join_condition("s", "t", "year", "round", "team", "teamStatus")}"""
