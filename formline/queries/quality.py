"""Data quality queries: row validation and consistency checks across feeds and lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from formline.jobs import validation
from formline.metrics import FEED_FIELDS
from formline.plans import audits
from formline.queries.shared_sql import (
    FLAT_PLAYERS,
    PLAYERS,
    SIDES,
    TEAM_CELLS,
    null_safe_join_condition,
)
from formline.sources.feeds import open_feeds
from formline.workspace import new_folder_path

_TEAM_ROUND = ("year", "round", "team", "teamStatus")


def validate_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine fixtures that would corrupt labels or joins, and return their rule violations."""
    return validation.validate_fixtures(
        open_feeds(spark, folder).fixtures, new_folder_path(spark, "validation")
    )


FIXTURE_VIOLATIONS_SQL = f"""WITH {SIDES}
SELECT id, year, 'missing_key' AS rule FROM dated WHERE round IS NULL OR hteam IS NULL OR ateam IS NULL
UNION SELECT id, year, 'same_team' FROM dated WHERE hteam = ateam
UNION SELECT id, year, 'bad_localtime' FROM dated WHERE date IS NULL
UNION SELECT id, year, 'half_scored' FROM sides WHERE scored IS NULL AND conceded IS NOT NULL
UNION SELECT id, year, 'negative_score' FROM sides WHERE scored < 0
UNION SELECT id, year, 'score_mismatch' FROM dated
      WHERE hscore <> 6 * hgoals + hbehinds OR ascore <> 6 * agoals + abehinds
UNION SELECT s.id, year, 'repeated_slot' FROM sides s JOIN sides o USING (year, round, team) WHERE s.id <> o.id"""


def validate_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine player rows with invalid keys or values, and count the violations per match and rule."""
    return validation.validate_players(
        open_feeds(spark, folder).players, new_folder_path(spark, "validation")
    )


_NON_NEGATIVE_FIELDS = [
    name
    for name in FEED_FIELDS
    if name not in ("dreamTeamPoints", "ratingPoints", "metresGained")
]

PLAYER_VIOLATIONS_SQL = f"""WITH {FLAT_PLAYERS},
verdicts AS (
    SELECT year, providerId, round_roundNumber IS NULL AS no_round, team_name IS NULL AS no_team,
           player_playerId IS NULL AS no_player, teamStatus IS NULL OR teamStatus NOT IN ('home', 'away') AS bad_side,
           {" OR ".join(f"{name} < 0" for name in _NON_NEGATIVE_FIELDS)} AS negative_value,
           timeOnGroundPercentage > 100 AS time_over_100, disposals <> kicks + handballs AS disposals_mismatch,
           clearances_totalClearances <> clearances_centreClearances + clearances_stoppageClearances
               AS clearances_mismatch,
           count(player_playerId) OVER (PARTITION BY providerId, player_playerId) > 1 AS repeated_player
    FROM flat_players)
SELECT year, providerId, rule, count(*) AS bad_rows
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (year, providerId)) INTO NAME rule VALUE is_broken)
WHERE is_broken GROUP BY ALL"""


def join_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report feature join coverage per season: matched and unmatched fixtures, and team stats with no fixture."""
    feeds = open_feeds(spark, folder)
    return audits.audit_join_coverage(feeds.fixtures, feeds.players, feeds.aliases)


JOIN_COVERAGE_SQL = f"""WITH {SIDES}, {PLAYERS},
team_rounds AS (SELECT DISTINCT year, round, team, teamStatus FROM side_players),
kinds AS (
    SELECT s.year, coalesce(string_agg(t.teamStatus, '+' ORDER BY t.teamStatus DESC), 'none') AS kind
    FROM sides s LEFT JOIN team_rounds t ON {null_safe_join_condition("s", "t", *_TEAM_ROUND)} GROUP BY id, s.year
    UNION ALL
    SELECT t.year, 'orphan ' || t.teamStatus FROM team_rounds t ANTI JOIN sides s ON {null_safe_join_condition("s", "t", *_TEAM_ROUND)})
SELECT year, count(*) FILTER (kind NOT LIKE 'orphan%') AS fixtures, count(*) FILTER (kind = 'home+away') AS both_sides,
       count(*) FILTER (kind = 'home') AS home_only, count(*) FILTER (kind = 'away') AS away_only,
       count(*) FILTER (kind = 'none') AS no_sides, count(*) FILTER (kind = 'orphan home') AS orphan_home,
       count(*) FILTER (kind = 'orphan away') AS orphan_away
FROM kinds GROUP BY year"""


def unmapped_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Find venues with no region mapping, to help keep the venue rules up to date."""
    feeds = open_feeds(spark, folder)
    return audits.unmapped_venues(feeds.fixtures, feeds.venue_rules)


UNMAPPED_VENUES_SQL = """
SELECT venue, count(*) AS matches, min(year) AS first_year, max(year) AS last_year
FROM fixtures WHERE venue IS NOT NULL AND venue NOT IN (SELECT venue FROM venue_regions) GROUP BY venue"""


def unmatched_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find team names in the player feed that match no fixture team after alias resolution."""
    feeds = open_feeds(spark, folder)
    return audits.find_unmatched_team_names(
        feeds.fixtures, feeds.players, feeds.aliases
    )


UNMATCHED_TEAM_NAMES_SQL = f"""WITH {SIDES}, {PLAYERS}
SELECT year, team, count(*) AS player_rows, count(DISTINCT providerId) AS matches
FROM players ANTI JOIN sides USING (year, team) WHERE team IS NOT NULL GROUP BY ALL"""


def suggest_team_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely fixture team for each unmatched team name, based on its opponents."""
    feeds = open_feeds(spark, folder)
    return audits.suggest_team_aliases(feeds.fixtures, feeds.players, feeds.aliases)


SUGGESTED_ALIASES_SQL = f"""WITH {SIDES}, {FLAT_PLAYERS},
met AS (
    SELECT DISTINCT year, round_roundNumber AS round, teamStatus, coalesce(t.canonical_name, team_name) AS team,
           coalesce(o.canonical_name, club) AS opponent
    FROM (SELECT *, if(teamStatus = 'home', away_team_club_name, home_team_club_name) AS club FROM flat_players)
    LEFT JOIN team_aliases t ON t.alias_name = team_name
    LEFT JOIN team_aliases o ON o.alias_name = club
    WHERE team_name IS NOT NULL),
tally AS (
    SELECT m.team, s.team AS suggested_team, count(*) AS votes
    FROM (SELECT * FROM met ANTI JOIN sides USING (year, team)) m
    JOIN sides s USING (year, round, teamStatus, opponent) WHERE s.team IS NOT NULL GROUP BY ALL)
SELECT *, sum(votes) OVER (PARTITION BY team)::BIGINT AS total_votes FROM tally
QUALIFY row_number() OVER (PARTITION BY team ORDER BY votes DESC, suggested_team) = 1"""


def reconcile_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Find match sides whose total player goals differ from the goals in the fixture feed."""
    feeds = open_feeds(spark, folder)
    return audits.reconcile_goals(feeds.fixtures, feeds.players, feeds.aliases)


GOAL_MISMATCHES_SQL = f"""WITH {SIDES}, {TEAM_CELLS}
SELECT id, s.teamStatus, s.year, s.round, s.team, goals AS fixture_goals, total AS player_goals,
       total - goals AS difference, player_rows
FROM sides s JOIN team_cells t ON {null_safe_join_condition("s", "t", *_TEAM_ROUND)}
WHERE metric = 'goals' AND goals IS NOT NULL AND total IS DISTINCT FROM goals"""


def form_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each match side's form features for data leakage from postponed matches that had not yet been played."""
    feeds = open_feeds(spark, folder)
    return audits.audit_form_leakage(feeds.fixtures, feeds.players, feeds.aliases)


FORM_LEAKAGE_SQL = f"""WITH {SIDES}, {PLAYERS},
sources AS (
    SELECT p.year, p.round, p.team, p.teamStatus, max(date) AS played_on,
           row_number() OVER (PARTITION BY p.year, p.team ORDER BY p.round NULLS LAST, p.teamStatus DESC) AS place
    FROM side_players p LEFT JOIN sides s ON {null_safe_join_condition("s", "p", *_TEAM_ROUND)} GROUP BY 1, 2, 3, 4),
featured AS (
    SELECT s.*, place FROM sides s JOIN sources own ON {null_safe_join_condition("s", "own", *_TEAM_ROUND)}
    QUALIFY count(*) OVER (PARTITION BY id) = 2)
SELECT id, f.teamStatus, f.year, f.round, f.team, date, count(e.place) AS prior_matches,
       count(e.place) - count(played_on) AS undated_matches, max(played_on) AS latest_source_date,
       CASE WHEN date IS NOT NULL THEN count(*) FILTER (played_on >= date) END AS leaked_matches
FROM featured f LEFT JOIN sources e ON {null_safe_join_condition("f", "e", "year", "team")} AND e.place < f.place
GROUP BY 1, 2, 3, 4, 5, 6"""
