"""Cleaning queries for the fixture and player feeds: full pipelines, followed by their individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions import text
from formline.metrics import FEED_FIELDS
from formline.operators import lookups
from formline.operators.reshape import pack
from formline.operators.sides import SIDE, SIDE_LABELS
from formline.plans import fixtures, players
from formline.queries.loading import FLAT_RESULTS_SQL
from formline.queries.shared_sql import DATED, FLAT_PLAYERS, MATCHES, format_sql_list
from formline.sources.feeds import open_feeds

_CANONICAL = "coalesce((SELECT canonical_name FROM team_aliases WHERE alias_name = p.{name}), p.{name}) AS {name}"


def preprocess_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 16-column match table with region, date, time, margin and win labels."""
    feeds = open_feeds(spark, folder)
    return fixtures.preprocess_fixtures(feeds.fixtures, feeds.venue_rules)


CLEAN_FIXTURES_SQL = f"WITH {MATCHES} SELECT * FROM matches"


def match_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned match table with venue state and weather from the results feed."""
    return fixtures.attach_weather(
        preprocess_fixtures(spark, folder), open_feeds(spark, folder).results
    )


MATCH_WEATHER_SQL = f"""WITH {MATCHES}
SELECT m.*, r.id IS NOT NULL AS has_result, venue_state, weather_kind, weather_tempInCelsius
FROM matches m LEFT JOIN (SELECT DISTINCT * FROM ({FLAT_RESULTS_SQL})) r ON r.id = m.id"""


def clean_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the player feed: drop unused fields, rename keys, resolve team aliases and add full player names."""
    feeds = open_feeds(spark, folder)
    return players.clean_player_stats(
        pack(feeds.players, {"metrics": FEED_FIELDS}), feeds.aliases
    )


_TEAM_FIELDS = ["home_team_club_name", "away_team_club_name", "team_name"]
_RETAINED_TEXT_FIELDS = [
    "venue_name",
    *_TEAM_FIELDS,
    SIDE,
    "player_player_position",
    *players.NAME_PARTS,
]
_FULL_NAME = "coalesce(player_player_player_givenName, 'NA') || ' ' || coalesce(player_player_player_surname, 'NA')"

CLEAN_PLAYER_STATS_SQL = f"""WITH {FLAT_PLAYERS}
SELECT year, round_roundNumber AS round, venue_name, home_team_club_name AS hteam, away_team_club_name AS ateam,
       team_name, teamStatus, player_player_position, player_player_player_captain,
       [{", ".join(FEED_FIELDS)}] AS metrics, {_FULL_NAME} AS full_name
FROM (SELECT * REPLACE ({format_sql_list(_CANONICAL, _RETAINED_TEXT_FIELDS)}) FROM flat_players p)"""


def canonical_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical home club, away club and team names for each player row."""
    feeds = open_feeds(spark, folder)
    return lookups.canonical_names(
        feeds.players.select("year", "round_roundNumber", *_TEAM_FIELDS), feeds.aliases
    )


CANONICAL_NAMES_SQL = f"""WITH {FLAT_PLAYERS}
SELECT year, round_roundNumber, {format_sql_list(_CANONICAL, _TEAM_FIELDS)} FROM flat_players p"""


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full name for each player row."""
    name = text.full_name(*map(F.col, players.NAME_PARTS))
    return open_feeds(spark, folder).players.select(
        "providerId", "player_playerId", name.alias("full_name")
    )


FULL_NAME_SQL = f"WITH {FLAT_PLAYERS} SELECT providerId, player_playerId, {_FULL_NAME} AS full_name FROM flat_players"


def in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each player row's side is home or away. A null side yields false rather than null."""
    has_side = text.in_set(F.col(SIDE), SIDE_LABELS)
    return open_feeds(spark, folder).players.select(
        "providerId", "player_playerId", SIDE, has_side.alias("has_side")
    )


HAS_SIDE_SQL = """
SELECT providerId, player.playerId AS player_playerId, teamStatus,
       coalesce(teamStatus IN ('home', 'away'), false) AS has_side
FROM player_stats"""


def venue_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the region of each fixture's venue."""
    feeds = open_feeds(spark, folder)
    return lookups.attach_region(
        feeds.fixtures.select("id", "venue"), feeds.venue_rules
    )


VENUE_REGION_SQL = f"WITH {MATCHES} SELECT id, venue, region FROM matches"


def match_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the local date of each fixture."""
    return fixtures.with_start(open_feeds(spark, folder).fixtures).select(
        "id", "localtime", "date"
    )


MATCH_DATE_SQL = f"WITH {DATED} SELECT id, d.localtime, date FROM dated d"


def match_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the local start time of each fixture."""
    return fixtures.with_start(open_feeds(spark, folder).fixtures).select(
        "id", "localtime", "time"
    )


MATCH_TIME_SQL = f"WITH {DATED} SELECT id, d.localtime, time FROM dated d"


def win_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home and away win labels of each fixture."""
    labelled = fixtures.with_outcome(open_feeds(spark, folder).fixtures)
    return labelled.select("id", "hscore", "ascore", "home_win", "away_win")


WIN_FLAGS_SQL = f"WITH {DATED} SELECT id, hscore, ascore, home_win, away_win FROM dated"


def score_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin (home score minus away score) of each fixture."""
    return fixtures.with_outcome(open_feeds(spark, folder).fixtures).select(
        "id", "hscore", "ascore", "hdiff"
    )


SCORE_MARGIN_SQL = "SELECT id, hscore, ascore, hscore - ascore AS hdiff FROM fixtures"
