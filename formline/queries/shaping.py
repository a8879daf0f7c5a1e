"""Queries that reshape the feeds, each using a single operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formline.metrics import BASIC_PROFILE, measure_names, select_measures
from formline.operators import columns, reshape, sides
from formline.plans.fixtures import with_start
from formline.plans.history import HOME_OR_AWAY, build_team_matches
from formline.plans.players import KEY_NAMES, REDUNDANT_FIELDS
from formline.plans.team_stats import aggregate_team_stats
from formline.queries.shared_sql import (
    DATED,
    FLAT_PLAYERS,
    SIDES,
    TEAM_CELLS,
    format_sql_list,
)
from formline.sources.feeds import open_feeds
from formline.sources.schemas import FIXTURES, INT, TEXT, UNUSED_PLAYER_FIELDS

_FIXTURE_TEXT = [field.name for field in FIXTURES if field.dataType == TEXT]
_FIXTURE_NUMBERS = [field.name for field in FIXTURES if field.dataType == INT]


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the schedule columns from the fixtures."""
    schedule_columns = ["year", "round", "localtime", "venue", "hteam", "ateam", "id"]
    return columns.select_columns(open_feeds(spark, folder).fixtures, schedule_columns)


SCHEDULE_SQL = (
    "SELECT year, round, f.localtime, venue, hteam, ateam, id FROM fixtures f"
)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the redundant and unpopulated columns from the flattened player feed."""
    return columns.drop_columns(
        open_feeds(spark, folder).players, REDUNDANT_FIELDS + UNUSED_PLAYER_FIELDS
    )


LEAN_PLAYERS_SQL = f"""WITH {FLAT_PLAYERS}
SELECT * EXCLUDE ({", ".join(REDUNDANT_FIELDS + UNUSED_PLAYER_FIELDS)}) FROM flat_players"""


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the player feed's join keys and rename them to match the fixture columns."""
    player_keys = open_feeds(spark, folder).players.select(
        "providerId", "player_playerId", "year", *KEY_NAMES
    )
    return columns.rename_columns(player_keys, KEY_NAMES)


PLAYER_KEYS_SQL = f"""WITH {FLAT_PLAYERS}
SELECT providerId, player_playerId, year, round_roundNumber AS round, home_team_club_name AS hteam,
       away_team_club_name AS ateam
FROM flat_players"""


def select_as(spark: SparkSession, folder: str) -> DataFrame:
    """Select the home side of each fixture as `team`, `goals`, `date` and `id`."""
    column_mapping = {"team": "hteam", "goals": "hgoals", "date": "date", "id": "id"}
    return columns.select_as(
        with_start(open_feeds(spark, folder).fixtures), column_mapping
    )


HOME_GOALS_SQL = (
    f"WITH {DATED} SELECT hteam AS team, hgoals AS goals, date, id FROM dated"
)


def tag_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Label the home side of each fixture with a literal column so the result can be unioned with away rows."""
    return columns.with_literal_column(
        select_as(spark, folder), HOME_OR_AWAY, sides.HOME.label
    )


TAGGED_HOME_GOALS_SQL = f"SELECT *, 'home' AS home_or_away FROM ({HOME_GOALS_SQL})"


def unpivot_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the home and away columns into one row per team and fixture."""
    return build_team_matches(open_feeds(spark, folder).fixtures)


TEAM_MATCHES_SQL = (
    f"WITH {SIDES} SELECT team, goals, date, teamStatus AS home_or_away, id FROM sides"
)


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored fixtures and all updates by column name. Update metadata is null for stored rows."""
    feeds = open_feeds(spark, folder)
    return reshape.union_by_name([feeds.fixtures, feeds.updates])


FIXTURE_VERSIONS_SQL = (
    "SELECT * FROM fixtures UNION ALL BY NAME SELECT * FROM fixture_updates"
)


def across_type(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing spaces from every string column in the fixtures."""
    return columns.transform_columns_by_type(
        open_feeds(spark, folder).fixtures, StringType, F.trim
    )


TRIMMED_FIXTURES_SQL = f"""SELECT * REPLACE ({format_sql_list('trim(f.{name}) AS "{name}"', _FIXTURE_TEXT)}) FROM fixtures f"""

_MARKS = ["marks", "marks_inside_50", "marks_on_lead"]


def across_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each side's total goals and per-player averages for the columns prefixed with `marks`."""
    feeds = open_feeds(spark, folder)
    team_stats = aggregate_team_stats(
        feeds.players,
        feeds.aliases,
        select_measures("goals", *_MARKS),
        count_as="player_rows",
    )
    return columns.transform_columns_by_prefix(
        team_stats, ["marks"], lambda total: total / F.col("player_rows")
    )


MARKS_PER_PLAYER_SQL = f"""WITH {TEAM_CELLS}
SELECT year, round, team, teamStatus, player_rows, max(total) FILTER (metric = 'goals') AS goals,
       {format_sql_list("max(mean) FILTER (metric = '{name}') AS {name}", _MARKS)}
FROM team_cells GROUP BY ALL"""


def fill_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls with zero in all numeric and string fixture columns except `id`."""
    return columns.fill_zero(open_feeds(spark, folder).fixtures, keep=["id"])


ZERO_FILLED_FIXTURES_SQL = f"""
SELECT * REPLACE ({format_sql_list("coalesce({name}, 0) AS {name}", _FIXTURE_NUMBERS)},
                  {format_sql_list('coalesce(f.{name}, 0::VARCHAR) AS "{name}"', _FIXTURE_TEXT)})
FROM fixtures f"""

_BOX_SCORE = [
    "providerId",
    "player_playerId",
    "team_name",
    sides.SIDE,
    *measure_names(BASIC_PROFILE[1:]),
]


def filter_side(spark: SparkSession, folder: str) -> DataFrame:
    """Return the box score statistics of home team players."""
    return sides.filter_side(open_feeds(spark, folder).players, sides.HOME).select(
        *_BOX_SCORE
    )


HOME_PLAYERS_SQL = f"WITH {FLAT_PLAYERS} SELECT {', '.join(_BOX_SCORE)} FROM flat_players WHERE teamStatus = 'home'"
