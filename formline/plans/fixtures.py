"""Build the cleaned match table with region, date, time, margin and win labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.clock import match_date, match_time
from formline.functions.outcomes import score_margin, win_flag
from formline.operators.columns import require_columns, select_columns
from formline.operators.lookups import attach_region

# Columns of the cleaned match table, in output order.
MATCH_COLUMNS = [
    "year",
    "round",
    "date",
    "time",
    "region",
    "venue",
    "hteam",
    "ateam",
    "hscore",
    "ascore",
    "hdiff",
    "is_grand_final",
    "is_final",
    "home_win",
    "away_win",
    "id",
]

WEATHER_COLUMNS = ["venue_state", "weather_kind", "weather_tempInCelsius"]

# SQL predicates on fixtures. HAS_TWO_TEAMS evaluates to null if either team is null, which filters the row out.
IS_PLAYED = "hscore IS NOT NULL AND ascore IS NOT NULL"
HAS_TWO_TEAMS = "hteam <> ateam"
HAS_ROUND = "round IS NOT NULL"


def with_outcome(fixtures: DataFrame) -> DataFrame:
    """Add the home margin `hdiff` and the labels `home_win` and `away_win`, both 0 for a draw."""
    home, away = F.col("hscore"), F.col("ascore")
    return fixtures.withColumns(
        {
            "hdiff": score_margin(home, away),
            "home_win": win_flag(home, away),
            "away_win": win_flag(away, home),
        }
    )


def with_start(fixtures: DataFrame) -> DataFrame:
    """Add the local start `date` and `time` of each match."""
    return fixtures.withColumns(
        {"date": match_date(F.col("localtime")), "time": match_time(F.col("localtime"))}
    )


def preprocess_fixtures(fixtures: DataFrame, venue_rules: DataFrame) -> DataFrame:
    """Return one row of `MATCH_COLUMNS` per raw fixture, including unplayed fixtures."""
    require_columns(fixtures, ["localtime", "venue", "hscore", "ascore"])
    return select_columns(
        attach_region(with_outcome(with_start(fixtures)), venue_rules), MATCH_COLUMNS
    )


def attach_weather(matches: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the deduplicated venue state and weather from the results feed, and add a `has_result` flag."""
    weather = results.select(
        "id", F.lit(True).alias("has_result"), *WEATHER_COLUMNS
    ).distinct()
    joined = matches.join(weather, "id", "left")
    return joined.select(
        *matches.columns,
        F.col("has_result").isNotNull().alias("has_result"),
        *WEATHER_COLUMNS
    )
