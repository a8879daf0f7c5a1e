"""Queries that run a streaming job over all available input in the folder and read its output table."""

from pyspark.sql import DataFrame, SparkSession

from formline.metrics import BASIC_PROFILE, measure_names
from formline.queries.loading import FLAT_RESULTS_SQL, TYPED_LINES
from formline.queries.shared_sql import (
    LATEST_UPDATES,
    SIDES_FROM_DATED,
    TEAM_CELLS,
    TEAM_STATS,
    dated_cte,
    format_sql_list,
)
from formline.sources.feeds import open_feeds
from formline.streaming import delay, ingest, results, teams, weather
from formline.workspace import new_folder_path


def stream_fixture_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fixture lines into the archive, quarantine invalid lines and count both per season."""
    output_path = new_folder_path(spark, "stream")
    ingest.ingest_fixture_lines(
        open_feeds(spark, folder).stream("fixture_dumps"), output_path
    ).awaitTermination()
    return ingest.count_landed_lines(spark, output_path)


LANDED_LINE_COUNTS_SQL = f"""WITH {TYPED_LINES}
SELECT season, count(*) FILTER (is_sound) AS accepted, count(*) FILTER (NOT is_sound) AS rejected,
       count(DISTINCT id) FILTER (is_sound) AS matches
FROM typed_lines GROUP BY season"""


def stream_player_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the player stream, write it partitioned by season and count the stored rows per match."""
    output_path = new_folder_path(spark, "stream")
    ingest.ingest_players(
        open_feeds(spark, folder).stream("player_stats"), output_path
    ).awaitTermination()
    return ingest.count_landed_players(spark, output_path)


LANDED_PLAYER_COUNTS_SQL = """
SELECT year, providerId, count(*) AS player_rows, count(DISTINCT player.playerId) AS players
FROM (SELECT DISTINCT * FROM player_stats) GROUP BY ALL"""


def stream_fixture_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's latest score and labels from the update stream."""
    output_path = new_folder_path(spark, "stream")
    results.follow_results(
        open_feeds(spark, folder).stream("fixture_updates"), output_path
    ).awaitTermination()
    return results.live_results(spark, output_path).read().drop("updated")


LATEST_RESULTS_SQL = f"""WITH {LATEST_UPDATES}, {dated_cte("newest_updates")}
SELECT id, update_id, year, round, hteam, ateam, hscore, ascore, complete, hdiff, home_win, away_win FROM dated"""


def stream_rolling_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's average goals over its last three completed matches from the update stream."""
    output_path = new_folder_path(spark, "stream")
    results.follow_rolling_goals(
        open_feeds(spark, folder).stream("fixture_updates"), output_path
    ).awaitTermination()
    return results.live_rolling_goals(spark, output_path).read().drop("bucket")


RECENT_GOALS_SQL = f"""WITH {LATEST_UPDATES}, {dated_cte("newest_updates")}, {SIDES_FROM_DATED}
SELECT team, matches, last_date, CASE WHEN list_count(latest) = 3 THEN list_avg(latest) END AS avg_goals
FROM (
    SELECT team, count(*) AS matches, max(date) AS last_date,
           list_reverse(list(goals ORDER BY date, teamStatus DESC, id))[1:3] AS latest
    FROM sides WHERE complete = 100 AND hdiff IS NOT NULL AND date IS NOT NULL AND team IS NOT NULL GROUP BY team)"""


def stream_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate each side's six basic statistics from the player stream."""
    feeds = open_feeds(spark, folder)
    output_path = new_folder_path(spark, "stream")
    teams.follow_team_stats(
        feeds.stream("player_stats"), feeds.aliases, output_path
    ).awaitTermination()
    return teams.live_team_stats(spark, output_path).read()


SIDE_TOTALS_SQL = f"""WITH {TEAM_STATS}
SELECT year, round, team, teamStatus, player_rows, {format_sql_list("metrics[{slot}] AS {name}", measure_names(BASIC_PROFILE))}
FROM team_stats"""


def stream_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each team's form for its next match from the player stream, including late data."""
    feeds = open_feeds(spark, folder)
    output_path = new_folder_path(spark, "stream")
    teams.follow_team_form(
        feeds.stream("player_stats"), feeds.aliases, output_path
    ).awaitTermination()
    return teams.live_team_form(spark, output_path).read()


CURRENT_FORM_SQL = f"""WITH {TEAM_CELLS}
SELECT year, team, matches, list(latest ORDER BY slot) AS metrics, list(running ORDER BY slot) AS cum_metrics
FROM (
    SELECT year, team, slot, count(*) AS matches,
           last(coalesce(value, 0) ORDER BY round NULLS LAST, teamStatus DESC) AS latest,
           coalesce(sum(value), 0) / (count(*) + 1) AS running
    FROM team_cells GROUP BY ALL)
GROUP BY ALL"""


def stream_feed_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily arrival latency statistics for the fixture update stream."""
    output_path = new_folder_path(spark, "stream")
    delay.follow_feed_delay(
        open_feeds(spark, folder).stream("fixture_updates"), output_path
    ).awaitTermination()
    return delay.feed_delay(spark, output_path).read().drop("year")


FEED_DELAY_SQL = """
SELECT updated::DATE AS update_date, count(*) AS updates, count(*) FILTER (delay > 3600) AS late_updates,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM (SELECT DISTINCT update_id, updated, (epoch_us(received) - epoch_us(updated)) / 1e6 AS delay FROM fixture_updates)
WHERE updated IS NOT NULL GROUP BY ALL"""


def stream_match_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join the fixture stream to weather from the results stream as the two arrive independently."""
    feeds = open_feeds(spark, folder)
    output_path = new_folder_path(spark, "stream")
    weather.follow_match_weather(
        feeds.stream("fixtures"), feeds.stream("match_results"), output_path
    ).awaitTermination()
    return weather.live_match_weather(spark, output_path).read()


WEATHER_PAIRS_SQL = f"""
SELECT DISTINCT id, f.year, round, hteam, ateam, hscore + ascore AS total_score, venue_state, weather_kind,
       weather_tempInCelsius
FROM fixtures f JOIN ({FLAT_RESULTS_SQL}) USING (id)"""
