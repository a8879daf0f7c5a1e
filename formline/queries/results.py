"""Queries derived from fixtures: scoring, head-to-head records, standings and ratings."""

from pyspark.sql import DataFrame, SparkSession

from formline.operators.ordering import sort_rows
from formline.plans import history, standings
from formline.queries.cleaning import preprocess_fixtures
from formline.queries.shaping import TEAM_MATCHES_SQL
from formline.queries.shared_sql import MATCHES, SIDES, SIDES_FROM_DATED
from formline.ratings import elo, forecast, margins
from formline.sources.feeds import open_feeds


def rolling_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's rolling average of goals over the current and previous two matches, home or away."""
    return history.compute_rolling_goals(open_feeds(spark, folder).fixtures)


ROLLING_GOALS_SQL = f"""WITH {SIDES}
SELECT team, goals, date, teamStatus AS home_or_away,
       CASE WHEN count(goals) OVER w = 3 THEN avg(goals) OVER w END AS avg_goals, id
FROM sides WHERE hdiff IS NOT NULL
WINDOW w AS (PARTITION BY team ORDER BY date NULLS LAST, teamStatus DESC, id ROWS 2 PRECEDING)"""


def sort_team_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per team and fixture, with a row number ordered by team and date."""
    return sort_rows(
        history.build_team_matches(open_feeds(spark, folder).fixtures),
        ["team", *history.DATE_ORDER],
    )


SORTED_TEAM_MATCHES_SQL = f"""
SELECT row_number() OVER (ORDER BY team NULLS LAST, date NULLS LAST, home_or_away DESC, id) AS sort_position, *
FROM ({TEAM_MATCHES_SQL})"""


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the two teams' all-time head-to-head record before each match."""
    return history.compute_head_to_head(open_feeds(spark, folder).fixtures)


HEAD_TO_HEAD_SQL = f"""WITH {SIDES}
SELECT f.id, f.hteam, f.ateam, count(e.id) AS meetings, count(*) FILTER (scored > conceded) AS hteam_wins,
       count(*) FILTER (scored < conceded) AS ateam_wins, count(*) FILTER (scored = conceded) AS draws,
       avg(scored - conceded) AS mean_margin
FROM fixtures f
LEFT JOIN (SELECT * FROM sides WHERE hdiff IS NOT NULL AND round IS NOT NULL) e
  ON e.team = f.hteam AND e.opponent = f.ateam AND (e.year, e.round) < (f.year, f.round)
WHERE f.round IS NOT NULL AND f.hteam <> f.ateam GROUP BY ALL"""


def rest_and_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's rest days before a match and whether it plays outside its home region."""
    return history.compute_rest_and_travel(preprocess_fixtures(spark, folder))


REST_AND_TRAVEL_SQL = f"""WITH {MATCHES}, {SIDES_FROM_DATED},
placed AS (SELECT s.*, region FROM sides s JOIN matches USING (id) WHERE team IS NOT NULL AND s.date IS NOT NULL),
homes AS (
    SELECT year, team, region AS home_region FROM placed WHERE teamStatus = 'home' AND region IS NOT NULL
    GROUP BY year, team, region QUALIFY row_number() OVER (PARTITION BY year, team ORDER BY count(*) DESC, region) = 1)
SELECT id, teamStatus AS home_or_away, year, team, date,
       (date - lag(date) OVER (PARTITION BY year, team ORDER BY date, teamStatus DESC, id))::INT AS rest_days,
       region, home_region, region <> home_region AS travelled
FROM placed LEFT JOIN homes USING (year, team)"""


def ladder_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each competition's standings after every round."""
    return standings.compute_ladder_by_round(open_feeds(spark, folder).fixtures)


LADDER_SQL = f"""WITH {SIDES},
counted AS (
    SELECT * FROM sides
    WHERE round IS NOT NULL AND hdiff IS NOT NULL AND hteam <> ateam AND is_final IS DISTINCT FROM 1),
totals AS (
    SELECT competition, year, r.round, team, count(*) FILTER (c.round <= r.round) AS played,
           count(*) FILTER (c.round <= r.round AND scored > conceded) AS wins,
           count(*) FILTER (c.round <= r.round AND scored = conceded) AS draws,
           coalesce(sum(scored) FILTER (c.round <= r.round), 0)::BIGINT AS points_for,
           coalesce(sum(conceded) FILTER (c.round <= r.round), 0)::BIGINT AS points_against
    FROM counted c JOIN (SELECT DISTINCT competition, year, round FROM counted) r USING (competition, year)
    GROUP BY competition, year, r.round, team)
SELECT *, rank() OVER (
    PARTITION BY competition, year, round ORDER BY ladder_points DESC, percentage DESC NULLS LAST)::INT AS ladder_rank
FROM (
    SELECT *, 4 * wins + 2 * draws AS ladder_points, 100 * points_for / nullif(points_against, 0) AS percentage
    FROM totals)"""


def home_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute home advantage by region and decade, with rollup totals."""
    return standings.compute_home_advantage(preprocess_fixtures(spark, folder))


HOME_ADVANTAGE_SQL = f"""WITH {MATCHES}
SELECT CASE grouping(region, decade) WHEN 0 THEN 'region_decade' WHEN 1 THEN 'region' ELSE 'all' END AS grain,
       region, decade, count(*) AS matches, count(*) FILTER (hdiff > 0) AS home_wins,
       count(*) FILTER (hdiff < 0) AS away_wins, count(*) FILTER (hdiff = 0) AS draws,
       avg(home_win) AS home_win_rate, avg(hdiff) AS mean_hdiff
FROM (SELECT *, (floor(year / 10) * 10)::INT AS decade FROM matches WHERE hdiff IS NOT NULL)
GROUP BY ROLLUP (region, decade)"""


def team_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of teams linked by matches, within which form and ratings are comparable."""
    return standings.find_team_pools(open_feeds(spark, folder).fixtures)


TEAM_POOLS_SQL = f"""WITH RECURSIVE {SIDES},
links AS (SELECT DISTINCT team, opponent FROM sides WHERE hdiff IS NOT NULL AND team <> opponent),
reach(team, reached) AS (
    SELECT team, team FROM sides WHERE team IS NOT NULL
    UNION
    SELECT reach.team, opponent FROM reach JOIN links ON links.team = reached)
SELECT team, min(reached) AS pool, count(*) AS pool_teams FROM reach GROUP BY team"""


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both teams' Elo ratings before each match, carrying ratings over between seasons."""
    return elo.elo_ratings(open_feeds(spark, folder).fixtures)


def margin_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's season rating in points, adjusted for opponent strength."""
    return margins.compute_margin_ratings(open_feeds(spark, folder).fixtures)


def season_forecast(spark: SparkSession, folder: str, season: int = 2025) -> DataFrame:
    """Forecast each team's final points and its first-place and top-four probabilities for an unfinished season."""
    return forecast.forecast_season(open_feeds(spark, folder).fixtures, season)
