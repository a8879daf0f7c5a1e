"""Data profiling queries: missing values, distributions and correlations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.metrics import FULL_PROFILE, METRICS
from formline.operators import distributions, missing
from formline.operators.columns import select_as
from formline.operators.correlation import correlations
from formline.operators.histogram import histogram as count_in_bins
from formline.operators.reshape import union_by_name
from formline.plans.team_stats import aggregate_team_stats
from formline.queries.loading import FLAT_RESULTS_SQL
from formline.queries.shared_sql import (
    FLAT_PLAYERS,
    PLAYER_CELLS,
    PLAYER_FIELDS,
    TEAM_CELLS,
    format_sql_list,
    null_safe_join_condition,
)
from formline.sources.feeds import Feeds, open_feeds


def _player_metrics(feeds: Feeds) -> DataFrame:
    return select_as(
        feeds.players,
        {"year": "year", **{measure.name: measure.source for measure in FULL_PROFILE}},
    )


def any_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each input table contains any missing values."""
    feeds = open_feeds(spark, folder)
    tables = {
        "player_stats": feeds.players,
        "fixtures": feeds.fixtures,
        "match_results": feeds.results,
        "team_aliases": feeds.aliases,
        "venue_regions": feeds.venue_rules,
    }
    return union_by_name(
        missing.any_missing(df).select(F.lit(name).alias("table_name"), "has_missing")
        for name, df in tables.items()
    )


_HAS_MISSING_SQL = "(SELECT count(*) FROM {0} WHERE COLUMNS(*) IS NOT NULL) < (SELECT count(*) FROM {0})"

ANY_MISSING_SQL = f"""WITH {FLAT_PLAYERS}, flat_results AS ({FLAT_RESULTS_SQL})
SELECT 'player_stats' AS table_name, {_HAS_MISSING_SQL.format("flat_players")} AS has_missing
UNION ALL SELECT 'fixtures', {_HAS_MISSING_SQL.format("fixtures")}
UNION ALL SELECT 'match_results', {_HAS_MISSING_SQL.format("flat_results")}
UNION ALL SELECT 'team_aliases', {_HAS_MISSING_SQL.format("team_aliases")}
UNION ALL SELECT 'venue_regions', {_HAS_MISSING_SQL.format("venue_regions")}"""


def empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and non-null values in each player feed column and flag all-null columns that can be dropped."""
    return missing.flag_empty_columns(open_feeds(spark, folder).players)


_NON_NULL_COUNTS_SQL = f"""count(*) AS player_rows, unnest([{format_sql_list("'{name}'", PLAYER_FIELDS)}]) AS column_name,
    unnest([{format_sql_list("count({name})", PLAYER_FIELDS)}]) AS present"""

EMPTY_COLUMNS_SQL = f"""WITH {FLAT_PLAYERS}
SELECT column_name, present, player_rows - present AS missing, present = 0 AS is_empty
FROM (SELECT {_NON_NULL_COUNTS_SQL} FROM flat_players)"""


def missing_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player column's null rate per season, to help select seasons and metrics for modelling."""
    return missing.count_missing(
        open_feeds(spark, folder).players, by=["year"]
    ).selectExpr(
        "year",
        "column_name",
        "present + missing AS player_rows",
        "missing",
        "missing / (present + missing) AS missing_share",
    )


MISSING_BY_SEASON_SQL = f"""WITH {FLAT_PLAYERS}
SELECT year, column_name, player_rows, player_rows - present AS missing,
       (player_rows - present) / player_rows AS missing_share
FROM (SELECT year, {_NON_NULL_COUNTS_SQL} FROM flat_players GROUP BY year)"""


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum, exact quartiles, mean, maximum and null count of each team metric."""
    feeds = open_feeds(spark, folder)
    return distributions.numeric_summary(
        aggregate_team_stats(feeds.players, feeds.aliases), METRICS
    )


NUMERIC_SUMMARY_SQL = f"""WITH {TEAM_CELLS}
SELECT metric, min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS maximum,
       count(teamStatus) - count(value) AS missing
FROM catalogue LEFT JOIN team_cells USING (metric) GROUP BY metric"""


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of each team metric, using equal-width bins with round-number edges."""
    feeds = open_feeds(spark, folder)
    return count_in_bins(aggregate_team_stats(feeds.players, feeds.aliases), METRICS)


# Values and bin widths are scaled by 1e9 to integers so that bin edges are exact.
HISTOGRAM_SQL = f"""WITH {TEAM_CELLS},
units AS (SELECT metric, round(value * 1e6)::BIGINT * 1000 AS v FROM team_cells WHERE value IS NOT NULL),
extents AS (
    SELECT metric, min(v) AS low, max(v) AS high, nullif(max(v) - min(v), 0) / ceil(log2(count(*)) + 1) AS cell,
           pow(10, floor(log10(cell))) AS base,
           base * CASE WHEN cell / base > 7 THEN 10 WHEN cell / base > 2.8 THEN 5 WHEN cell / base > 1.4 THEN 2
                       ELSE 1 END AS width
    FROM units GROUP BY metric),
bins AS (
    SELECT metric, bin, coalesce((floor(low / width) + bin - 1) * width, low) AS lower_edge,
           coalesce((floor(low / width) + bin) * width, high) AS upper_edge
    FROM (
        SELECT *, unnest(generate_series(1, coalesce(ceil(high / width) - floor(low / width), 1)::INT)) AS bin
        FROM extents))
SELECT metric, bin::INT AS bin, lower_edge / 1e9 AS lower_edge, upper_edge / 1e9 AS upper_edge,
       (SELECT count(*) FROM units u
        WHERE u.metric = b.metric AND v <= b.upper_edge AND (v > b.lower_edge OR b.bin = 1)) AS frequency
FROM bins b"""


def metric_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player metric's mean, variance, skewness and share of zeros, to identify near-Poisson metrics."""
    return distributions.dispersion(_player_metrics(open_feeds(spark, folder)), METRICS)


METRIC_DISPERSION_SQL = f"""WITH {PLAYER_CELLS},
centred AS (SELECT metric, value, value - avg(value) OVER (PARTITION BY metric) AS gap FROM player_cells)
SELECT metric, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance,
       var_samp(value) / nullif(avg(value), 0) AS dispersion,
       CASE WHEN min(value) < max(value) THEN avg(gap ** 3) / avg(gap ** 2) ** 1.5 END AS skewness,
       avg((value = 0)::INT) AS zero_share
FROM catalogue LEFT JOIN centred USING (metric) GROUP BY metric"""


def metric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between team metrics to identify redundant ones."""
    feeds = open_feeds(spark, folder)
    pair_correlations = correlations(
        aggregate_team_stats(feeds.players, feeds.aliases),
        list(combinations(sorted(METRICS), 2)),
    )
    return pair_correlations.withColumnsRenamed(
        {"column_a": "metric_a", "column_b": "metric_b"}
    )


METRIC_CORRELATIONS_SQL = f"""WITH {TEAM_CELLS},
measured AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM team_cells a JOIN team_cells b ON {null_safe_join_condition("a", "b", "year", "round", "team", "teamStatus")}
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY a.metric, b.metric)
SELECT a.metric AS metric_a, b.metric AS metric_b, coalesce(n, 0) AS n, correlation
FROM catalogue a JOIN catalogue b ON a.metric < b.metric
LEFT JOIN measured m ON m.metric_a = a.metric AND m.metric_b = b.metric"""


def approx_metric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of each player metric per season, in a single pass with bounded memory."""
    return distributions.approx_quartiles(
        _player_metrics(open_feeds(spark, folder)), METRICS, by=["year"]
    )


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct player and match counts per season and overall. The overall row has a null year."""
    distinct_columns = {"players": "player_playerId", "matches": "providerId"}
    return distributions.approx_distinct(
        open_feeds(spark, folder).players,
        distinct_columns,
        by="year",
        count_as="player_rows",
    )
