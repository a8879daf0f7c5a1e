"""Team form features, derived from each team's previous matches.

Inputs are team statistics with one row per year, round, team and side; all other columns are
treated as metrics. A window partition therefore holds at most two rows per round, regardless of data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.operators.columns import fill_zero
from formline.operators.ordering import Desc, sort_keys
from formline.operators.reshape import ArrayLayout, pack
from formline.operators.sides import SIDE, TEAM_ROUND
from formline.operators.windows import (
    count_so_far,
    cumulative_mean,
    lag_columns,
    rolling_mean,
    running_sums,
)

TEAM_SEASON = ["year", "team"]
FORM_ARRAYS = ["metrics", "cum_metrics"]

# If a team appears twice in a round, its home row sorts first.
ROUND_ORDER = ["round", Desc(SIDE)]


def get_metric_columns(stats: DataFrame) -> list[str]:
    """Return the metric column names of a team statistics table."""
    return [name for name in stats.columns if name not in TEAM_ROUND]


def form_layout(metrics: list[str], suffix: str = "") -> ArrayLayout:
    """Map each of the two form array columns to the flat columns packed into it."""
    return {
        f"metrics{suffix}": [f"{name}{suffix}" for name in metrics],
        f"cum_metrics{suffix}": [f"cum_{name}{suffix}" for name in metrics],
    }


def zero_form(stats: DataFrame) -> Column:
    """Return an array of zeros, the default form for a team with no previous matches."""
    return F.array_repeat(F.lit(0.0), len(get_metric_columns(stats)))


def compute_post_match_form(stats: DataFrame) -> DataFrame:
    """Compute form after each match: the match's `metrics` and their season-to-date means in `cum_metrics`.

    Nulls are filled with 0, and the means include one extra all-zero match at the start of the season.
    `matches` is the running row count, `next_round` is the next row's round, and `is_latest` flags the last row.
    """
    metrics = get_metric_columns(stats)
    window = Window.partitionBy(*TEAM_SEASON).orderBy(*sort_keys(ROUND_ORDER))
    return (
        stats.transform(fill_zero, keep=TEAM_ROUND)
        .transform(pack, {"metrics": metrics})
        .transform(
            running_sums,
            TEAM_SEASON,
            ROUND_ORDER,
            "metrics",
            len(metrics),
            "cum_metrics",
        )
        .transform(count_so_far, TEAM_SEASON, ROUND_ORDER, "matches")
        .withColumns(
            {
                "next_round": F.lead("round").over(window),
                "is_latest": F.lead(SIDE).over(window).isNull(),
            }
        )
        .withColumn(
            "cum_metrics",
            F.transform("cum_metrics", lambda total: total / (F.col("matches") + 1)),
        )
    )


def team_form(stats: DataFrame) -> DataFrame:
    """Compute pre-match form by lagging post-match form by one match within each team and season.

    A match is excluded from its own form: totals 10, 14, 6 give `metrics` 0, 10, 14 and `cum_metrics` 0, 5, 8.
    """
    lagged = lag_columns(
        compute_post_match_form(stats), TEAM_SEASON, ROUND_ORDER, FORM_ARRAYS
    )
    return lagged.select(
        *TEAM_ROUND,
        *(F.coalesce(name, zero_form(stats)).alias(name) for name in FORM_ARRAYS),
    )


def compute_unbiased_form(stats: DataFrame) -> DataFrame:
    """Compute pre-match form without zero-filling: totals 10, 14, 6 give `cum_metrics` null, 10, 12."""
    metrics = get_metric_columns(stats)
    return (
        stats.transform(
            count_so_far, TEAM_SEASON, ROUND_ORDER, "prior_matches", start=0
        )
        .transform(lag_columns, TEAM_SEASON, ROUND_ORDER, metrics)
        .transform(cumulative_mean, TEAM_SEASON, ROUND_ORDER, metrics, skip_nulls=True)
        .transform(pack, form_layout(metrics))
        .select(*TEAM_ROUND, "prior_matches", *FORM_ARRAYS)
    )


def compute_current_form(stats: DataFrame) -> DataFrame:
    """Return the latest post-match form for each year and team."""
    return (
        compute_post_match_form(stats)
        .filter("is_latest")
        .select(*TEAM_SEASON, "matches", *FORM_ARRAYS)
    )


def compute_season_to_date(stats: DataFrame) -> DataFrame:
    """Compute season-to-date means, including the current match. A null propagates to that metric's later means."""
    metrics = get_metric_columns(stats)
    return (
        stats.transform(count_so_far, TEAM_SEASON, ROUND_ORDER, "matches")
        .transform(cumulative_mean, TEAM_SEASON, ROUND_ORDER, metrics)
        .transform(pack, form_layout(metrics))
        .drop("metrics")
    )


def add_rolling_stats(
    stats: DataFrame, width: int = 3, prefix: str = "roll_"
) -> DataFrame:
    """Add each metric's mean over the team's last `width` matches, across seasons, including the current match."""
    return rolling_mean(
        stats,
        ["team"],
        ["year", *ROUND_ORDER],
        get_metric_columns(stats),
        width,
        prefix,
    )
