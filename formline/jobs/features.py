"""Jobs that build the 262-column feature table from raw feeds, partitioned by season or exported as CSV."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.jobs.archive import VERSION_COLUMNS
from formline.metrics import BASIC_PROFILE, HYBRID_PROFILE, measure_names
from formline.operators.joins import join_on
from formline.operators.missing import has_missing
from formline.operators.reshape import pack, unpack, union_by_name
from formline.operators.sides import SIDES, attach_sides, filter_team, prefixed
from formline.operators.versions import upsert_latest
from formline.plans.features import FORM_LAYOUT, match_features
from formline.plans.fixtures import preprocess_fixtures
from formline.plans.form import team_form
from formline.plans.team_stats import filter_players_for_matches, aggregate_team_stats
from formline.session import zstd_writes
from formline.sources.csv_files import read_csv, write_csv
from formline.sources.feeds import Feeds
from formline.sources.tables import SeasonTable, distinct_partition_values
from formline.workspace import materialize

log = logging.getLogger(__name__)

# Maps the two array columns of same-match statistics to the 122 flat columns they expand into.
HYBRID_LAYOUT = {
    prefixed("metrics", side): [
        prefixed(name, side) for name in measure_names(HYBRID_PROFILE)
    ]
    for side in SIDES
}


def compute_team_form(feeds: Feeds) -> DataFrame:
    """Compute team form from the player feed."""
    return team_form(aggregate_team_stats(feeds.players, feeds.aliases))


def build_match_features(
    feeds: Feeds, output: str, form: DataFrame | None = None
) -> SeasonTable:
    """Write the flat feature table to `match_features`, overwriting any existing table.

    If a precomputed `form` table is given, such as the weekly job's output, the player feed is not read.
    """
    features_df = _build_flat_features(
        feeds.fixtures,
        feeds.venue_rules,
        compute_team_form(feeds) if form is None else form,
    )
    table = _get_feature_table(features_df, output)
    with zstd_writes(feeds.spark):
        table.overwrite(features_df)
    return table


def replace_season_features(
    feeds: Feeds, output: str, seasons: Collection[int]
) -> SeasonTable:
    """Rebuild the given season partitions of the feature table, leaving other partitions untouched.

    Seasons are independent, so only their own rows are read. A season that no longer has rows is cleared.
    """
    feeds = feeds.for_seasons(seasons)
    features_df = _build_flat_features(
        feeds.fixtures, feeds.venue_rules, compute_team_form(feeds)
    )
    table = _get_feature_table(features_df, output)
    with zstd_writes(feeds.spark):
        table.rewrite_seasons(seasons, lambda _: features_df)
    return table


def refresh_match_features(
    feeds: Feeds,
    output: str,
    since: datetime | None = None,
    form: DataFrame | None = None,
) -> SeasonTable:
    """Apply fixture updates to the feature table, rewriting only the affected seasons.

    If `since` is set, only updates received at or after it mark a season as affected. If `form` is omitted, it is
    computed from those seasons' player rows. The existing table is never read, so an interrupted run
    can be recovered by rerunning it.
    """
    recent_updates = feeds.updates
    if since is not None:
        recent_updates = recent_updates.filter(
            F.col("received") >= F.lit(since.isoformat()).cast("timestamp_ntz")
        )
    fixture_versions = union_by_name([feeds.fixtures, feeds.updates])
    seasons = distinct_partition_values(
        join_on(
            fixture_versions, recent_updates.select("id").distinct(), ["id"], "semi"
        )
    )
    is_affected = F.col("year").isin(seasons)

    fixtures = materialize(
        upsert_latest(feeds.fixtures, feeds.updates, ["id"], VERSION_COLUMNS).filter(
            is_affected
        )
    )
    form = (
        compute_team_form(feeds.for_seasons(seasons))
        if form is None
        else form.filter(is_affected)
    )
    features_df = _build_flat_features(fixtures, feeds.venue_rules, form)
    table = _get_feature_table(features_df, output)
    with zstd_writes(feeds.spark):
        table.replace_seasons(features_df)
    return table


def export_season_features(feeds: Feeds, output: str, season: int) -> DataFrame:
    """Export one season's flat features as CSV, overwriting any previous export, and read the result back."""
    feeds = feeds.for_seasons([season])
    if has_missing(feeds.players):
        log.warning(
            "Season %d has missing player values; a team metric that lacks one enters form as 0",
            season,
        )
    else:
        log.info("Season %d has no missing player value", season)
    features_df = _build_flat_features(
        feeds.fixtures, feeds.venue_rules, compute_team_form(feeds)
    )
    return _export_csv(features_df, f"{output}/match_features_{season}.csv")


def export_match_stats(feeds: Feeds, output: str) -> DataFrame:
    """Export each match with both sides' hybrid statistics as CSV and read the result back.

    These statistics come from the match itself and must not be used to predict it (target leakage).
    """
    stats = pack(
        aggregate_team_stats(feeds.players, feeds.aliases, HYBRID_PROFILE),
        {"metrics": measure_names(HYBRID_PROFILE)},
    )
    matches = attach_sides(
        preprocess_fixtures(feeds.fixtures, feeds.venue_rules), stats, prefixed
    )
    return _export_csv(unpack(matches, HYBRID_LAYOUT), f"{output}/match_stats.csv")


def get_team_matches(feeds: Feeds, team: str) -> DataFrame:
    """Return a team's cleaned matches with both sides' basic stats, aggregating only its and its opponents' rows."""
    fixtures = filter_team(feeds.fixtures, team)
    stats = aggregate_team_stats(
        filter_players_for_matches(feeds.players, feeds.aliases, fixtures, team),
        feeds.aliases,
        BASIC_PROFILE,
    )
    return filter_team(
        attach_sides(preprocess_fixtures(fixtures, feeds.venue_rules), stats, prefixed),
        team,
    )


def _build_flat_features(
    fixtures: DataFrame, venue_rules: DataFrame, form: DataFrame
) -> DataFrame:
    return unpack(match_features(fixtures, venue_rules, form), FORM_LAYOUT)


def _get_feature_table(features_df: DataFrame, output: str) -> SeasonTable:
    return SeasonTable(
        features_df.sparkSession, f"{output}/match_features", features_df.schema
    )


def _export_csv(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
