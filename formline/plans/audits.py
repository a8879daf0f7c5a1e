"""Data quality audits for mismatches between feeds and lookups that would make feature joins silently drop rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.metrics import select_measures
from formline.operators.joins import join_on
from formline.operators.lookups import canonical_name
from formline.operators.ordering import sort_keys
from formline.operators.reshape import union_by_name
from formline.operators.sides import (
    AWAY,
    HOME,
    SIDE,
    SIDES,
    TEAM_ROUND,
    attach_sides,
    select_side,
    suffixed,
    unpivot_sides,
)
from formline.plans.fixtures import with_start
from formline.plans.form import ROUND_ORDER, TEAM_SEASON
from formline.plans.team_stats import (
    filter_valid_sides,
    aggregate_team_stats,
    with_team_keys,
)
from formline.workspace import materialize


def audit_join_coverage(
    fixtures: DataFrame, players: DataFrame, aliases: DataFrame
) -> DataFrame:
    """For each season, count fixtures by which sides have player rows, and count sides with no fixture."""
    team_rounds = materialize(aggregate_team_stats(players, aliases, measures=()))
    coverage = fixtures.select("year", "round", "hteam", "ateam")
    for side in SIDES:
        side_keys = select_side(team_rounds, side).withColumnRenamed(SIDE, side.label)
        coverage = join_on(coverage, side_keys, ["year", "round", side.team], "left")
    fixture_sides = unpivot_sides(fixtures, ["year", "round"]).distinct()
    orphans = join_on(team_rounds, fixture_sides, TEAM_ROUND, "anti").select(
        "year", F.col(SIDE).alias("orphan")
    )

    is_fixture = F.col("orphan").isNull()
    has_home = F.col(HOME.label).isNotNull()
    has_away = F.col(AWAY.label).isNotNull()
    conditions = {
        "fixtures": is_fixture,
        "both_sides": has_home & has_away,
        "home_only": has_home & ~has_away,
        "away_only": has_away & ~has_home,
        "no_sides": is_fixture & ~has_home & ~has_away,
        "orphan_home": F.col("orphan") == HOME.label,
        "orphan_away": F.col("orphan") == AWAY.label,
    }
    per_year = union_by_name([coverage, orphans]).groupBy("year")
    return per_year.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def unmapped_venues(fixtures: DataFrame, venue_rules: DataFrame) -> DataFrame:
    """Return venues that have no region rule, with their match count and first and last year of use."""
    venues = (
        fixtures.filter("venue IS NOT NULL")
        .groupBy("venue")
        .agg(
            F.count("*").alias("matches"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return venues.join(venue_rules, "venue", "anti")


def find_unmatched_team_names(
    fixtures: DataFrame, players: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return team names in the player feed that match no fixture in the same year after alias resolution."""
    players_with_team = with_team_keys(players).filter("team IS NOT NULL")
    per_match = canonical_name(
        players_with_team.groupBy("year", "team", "providerId").count(), aliases, "team"
    )
    return (
        _filter_unmatched_teams(per_match, fixtures)
        .groupBy("year", "team")
        .agg(
            F.sum("count").alias("player_rows"),
            F.count_distinct("providerId").alias("matches"),
        )
    )


def suggest_team_aliases(
    fixtures: DataFrame, players: DataFrame, aliases: DataFrame
) -> DataFrame:
    """For each unmatched team name, suggest the fixture team that most often played its opponents in the same rounds.

    Ties are broken by team name, ascending.
    """
    join_keys = ["year", "round", SIDE, "opponent"]
    opponent = F.when(
        F.col(SIDE) == HOME.label, F.col("away_team_club_name")
    ).otherwise(F.col("home_team_club_name"))
    matchups = (
        filter_valid_sides(players)
        .withColumn("opponent", opponent)
        .select("team", *join_keys)
        .dropna()
        .distinct()
    )
    for column in ("team", "opponent"):
        matchups = canonical_name(matchups, aliases, column)
    unmatched = _filter_unmatched_teams(matchups, fixtures).distinct()

    sides = unpivot_sides(
        fixtures, ["year", "round"], {"opponent": (AWAY.team, HOME.team)}
    ).dropna()
    candidates = sides.groupBy(*join_keys, F.col("team").alias("candidate")).count()
    vote_counts = (
        join_on(unmatched, candidates, join_keys)
        .groupBy("team", "candidate")
        .agg(F.sum("count").alias("votes"))
    )
    return vote_counts.groupBy("team").agg(
        F.min_by("candidate", F.struct(-F.col("votes"), "candidate")).alias(
            "suggested_team"
        ),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )


def reconcile_goals(
    fixtures: DataFrame, players: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return fixture sides whose player goals are incomplete or do not sum to the fixture's goal count."""
    sides = unpivot_sides(
        fixtures, ["id", "year", "round"], {"fixture_goals": ("hgoals", "agoals")}
    )
    totals = aggregate_team_stats(
        players, aliases, select_measures("goals"), count_as="player_rows"
    )
    joined = join_on(sides.filter("fixture_goals IS NOT NULL"), totals, TEAM_ROUND)
    return joined.filter("NOT goals <=> fixture_goals").selectExpr(
        "id",
        SIDE,
        "year",
        "round",
        "team",
        "fixture_goals",
        "goals AS player_goals",
        "goals - fixture_goals AS difference",
        "player_rows",
    )


def audit_form_leakage(
    fixtures: DataFrame, players: DataFrame, aliases: DataFrame
) -> DataFrame:
    """For both sides of each match with features, count the matches included in its form that were not yet played.

    Form is computed in round order, so a round 2 match postponed until after round 4 leaks into rounds 3 and 4.
    A source match takes the latest fixture date for its round, team and side. It leaks if that is on or after
    the current match's `date`; if `date` is null, so is `leaked_matches`. No metric columns are read.
    """
    matches = with_start(fixtures).select(
        "id", "year", "round", "hteam", "ateam", "date"
    )
    dates = (
        unpivot_sides(matches, ["year", "round", "date"])
        .groupBy(*TEAM_ROUND)
        .agg(F.max("date").alias("played_on"))
    )
    sources = join_on(
        aggregate_team_stats(players, aliases, measures=()), dates, TEAM_ROUND, "left"
    )

    season_window = Window.partitionBy(*TEAM_SEASON).orderBy(*sort_keys(ROUND_ORDER))
    prior_rounds = season_window.rowsBetween(Window.unboundedPreceding, -1)
    history_cols = {
        "prior_matches": F.count("*").over(prior_rounds),
        "source_dates": F.collect_list("played_on").over(prior_rounds),
    }
    paired = attach_sides(
        matches,
        sources.withColumns(history_cols).drop("played_on"),
        suffixed,
        keep_unpaired=False,
    )

    column_pairs = {
        name: tuple(suffixed(name, side) for side in SIDES) for name in history_cols
    }
    leaked_count = F.size(
        F.filter("source_dates", lambda played_on: played_on >= F.col("date"))
    )
    return unpivot_sides(paired, ["id", "year", "round", "date"], column_pairs).select(
        "id",
        SIDE,
        "year",
        "round",
        "team",
        "date",
        "prior_matches",
        (F.col("prior_matches") - F.size("source_dates")).alias("undated_matches"),
        F.array_max("source_dates").alias("latest_source_date"),
        F.when(F.isnotnull("date"), leaked_count).cast("long").alias("leaked_matches"),
    )


def _filter_unmatched_teams(df: DataFrame, fixtures: DataFrame) -> DataFrame:
    fixture_teams = unpivot_sides(fixtures, ["year"]).select("year", "team").distinct()
    return join_on(df, fixture_teams, ["year", "team"], "anti")
