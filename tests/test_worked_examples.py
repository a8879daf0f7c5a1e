"""Test queries against hand-calculated results for a three-team season."""

from datetime import date

import pytest

from formline.metrics import METRICS
from formline.queries import features, form, quality, results, team_stats
from tests.compare import assert_same_rows
from tests.league import fixture, player, write_feeds

GOALS_INDEX = METRICS.index("goals")

# Fields: id, round, home team, away team, home score, away score, home goals, away goals, day in April, venue.
MATCHES = [
    (1, 1, "Ash", "Birch", 60, 40, 10, 6, 1, "Oval"),
    (2, 2, "Cedar", "Ash", 84, 84, 14, 14, 8, "Park"),
    (3, 3, "Birch", "Ash", 50, 40, 8, 6, 14, "Oval"),
    (4, 4, "Ash", "Birch", None, None, None, None, 24, "Oval"),
]

# Fields: round, team, side, player ID, goals, rating. Cedar is misspelt, and Ash has a null player ID in round 2.
PLAYERS = [
    (1, "Ash", "home", "ann", 7, 10),
    (1, "Ash", "home", "bo", 3, 20),
    (1, "Birch", "away", "cy", 5, 8),
    (2, "Ash", "away", "ann", 9, 30),
    (2, "Ash", "away", None, 5, 99),
    (2, "Ceder", "home", "di", 14, 1),
    (3, "Ash", "away", "ann", 2, 0),
    (3, "Ash", "away", "cy", 4, 0),
    (3, "Birch", "home", "bo", None, 0),
]


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    fixtures = [
        fixture(
            *match,
            hgoals=hgoals,
            agoals=agoals,
            localtime=f"2023-04-{day:02}",
            venue=venue,
            competition="Top",
        )
        for *match, hgoals, agoals, day, venue in MATCHES
    ]
    players = [
        player(
            *side,
            player_playerId=player_id,
            goals=goals,
            ratingPoints=rating,
            away_team_club_name="Ash",
        )
        for *side, player_id, goals, rating in PLAYERS
    ]
    rules = [
        {"rule_id": 1, "venue": "Oval", "region": "VIC"},
        {"rule_id": 2, "venue": "Park", "region": "SA"},
    ]
    input_dir = tmp_path_factory.mktemp("season")
    return write_feeds(
        input_dir,
        fixtures=fixtures,
        player_stats=players,
        venue_regions=rules,
        team_aliases=[],
    )


def test_ladder_includes_teams_on_a_bye_and_ranks_by_points(spark, season):
    ladder_df = results.ladder_by_round(spark, season).filter("round <> 2")
    round_1 = [
        (1, "Ash", 1, 4, 150.0, 1),
        (1, "Birch", 1, 0, 200 / 3, 2),
        (1, "Cedar", 0, 0, None, 3),
    ]
    round_3 = [
        (3, "Ash", 3, 6, 18400 / 174, 1),
        (3, "Birch", 2, 4, 90.0, 2),
        (3, "Cedar", 1, 2, 100.0, 3),
    ]
    columns = ["round", "team", "played", "ladder_points", "percentage", "ladder_rank"]
    assert_same_rows(ladder_df.select(*columns), round_1 + round_3)


def test_head_to_head_uses_home_team_perspective(spark, season):
    expected = [
        (1, 0, 0, 0, 0, None),
        (2, 0, 0, 0, 0, None),
        (3, 1, 0, 1, 0, -20.0),
        (4, 2, 1, 1, 0, 5.0),
    ]
    assert_same_rows(
        results.head_to_head(spark, season).drop("hteam", "ateam"), expected
    )


def test_away_match_in_home_region_does_not_count_as_travel(spark, season):
    ash_df = (
        results.rest_and_travel(spark, season)
        .filter("team = 'Ash'")
        .select("id", "rest_days", "travelled")
    )
    assert_same_rows(
        ash_df, [(1, None, False), (2, 7, True), (3, 6, False), (4, 10, False)]
    )


def test_home_advantage_rolls_up_regions_to_grand_total(spark, season):
    totals_df = (
        results.home_advantage(spark, season).filter("decade IS NULL").drop("decade")
    )
    by_region = [
        ("region", "VIC", 2, 2, 0, 0, 1.0, 15.0),
        ("region", "SA", 1, 0, 0, 1, 0.0, 0.0),
    ]
    assert_same_rows(totals_df, [*by_region, ("all", None, 3, 2, 0, 1, 2 / 3, 10.0)])


def test_conceded_form_counts_only_matches_with_both_sides(spark, season):
    form_df = features.conceded_form(spark, season).select(
        "id", "team", "prior_matches", "conceded_goals"
    )
    assert_same_rows(
        form_df,
        [
            (1, "Ash", 0, None),
            (1, "Birch", 0, None),
            (3, "Ash", 1, 5.0),
            (3, "Birch", 1, 10.0),
        ],
    )


def test_lineup_form_keeps_player_history_across_clubs(spark, season):
    lineups_df = (
        team_stats.lineup_form(spark, season)
        .filter("round > 1")
        .drop("year", "teamStatus")
    )
    round_2 = [(2, "Ash", 2, 1, 10.0, 10.0), (2, "Ceder", 1, 0, None, None)]
    assert_same_rows(
        lineups_df,
        [*round_2, (3, "Ash", 2, 2, 14.0, 20.0), (3, "Birch", 1, 1, 20.0, 20.0)],
    )


def test_debutants_and_null_player_ids_are_counted_but_not_averaged(spark, season):
    ash_df = team_stats.experienced_team_stats(spark, season).filter("team = 'Ash'")
    actual_df = ash_df.selectExpr(
        "round", "player_rows", "experienced_rows", f"mean_metrics[{GOALS_INDEX}]"
    )
    assert_same_rows(actual_df, [(1, 2, 0, None), (2, 2, 1, 9.0), (3, 2, 2, 3.0)])


def test_alias_for_misspelt_team_is_inferred_from_opponent(spark, season):
    assert_same_rows(
        quality.suggest_team_aliases(spark, season), [("Ceder", "Cedar", 1, 1)]
    )


def test_join_coverage_audit_reports_misspelt_team_as_unmatched_in_both_sources(
    spark, season
):
    assert_same_rows(
        quality.join_coverage_audit(spark, season), [(2023, 4, 2, 0, 1, 1, 1, 0)]
    )


def test_reconcile_goals_reports_mismatched_and_null_totals(spark, season):
    report_df = quality.reconcile_goals(spark, season).select(
        "id", "team", "fixture_goals", "player_goals", "difference"
    )
    assert_same_rows(
        report_df, [(1, "Birch", 6, 5.0, -1.0), (3, "Birch", 8, None, None)]
    )


def test_unbiased_form_does_not_zero_fill_first_match(spark, season):
    ash_df = form.team_form_unbiased(spark, season).filter("team = 'Ash'")
    actual_df = ash_df.selectExpr(
        "prior_matches", f"metrics[{GOALS_INDEX}]", f"cum_metrics[{GOALS_INDEX}]"
    )
    assert_same_rows(actual_df, [(0, None, None), (1, 10.0, 10.0), (2, 14.0, 12.0)])


def test_leakage_audit_flags_later_rounds_played_before_postponed_match(
    spark, tmp_path
):
    start_dates = {
        1: "2023-04-01",
        2: "2023-04-25",
        3: "2023-04-15",
        4: "2023-04-22",
        5: "TBC",
        6: "2023-05-06",
    }
    fixtures = [
        fixture(round_number, round_number, localtime=start)
        for round_number, start in start_dates.items()
    ]
    players = [
        player(round_number, *side)
        for round_number in start_dates
        for side in (("Ash", "home"), ("Birch", "away"))
    ]
    audit_df = quality.form_leakage_audit(
        spark, write_feeds(tmp_path, fixtures=fixtures, player_stats=players)
    )
    postponed_date = date(2023, 4, 25)
    assert_same_rows(
        audit_df.filter("team = 'Ash'").select("round", *audit_df.columns[-4:]),
        [
            (1, 0, 0, None, 0),
            (2, 1, 0, date(2023, 4, 1), 0),
            (3, 2, 0, postponed_date, 1),
            (4, 3, 0, postponed_date, 1),
            (5, 4, 0, postponed_date, None),
            (6, 5, 1, postponed_date, 0),
        ],
    )
