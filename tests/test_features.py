"""Check features against hand-computed values for a small synthetic season.

The data includes a draw, byes, team aliases, a null value and an unplayed match.
"""

from datetime import date

import pytest

from formline.metrics import select_measures
from formline.operators.reshape import flatten
from formline.plans.features import attach_form_as_of, match_features
from formline.plans.form import team_form
from formline.plans.history import compute_rolling_goals
from formline.plans.team_stats import aggregate_team_stats
from formline.sources.feeds import Feeds
from tests.compare import assert_same_rows
from tests.league import fixture, create_feed_df, player, write_feeds

MEASURES = select_measures("goals", "avg_time_on_ground")

FIXTURES = [
    fixture(
        match_id,
        round_number,
        home,
        away,
        *scores,
        localtime=start,
        venue=venue,
        hgoals=goals[0],
        agoals=goals[1]
    )
    for match_id, round_number, start, venue, home, away, goals, scores in [
        (
            1,
            1,
            "2023-03-16 19:20:00",
            "M.C.G.",
            "Richmond",
            "Geelong",
            (10, 8),
            (65, 50),
        ),
        (
            2,
            1,
            "2023-03-18 13:45:00",
            "Cazaly's Stadium",
            "Western Bulldogs",
            "Melbourne",
            (6, 6),
            (40, 40),
        ),
        (
            3,
            2,
            "2023-03-25 16:35:00",
            "Unknown Park",
            "Melbourne",
            "Richmond",
            (4, 14),
            (30, 90),
        ),
        (
            4,
            3,
            "2023-04-01 19:30:00",
            "Wellington",
            "Geelong",
            "Western Bulldogs",
            (12, 9),
            (80, 60),
        ),
        (
            5,
            3,
            "2023-04-02 15:20:00",
            "Subiaco",
            "Richmond",
            "Melbourne",
            (6, 11),
            (41, 70),
        ),
        (
            6,
            4,
            "2023-04-08 13:45:00",
            "Gabba",
            "Geelong",
            "Richmond",
            (None, None),
            (None, None),
        ),
    ]
]

PLAYERS = [
    player(round_number, team, side, goals=goals, timeOnGroundPercentage=time_on_ground)
    for round_number, team, side, player_stats in [
        (1, "Richmond", "home", [(4, 80), (6, 90)]),
        (1, "Geelong Cats", "away", [(3, 70), (5, 80)]),
        (1, "Footscray", "home", [(6, 60), (0, None)]),
        (1, "Melbourne", "away", [(2, 90), (4, 100)]),
        (2, "Narrm", "home", [(1, 50), (3, 70)]),
        (2, "Richmond", "away", [(7, 60), (7, 70)]),
        (3, "Geelong Cats", "home", [(5, 80), (7, 80)]),
        (3, "Footscray", "away", [(4, 70), (5, 90)]),
        (3, "Richmond", "home", [(2, 90), (4, 90)]),
        (3, "Melbourne", "away", [(5, 60), (6, 80)]),
    ]
    for goals, time_on_ground in player_stats
]

EXPECTED_FEATURES = [
    (1, "VIC", 15, 1, 0, [0.0, 0.0], 0.0, [0.0, 0.0], 0.0),
    (2, "QLD", 0, 0, 0, [0.0, 0.0], 0.0, [0.0, 0.0], 0.0),
    (3, None, -60, 0, 1, [6.0, 95.0], 3.0, [10.0, 85.0], 5.0),
    (4, "NZL", 20, 1, 0, [8.0, 75.0], 4.0, [6.0, 0.0], 3.0),
    (5, "WA", -29, 0, 1, [14.0, 65.0], 8.0, [4.0, 60.0], 10 / 3),
]


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    """Return feeds for the synthetic season. No lookup tables are written, so the presets apply."""
    return Feeds(
        spark,
        write_feeds(
            tmp_path_factory.mktemp("season"), fixtures=FIXTURES, player_stats=PLAYERS
        ),
    )


def build_features(feeds, fixtures, players):
    form_df = team_form(
        aggregate_team_stats(
            flatten(create_feed_df(feeds.spark, "player_stats", players)),
            feeds.aliases,
            MEASURES,
        )
    )
    features_df = match_features(
        create_feed_df(feeds.spark, "fixtures", fixtures), feeds.venue_rules, form_df
    )
    match_cols = ["id", "region", "hdiff", "home_win", "away_win"]
    return features_df.selectExpr(
        *match_cols, "metrics_x", "cum_metrics_x[0]", "metrics_y", "cum_metrics_y[0]"
    )


def test_match_features(season):
    assert_same_rows(build_features(season, FIXTURES, PLAYERS), EXPECTED_FEATURES)


def test_features_are_independent_of_other_seasons_and_row_order(season):
    fixtures, players = (
        rows[::-1] + [row | {"year": 2024} for row in rows]
        for rows in (FIXTURES, PLAYERS)
    )
    assert_same_rows(build_features(season, fixtures, players), EXPECTED_FEATURES * 2)


def test_form_does_not_leak_current_match_stats(season):
    modified_players = [
        row | {"goals": 99} if row["round"]["roundNumber"] == 3 else row
        for row in PLAYERS
    ]
    assert_same_rows(
        build_features(season, FIXTURES, modified_players), EXPECTED_FEATURES
    )


def test_as_of_form_equals_features_and_includes_unplayed_matches(season):
    as_of_df = attach_form_as_of(
        season.fixtures, aggregate_team_stats(season.players, season.aliases, MEASURES)
    )
    form_df = as_of_df.selectExpr(
        "id", "metrics_x", "cum_metrics_x[0]", "metrics_y", "cum_metrics_y[0]"
    )
    assert_same_rows(
        form_df,
        [
            *((row[0], *row[5:]) for row in EXPECTED_FEATURES),
            (6, [12.0, 80.0], 20 / 3, [6.0, 90.0], 7.5),
        ],
    )


def test_rolling_goals_require_three_matches(season):
    averages_df = (
        compute_rolling_goals(season.fixtures)
        .dropna()
        .select("team", "date", "avg_goals")
    )
    assert_same_rows(
        averages_df,
        [("Richmond", date(2023, 4, 2), 10.0), ("Melbourne", date(2023, 4, 2), 7.0)],
    )
