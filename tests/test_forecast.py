"""Check the season forecast against an exhaustive enumeration of outcomes for small synthetic seasons."""

import math
import random
from collections import Counter
from itertools import product

import pytest

from formline.ratings.elo import elo_ratings
from formline.ratings.forecast import forecast_season
from tests.compare import assert_same_rows, sorted_rows
from tests.league import fixture, create_feed_df


def unfinished_season() -> list[dict]:
    """Generate fixtures for one prior season and two in-progress competitions that share seven teams.

    Each competition has ten unplayed matches, one of which duplicates another under a new ID.
    """
    rng, rows = random.Random(3), []
    for year, competition, played, remaining in [
        (2022, "North", 30, 0),
        (2023, "North", 14, 9),
        (2023, "South", 5, 9),
    ]:
        for i in range(played + remaining):
            scores = (rng.randint(1, 4), rng.randint(1, 3) if i < played else None)
            teams = rng.sample("ABCDEFG", 2)
            rows.append(
                fixture(
                    len(rows),
                    i // 2,
                    *teams,
                    *scores,
                    year=year,
                    competition=competition,
                )
            )
        rows.append(rows[-1] | {"id": len(rows)})
    return rows


def exact_forecast(
    matches: list[dict], home_expected: dict[int, float]
) -> dict[str, Counter]:
    current_points = Counter(
        {match[side]: 0 for match in matches for side in ("hteam", "ateam")}
    )
    remaining = [match for match in matches if match["ascore"] is None]
    for match in (match for match in matches if match not in remaining):
        home_points = 4 * (match["hscore"] > match["ascore"]) + 2 * (
            match["hscore"] == match["ascore"]
        )
        current_points.update(
            {match["hteam"]: home_points, match["ateam"]: 4 - home_points}
        )

    forecast = {team: Counter() for team in current_points}
    outcomes = [
        [(m["hteam"], home_expected[m["id"]]), (m["ateam"], 1 - home_expected[m["id"]])]
        for m in remaining
    ]
    for scenario in product(*outcomes):
        prob, wins = math.prod(win_prob for _, win_prob in scenario), Counter(
            team for team, _ in scenario
        )
        final_points = {
            team: current_points[team] + 4 * wins[team] for team in current_points
        }
        for team, points in final_points.items():
            teams_ahead = sum(
                other_points > points for other_points in final_points.values()
            )
            forecast[team].update(
                points=prob * points,
                first=prob * (teams_ahead == 0),
                top=prob * (teams_ahead < 4),
            )
    return forecast


def test_forecast_matches_exhaustive_enumeration_regardless_of_partitioning(spark):
    rows = unfinished_season()
    fixtures_df = create_feed_df(spark, "fixtures", rows)
    forecast = sorted_rows(forecast_season(fixtures_df, 2023))
    assert (
        sorted_rows(forecast_season(fixtures_df.repartition(5), 2023, block_teams=1))
        == forecast
    )

    home_expected = dict(
        elo_ratings(fixtures_df).select("id", "home_expected").collect()
    )
    exact_by_competition = {
        name: exact_forecast(
            [row for row in rows if (row["year"], row["competition"]) == (2023, name)],
            home_expected,
        )
        for name in ("North", "South")
    }
    assert len(forecast) == sum(map(len, exact_by_competition.values()))
    for competition, team, *_, points, first_prob, top_prob in forecast:
        expected = exact_by_competition[competition][team]
        assert points == pytest.approx(expected["points"]) and first_prob <= top_prob
        for actual, exact in (
            (first_prob, expected["first"]),
            (top_prob, expected["top"]),
        ):
            assert actual == (
                round(exact)
                if round(exact, 12) in (0, 1)
                else pytest.approx(exact, abs=0.02)
            )


def test_tied_teams_share_rank_and_only_valid_regular_season_matches_count(spark):
    draws = [
        fixture(n, 1, f"Home {n}", f"Away {n}", 9, 9, competition="North")
        for n in range(20)
    ]
    other_matches = [
        fixture(20, competition="North"),
        fixture(21, 2, competition="North", is_final=1),
        fixture(22, 3),
        fixture(23, None, competition="North"),
        fixture(24, 4, "Ash", "Ash", competition="North"),
        fixture(25, 5, "Ash", None, competition="North"),
    ]
    forecast_df = forecast_season(
        create_feed_df(spark, "fixtures", draws + other_matches),
        2023,
        runs=64,
        block_teams=1,
    )
    tied_rows = [
        (row[side], 1, 0, 2, 2.0, 0.0, 1.0)
        for row in draws
        for side in ("hteam", "ateam")
    ]
    expected = [
        ("Ash", 1, 0, 4, 4.0, 1.0, 1.0),
        ("Birch", 1, 0, 0, 0.0, 0.0, 0.0),
        *tied_rows,
    ]
    assert_same_rows(forecast_df.drop("competition"), expected)


def test_forecast_is_empty_for_season_without_fixtures(spark):
    assert forecast_season(
        create_feed_df(spark, "fixtures", [fixture(1, competition="North")]), 1999
    ).isEmpty()
