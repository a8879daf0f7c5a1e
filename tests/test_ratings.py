"""Test ratings and team pools against brute force, including when a pool, round or team exceeds the block size."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from formline.operators.components import connected_components
from formline.queries import results
from formline.ratings.elo import elo_ratings
from formline.ratings.margins import compute_margin_ratings
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows, sorted_rows, run_sql
from tests.league import fixture, create_feed_df

# Covers three connected teams, a separate pair, an unplayed match, a duplicate fixture and invalid matchups.
SMALL_LEAGUE = [
    fixture(1, 1, "Ash", "Birch", 90, 40),
    fixture(2, 1, "Ash", "Birch", 90, 40),
    fixture(3, 1, "Cedar", "Ash", 70, 70),
    fixture(4, 2, "Birch", "Cedar", 55, 80),
    fixture(5, 3, "Cedar", "Ash", None, 10),
    fixture(6, 1, "Birch", "Ash", 61, 60, year=2024),
    fixture(7, 1, "Dune", "Elm", 20, 100),
    fixture(8, 2, "Dune", "Dune"),
    fixture(9, 2, None, "Elm"),
]


def filter_valid_matchups(fixtures):
    return [
        row
        for row in fixtures
        if None not in (row["hteam"], row["ateam"]) and row["hteam"] != row["ateam"]
    ]


def is_played(row):
    return None not in (row["hscore"], row["ascore"])


def reference_elo(fixtures):
    def round_key(row):
        return row["year"], row["round"]

    ratings, rows = defaultdict(lambda: 1500.0), []
    scheduled = [
        row for row in filter_valid_matchups(fixtures) if row["round"] is not None
    ]
    for _, matches in groupby(sorted(scheduled, key=round_key), key=round_key):
        prior_ratings = ratings.copy()
        for row in matches:
            home, away = row["hteam"], row["ateam"]
            expected = 1 / (
                1 + 10 ** ((prior_ratings[away] - prior_ratings[home]) / 400)
            )
            rows.append(
                (
                    row["id"],
                    *round_key(row),
                    home,
                    away,
                    prior_ratings[home],
                    prior_ratings[away],
                    expected,
                )
            )
            if is_played(row):
                result = (
                    0.5
                    if row["hscore"] == row["ascore"]
                    else row["hscore"] > row["ascore"]
                )
                ratings[home] += 20 * (result - expected)
                ratings[away] -= 20 * (result - expected)
    return rows


def assert_least_squares(ratings_df, fixtures):
    expected = {}
    for year in {row["year"] for row in fixtures}:
        played = [
            row
            for row in filter_valid_matchups(fixtures)
            if row["year"] == year and is_played(row)
        ]
        match_counts = Counter(
            row[side] for row in played for side in ("hteam", "ateam")
        )
        if played:
            design = np.array(
                [
                    [
                        (row["hteam"] == team) - (row["ateam"] == team)
                        for team in match_counts
                    ]
                    for row in played
                ]
            )
            margins = [row["hscore"] - row["ascore"] for row in played]
            solution = np.linalg.solve(
                design.T @ design + np.eye(len(match_counts)), design.T @ margins
            )
            expected |= {
                (year, team, match_counts[team]): rating
                for team, rating in zip(match_counts, solution)
            }
    actual = sorted_rows(ratings_df)
    assert len(actual) == len(expected)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("feeds", ["awkward_folder", "sample_folder"])
def test_rating_queries_match_brute_force(spark, request, feeds):
    folder = request.getfixturevalue(feeds)
    fixtures = run_sql("SELECT * FROM fixtures", folder).to_pylist()
    assert_same_rows(results.elo_ratings(spark, folder), reference_elo(fixtures))
    assert_least_squares(results.margin_ratings(spark, folder), fixtures)


def test_elo_is_exact_when_pool_exceeds_block_size(spark):
    assert_same_rows(
        elo_ratings(create_feed_df(spark, "fixtures", SMALL_LEAGUE), block_matches=2),
        reference_elo(SMALL_LEAGUE),
    )


def test_margin_ratings_are_exact_when_pool_exceeds_block_size(spark):
    assert_least_squares(
        compute_margin_ratings(
            create_feed_df(spark, "fixtures", SMALL_LEAGUE), block_matches=2
        ),
        SMALL_LEAGUE,
    )


def test_ratings_are_exact_with_skewed_team(spark):
    fixtures = [
        fixture(n, 1 + n // 40, "Hub", f"T{n % 40}", 30 + n * 7 % 50, 50)
        for n in range(80)
    ]
    fixtures += [
        fixture(100, 3, "T1", "T2"),
        fixture(101, 4, "T2", "Hub"),
        fixture(102, 4, "Far", "Away", 50, 50),
    ]
    fixtures_df = create_feed_df(spark, "fixtures", fixtures)
    assert_same_rows(
        elo_ratings(fixtures_df, block_matches=15), reference_elo(fixtures)
    )
    assert_least_squares(
        compute_margin_ratings(fixtures_df, block_matches=15), fixtures
    )


def test_ratings_are_empty_for_empty_input(spark):
    assert elo_ratings(create_feed_df(spark, "fixtures", [])).isEmpty()
    assert compute_margin_ratings(create_feed_df(spark, "fixtures", [])).isEmpty()


def test_connected_components_handles_chain_star_pair_and_null_endpoint(spark):
    chain = [f"c{i}" for i in random.Random(1).sample(range(20_000), 20_000)]
    star = [f"s{i}" for i in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        ("x", "y"),
        ("y", "x"),
        ("z", None),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a string, b string")
    )
    members = defaultdict(list)
    for node, component in sorted_rows(components_df):
        members[component].append(node)
    assert sorted(members.values()) == [sorted(chain), sorted(star), ["x", "y"]]
