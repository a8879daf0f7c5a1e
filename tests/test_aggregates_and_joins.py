import math

import pytest

from formline.operators import aggregate
from formline.operators.joins import right_join
from formline.operators.sides import attach_sides, filter_team, suffixed
from formline.operators.versions import get_latest_per_key
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows


@pytest.fixture
def values(spark):
    rows = [
        ("gap", 1.0),
        ("gap", None),
        ("gap", 3.0),
        ("nan", math.nan),
        (None, 2.0),
        (None, 4.0),
    ]
    return create_local_df(spark, rows, "key string, x double")


def test_aggregates_propagate_nulls_by_default(values):
    assert_same_rows(
        aggregate.group_sum(values, ["key"], ["x"]),
        [("gap", None), ("nan", None), (None, 6.0)],
    )
    assert_same_rows(
        aggregate.group_mean(values, ["key"], ["x"]),
        [("gap", None), ("nan", None), (None, 3.0)],
    )


def test_aggregates_can_skip_nulls(values):
    assert_same_rows(
        aggregate.group_sum(values, ["key"], ["x"], True),
        [("gap", 4.0), ("nan", None), (None, 6.0)],
    )
    assert_same_rows(
        aggregate.group_mean(values, ["key"], ["x"], True),
        [("gap", 2.0), ("nan", None), (None, 3.0)],
    )


@pytest.mark.parametrize("skip_nulls", [False, True])
def test_merged_partial_totals_match_full_aggregation(values, skip_nulls):
    measures = [
        aggregate.Measure("total", "x", aggregate.SUM),
        aggregate.Measure("mean", "x", aggregate.MEAN),
    ]
    low_df, remaining_df = (
        values.filter(f"(x < 3) <=> true = {is_low}") for is_low in ("true", "false")
    )
    partial_dfs = [
        aggregate.partial_totals(df, ["key"], measures, skip_nulls)
        for df in (low_df, remaining_df)
    ]
    merged_df = aggregate.finalize_totals(
        aggregate.merge_totals(partial_dfs[0].union(partial_dfs[1]), ["key"]), measures
    )
    assert_same_rows(
        merged_df, aggregate.aggregate_measures(values, ["key"], measures, skip_nulls)
    )


def test_get_latest_per_key_keeps_entire_row_and_treats_null_as_oldest(spark):
    rows = [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, None), (2, None, None, "c")]
    versions_df = create_local_df(
        spark, rows, "id int, changed int, delivery int, text string"
    )
    assert_same_rows(
        get_latest_per_key(versions_df, ["id"], ["changed", "delivery"]), rows[2:]
    )


def test_right_join_is_null_safe_keeps_duplicates_and_suffixes_conflicting_columns(
    spark,
):
    left_df = create_local_df(
        spark, [("l1", None), ("l2", None), ("l3", 1)], "tag string, key int"
    )
    right_df = create_local_df(
        spark, [(None, "r1"), (None, "r2"), (2, "r3"), (2, "r3")], "key int, tag string"
    )
    joined_df = right_join(left_df, right_df, ["key"])
    assert joined_df.columns == ["tag_x", "key", "tag_y"]
    null_key_rows = [
        (left_tag, None, right_tag)
        for left_tag in ("l1", "l2")
        for right_tag in ("r1", "r2")
    ]
    assert_same_rows(joined_df, [*null_key_rows, (None, 2, "r3"), (None, 2, "r3")])


def test_attach_sides_keeps_unmatched_away_rows_by_default(spark):
    match_rows = [
        (2023, round_number, "Ash", "Birch", round_number * 10)
        for round_number in (1, 2, 3)
    ]
    matches_df = create_local_df(
        spark, match_rows, "year int, round int, hteam string, ateam string, id int"
    )
    sides = [
        (1, "Ash", "home"),
        (1, "Birch", "away"),
        (2, "Ash", "home"),
        (3, "Birch", "away"),
    ]
    unmatched_sides = [(4, "Ash", "home"), (4, None, "away")]
    schema = "year int, round int, team string, teamStatus string"
    teams_df = create_local_df(
        spark, [(2023, *side) for side in sides + unmatched_sides], schema
    )
    paired = (2023, 1, "Ash", "Birch", 10, "home", "away")
    away_only = (2023, 3, None, "Birch", None, None, "away")
    no_fixture = (2023, 4, "Ash", None, None, "home", "away")
    assert_same_rows(
        attach_sides(matches_df, teams_df, suffixed), [paired, away_only, no_fixture]
    )
    assert_same_rows(
        attach_sides(matches_df, teams_df, suffixed, keep_unpaired=False), [paired]
    )


def test_filter_team_returns_each_match_once(spark):
    pairs = [("Ash", "Birch"), (None, "Ash"), ("Ash", "Ash"), ("ash", None)]
    assert_same_rows(
        filter_team(create_local_df(spark, pairs, "hteam string, ateam string"), "Ash"),
        pairs[:3],
    )
