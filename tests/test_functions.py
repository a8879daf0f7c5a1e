from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from formline.functions.clock import (
    match_date,
    match_time,
    round_index,
    seconds_between,
)
from formline.functions.outcomes import score_margin, win_flag
from formline.functions.text import full_name, in_set
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows


def test_match_date_and_time_parse_only_well_formed_start_times(spark):
    malformed = [
        "junk",
        "",
        "2023-02-29",
        "2023-03-16 24:00:00",
        "2023-3-16",
        " 2023-03-16",
        "2023-03-16\n",
        None,
    ]
    expected = [
        ("2023-03-16 19:20:00", date(2023, 3, 16), "19:20:00"),
        ("2023-10-01 02:30:00", date(2023, 10, 1), "02:30:00"),
        ("2024-02-29", date(2024, 2, 29), None),
        *(
            (text, None, None)
            for text in [
                *malformed,
                "0000-01-01",
                "2023-03-16T19:20:00",
                "2023-03-16 19:20",
            ]
        ),
    ]
    starts_df = create_local_df(spark, expected, "start string")
    assert_same_rows(
        starts_df.select(
            "start", match_date(F.col("start")), match_time(F.col("start"))
        ),
        expected,
    )


def test_margin_and_win_flag_are_zero_for_draws_and_null_for_missing_scores(spark):
    expected = [
        (60, 50, 10, 1),
        (50, 60, -10, 0),
        (40, 40, 0, 0),
        (None, 40, None, None),
        (40, None, None, None),
    ]
    score, opp_score = F.col("own"), F.col("other")
    scores_df = create_local_df(spark, expected, "own int, other int")
    assert_same_rows(
        scores_df.select(
            "*", score_margin(score, opp_score), win_flag(score, opp_score)
        ),
        expected,
    )


def test_in_set_matches_exactly_and_never_returns_null(spark):
    expected = [("home", True), ("Home", False), ("home ", False), (None, False)]
    sides_df = create_local_df(spark, expected, "side string")
    assert_same_rows(
        sides_df.select("side", in_set(F.col("side"), ["home", "away"])), expected
    )


def test_full_name_replaces_null_parts_with_na(spark):
    expected = [
        ("Sam", "Reed", "Sam Reed"),
        (None, "Reed", "NA Reed"),
        ("", None, " NA"),
    ]
    names_df = create_local_df(spark, expected, "given string, surname string")
    assert_same_rows(
        names_df.select("*", full_name(F.col("given"), F.col("surname"))), expected
    )


def test_round_index_preserves_order_across_int32_range(spark):
    int_min, int_max = -(2**31), 2**31 - 1
    expected = [
        (int_min, int_min),
        (2022, -1),
        (2022, 3),
        (2022, int_max),
        (2023, int_min),
        (2023, 1),
        (int_max, int_max),
    ]
    rounds_df = create_local_df(spark, reversed(expected), "year int, round int")
    assert (
        rounds_df.orderBy(round_index(F.col("year"), F.col("round"))).collect()
        == expected
    )


def test_seconds_between_ignores_daylight_saving(spark):
    dst_interval = (
        datetime(2023, 10, 1, 1, 30),
        datetime(2023, 10, 1, 3, 30, 0, 500000),
    )
    times_df = create_local_df(
        spark, [dst_interval], "start timestamp_ntz, end timestamp_ntz"
    )
    assert times_df.select(seconds_between(F.col("start"), F.col("end"))).first()[
        0
    ] == Decimal("7200.5")
