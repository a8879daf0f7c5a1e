import random
from datetime import date
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formline.operators.ordering import Desc, rank_within, sort_rows, add_preceding_sum
from formline.operators.windows import (
    cumulative_mean,
    apply_window_in_blocks,
    lag_columns,
    rolling_mean,
)
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def apply_window_operator(spark, values, operator, **options):
    df = create_local_df(
        spark,
        [("a", *pair) for pair in enumerate(values)],
        "team string, step int, x double",
    )
    return [
        row[-1]
        for row in operator(df, ["team"], ["step"], ["x"], **options)
        .orderBy("step")
        .collect()
    ]


@pytest.fixture(scope="module")
def skewed():
    """Return skewed (team, step, value) rows, about half of which have a null team."""
    rng = random.Random(1)
    return [
        (rng.choice([None, None, None, "a", "b", "c"]), step, rng.randint(0, 9))
        for step in range(300)
    ]


def test_lag_starts_with_null_and_preserves_nulls(spark):
    assert apply_window_operator(spark, [1.0, None, 3.0], lag_columns) == [
        None,
        1.0,
        None,
    ]


def test_cumulative_mean_propagates_nulls_unless_skipped(spark):
    assert apply_window_operator(spark, [2.0, 4.0, None, 6.0], cumulative_mean) == [
        2.0,
        3.0,
        None,
        None,
    ]
    assert apply_window_operator(
        spark, [2.0, 4.0, None, 6.0], cumulative_mean, skip_nulls=True
    ) == [2.0, 3.0, 3.0, 4.0]


def test_rolling_mean_requires_full_window(spark):
    values = [3.0, 6.0, 9.0, None, 3.0, 6.0, 9.0]
    assert apply_window_operator(spark, values, rolling_mean) == [
        None,
        None,
        6.0,
        None,
        None,
        None,
        6.0,
    ]
    assert apply_window_operator(spark, values, rolling_mean, width=1) == values


def test_unpartitioned_window_is_rejected(spark):
    with pytest.raises(ValueError, match="partition"):
        lag_columns(spark.range(3), [], ["id"], ["id"])


@pytest.mark.parametrize("block_rows", [1, 2, 17])
def test_blockwise_window_matches_single_window(spark, settings, skewed, block_rows):
    df = create_local_df(spark, skewed, "team string, step int, x int")
    mean_fn = partial(rolling_mean, columns=["x"], width=4)
    with settings(NO_PARTITION_COALESCING):
        assert_same_rows(
            apply_window_in_blocks(df, ["team"], ["step"], mean_fn, 3, block_rows),
            mean_fn(df, ["team"], ["step"]),
        )


@pytest.mark.parametrize("block_rows", [2, 40])
def test_blockwise_window_handles_null_date_and_descending_sort_keys(spark, block_rows):
    rng = random.Random(2)
    days = [None, date(1899, 5, 1), date(2023, 4, 2)]
    matches = [
        (
            rng.choice(["Hub", 'A "b"', None]),
            rng.choice(days),
            rng.choice([None, *"ha"]),
            n,
        )
        for n in range(400)
    ]
    df = create_local_df(spark, matches, "team string, day date, side string, id long")
    order_by = ["day", Desc("side"), "id"]
    lag_fn = partial(lag_columns, columns=["id"], prefix="previous_")
    assert_same_rows(
        apply_window_in_blocks(df, ["team"], order_by, lag_fn, 1, block_rows),
        lag_fn(df, ["team"], order_by),
    )


def test_blockwise_window_splits_skewed_key_without_intermediate_files(spark):
    def with_block_size(df, partition_by, _):
        return df.withColumn(
            "size", F.count("*").over(Window.partitionBy(*partition_by))
        )

    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, id div 90, -1) AS team", "date'2023-04-02' AS day", "id"
    )
    block_sizes_df = apply_window_in_blocks(
        df, ["team"], ["day", "id"], with_block_size, 2, block_rows=200
    )
    row_count, max_block_size = block_sizes_df.selectExpr(
        "count(1)", "max(size)"
    ).first()
    assert (
        row_count == 60_000
        and max_block_size < 2_000
        and not block_sizes_df.inputFiles()
    )


def test_sort_orders_by_code_point_with_nulls_last(spark, settings):
    names = ["", "Zeal", "ash", "Île", "Ｃedar", "𝒟une", None]
    expected = [(name, step) for name in names for step in (3, 2, 1, None)]
    df = create_local_df(
        spark, random.Random(1).sample(expected, len(expected)), "team string, step int"
    )
    with settings(NO_PARTITION_COALESCING):
        sorted_df = sort_rows(df, ["team", Desc("step")])
    assert sorted_df.rdd.getNumPartitions() > 1
    assert sorted_df.collect() == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]


def test_preceding_sum_and_rank_match_python_reference(spark, settings, skewed):
    df = create_local_df(spark, skewed, "team string, step int, x int")
    expected_totals = [
        (*row, sum(x for team, step, x in skewed if team == row[0] and step < row[1]))
        for row in skewed
    ]
    expected_ranks = [
        (*row, 1 + sum(team == row[0] and x > row[2] for team, _, x in skewed))
        for row in skewed
    ]
    with settings(NO_PARTITION_COALESCING):
        assert_same_rows(
            add_preceding_sum(df, "x", ["team"], ["step"], "total"), expected_totals
        )
        assert_same_rows(rank_within(df, ["team"], [Desc("x")], "rank"), expected_ranks)
