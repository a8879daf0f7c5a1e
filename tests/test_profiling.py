import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formline.operators import distributions, missing
from formline.operators.correlation import correlations
from formline.operators.histogram import histogram, compute_bin_edges
from formline.queries import profiling
from formline.queries.shared_sql import PLAYER_CELLS
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows, sorted_rows, run_sql


def column(spark, values):
    return create_local_df(
        spark, [(value, None) for value in values], "x double, blank double"
    )


def assert_close_quartiles(values, summary):
    """Check `summary` ([count, min, q1, median, q3, max]) against `values`, allowing a small quartile rank error."""
    if not len(values):
        assert summary == [0, None, None, None, None, None]
        return
    values = np.array(values)
    assert [summary[0], summary[1], summary[5]] == [
        len(values),
        values.min(),
        values.max(),
    ]
    for quantile, estimate in zip((0.25, 0.5, 0.75), summary[2:5]):
        assert estimate in values
        assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ("SELECT '' AS a, 'NA' AS b, array(NULL) AS c", False),
        ("SELECT NULL AS a WHERE false", False),
        ("SELECT struct(double('NaN') AS b) AS a", True),
        ("SELECT CAST(NULL AS STRUCT<b INT>) AS a", True),
    ],
)
def test_detects_missing_values(spark, table, expected):
    assert missing.any_missing(spark.sql(table)).collect() == [(expected,)]
    assert missing.has_missing(spark.sql(table)) is expected


def test_all_columns_of_empty_table_are_flagged_empty(spark):
    assert_same_rows(
        missing.flag_empty_columns(column(spark, [])),
        [("x", 0, 0, True), ("blank", 0, 0, True)],
    )


def test_summary_interpolates_quartiles(spark):
    summary_df = distributions.numeric_summary(
        column(spark, [1.0, 2.0, 4.0, 10.0, math.nan]), ["x", "blank"]
    )
    assert_same_rows(
        summary_df,
        [("x", 1.0, 1.75, 3.0, 4.25, 5.5, 10.0, 1), ("blank", *[None] * 6, 5)],
    )


def test_summaries_of_empty_table_have_one_row_per_column(spark):
    assert_same_rows(
        distributions.numeric_summary(column(spark, []), ["x"]), [("x", *[None] * 6, 0)]
    )
    assert_same_rows(
        distributions.dispersion(column(spark, []), ["x"]), [("x", 0, *[None] * 5)]
    )


def test_summary_is_exact_across_partitions(spark, settings):
    values = np.random.default_rng(1).normal(size=1002).round(2)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summary_df = distributions.numeric_summary(
            column(spark, [*values, None]), ["x"]
        )
    min_value, q1, median, q3, max_value = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert_same_rows(
        summary_df, [("x", min_value, q1, median, values.mean(), q3, max_value, 1)]
    )


def test_dispersion_of_degenerate_columns(spark):
    dispersion_df = distributions.dispersion(
        column(spark, [0.1] * 30).repartition(4), ["x", "blank"]
    )
    assert_same_rows(
        dispersion_df, [("x", 30, 0.1, 0.0, 0.0, None, 0.0), ("blank", 0, *[None] * 5)]
    )
    assert_same_rows(
        distributions.dispersion(column(spark, [0.0]), ["x"]),
        [("x", 1, 0.0, None, None, None, 1.0)],
    )


def test_bins_are_closed_on_the_right(spark):
    df = column(spark, [0.0, 2.0, 2.0000001, 3.0, 10.0, math.inf, None])
    bins_df = histogram(df, ["x", "blank"], edges=[0, 2, 4, 6, 8, 10])
    assert [(row[0], row[-1]) for row in sorted_rows(bins_df)] == [
        ("x", count) for count in (3, 1, 0, 0, 1)
    ]
    with pytest.raises(ValueError, match="cover"):
        histogram(df, ["x"], edges=[0, 5])


def test_constant_column_has_one_bin(spark):
    assert_same_rows(
        histogram(column(spark, [0.3, 0.1 + 0.2]), ["x"]), [("x", 1, 0.3, 0.3, 2)]
    )


def test_bin_edges_are_exact_decimals():
    assert compute_bin_edges(8, 0.3, 0.7) == [0.3, 0.4, 0.5, 0.6, 0.7]
    assert compute_bin_edges(2, -1.4, 1.4) == [-2.0, -1.0, 0.0, 1.0, 2.0]
    assert compute_bin_edges(2, -1.4, 1.5) == [-2.0, 0.0, 2.0]


@given(st.integers(2, 10**12), st.integers(-(10**12), 10**12), st.integers(1, 10**12))
def test_bin_edges_cover_the_range_tightly(count, start, length):
    min_value = start / 10**6
    max_value = (start + length) / 10**6
    edges = compute_bin_edges(count, min_value, max_value)
    assert edges[0] <= min_value < edges[1] and edges[-2] < max_value <= edges[-1]
    assert len(edges) <= 1.5 * (math.log2(count) + 2) + 3


def test_correlations_use_pairwise_complete_rows(spark, settings):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(600, 3)).cumsum(axis=1), columns=["a", "b", "far"]
    ).round(3)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3).assign(blank=np.nan)
    pdf["flat_with_a"] = np.where(pdf["a"].isna(), rng.normal(size=len(pdf)), 0.1)
    expected = []
    for col_a, col_b in combinations(pdf, 2):
        pair_pdf = pdf[[col_a, col_b]].dropna()
        expected.append(
            (
                col_a,
                col_b,
                len(pair_pdf),
                pair_pdf.corr().iloc[0, 1] if pair_pdf.nunique().min() > 1 else None,
            )
        )
    shifted_df = spark.createDataFrame(pdf.assign(far=pdf["far"] + 1e6)).repartition(3)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(correlations(shifted_df, list(combinations(pdf, 2))), expected)


def test_approx_metric_quartiles_are_within_tolerance(spark, awkward_folder):
    query = "SELECT year, metric, list(value) FILTER (value IS NOT NULL) FROM player_cells GROUP BY ALL"
    values_by_key = {
        row[:2]: row[2] or []
        for row in sorted_rows(run_sql(f"WITH {PLAYER_CELLS} {query}", awkward_folder))
    }
    estimates = sorted_rows(profiling.approx_metric_quartiles(spark, awkward_folder))
    assert len(estimates) == len(values_by_key)
    for year, metric, *summary in estimates:
        assert_close_quartiles(values_by_key[year, metric], summary)


def test_approx_quartiles_are_within_tolerance_beyond_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "1 AS year", "sqrt(id * 7919 % 400009) AS x", "double(NULL) AS blank"
    )
    blank_summary, x_summary = sorted_rows(
        distributions.approx_quartiles(df, ["x", "blank"], ["year"])
    )
    assert_close_quartiles([], list(blank_summary[2:]))
    assert_close_quartiles(
        np.sqrt(np.arange(400_000) * 7919 % 400009), list(x_summary[2:])
    )


def test_approx_distinct_players_is_within_tolerance(spark, sample_folder):
    query = """SELECT year, count(*), count(DISTINCT player.playerId), count(DISTINCT providerId)
                   FROM player_stats GROUP BY ROLLUP (year)"""
    estimates = sorted_rows(profiling.approx_distinct_players(spark, sample_folder))
    for estimate, exact in zip(
        estimates, sorted_rows(run_sql(query, sample_folder)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
