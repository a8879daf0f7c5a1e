import numpy as np

from formline.models.drift import distribution_distances
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows


def distances(spark, feature_names, samples_by_year):
    rows = [
        (year, list(values))
        for year, samples in samples_by_year.items()
        for values in samples
    ]
    return distribution_distances(
        create_local_df(spark, rows, "year int, values array<double>"), feature_names
    )


def test_distances_for_identical_overlapping_and_disjoint_distributions(spark):
    values_by_year = {
        None: [1, 2, 3, 4],
        2023: [3, 5],
        2024: [4 + 1e-12, 3, 2 - 1e-12, 1] * 2,
        2025: [-1],
    }
    actual_df = distances(
        spark,
        ["x"],
        {year: [[float(x)] for x in values] for year, values in values_by_year.items()},
    )
    expected = [(2023, 2, 4.0, 0.5), (2024, 8, 2.5, 0.0), (2025, 1, -1.0, 1.0)]
    assert_same_rows(
        actual_df,
        [
            (year, "x", 4, count, 2.5, mean, ks_stat)
            for year, count, mean, ks_stat in expected
        ],
    )


def test_distances_handle_empty_reference_or_comparison_sample(spark):
    assert_same_rows(
        distances(spark, ["x"], {2023: [[3.0]]}), [(2023, "x", 0, 1, None, 3.0, None)]
    )
    assert distances(spark, ["x"], {None: [[3.0]]}).isEmpty()


def test_ks_statistic_matches_brute_force_when_feature_spans_partitions(
    spark, settings
):
    rng = np.random.default_rng(0)
    shifts = {None: 0, 2023: 0.1, 2024: 2}
    exact = {
        year: rng.normal(shift, 1, (300, 2)).round(1) for year, shift in shifts.items()
    }
    noisy = {
        year: values + rng.uniform(-1e-11, 1e-11, values.shape)
        for year, values in exact.items()
    }
    expected = []
    for year in (2023, 2024):
        for name, reference, current in zip("ab", exact[None].T, exact[year].T):
            ks_stat = max(
                abs((reference <= x).mean() - (current <= x).mean())
                for x in [*reference, *current]
            )
            expected.append(
                (year, name, 300, 300, reference.mean(), current.mean(), ks_stat)
            )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(distances(spark, ["a", "b"], noisy), expected)
