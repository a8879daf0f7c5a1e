import numpy as np
import pyarrow as pa
import pytest

from formline.operators import selection
from formline.operators.distributions import numeric_summary
from tests.compare import assert_same_rows

SIZE = 20_001


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(0)
    return {
        "smooth": rng.normal(100, 1, SIZE),
        "mostly_one_value": np.where(
            rng.random(SIZE) < 0.6, 7.25, rng.normal(7, 1, SIZE)
        ),
        "all_magnitudes": rng.choice([-1, 0, 1], SIZE)
        * 2.0 ** rng.uniform(-1070, 1000, SIZE),
        "ever_closer": 1 + 2.0 ** -rng.uniform(6, 53, SIZE),
        "infinite": rng.choice([-np.inf, -0.0, 0.0, 1.0, np.inf], SIZE),
    }


def test_rank_selection_matches_full_sort_within_six_passes(
    spark, columns, monkeypatch
):
    passes, original_count_fn = [], selection._counted
    monkeypatch.setattr(
        selection,
        "_counted",
        lambda *args: passes.append(1) or original_count_fn(*args),
    )
    df = spark.createDataFrame(pa.table(columns))
    col_names = list(columns)
    ranks = [
        (col_index, rank)
        for col_index in range(len(col_names))
        for rank in (*range(0, SIZE, 1_250), 1, SIZE - 2)
    ]
    actual = selection.find_values_at_ranks(
        df, col_names, selection.compute_log_bins(df, col_names), ranks
    )
    sorted_columns = [np.sort(values) for values in columns.values()]
    assert actual == {
        (col_index, rank): sorted_columns[col_index][rank] for col_index, rank in ranks
    }
    assert 2 < len(passes) <= 6


def test_quartile_interpolated_with_infinity_is_infinite(spark):
    df = spark.createDataFrame(pa.table({"x": [1.0, 2.0, 4.0, np.inf]}))
    assert_same_rows(
        numeric_summary(df, ["x"]), [("x", 1.0, 1.75, 3.0, np.inf, np.inf, np.inf, 0)]
    )
