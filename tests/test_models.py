"""Test models against NumPy reference solutions and held-out seasons."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from formline.metrics import METRICS
from formline.models import explain, scoring
from formline.models.evaluation import evaluate
from formline.models.inputs import with_form_diffs
from formline.plans.features import FORM_LAYOUT
from formline.queries.features import UPCOMING_FEATURES_SQL
from formline.queries.shared_sql import FEATURES
from formline.sources.tables import create_local_df
from formline.workspace import materialize
from tests.compare import assert_same_rows, run_sql

GOALS_INDEX = METRICS.index("goals")


@pytest.fixture(scope="module")
def labelled(spark):
    """Generate four seasons where the `cum_goals` difference is the only signal and the last metric is constant."""
    rng = np.random.default_rng(1)
    form = rng.normal(size=(800, 4, len(METRICS)))
    form[:, :, -1] = 0
    margins = np.rint(
        20 * (form[:, 1, GOALS_INDEX] - form[:, 3, GOALS_INDEX])
        + rng.normal(5, 10, len(form))
    )
    rows = [
        (i, 2020 + i % 4, int(margin > 0), int(margin), *form[i])
        for i, margin in enumerate(margins)
    ]
    form_ddl = ", ".join(f"{name} array<double>" for name in FORM_LAYOUT)
    return materialize(
        create_local_df(
            spark, rows, f"id long, year int, home_win int, hdiff int, {form_ddl}"
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def sample_features(sample_folder):
    query = "SELECT m.*, hgoals, agoals FROM features m JOIN fixtures USING (id)"
    return run_sql(f"WITH {FEATURES} {query}", sample_folder).to_pandas()


def build_examples(labelled_df):
    return with_form_diffs(labelled_df, "id", "year", "home_win", "hdiff")


def with_outcomes_flipped_from(labelled_df, start_year):
    should_flip = F.col("year") >= start_year
    flipped = {"home_win": 1 - F.col("home_win"), "hdiff": -F.col("hdiff")}
    return labelled_df.withColumns(
        {
            name: F.when(should_flip, value).otherwise(F.col(name))
            for name, value in flipped.items()
        }
    )


def area_under_curve(labels, probabilities):
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    return (
        np.sign(probabilities[labels == 1, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2


def fit_newton(design, target, mean_and_derivative, penalties, start):
    weights = np.array(start, dtype=float)
    for _ in range(50):
        mean, derivative = mean_and_derivative(design @ weights)
        gradient = design.T @ (mean - target) / len(target) + 2 * penalties * weights
        weights -= np.linalg.solve(
            design.T * derivative @ design / len(target) + 2 * np.diag(penalties),
            gradient,
        )
    return weights


def test_evaluation_gives_ties_half_credit_in_auc(spark):
    rows = [
        (1, 1, 0.9),
        (1, 1, 0.5),
        (1, 0, 0.5),
        (1, 0, 0.2),
        (1, 1, 0.1),
        (2, 1, 1.0),
    ]
    metrics_df = evaluate(
        create_local_df(spark, rows, "year int, home_win int, p_home_win double")
    )
    log_loss = -np.log([0.9, 0.5, 0.5, 0.8, 0.1]).mean()
    expected = [
        (1, 5, 3, 2, 1, 1, 1, 0.6, 1.36 / 5, 3.5 / 6, log_loss),
        (2, 1, 1, 1, 0, 0, 0, 1.0, 0.0, None, 0.0),
    ]
    assert_same_rows(metrics_df, expected)


def test_predict_margins_handles_empty_training_set_or_constant_target(labelled):
    examples_df = build_examples(labelled)
    for train_df, expected in [
        (examples_df.where("false"), 0.0),
        (examples_df.withColumn("hdiff", F.lit(7)), 7.0),
    ]:
        assert scoring.predict_margins(train_df, examples_df).select(
            "predicted_hdiff"
        ).distinct().collect() == [(expected,)]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(3, 4, 0.0, 0.0), (5, 1, 0.0, 0.0), (2, 2, 0.0, 0.0)],
        [(3, 4, 1.0, 1.0), (5, 1, 2.0, 2.0), (2, 2, 4.0, 4.0)],
        [(3, 0, 1.0, 2.0), (5, 0, 2.0, 7.0), (2, 0, 4.0, 1.0), (4, 0, 3.0, 3.0)],
    ],
    ids=["no_examples", "constant_form", "identical_form", "away_never_scores"],
)
def test_goal_coefficients_are_null_without_a_unique_optimum(spark, rows):
    features_df = create_local_df(
        spark, rows, "hgoals int, agoals int, cum_goals_x double, cum_goals_y double"
    )
    model_df = scoring.fit_goals_poisson_model(
        features_df.withColumns({"hteam": F.lit("Ash"), "ateam": F.lit("Birch")})
    )
    assert (
        model_df.select("coefficient", "examples").collect()
        == [(None, 2 * len(rows))] * 4
    )


def test_zero_goal_rows_can_determine_optimum_and_non_convergence_raises(
    spark, monkeypatch
):
    rows = [(3, 3, 2.0, 2.0), (0, 0, 1.0, 2.0), (0, 0, 3.0, 2.0)]
    features_df = create_local_df(
        spark, rows, "hgoals int, agoals int, cum_goals_x double, cum_goals_y double"
    )
    features_df = features_df.withColumns(
        {"hteam": F.lit("Ash"), "ateam": F.lit("Birch")}
    )
    terms = scoring.fit_goals_poisson_model(features_df).collect()
    assert [term.coefficient for term in terms] == pytest.approx([0] * 4, abs=1e-6)
    monkeypatch.setattr(scoring, "_MAX_NEWTON_STEPS", 1)
    with pytest.raises(RuntimeError, match="converge"):
        scoring.fit_goals_poisson_model(features_df)
