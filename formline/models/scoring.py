"""Regression models for the home margin and for each team's goals."""

from itertools import combinations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.models.inputs import DIFFS_COLUMN, REG_PARAM, build_scaled_pipeline
from formline.operators.sides import HOME, SIDE, unpivot_sides
from formline.sources.tables import create_local_df
from formline.workspace import materialize

GOAL_FEATURES = ["is_home", "own_cum_goals", "opponent_cum_goals"]

# Newton's method converges in a few iterations when an optimum exists, so reaching this limit is an error.
_MAX_NEWTON_STEPS = 200
_ROUNDING_TOLERANCE = 1e-7


def predict_margins(
    training_df: DataFrame, matches: DataFrame, penalty: float = REG_PARAM
) -> DataFrame:
    """Fit a ridge regression on `training_df` and replace the feature vector in `matches` with `predicted_hdiff`."""
    passthrough_columns = [name for name in matches.columns if name != DIFFS_COLUMN]
    mean, stddev = training_df.agg(F.avg("hdiff"), F.stddev_pop("hdiff")).first()
    if not stddev:
        return matches.select(
            *passthrough_columns, F.lit(mean or 0.0).alias("predicted_hdiff")
        )
    # Spark divides its penalty by the label's standard deviation.
    ridge = LinearRegression(
        labelCol="hdiff",
        predictionCol="predicted_hdiff",
        regParam=penalty * stddev,
        solver="normal",
    )
    model = build_scaled_pipeline(ridge.setStandardization(False)).fit(training_df)
    return model.transform(matches).select(*passthrough_columns, "predicted_hdiff")


def fit_goals_poisson_model(features: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood Poisson regression of a side's goals on `GOAL_FEATURES` and return one row per term.

    `features` must contain both sides' goals and flattened `cum_goals` columns. The coefficients are null
    if there is no unique optimum.
    """
    side_columns = {
        "goals": ("hgoals", "agoals"),
        "own_cum_goals": ("cum_goals_x", "cum_goals_y"),
        "opponent_cum_goals": ("cum_goals_y", "cum_goals_x"),
    }
    sides = unpivot_sides(features, [], side_columns).withColumn(
        "is_home", (F.col(SIDE) == HOME.label).cast("double")
    )
    examples = materialize(
        sides.filter(F.col("goals") >= 0).select("goals", *GOAL_FEATURES)
    )
    coefficients, num_examples = [None] * (len(GOAL_FEATURES) + 1), examples.count()
    if _has_unique_optimum(examples):
        poisson = GeneralizedLinearRegression(
            family="poisson", labelCol="goals", maxIter=_MAX_NEWTON_STEPS
        )
        model = poisson.fit(
            VectorAssembler(inputCols=GOAL_FEATURES, outputCol="features").transform(
                examples
            )
        )
        if model.summary.numIterations >= _MAX_NEWTON_STEPS:
            raise RuntimeError(
                f"The Poisson model did not converge in {_MAX_NEWTON_STEPS} steps"
            )
        coefficients = [model.intercept, *model.coefficients]
    terms = [
        (term, value, num_examples)
        for term, value in zip(["intercept", *GOAL_FEATURES], coefficients)
    ]
    return create_local_df(
        features.sparkSession, terms, "term string, coefficient double, examples long"
    )


def _has_unique_optimum(examples: DataFrame) -> bool:
    """Check whether the Poisson likelihood has a unique maximum.

    It does unless some direction in coefficient space leaves the predicted mean unchanged for all rows with
    goals and does not increase it for any zero-goal row. The rows with goals usually have full rank, which
    rules this out. Otherwise, search their null space by constraint generation: propose a direction, add its
    most violated constraint, and repeat until a direction violates none or no feasible direction remains.
    """
    terms = [F.lit(1.0), *map(F.col, GOAL_FEATURES)]
    gram_exprs = [F.coalesce(F.avg(x * y), F.lit(0.0)) for x in terms for y in terms]
    eigvals, eigvecs = np.linalg.eigh(
        np.reshape(
            examples.filter("goals > 0").agg(*gram_exprs).first(), (len(terms), -1)
        )
    )
    null_space = eigvecs[:, eigvals <= 1e-13 * eigvals[-1]]
    constraints = np.empty((0, null_space.shape[1]))
    while (direction := _find_feasible_direction(constraints)) is not None:
        delta = sum(
            value * float(weight)
            for value, weight in zip(terms, null_space @ direction)
        )
        max_delta, worst_row = (
            examples.filter("goals = 0")
            .agg(F.max(delta), F.max_by(F.array(*terms), delta))
            .first()
        )
        if max_delta is None or max_delta <= 2 * _ROUNDING_TOLERANCE:
            return False
        constraints = np.vstack([constraints, worst_row @ null_space])
    return True


def _find_feasible_direction(constraints: np.ndarray) -> np.ndarray | None:
    """Return a unit vector whose dot product with every constraint row is non-positive, or None.

    If any such vector exists, one is orthogonal to a small subset of the rows, so only those are searched.
    """
    num_dims = constraints.shape[1]
    for active_set in (
        subset for size in range(num_dims) for subset in combinations(constraints, size)
    ):
        null_vector = np.linalg.svd(np.vstack([*active_set, np.zeros(num_dims)]))[2][-1]
        for direction in (null_vector, -null_vector):
            if (constraints @ direction <= _ROUNDING_TOLERANCE).all():
                return direction
    return None
