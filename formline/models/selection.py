"""Model selection for win classifiers using walk-forward validation by season."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.models.evaluation import evaluate
from formline.models.win import LABEL, fit_win_model, logistic, predict_wins
from formline.operators.columns import with_literal_column
from formline.operators.reshape import union_by_name
from formline.sources.tables import distinct_partition_values
from formline.workspace import materialize

_CONCURRENT_FITS = 6


def default_candidates() -> dict[str, Estimator]:
    """Return candidate estimators from three model families, keyed by family name and hyperparameters."""
    return {
        **{
            f"logistic(penalty={penalty})": logistic(penalty)
            for penalty in (0.1, 1.0, 10.0)
        },
        **{
            f"random_forest(depth={depth})": RandomForestClassifier(
                labelCol=LABEL, numTrees=30, maxDepth=depth, seed=1
            )
            for depth in (3, 5)
        },
        "gaussian_naive_bayes": NaiveBayes(labelCol=LABEL, modelType="gaussian"),
    }


def select_win_model(
    examples: DataFrame,
    candidates: Mapping[str, Estimator] | None = None,
    num_folds: int = 3,
) -> tuple[PipelineModel, DataFrame]:
    """Return the candidate with the lowest log loss, refitted on all examples, and a report with a row per candidate.

    Each of the last `num_folds` seasons is predicted by a model trained on the earlier seasons. With fewer
    than two seasons validation is not possible, so the report is empty and the default classifier is used.
    """
    candidates = candidates or default_candidates()
    validation_seasons = distinct_partition_values(examples)[1:][-num_folds:]

    def predict_fold(name: str, season: int) -> DataFrame:
        model = fit_win_model(examples.filter(F.col("year") < season), candidates[name])
        predictions = predict_wins(model, examples.filter(F.col("year") == season))
        return materialize(with_literal_column(predictions, "candidate", name))

    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        predictions = list(
            pool.map(
                lambda trial: predict_fold(*trial),
                product(candidates, validation_seasons),
            )
        )

    empty_df = examples.filter(F.lit(False)).selectExpr(
        "'' AS candidate", LABEL, "0D AS p_home_win"
    )
    scores = materialize(
        evaluate(union_by_name([empty_df, *predictions]), by="candidate")
    )
    best_candidate = scores.agg(
        F.min_by("candidate", F.struct("log_loss", "candidate"))
    ).first()[0]
    report = scores.select(
        "candidate",
        F.lit(len(validation_seasons)).alias("folds"),
        "matches",
        "log_loss",
        "brier",
        "auc",
        "accuracy",
        (F.col("candidate") == best_candidate).alias("is_best"),
    )
    return fit_win_model(examples, candidates.get(best_candidate)), report
