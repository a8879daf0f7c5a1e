"""Training and inference jobs for the win model, which is saved as a Spark ML pipeline under `win_model`."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from formline.models.evaluation import evaluate
from formline.models.inputs import (
    FIRST_HELD_OUT_SEASON,
    split_by_season,
    with_form_diffs,
)
from formline.models.selection import select_win_model
from formline.models.win import LABEL, fit_win_model, predict_wins
from formline.plans.features import (
    attach_form_as_of,
    build_labelled_features,
    filter_upcoming_fixtures,
)
from formline.plans.form import team_form
from formline.sources.tables import write_table
from formline.workspace import materialize


def build_model_examples(fixtures: DataFrame, stats: DataFrame) -> DataFrame:
    """Return played matches with labels and form differences, checkpointed because fitting makes many passes."""
    return materialize(
        with_form_diffs(
            build_labelled_features(fixtures, team_form(stats)),
            "id",
            "year",
            LABEL,
            "hdiff",
        )
    )


def train_win_model(train_df: DataFrame, output: str) -> PipelineModel:
    """Fit the win classifier and save it."""
    model = fit_win_model(train_df)
    _save_model(model, output)
    return model


def classify_held_out(
    examples: DataFrame, output: str, first_held_out: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Train on earlier seasons, save the model and write `held_out_predictions` for the held-out seasons."""
    train_df, held_out_df = split_by_season(examples.drop("hdiff"), first_held_out)
    return write_table(
        predict_wins(train_win_model(train_df, output), held_out_df),
        f"{output}/held_out_predictions",
    )


def evaluate_held_out(
    examples: DataFrame, output: str, first_held_out: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Run `classify_held_out` and compute evaluation metrics per season from the saved predictions."""
    return evaluate(classify_held_out(examples, output, first_held_out))


def select_and_save_best_model(examples: DataFrame, output: str) -> DataFrame:
    """Compare the candidate classifiers, save the best and write the comparison to `model_comparison`."""
    model, report = select_win_model(examples)
    _save_model(model, output)
    return write_table(report, f"{output}/model_comparison")


def predict_upcoming(fixtures: DataFrame, stats: DataFrame, output: str) -> DataFrame:
    """Predict upcoming matches with the saved model and write the results to `upcoming_predictions`."""
    features = attach_form_as_of(filter_upcoming_fixtures(fixtures), stats)
    matches = with_form_diffs(features, "id", "year", "round", "hteam", "ateam")
    model = PipelineModel.load(f"{output}/win_model")
    return write_table(predict_wins(model, matches), f"{output}/upcoming_predictions")


def _save_model(model: PipelineModel, output: str) -> None:
    model.write().overwrite().save(f"{output}/win_model")
