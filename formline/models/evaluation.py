"""Evaluation metrics for win predictions, and simple tipping baselines to compare against."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.models.win import LABEL, PROBABILITY
from formline.operators.ordering import add_preceding_sum

# Probabilities are clipped to this minimum so that log loss stays finite for confident wrong predictions.
_MIN_PROBABILITY = 1e-15


def evaluate(predictions: DataFrame, by: str = "year") -> DataFrame:
    """Compute confusion matrix counts, accuracy, Brier score, exact ROC AUC and log loss per group.

    AUC uses a cumulative count of negatives below each probability, which avoids pairwise comparisons.
    """
    p = F.col(PROBABILITY)
    positives = F.col("wins")
    negatives = F.col("others")
    label_counts = predictions.groupBy(by, PROBABILITY).agg(
        F.count_if(F.col(LABEL) == 1).alias("wins"),
        F.count_if(F.col(LABEL) == 0).alias("others"),
    )
    cumulative_counts = add_preceding_sum(
        label_counts, "others", [by], [PROBABILITY], "others_below"
    )

    def negative_log_likelihood(probability: Column) -> Column:
        return -F.log(F.greatest(probability, F.lit(_MIN_PROBABILITY)))

    predicted_label = (p >= 0.5).cast("int")
    match_count = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (F.col("others_below") + negatives / 2))
    metrics = {
        "matches": match_count,
        "home_wins": F.sum(positives),
        "tp": F.sum(predicted_label * positives),
        "fp": F.sum(predicted_label * negatives),
        "tn": F.sum((1 - predicted_label) * negatives),
        "fn": F.sum((1 - predicted_label) * positives),
        "accuracy": F.sum(
            predicted_label * positives + (1 - predicted_label) * negatives
        )
        / match_count,
        "brier": F.sum(positives * (1 - p) ** 2 + negatives * p**2) / match_count,
        "auc": F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ),
        "log_loss": F.sum(
            positives * negative_log_likelihood(p)
            + negatives * negative_log_likelihood(1 - p)
        )
        / match_count,
    }
    return cumulative_counts.groupBy(by).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def baseline_accuracy(examples: DataFrame) -> DataFrame:
    """Compute per-season accuracy of two baselines: tipping the home team, and the team with higher `cum_goals`."""
    form_prediction = (F.round("cum_goals_x", 6) >= F.round("cum_goals_y", 6)).cast(
        "int"
    )
    form_correct = F.count_if(form_prediction == F.col(LABEL))
    return examples.groupBy("year").agg(
        F.count("*").alias("matches"),
        form_correct.alias("form_correct"),
        F.avg(LABEL).alias("home_accuracy"),
        (form_correct / F.count("*")).alias("form_accuracy"),
    )
