"""Correlations, coefficients and feature importance for the form features used to predict wins."""

from itertools import product

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.metrics import METRICS
from formline.models.win import LABEL
from formline.operators.correlation import correlations
from formline.operators.ordering import Desc, sort_rows
from formline.operators.reshape import map_index_to_name, unpack
from formline.plans.features import FORM_COLUMNS, FORM_LAYOUT, form_gap
from formline.sources.tables import create_local_df
from formline.workspace import materialize


def label_correlations(examples: DataFrame) -> DataFrame:
    """Compute each form column's Pearson correlation with the home win label and with the margin."""
    targets = [LABEL, "hdiff"]
    corr_df = correlations(
        unpack(examples, FORM_LAYOUT), list(product(FORM_COLUMNS, targets))
    )
    corr_columns = [
        F.max(F.when(F.col("column_b") == name, F.col("correlation"))).alias(
            f"corr_{name}"
        )
        for name in targets
    ]
    return corr_df.groupBy(F.col("column_a").alias("feature")).agg(
        F.max("n").alias("n"), *corr_columns
    )


def form_weights(examples: DataFrame, penalty: float = 0.05) -> DataFrame:
    """Fit a logistic regression of home wins on the standardised differences in running means.

    Returns one `weight` per `term`. The objective is the mean log loss plus `penalty` times the sum of the
    squared weights, excluding the intercept. The weights are null unless both classes are present.
    """
    training_df = materialize(
        examples.select(
            LABEL, array_to_vector(form_gap("cum_metrics")).alias("features")
        )
    )
    weights = [None] * (len(METRICS) + 1)
    if training_df.agg(F.avg(LABEL)).first()[0] not in (None, 0, 1):
        # Spark standardises features internally, halves the L2 penalty and returns coefficients on the original scale.
        model = LogisticRegression(labelCol=LABEL, regParam=2 * penalty).fit(
            training_df
        )
        mean, stddev = training_df.agg(
            Summarizer.metrics("mean", "std").summary(F.col("features"))
        ).first()[0]
        coefficients = model.coefficients.toArray()
        weights = [
            *(coefficients * stddev.toArray()),
            model.intercept + coefficients @ mean.toArray(),
        ]
    return create_local_df(
        examples.sparkSession,
        zip([*METRICS, "intercept"], weights),
        "term string, weight double",
    )


def feature_importance(
    model: PipelineModel, examples: DataFrame, first_held_out: int
) -> DataFrame:
    """Rank the form columns by their importance in a fitted logistic win model.

    `weight` is the change in log odds per unit of the column, and `importance` is the absolute change
    per training standard deviation. `held_out_loss_increase` is the increase in mean log loss on the
    held-out seasons when the column is set to the opponent's value for the same metric.
    """
    diff_weights = _unscaled_weights(model)
    weights = F.lit(np.concatenate([diff_weights, -diff_weights]))
    intercept = F.lit(getattr(model.stages[-1], "intercept", 0.0))
    log_odds = F.aggregate(
        F.zip_with("form", weights, lambda x, w: x * w),
        intercept,
        lambda acc, x: acc + x,
    )
    scored_df = examples.select(
        "year", LABEL, F.concat(*FORM_LAYOUT).alias("form")
    ).withColumn("log_odds", log_odds)
    exploded_df = scored_df.select("*", F.posexplode("form").alias("slot", "value"))

    def log_loss(logit: Column) -> Column:
        return (
            F.greatest(logit, F.lit(0.0))
            - logit * F.col(LABEL)
            + F.log1p(F.exp(-F.abs(logit)))
        )

    weight = F.get(weights, F.col("slot"))
    is_held_out = F.col("year") >= first_held_out
    opponent_value = F.get(
        "form", (F.col("slot") + len(diff_weights)) % len(FORM_COLUMNS)
    )
    ablated_logit = F.col("log_odds") - weight * (F.col("value") - opponent_value)
    stddev = F.coalesce(F.stddev_samp(F.when(~is_held_out, F.col("value"))), F.lit(0.0))
    importance_df = exploded_df.groupBy("slot").agg(
        weight.alias("weight"),
        (F.abs(weight) * stddev).alias("importance"),
        F.avg(
            F.when(is_held_out, log_loss(ablated_logit) - log_loss(F.col("log_odds")))
        ).alias("held_out_loss_increase"),
    )
    named_df = map_index_to_name(importance_df, FORM_COLUMNS, "feature")
    return sort_rows(named_df, [Desc("importance"), "feature"], "importance_rank")


def _unscaled_weights(model: PipelineModel) -> np.ndarray:
    if isinstance(model.stages[-1], SQLTransformer):
        return np.zeros(len(FORM_COLUMNS) // 2)
    scaler, group_weighting, classifier = model.stages
    if not isinstance(classifier, GeneralizedLinearRegressionModel):
        raise ValueError("Only a logistic win model has weights to rank")
    stddev = scaler.std.toArray()
    scaled_weights = (
        classifier.coefficients.toArray() * group_weighting.getScalingVec().toArray()
    )
    return np.divide(
        scaled_weights, stddev, out=np.zeros_like(scaled_weights), where=stddev > 0
    )
