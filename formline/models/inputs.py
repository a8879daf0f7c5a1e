"""Input features for the win and margin models: the differences in form between the two teams."""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import ElementwiseProduct, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.metrics import METRICS
from formline.plans.features import form_gap

FIRST_HELD_OUT_SEASON = 2023

DIFFS_COLUMN = "gaps"

# Scaling factor for each group of standardised features. A single match is much noisier than a season
# mean, so its features are scaled down, which makes the ridge penalty shrink their coefficients more.
FEATURE_GROUP_WEIGHTS = {"metrics": 0.3, "cum_metrics": 1.0}

# Many metrics are nearly collinear, so strong regularisation is needed.
REG_PARAM = 1.0


def with_form_diffs(features: DataFrame, *keep: str) -> DataFrame:
    """Select the `keep` columns and a vector of home-minus-away differences: previous match, then running means."""
    return features.select(
        *keep,
        array_to_vector(F.concat(*map(form_gap, FEATURE_GROUP_WEIGHTS))).alias(
            DIFFS_COLUMN
        )
    )


def build_scaled_pipeline(estimator: Estimator) -> Pipeline:
    """Build a pipeline that standardises and weights the differences, then passes them to `estimator` as `features`."""
    scaling_vector = Vectors.dense(
        [weight for weight in FEATURE_GROUP_WEIGHTS.values() for _ in METRICS]
    )
    return Pipeline(
        stages=[
            StandardScaler(inputCol=DIFFS_COLUMN, outputCol="standard_gaps"),
            ElementwiseProduct(
                scalingVec=scaling_vector,
                inputCol="standard_gaps",
                outputCol="features",
            ),
            estimator,
        ]
    )


def split_by_season(
    examples: DataFrame, first_held_out: int
) -> tuple[DataFrame, DataFrame]:
    """Split the examples into training seasons and held-out seasons, which start at `first_held_out`."""
    is_held_out = F.col("year") >= first_held_out
    return examples.filter(~is_held_out), examples.filter(is_held_out)
