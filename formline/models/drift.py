"""Measure feature drift since the training seasons, which can indicate a feed change or a need to retrain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.models.inputs import FIRST_HELD_OUT_SEASON
from formline.operators.ordering import add_preceding_aggregates
from formline.operators.reshape import map_index_to_name
from formline.plans.features import FORM_COLUMNS, FORM_LAYOUT
from formline.workspace import Scratch

# Values closer than this are treated as equal, since floating-point sums depend on summation order.
TOLERANCE = 1e-9


def feature_drift(
    features: DataFrame, first_held_out_season: int = FIRST_HELD_OUT_SEASON
) -> DataFrame:
    """Compare each form column, per season from `first_held_out_season` on, with played matches before that cutoff.

    `features` holds matches with both teams' form. Held-out seasons include unplayed matches.
    """
    is_held_out = F.col("year") >= first_held_out_season
    matches = features.filter(is_held_out | F.col("home_win").isNotNull())
    samples = matches.select(
        F.when(is_held_out, F.col("year")).alias("year"),
        F.concat(*FORM_LAYOUT).alias("values"),
    )
    return distribution_distances(samples, FORM_COLUMNS)


def distribution_distances(
    samples: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return training and season row counts, means and distribution `distance` per `year` and `feature`.

    `samples` has a `values` array with one non-null entry per feature name, and a `year` that is null for training rows.
    The distance is the exact two-sample Kolmogorov-Smirnov statistic: the maximum difference between the empirical
    CDFs. Equal values are aggregated before a single sort shared by all years, which can spread one feature across
    any number of tasks. Without training rows, the training mean and the distance are null.
    """
    with Scratch(samples.sparkSession) as scratch:
        samples = scratch.stage(samples)
        sample_sizes = {None: 0} | dict(samples.groupBy("year").count().collect())
        exploded = samples.select("year", F.posexplode("values").alias("slot", "value"))
        count_exprs = (
            F.count_if(F.col("year").eqNullSafe(year)).alias(f"at_{n}")
            for n, year in enumerate(sample_sizes)
        )
        cumulative_columns = {f"below_{n}": f"at_{n}" for n in range(len(sample_sizes))}
        value_counts = exploded.groupBy("slot", "value").agg(*count_exprs)
        cumulative_counts = add_preceding_aggregates(
            value_counts,
            cumulative_columns,
            ["slot"],
            ["value"],
            greatest={"previous": "value"},
        )

    row_counts = [F.lit(size).cast("long") for size in sample_sizes.values()]
    is_distinct_value = F.coalesce(
        F.col("value") - F.col("previous") >= TOLERANCE, F.lit(True)
    )

    def compute_mean(n: int) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(f"at_{n}")), row_counts[n])

    def compare_to_training(n: int, year: int | None) -> Column:
        cdf_diff = F.abs(
            F.try_divide("below_0", row_counts[0])
            - F.try_divide(f"below_{n}", row_counts[n])
        )
        columns = {
            "year": F.lit(year).cast("int"),
            "slot": F.col("slot"),
            "train_rows": row_counts[0],
            "season_rows": row_counts[n],
            "train_mean": compute_mean(0),
            "season_mean": compute_mean(n),
            "distance": F.max(F.when(is_distinct_value, cdf_diff)),
        }
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    comparisons = cumulative_counts.groupBy("slot").agg(
        F.array(
            *(
                compare_to_training(*indexed_year)
                for indexed_year in enumerate(sample_sizes)
            )
        ).alias("years")
    )
    return map_index_to_name(
        comparisons.select(F.inline("years")).filter("year IS NOT NULL"),
        feature_names,
        "feature",
    )
