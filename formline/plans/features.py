"""Match-level features with both teams' form, for training on played matches and predicting unplayed ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.metrics import METRICS
from formline.operators.buckets import TeamBuckets
from formline.operators.joins import join_on
from formline.operators.reshape import pack
from formline.operators.sides import (
    HOME,
    SIDE,
    SIDES,
    TEAM_ROUND,
    attach_sides,
    suffixed,
    unpivot_sides,
)
from formline.plans.fixtures import HAS_ROUND, preprocess_fixtures, with_outcome
from formline.plans.form import (
    FORM_ARRAYS,
    TEAM_SEASON,
    compute_post_match_form,
    form_layout,
    get_metric_columns,
    zero_form,
)
from formline.workspace import materialize

# Maps a match's four form arrays to their 244 flat columns: _x is home, _y is away.
FORM_LAYOUT = {
    array: names
    for side in SIDES
    for array, names in form_layout(METRICS, side.suffix).items()
}
FORM_COLUMNS = [name for names in FORM_LAYOUT.values() for name in names]

_IS_SCHEDULED = f"{HAS_ROUND} AND hteam IS NOT NULL AND ateam IS NOT NULL"


def match_features(
    fixtures: DataFrame, venue_rules: DataFrame, form: DataFrame
) -> DataFrame:
    """Join both teams' form to the preprocessed fixtures. Unmatched away sides are kept as separate rows.

    Only form is known before a match. Scores, `hdiff` and the win labels are outcomes.
    """
    return attach_sides(
        preprocess_fixtures(fixtures, venue_rules),
        form,
        suffixed,
        store=TeamBuckets(fixtures),
    )


def pack_form(flat_features: DataFrame) -> DataFrame:
    """Pack the 244 form columns of a stored feature table into their four arrays."""
    home_null_indicators = dict.fromkeys(
        form_layout(METRICS, HOME.suffix), suffixed(SIDE, HOME)
    )
    return pack(flat_features, FORM_LAYOUT, null_with=home_null_indicators)


def build_paired_features(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Add form and outcome columns to the raw fixtures, keeping only those with form for both teams."""
    return attach_sides(with_outcome(fixtures), form, suffixed, keep_unpaired=False)


def build_labelled_features(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Return the paired fixtures that have been played, for use as training examples."""
    return build_paired_features(fixtures, form).filter(F.col("home_win").isNotNull())


def form_gap(array: str) -> Column:
    """Return the element-wise difference, home minus away, for `metrics` or `cum_metrics`."""
    return F.zip_with(
        *(suffixed(array, side) for side in SIDES), lambda home, away: home - away
    )


def compute_form_differentials(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Return each paired fixture's outcome and the difference in form between its teams."""
    diff_cols = [form_gap(array).alias(f"diff_{array}") for array in FORM_ARRAYS]
    return build_paired_features(fixtures, form).select(
        "id", "year", "round", "hteam", "ateam", "hdiff", "home_win", *diff_cols
    )


def filter_upcoming_fixtures(fixtures: DataFrame) -> DataFrame:
    """Filter to fixtures that have a known round and teams but no score."""
    return fixtures.filter(f"hscore IS NULL AND ascore IS NULL AND {_IS_SCHEDULED}")


def attach_form_as_of(fixtures: DataFrame, stats: DataFrame) -> DataFrame:
    """Add both teams' form as of each fixture's round, whether or not that round has statistics yet.

    A form row is valid after its own round, through the team's next round, so each side matches at most one.
    A team with no earlier match that season gets zeros.
    """
    form = materialize(
        compute_post_match_form(stats.filter(f"{HAS_ROUND} AND team IS NOT NULL"))
    )
    for side in SIDES:
        join_condition = F.expr(
            f"fixture.year = form.year AND fixture.{side.team} = form.team "
            "AND fixture.round > form.round AND (form.is_latest OR fixture.round <= form.next_round)"
        )
        fixtures = (
            fixtures.alias("fixture")
            .join(form.alias("form"), join_condition, "left")
            .select(
                "fixture.*",
                F.coalesce("form.matches", F.lit(0)).alias(
                    suffixed("prior_matches", side)
                ),
                *(
                    F.coalesce(f"form.{array}", zero_form(stats)).alias(
                        suffixed(array, side)
                    )
                    for array in FORM_ARRAYS
                ),
            )
        )
    return fixtures


def attach_labels(fixtures: DataFrame, stats: DataFrame) -> DataFrame:
    """Return two rows per fixture, played or not, with each side's `win` label and statistics from that match."""
    sides = unpivot_sides(
        with_outcome(fixtures),
        ["id", "year", "round"],
        {"win": ("home_win", "away_win")},
    )
    return join_on(
        sides.select("id", SIDE, "year", "round", "team", "win"),
        stats,
        TEAM_ROUND,
        "left",
    )


def compute_conceded_form(fixtures: DataFrame, stats: DataFrame) -> DataFrame:
    """For each side of a paired fixture, average its opponents' statistics over the season's earlier rounds.

    Fixtures are pre-aggregated per round, so duplicates cannot enlarge the window.
    """
    metrics = get_metric_columns(stats)
    scheduled = fixtures.filter(_IS_SCHEDULED).select(
        "id", "year", "round", "hteam", "ateam"
    )
    opponent_cols = {
        name: tuple(suffixed(name, side) for side in reversed(SIDES))
        for name in metrics
    }
    paired = attach_sides(scheduled, stats, suffixed, keep_unpaired=False)
    sides = unpivot_sides(paired, ["id", "year", "round"], opponent_cols)

    keys = [*TEAM_SEASON, "round"]
    per_round = sides.groupBy(*keys).agg(
        F.count("*").alias("matches"),
        *(F.sum(name).alias(f"sum_{name}") for name in metrics),
        *(F.count(name).alias(f"count_{name}") for name in metrics),
    )
    prior_rounds = (
        Window.partitionBy(*TEAM_SEASON)
        .orderBy("round")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_prior(column: str) -> Column:
        return F.sum(column).over(prior_rounds)

    conceded_form = per_round.select(
        *keys,
        F.coalesce(sum_prior("matches"), F.lit(0)).alias("prior_matches"),
        *(
            F.try_divide(sum_prior(f"sum_{name}"), sum_prior(f"count_{name}")).alias(
                f"conceded_{name}"
            )
            for name in metrics
        ),
    )
    return join_on(
        sides.select("id", SIDE, "year", "round", "team"), conceded_form, keys
    )
