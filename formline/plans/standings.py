"""Tables derived from match results: ladders, home advantage and pools of connected teams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.operators.components import connected_components
from formline.operators.joins import join_on
from formline.operators.ordering import Desc, rank_within
from formline.operators.reshape import union_by_name
from formline.operators.sides import unpivot_sides
from formline.plans.fixtures import HAS_ROUND, HAS_TWO_TEAMS, IS_PLAYED
from formline.workspace import materialize

POINTS_FOR_WIN = 4
POINTS_FOR_DRAW = 2


def compute_ladder_by_round(fixtures: DataFrame) -> DataFrame:
    """Compute each competition's standings after every home-and-away round, including teams on a bye.

    Teams are ranked by ladder points, then by percentage (100 * points for / points against).
    """
    season_keys = ["competition", "year"]
    eligible_matches = fixtures.filter(
        f"competition IS NOT NULL AND {HAS_ROUND} AND {IS_PLAYED} AND {HAS_TWO_TEAMS} AND NOT is_final <=> 1"
    )
    score_columns = {"scored": ("hscore", "ascore"), "conceded": ("ascore", "hscore")}
    scored = F.col("scored")
    conceded = F.col("conceded")
    agg_exprs = {
        "played": F.count("*"),
        "wins": F.count_if(scored > conceded),
        "draws": F.count_if(scored == conceded),
        "points_for": F.sum(scored),
        "points_against": F.sum(conceded),
    }
    sides = unpivot_sides(eligible_matches, [*season_keys, "round"], score_columns)
    round_totals = sides.groupBy(*season_keys, "round", "team").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )

    team_window = Window.partitionBy(*season_keys, "team").orderBy("round")
    cumulative_window = team_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = round_totals.select(
        *season_keys,
        "team",
        F.col("round").alias("since"),
        F.lead("round").over(team_window).alias("until"),
        (F.row_number().over(team_window) == 1).alias("is_first"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in agg_exprs),
    )

    # Forward-fill each team's totals until its next result, and zero-fill the rounds before its first result.
    season_rounds = eligible_matches.groupBy(*season_keys).agg(
        F.collect_set("round").alias("rounds")
    )
    covered_rounds = F.expr(
        "filter(rounds, r -> (r >= since OR is_first) AND (r < until OR until IS NULL))"
    )
    total_exprs = [
        F.when(F.col("round") >= F.col("since"), F.col(name)).otherwise(0).alias(name)
        for name in agg_exprs
    ]
    ladder = (
        join_on(running_totals, season_rounds, season_keys)
        .withColumn("round", F.explode(covered_rounds))
        .select(*season_keys, "round", "team", *total_exprs)
        .withColumn(
            "ladder_points",
            F.col("wins") * POINTS_FOR_WIN + F.col("draws") * POINTS_FOR_DRAW,
        )
        .withColumn(
            "percentage", F.try_divide(F.col("points_for") * 100.0, "points_against")
        )
    )
    return rank_within(
        ladder,
        [*season_keys, "round"],
        [Desc("ladder_points"), Desc("percentage")],
        "ladder_rank",
    )


def compute_home_advantage(matches: DataFrame) -> DataFrame:
    """Aggregate home team results by region and decade, by region and overall. `grain` identifies the level."""
    played = matches.filter(IS_PLAYED).withColumn(
        "decade", F.col("year") - F.pmod("year", F.lit(10))
    )
    agg_exprs = {
        "matches": F.count("*"),
        "home_wins": F.sum("home_win"),
        "away_wins": F.sum("away_win"),
        "draws": F.count_if(F.col("hscore") == F.col("ascore")),
    }
    base_totals = played.groupBy("region", "decade").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items()),
        F.sum("hdiff").alias("lead"),
    )
    rollup_exprs = [
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in agg_exprs),
        F.try_divide(F.sum("home_wins"), F.sum("matches")).alias("home_win_rate"),
        F.try_divide(F.sum("lead"), F.sum("matches")).alias("mean_hdiff"),
    ]
    grains = {"region_decade": ["region", "decade"], "region": ["region"], "all": []}
    return union_by_name(
        base_totals.groupBy(*keys)
        .agg(*rollup_exprs)
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in grains.items()
    )


def find_team_pools(fixtures: DataFrame) -> DataFrame:
    """Find connected components (pools) of teams linked by played matches, each named by its minimum team name."""
    teams = unpivot_sides(fixtures, []).select("team").dropna().distinct()
    components = connected_components(
        fixtures.filter(IS_PLAYED).selectExpr("hteam AS a", "ateam AS b")
    )
    labelled = teams.join(components.withColumnRenamed("node", "team"), "team", "left")
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "team"))
    )
    pools = members.groupBy("component").agg(
        F.min("team").alias("pool"), F.count("*").alias("pool_teams")
    )
    return join_on(members, pools, ["component"]).drop("component")
