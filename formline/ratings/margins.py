"""Season ratings in points: a ridge least-squares fit of home rating minus away rating to match margins.

The ratings solve (L + I) x = b, where L is the Laplacian of the season's match graph and b holds each team's total
margin. The conjugate gradient solver is implemented with joins, with separate step sizes for each season's pool of
connected teams. A block Jacobi preconditioner solves task-sized blocks of teams exactly. A single-block pool is
therefore solved before the first iteration, and any other pool leaves the loop as soon as it converges. Each
iteration needs only one reduction per pool (Chronopoulos and Gear, 1989).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.joins import join_on
from formline.operators.reshape import union_by_name
from formline.operators.sides import AWAY, HOME, unpivot_sides
from formline.plans.fixtures import HAS_TWO_TEAMS, IS_PLAYED
from formline.plans.form import TEAM_SEASON
from formline.ratings.pools import (
    MATCHES_PER_BLOCK,
    POOL_COLUMN,
    WORK_UNIT_COLUMN,
    assign_work_unit,
    with_pool,
)
from formline.workspace import Scratch, stage

# No rating's error exceeds the largest residual, so this also bounds the error in points.
TOLERANCE = 1e-6

_SOLVER_STATE_COLUMNS = ["rating", "guess", "direction", "response", "energy", "size"]


def compute_margin_ratings(
    fixtures: DataFrame, block_matches: int = MATCHES_PER_BLOCK
) -> DataFrame:
    """Return the number of played `matches` and the `rating` per year and team. Each year's ratings sum to 0."""
    with Scratch(fixtures.sparkSession) as input_scratch:
        links = _links(fixtures, block_matches, input_scratch)
        links_by_team = links.groupBy(
            *TEAM_SEASON,
            POOL_COLUMN,
            WORK_UNIT_COLUMN,
            (F.col("blocks") == 1).alias("converged"),
        )
        teams = links_by_team.agg(
            F.sum("meetings").alias("matches"), F.sum("lead").alias("residual")
        )
        teams = _apply_preconditioner(
            teams.withColumns(dict.fromkeys(_SOLVER_STATE_COLUMNS, F.lit(0.0))), links
        )
        teams, unconverged_count = Scratch(fixtures.sparkSession).stage_counting(
            teams, "NOT converged"
        )
        converged_ratings = [
            teams.where("converged").select(
                *TEAM_SEASON, "matches", F.col("guess").alias("rating")
            )
        ]
        if unconverged_count:
            converged_ratings += _iterate_until_converged(
                teams, input_scratch.stage(links.where("blocks > 1"))
            )
    return union_by_name(converged_ratings)


def _links(fixtures: DataFrame, block_matches: int, scratch: Scratch) -> DataFrame:
    """Return both directed edges of each pairing.

    Each edge has its pool's block count, the team's work unit and whether the opponent is in the same unit.
    """
    pairings, pairing_count = scratch.stage_counting(
        fixtures.where(f"{IS_PLAYED} AND {HAS_TWO_TEAMS}")
        .groupBy("year", "hteam", "ateam")
        .agg(
            F.count("*").alias("meetings"),
            F.sum(F.col("hscore").cast("double") - F.col("ascore")).alias("lead"),
        )
    )
    pooled_pairings = scratch.stage(
        with_pool(pairings, ["year"]).withColumn("deficit", -F.col("lead"))
    )
    pooled_pairings = _with_pool_aggregates(
        pooled_pairings, blocks=F.ceil(F.count("*") / block_matches)
    )
    side_columns = {"opponent": (AWAY.team, HOME.team), "lead": ("lead", "deficit")}
    shared_columns = ["year", POOL_COLUMN, "blocks", "meetings"]
    sides = unpivot_sides(pooled_pairings, shared_columns, side_columns)
    team_unit, opponent_unit = (
        assign_work_unit(
            sides, F.pmod(F.hash(team_column), "blocks"), pairing_count, block_matches
        )
        for team_column in ("team", "opponent")
    )
    return sides.select(
        *shared_columns,
        "team",
        *side_columns,
        team_unit.alias(WORK_UNIT_COLUMN),
        (team_unit == opponent_unit).alias("is_inside"),
    )


def _iterate_until_converged(teams: DataFrame, links: DataFrame) -> Iterator[DataFrame]:
    """Run the solver, yielding the ratings of the pools that converge in each iteration."""
    previous_scratch = Scratch(teams.sparkSession)
    has_unconverged = True
    while has_unconverged:
        scratch = Scratch(teams.sparkSession)
        with previous_scratch:
            next_state = _apply_preconditioner(
                _run_solver_step(teams.where("NOT converged"), links), links
            )
            teams, has_unconverged = scratch.stage_counting(next_state, "NOT converged")
        yield stage(teams.where("converged").select(*TEAM_SEASON, "matches", "rating"))
        previous_scratch = scratch
    previous_scratch.discard()


def _apply_preconditioner(teams: DataFrame, links: DataFrame) -> DataFrame:
    internal_links = links.where("is_inside").select(
        WORK_UNIT_COLUMN, *TEAM_SEASON, "opponent", "meetings"
    )
    internal_links = internal_links.toDF(
        "unit", "season", "one", "opponent", "meetings"
    )
    return (
        teams.groupBy(WORK_UNIT_COLUMN)
        .cogroup(internal_links.groupBy("unit"))
        .applyInPandas(_solve_unit, teams.schema)
    )


def _run_solver_step(teams: DataFrame, links: DataFrame) -> DataFrame:
    residual = F.col("residual")
    preconditioned_residual = F.col("guess")
    new_rho = F.col("new_energy")
    opponents = teams.select("year", F.col("team").alias("opponent"), "guess")
    opponents_by_team = join_on(links, opponents, ["year", "opponent"]).groupBy(
        *TEAM_SEASON
    )
    state = teams.drop("converged").join(
        opponents_by_team.agg(
            F.sum(F.col("meetings") * preconditioned_residual).alias("pull")
        ),
        TEAM_SEASON,
    )
    residual_matvec = (F.col("matches") + 1) * preconditioned_residual - F.col("pull")
    dot_products = {
        "new_energy": F.sum(residual * preconditioned_residual),
        "curvature": F.sum(residual_matvec * preconditioned_residual),
    }
    state = _with_pool_aggregates(
        state, **dot_products, converged=F.max(F.abs(residual)) <= TOLERANCE
    )

    beta = _divide_or_zero(new_rho, F.col("energy"))
    step_size = _divide_or_zero(
        new_rho, F.col("curvature") - beta * _divide_or_zero(new_rho, F.col("size"))
    )
    step_size = F.when(F.col("converged"), 0.0).otherwise(step_size)
    direction = preconditioned_residual + beta * F.col("direction")
    direction_matvec = residual_matvec + beta * F.col("response")
    solution_updates = {
        "rating": F.col("rating") + step_size * direction,
        "residual": residual - step_size * direction_matvec,
    }
    recurrence_updates = {
        "direction": direction,
        "response": direction_matvec,
        "energy": new_rho,
        "size": step_size,
    }
    return state.withColumns(solution_updates | recurrence_updates).select(
        *teams.columns
    )


def _with_pool_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    return join_on(
        rows,
        rows.groupBy(POOL_COLUMN).agg(
            *(value.alias(name) for name, value in aggregates.items())
        ),
        [POOL_COLUMN],
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _solve_unit(teams: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Solve for the correction (`guess`) that zeroes these teams' residuals, holding all other ratings fixed."""
    if teams.empty:
        return teams
    index = pd.MultiIndex.from_frame(teams[TEAM_SEASON])
    team_indices, opponent_indices = (
        index.get_indexer(pd.MultiIndex.from_frame(links[["season", team_column]]))
        for team_column in ("one", "opponent")
    )
    is_active = team_indices >= 0
    team_indices = team_indices[is_active]
    opponent_indices = opponent_indices[is_active]
    match_counts = links["meetings"].to_numpy()[is_active]

    diagonal = teams["matches"].to_numpy() + 1
    residual = teams["residual"].to_numpy(copy=True)
    solution = np.zeros(len(teams))
    direction = residual / diagonal
    rho = residual @ direction
    while np.abs(residual).max() > TOLERANCE**2:
        direction_matvec = diagonal * direction - np.bincount(
            team_indices, match_counts * direction[opponent_indices], len(teams)
        )
        step_size = rho / (direction @ direction_matvec)
        solution += step_size * direction
        residual -= step_size * direction_matvec
        previous_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
    return teams.assign(guess=solution)
