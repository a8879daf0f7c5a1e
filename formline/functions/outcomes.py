"""Match outcome expressions derived from scores. A null score yields a null outcome."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS_PER_GOAL = 6


def score_margin(team_score: Column, opponent_score: Column) -> Column:
    """Return the team's score minus the opponent's score."""
    return F.try_subtract(team_score, opponent_score)


def win_flag(team_score: Column, opponent_score: Column) -> Column:
    """Return 1 for a win and 0 for a loss or a draw."""
    return (team_score > opponent_score).cast("int")


def points(goals: Column, behinds: Column) -> Column:
    """Compute total points from goals and behinds."""
    return goals.cast("long") * POINTS_PER_GOAL + behinds
