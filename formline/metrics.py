"""The 61 player metrics and the profiles used to aggregate them to team level."""

from collections.abc import Iterable

from formline.operators.aggregate import MEAN, SUM, Measure

# Each metric's name, source field in the flattened player feed, and aggregation, in feed order.
# Counts are summed across a team's players; percentages and ratios are averaged.
FULL_PROFILE = (
    Measure("avg_time_on_ground", "timeOnGroundPercentage", MEAN),
    Measure("goals", "goals", SUM),
    Measure("behinds", "behinds", SUM),
    Measure("kicks", "kicks", SUM),
    Measure("handballs", "handballs", SUM),
    Measure("disposals", "disposals", SUM),
    Measure("marks", "marks", SUM),
    Measure("bounces", "bounces", SUM),
    Measure("tackles", "tackles", SUM),
    Measure("contested_possessions", "contestedPossessions", SUM),
    Measure("uncontested_possessions", "uncontestedPossessions", SUM),
    Measure("total_possessions", "totalPossessions", SUM),
    Measure("inside_50s", "inside50s", SUM),
    Measure("marks_inside_50", "marksInside50", SUM),
    Measure("contested_marks", "contestedMarks", SUM),
    Measure("hitouts", "hitouts", SUM),
    Measure("one_percenters", "onePercenters", SUM),
    Measure("disposal_efficiency", "disposalEfficiency", MEAN),
    Measure("clangers", "clangers", SUM),
    Measure("frees_for", "freesFor", SUM),
    Measure("frees_against", "freesAgainst", SUM),
    Measure("dream_team_points", "dreamTeamPoints", SUM),
    Measure("rebound_50s", "rebound50s", SUM),
    Measure("goal_assists", "goalAssists", SUM),
    Measure("goal_accuracy", "goalAccuracy", MEAN),
    Measure("rating_points", "ratingPoints", SUM),
    Measure("turnovers", "turnovers", SUM),
    Measure("intercepts", "intercepts", SUM),
    Measure("tackles_inside_50", "tacklesInside50", SUM),
    Measure("shots_at_goal", "shotsAtGoal", SUM),
    Measure("score_involvements", "scoreInvolvements", SUM),
    Measure("metres_gained", "metresGained", SUM),
    Measure("centre_clearances", "clearances_centreClearances", SUM),
    Measure("stoppage_clearances", "clearances_stoppageClearances", SUM),
    Measure("total_clearances", "clearances_totalClearances", SUM),
    Measure("effective_kicks", "extendedStats_effectiveKicks", SUM),
    Measure("kick_efficiency", "extendedStats_kickEfficiency", MEAN),
    Measure("kick_to_handball_ratio", "extendedStats_kickToHandballRatio", MEAN),
    Measure("effective_disposals", "extendedStats_effectiveDisposals", SUM),
    Measure("marks_on_lead", "extendedStats_marksOnLead", SUM),
    Measure("intercept_marks", "extendedStats_interceptMarks", SUM),
    Measure("contested_possession_rate", "extendedStats_contestedPossessionRate", MEAN),
    Measure("hitouts_to_advantage", "extendedStats_hitoutsToAdvantage", SUM),
    Measure("hitout_win_percentage", "extendedStats_hitoutWinPercentage", MEAN),
    Measure("hitout_to_advantage_rate", "extendedStats_hitoutToAdvantageRate", MEAN),
    Measure("ground_ball_gets", "extendedStats_groundBallGets", SUM),
    Measure("f50_ground_ball_gets", "extendedStats_f50GroundBallGets", SUM),
    Measure("score_launches", "extendedStats_scoreLaunches", SUM),
    Measure("pressure_acts", "extendedStats_pressureActs", SUM),
    Measure("def_half_pressure_acts", "extendedStats_defHalfPressureActs", SUM),
    Measure("spoils", "extendedStats_spoils", SUM),
    Measure("ruck_contests", "extendedStats_ruckContests", SUM),
    Measure("contest_def_one_on_ones", "extendedStats_contestDefOneOnOnes", SUM),
    Measure("contest_def_losses", "extendedStats_contestDefLosses", SUM),
    Measure(
        "contest_def_loss_percentage", "extendedStats_contestDefLossPercentage", MEAN
    ),
    Measure("contest_off_one_on_ones", "extendedStats_contestOffOneOnOnes", SUM),
    Measure("contest_off_wins", "extendedStats_contestOffWins", SUM),
    Measure(
        "contest_off_wins_percentage", "extendedStats_contestOffWinsPercentage", MEAN
    ),
    Measure("centre_bounce_attendances", "extendedStats_centreBounceAttendances", SUM),
    Measure("kickins", "extendedStats_kickins", SUM),
    Measure("kickins_playon", "extendedStats_kickinsPlayon", SUM),
)


def measure_names(measures: Iterable[Measure]) -> list[str]:
    """Return a profile's output column names."""
    return [measure.name for measure in measures]


def select_measures(*names: str) -> tuple[Measure, ...]:
    """Build a profile from the named metrics, so that a job scans only the columns it needs."""
    by_name = {measure.name: measure for measure in FULL_PROFILE}
    return tuple(by_name[name] for name in names)


METRICS = measure_names(FULL_PROFILE)
CUM_METRICS = [f"cum_{name}" for name in METRICS]
FEED_FIELDS = [measure.source for measure in FULL_PROFILE]

_CORE_MEASURES = select_measures(
    "avg_time_on_ground", "goals", "behinds", "kicks", "handballs"
)

# Time on ground and five team totals.
BASIC_PROFILE = _CORE_MEASURES + select_measures("disposals")

# Team totals for scoring and ball use, per-player averages for everything else.
HYBRID_PROFILE = _CORE_MEASURES + tuple(
    Measure(f"avg_{m.name}", m.source, MEAN)
    for m in FULL_PROFILE
    if m not in _CORE_MEASURES
)

# Per-player averages for all metrics.
MEANS_PROFILE = tuple(measure._replace(how=MEAN) for measure in HYBRID_PROFILE)
