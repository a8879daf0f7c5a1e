"""Live team statistics and form from the player feed. Late-arriving rows update the round they belong to."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from formline.jobs.team_tables import append_batch_totals
from formline.metrics import BASIC_PROFILE, FULL_PROFILE, measure_names
from formline.operators.aggregate import Measure, finalize_totals
from formline.operators.columns import select_columns
from formline.operators.reshape import flatten
from formline.operators.sides import TEAM_ROUND
from formline.plans.form import FORM_ARRAYS, TEAM_SEASON, compute_current_form
from formline.plans.team_stats import filter_valid_sides, team_totals
from formline.sources.schemas import DOUBLE, INT, LONG, TEXT, struct
from formline.sources.tables import MergeOnReadTable, SeasonTable, with_delivery_number
from formline.streaming.runner import BatchWriter, start_stream
from formline.workspace import Scratch


def live_team_stats(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table of the six basic statistics for each side in each round."""
    key_fields = {"year": INT, "round": INT, "team": TEXT, "teamStatus": TEXT}
    schema = struct(
        **key_fields,
        player_rows=LONG,
        **dict.fromkeys(measure_names(BASIC_PROFILE), DOUBLE),
        delivery=LONG,
    )
    return MergeOnReadTable(
        SeasonTable(spark, f"{output}/live_team_stats", schema), TEAM_ROUND
    )


def live_team_form(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table of each team's form going into its next match, per season."""
    schema = struct(
        year=INT,
        team=TEXT,
        matches=LONG,
        **dict.fromkeys(FORM_ARRAYS, ArrayType(DOUBLE)),
        delivery=LONG,
    )
    return MergeOnReadTable(
        SeasonTable(spark, f"{output}/live_team_form", schema), TEAM_SEASON
    )


def follow_team_stats(
    players: DataFrame, aliases: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `live_team_stats` from nested player rows."""
    table = live_team_stats(players.sparkSession, output)
    write_batch = _make_batch_updater(
        table,
        aliases,
        BASIC_PROFILE,
        lambda totals_df: finalize_totals(totals_df, BASIC_PROFILE, "player_rows"),
    )
    return start_stream(
        _select_required_fields(players, BASIC_PROFILE),
        write_batch,
        f"{output}/_progress/live_team_stats",
        interval,
    )


def follow_team_form(
    players: DataFrame, aliases: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `live_team_form` from nested player rows."""
    table = live_team_form(players.sparkSession, output)
    write_batch = _make_batch_updater(
        table,
        aliases,
        FULL_PROFILE,
        lambda totals_df: compute_current_form(
            finalize_totals(totals_df, FULL_PROFILE)
        ),
    )
    return start_stream(
        _select_required_fields(players, FULL_PROFILE),
        write_batch,
        f"{output}/_progress/live_team_form",
        interval,
    )


def _make_batch_updater(
    table: MergeOnReadTable,
    aliases: DataFrame,
    measures: tuple[Measure, ...],
    transform: Callable[[DataFrame], DataFrame],
) -> BatchWriter:
    def write_batch(players: DataFrame, batch_id: int) -> None:
        with Scratch(players.sparkSession) as scratch:
            totals_df = scratch.stage(team_totals(players, aliases, measures))
            updates_df = transform(
                append_batch_totals(totals_df, table.files.path, batch_id, table.keys)
            )
            table.upsert(with_delivery_number(scratch.stage(updates_df), batch_id))

    return write_batch


def _select_required_fields(
    players: DataFrame, measures: tuple[Measure, ...]
) -> DataFrame:
    # Column pruning inside foreachBatch is not pushed down to the scan, so select the columns on the stream.
    return select_columns(
        filter_valid_sides(flatten(players)),
        [*TEAM_ROUND, *(measure.source for measure in measures)],
    )
