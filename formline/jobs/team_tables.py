"""Team tables that are updated incrementally per batch, without a full rebuild from all player rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formline.metrics import FULL_PROFILE
from formline.operators.aggregate import finalize_totals, merge_totals
from formline.operators.joins import join_on
from formline.operators.ordering import sort_rows
from formline.operators.sides import TEAM_ROUND
from formline.plans.form import ROUND_ORDER, TEAM_SEASON, team_form
from formline.plans.team_stats import team_totals
from formline.sources.tables import (
    DeliveryLog,
    SeasonTable,
    distinct_partition_values,
    write_table,
)
from formline.workspace import Scratch


def append_batch_totals(
    totals: DataFrame, path: str, batch_id: int, key_cols: Sequence[str]
) -> DataFrame:
    """Append a batch's staged team `totals` to the log at `<path>_totals` and return the affected merged totals.

    Totals are affected if they match a batch row on `key_cols`. A batch may contain a new round or late-arriving
    rows for an earlier one. Each batch needs a unique `batch_id`; replaying it with the same id is idempotent.
    """
    totals_log = DeliveryLog(totals.sparkSession, f"{path}_totals", totals.schema)
    totals_log.append(totals, batch_id)
    affected_totals = join_on(
        totals_log.read(distinct_partition_values(totals)),
        totals.select(*key_cols).distinct(),
        key_cols,
        "semi",
    )
    return merge_totals(affected_totals.repartition(*key_cols), TEAM_ROUND)


def append_round_form(
    players: DataFrame, aliases: DataFrame, output: str, batch_id: int
) -> SeasonTable:
    """Run the weekly update, upserting `team_form` for the teams and seasons in one batch."""
    spark = players.sparkSession
    path = f"{output}/team_form"
    with Scratch(spark) as scratch:
        totals = scratch.stage(team_totals(players, aliases))
        form = team_form(
            finalize_totals(
                append_batch_totals(totals, path, batch_id, TEAM_SEASON), FULL_PROFILE
            )
        )
        table = SeasonTable(spark, path, form.schema)
        table.upsert(form, totals.select(*TEAM_SEASON).distinct())
    return table


def write_sorted_team_stats(stats: DataFrame, output: str) -> DataFrame:
    """Write team statistics sorted by team, year and round to `team_stats_sorted` and read the result back.

    Reading the files in filename order yields the rows in `sort_position` order.
    """
    return write_table(
        sort_rows(stats, ["team", "year", *ROUND_ORDER]), f"{output}/team_stats_sorted"
    )
