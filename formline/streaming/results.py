"""Live scores and rolling goal averages from fixture updates. An older version never overwrites a newer one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formline.jobs.archive import VERSION_COLUMNS
from formline.operators.sides import unpivot_sides
from formline.operators.versions import get_latest_per_key
from formline.plans.fixtures import IS_PLAYED, with_outcome, with_start
from formline.plans.history import HOME_OR_AWAY
from formline.sources.folders import Location
from formline.sources.schemas import (
    DATE,
    DOUBLE,
    FIXTURE_UPDATES,
    INT,
    LONG,
    TEXT,
    struct,
)
from formline.sources.tables import (
    MergeOnReadTable,
    SeasonTable,
    with_delivery_number,
    distinct_partition_values,
)
from formline.streaming.runner import start_stream
from formline.workspace import Scratch

RECENT_MATCHES = 3

_SCORELINE_FIELDS = {
    name: FIXTURE_UPDATES[name].dataType
    for name in (
        "id",
        "update_id",
        "updated",
        "year",
        "round",
        "hteam",
        "ateam",
        "hscore",
        "ascore",
        "complete",
    )
}
_VERSION_FIELDS = {name: _SCORELINE_FIELDS[name] for name in ("id", *VERSION_COLUMNS)}
_MATCH_TEAMS_SCHEMA = struct(**_VERSION_FIELDS, hteam=TEXT, ateam=TEXT, bucket=INT)
_SIDES_SCHEMA = struct(
    **_VERSION_FIELDS, team=TEXT, home_or_away=TEXT, date=DATE, goals=INT, bucket=INT
)
_SIDE_KEY = ["team", "id", HOME_OR_AWAY]


def live_results(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table of each match's latest score and outcome labels. Unfinished matches use the current score."""
    schema = struct(**_SCORELINE_FIELDS, hdiff=INT, home_win=INT, away_win=INT)
    return MergeOnReadTable(
        SeasonTable(spark, f"{output}/live_results", schema), ["id"], VERSION_COLUMNS
    )


def live_rolling_goals(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table of each team's mean goals over its last `RECENT_MATCHES` completed matches."""
    schema = struct(
        team=TEXT,
        matches=LONG,
        last_date=DATE,
        avg_goals=DOUBLE,
        bucket=INT,
        delivery=LONG,
    )
    base_table = SeasonTable(spark, f"{output}/live_rolling_goals", schema, "bucket")
    return MergeOnReadTable(base_table, ["team"], is_present="matches IS NOT NULL")


def follow_results(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `live_results`. Each micro-batch is computed without reading stored data."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        live_results(batch_df.sparkSession, output).upsert(
            get_latest_per_key(batch_df, ["id"], VERSION_COLUMNS)
        )

    return start_stream(
        with_outcome(updates.select(*_SCORELINE_FIELDS)),
        write_batch,
        f"{output}/_progress/live_results",
        interval,
    )


def follow_rolling_goals(
    updates: DataFrame, output: str, interval: str | None = None, buckets: int = 16
) -> StreamingQuery:
    """Start a stream that maintains `live_rolling_goals`. A correction retracts the older version's contribution.

    Team match history and a match-to-teams index are each hash-partitioned into `buckets` buckets. A micro-batch
    reads only the buckets of its own matches and teams. The bucket count is fixed by the first run.
    """
    path = f"{output}/live_rolling_goals"
    bucket_count_file = Location(updates.sparkSession, f"{path}_buckets")
    if (
        not bucket_count_file.publish_text(str(buckets))
        and int(bucket_count_file.read_text()) != buckets
    ):
        raise ValueError(
            f"{path} was started with {bucket_count_file.read_text()} buckets"
        )

    def with_bucket(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.hash(key), F.lit(buckets)))

    def read_matching_rows(
        table: MergeOnReadTable, df: DataFrame, join_key: str
    ) -> DataFrame:
        return table.read(distinct_partition_values(df, "bucket")).join(
            df, join_key, "semi"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        index_table = MergeOnReadTable(
            SeasonTable(spark, f"{path}_index", _MATCH_TEAMS_SCHEMA, "bucket"),
            ["id"],
            VERSION_COLUMNS,
        )
        sides_table = MergeOnReadTable(
            SeasonTable(spark, f"{path}_sides", _SIDES_SCHEMA, "bucket"),
            _SIDE_KEY,
            VERSION_COLUMNS,
            "date IS NOT NULL",
        )
        index_table.files.recover()
        with Scratch(spark) as scratch:
            latest_df = scratch.stage(
                with_bucket(get_latest_per_key(batch_df, ["id"], VERSION_COLUMNS), "id")
            )
            changes_df = scratch.stage(
                with_bucket(
                    _changed_sides(
                        latest_df, read_matching_rows(index_table, latest_df, "id")
                    ),
                    "team",
                )
            )
            sides_table.upsert(changes_df)
            averages_df = recent_goals(
                scratch.stage(read_matching_rows(sides_table, changes_df, "team"))
            )
            team_updates_df = (
                changes_df.select("team", "bucket")
                .distinct()
                .join(averages_df, "team", "left")
            )
            # Update the index last: a replayed batch needs it to find the teams that a correction removed.
            live_rolling_goals(spark, output).upsert(
                with_delivery_number(scratch.stage(team_updates_df), batch_id)
            )
            index_table.upsert(latest_df)

    projected_df = updates.select(*_SCORELINE_FIELDS, "localtime", "hgoals", "agoals")
    return start_stream(
        projected_df, write_batch, f"{output}/_progress/live_rolling_goals", interval
    )


def recent_goals(sides_df: DataFrame) -> DataFrame:
    """Compute each team's `matches`, `last_date` and mean goals over its last `RECENT_MATCHES` (null if any is missing)."""
    # Spark pushes the row_number limit below the shuffle, so no single task receives a team's full history.
    latest_first = Window.partitionBy("team").orderBy(
        F.desc("date"), HOME_OR_AWAY, F.desc("id")
    )
    recent_df = sides_df.withColumn("age", F.row_number().over(latest_first)).filter(
        F.col("age") <= RECENT_MATCHES
    )
    averages_df = recent_df.groupBy("team").agg(
        F.when(F.count("goals") == RECENT_MATCHES, F.avg("goals")).alias("avg_goals")
    )
    totals_df = sides_df.groupBy("team").agg(
        F.count("*").alias("matches"), F.max("date").alias("last_date")
    )
    return totals_df.join(averages_df, "team")


def _changed_sides(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Unpivot updates at least as new as `existing_df` into one row per side, plus tombstones for replaced teams.

    A null date marks a side that is excluded from the aggregates or has been retracted.
    """
    previous_df = existing_df.select(
        "id",
        F.struct(*VERSION_COLUMNS).alias("stored"),
        F.struct("hteam", "ateam").alias("teams"),
    )
    current_df = updates_df.join(previous_df, "id", "left").filter(
        F.isnull("stored") | (F.struct(*VERSION_COLUMNS) >= F.col("stored"))
    )
    date = F.when(F.expr(f"complete = 100 AND {IS_PLAYED}"), F.col("date")).alias(
        "date"
    )
    column_pairs = {
        "goals": ("hgoals", "agoals"),
        "replaced": ("teams.hteam", "teams.ateam"),
    }
    sides_df = unpivot_sides(
        with_start(current_df),
        ["id", *VERSION_COLUMNS, date],
        column_pairs,
        HOME_OR_AWAY,
    )
    stack_expr = (
        "stack(2, team, date, nullif(replaced, team), date(NULL)) AS (team, date)"
    )
    return sides_df.selectExpr(
        "id", HOME_OR_AWAY, *VERSION_COLUMNS, "goals", stack_expr
    ).filter("team IS NOT NULL")
