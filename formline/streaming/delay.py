"""Daily arrival delay metrics for fixture updates, used to decide when a round's features are safe to rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from formline.functions.clock import seconds_between
from formline.operators.joins import join_on
from formline.sources.schemas import DATE, DOUBLE, INT, LONG, struct
from formline.sources.tables import (
    DeliveryLog,
    MergeOnReadTable,
    SeasonTable,
    with_delivery_number,
    distinct_partition_values,
)
from formline.streaming.runner import start_stream
from formline.workspace import Scratch

LATE_AFTER_SECONDS = 3600

_ARRIVALS_SCHEMA = struct(
    update_id=LONG, update_date=DATE, delay=DecimalType(20, 6), year=INT
)


def feed_delay(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the table of total and late update counts and mean and max delay in seconds, per source update date."""
    metric_fields = {
        "updates": LONG,
        "late_updates": LONG,
        "mean_delay": DOUBLE,
        "max_delay": DOUBLE,
    }
    schema = struct(update_date=DATE, **metric_fields, year=INT, delivery=LONG)
    return MergeOnReadTable(
        SeasonTable(spark, f"{output}/feed_delay", schema), ["update_date"]
    )


def follow_feed_delay(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `feed_delay`. Updates are deduplicated and counted by event date, however late."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_log = DeliveryLog(
            batch_df.sparkSession, f"{output}/feed_delay_arrivals", _ARRIVALS_SCHEMA
        )
        arrivals_log.append_new(batch_df, batch_id, key="update_id")
        dates_df = batch_df.select("year", "update_date").distinct()
        metrics_df = (
            join_on(
                arrivals_log.read(distinct_partition_values(dates_df)),
                dates_df,
                dates_df.columns,
                "semi",
            )
            .groupBy(*dates_df.columns)
            .agg(
                F.count("*").alias("updates"),
                F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_updates"),
                (F.sum("delay").cast("double") / F.count("*")).alias("mean_delay"),
                F.max("delay").cast("double").alias("max_delay"),
            )
        )
        with Scratch(batch_df.sparkSession) as scratch:
            feed_delay(batch_df.sparkSession, output).upsert(
                with_delivery_number(scratch.stage(metrics_df), batch_id)
            )

    update_date = F.col("updated").cast("date")
    arrivals_df = updates.filter("updated IS NOT NULL").select(
        "update_id",
        update_date.alias("update_date"),
        seconds_between(F.col("updated"), F.col("received")).alias("delay"),
        F.year(update_date).alias("year"),
    )
    return start_stream(
        arrivals_df, write_batch, f"{output}/_progress/feed_delay", interval
    )
