"""Streaming enrichment of fixtures with weather data, regardless of arrival order or delay between the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formline.operators.reshape import flatten, union_by_name
from formline.plans.fixtures import WEATHER_COLUMNS
from formline.session import STATE_STORE_SETTINGS, apply_default_settings
from formline.sources.schemas import DOUBLE, INT, LONG, TEXT, struct
from formline.sources.tables import DeliveryLog
from formline.streaming.runner import with_batch_cache, start_stream


def live_match_weather(spark: SparkSession, output: str) -> DeliveryLog:
    """Return the match weather table, with one row per match received from both feeds."""
    fixture_fields = {
        "id": LONG,
        "year": INT,
        "round": INT,
        "hteam": TEXT,
        "ateam": TEXT,
        "total_score": INT,
    }
    schema = struct(
        **fixture_fields,
        venue_state=TEXT,
        weather_kind=TEXT,
        weather_tempInCelsius=DOUBLE,
    )
    return DeliveryLog(spark, f"{output}/live_match_weather", schema)


def follow_match_weather(
    fixtures: DataFrame, results: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each fixture and its weather to `live_match_weather` exactly once.

    The feeds share only the id, so unmatched records are buffered in Spark's state store. Aggregating
    instead of using a stream-stream join needs one small state row per match and removes duplicates
    before the shuffle. State is kept on disk in RocksDB unless the session configures another provider.
    """
    apply_default_settings(fixtures.sparkSession, STATE_STORE_SETTINGS)
    match_struct = F.struct(
        "year",
        "round",
        "hteam",
        "ateam",
        F.try_add("hscore", "ascore").alias("total_score"),
    )
    feed_dfs = [
        fixtures.select("id", match_struct.alias("match")),
        flatten(results).select("id", F.struct(*WEATHER_COLUMNS).alias("weather")),
    ]
    match_weather_df = (
        union_by_name(feed_dfs)
        .groupBy("id")
        .agg(
            *(
                F.first(column, ignorenulls=True).alias(column)
                for column in ("match", "weather")
            )
        )
        .filter("match IS NOT NULL AND weather IS NOT NULL")
        .select("id", "match.*", "weather.*")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        live_match_weather(batch_df.sparkSession, output).append_new(
            batch_df, batch_id, key="id"
        )

    return start_stream(
        match_weather_df,
        with_batch_cache(write_batch),
        f"{output}/_progress/live_match_weather",
        interval,
        "update",
    )
