"""Streaming ingestion of the raw feeds into landing tables partitioned by season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formline.operators.reshape import union_by_name
from formline.sources.dumps import (
    FIRST_SEASON,
    LAST_SEASON,
    REJECTED_LINES_SCHEMA,
    accepted_lines,
    parse_lines,
    rejected_lines,
)
from formline.sources.schemas import (
    DUMPED_FIXTURES,
    LONG,
    PLAYER_STATS,
    struct,
    field_types,
)
from formline.sources.tables import DeliveryLog
from formline.streaming.runner import with_batch_cache, start_stream


def landed_fixtures(spark: SparkSession, output: str) -> DeliveryLog:
    """Return the landing table of accepted fixture lines, with typed columns and duplicates retained."""
    return DeliveryLog(
        spark,
        f"{output}/landed_fixtures",
        struct(**field_types(DUMPED_FIXTURES), line_id=LONG),
    )


def quarantined_lines(spark: SparkSession, output: str) -> DeliveryLog:
    """Return the quarantine table of rejected lines and their reasons, partitioned by requested season."""
    return DeliveryLog(
        spark, f"{output}/quarantined_lines", REJECTED_LINES_SCHEMA, "season"
    )


def landed_players(spark: SparkSession, output: str) -> DeliveryLog:
    """Return the landing table of deduplicated player rows, in the feed's original nested schema."""
    return DeliveryLog(spark, f"{output}/landed_players", PLAYER_STATS, rebalance=False)


def ingest_fixture_lines(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> StreamingQuery:
    """Start a stream that appends valid lines to `landed_fixtures` and invalid lines to `quarantined_lines`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        landed_fixtures(spark, output).append(accepted_lines(batch_df), batch_id)
        quarantined_lines(spark, output).append(rejected_lines(batch_df), batch_id)

    parsed_df = parse_lines(lines, first_season, last_season)
    return start_stream(
        parsed_df,
        with_batch_cache(write_batch),
        f"{output}/_progress/landed_fixtures",
        interval,
    )


def ingest_players(
    players: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends rows to `landed_players`, dropping duplicates however late they arrive."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        landed_players(batch_df.sparkSession, output).append_new(
            batch_df, batch_id, key="providerId"
        )

    return start_stream(
        players, write_batch, f"{output}/_progress/landed_players", interval
    )


def count_landed_lines(spark: SparkSession, output: str) -> DataFrame:
    """Count the accepted lines, rejected lines and distinct matches ingested so far for each season."""
    accepted_df = (
        landed_fixtures(spark, output)
        .read()
        .select(F.col("year").alias("season"), "id")
    )
    lines_df = union_by_name(
        [
            accepted_df,
            quarantined_lines(spark, output).read().select("season", "reason"),
        ]
    )
    return lines_df.groupBy("season").agg(
        F.count("id").alias("accepted"),
        F.count("reason").alias("rejected"),
        F.count_distinct("id").alias("matches"),
    )


def count_landed_players(spark: SparkSession, output: str) -> DataFrame:
    """Count the rows and distinct players ingested so far for each match."""
    per_match = landed_players(spark, output).read().groupBy("year", "providerId")
    return per_match.agg(
        F.count("*").alias("player_rows"),
        F.count_distinct("player.playerId").alias("players"),
    )
