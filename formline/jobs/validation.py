"""Jobs that quarantine rows violating data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.plans.rules import check_fixtures, check_players
from formline.session import unsorted_writes
from formline.sources.tables import write_table

VALID = "sound"
QUARANTINED = "quarantined"


def validate_fixtures(fixtures: DataFrame, output: str) -> DataFrame:
    """Write fixtures to `checked_fixtures` by verdict and return one row per fixture and violated rule."""
    quarantined_df = _write_by_verdict(
        check_fixtures(fixtures), f"{output}/checked_fixtures"
    )
    return quarantined_df.select("id", "year", F.explode("rules").alias("rule"))


def validate_players(players: DataFrame, output: str) -> DataFrame:
    """Write player rows to `checked_players` by verdict and return violation counts per match and rule."""
    quarantined_df = _write_by_verdict(
        check_players(players), f"{output}/checked_players"
    )
    violations_df = quarantined_df.select(
        "year", "providerId", F.explode("rules").alias("rule")
    )
    return violations_df.groupBy("year", "providerId", "rule").agg(
        F.count("*").alias("bad_rows")
    )


def _write_by_verdict(checked_df: DataFrame, path: str) -> DataFrame:
    """Write the `verdict=sound` and `verdict=quarantined` partitions in one pass and read back the quarantined rows."""
    verdict_df = checked_df.withColumn(
        "verdict", F.when(F.size("rules") == 0, VALID).otherwise(QUARANTINED)
    )
    with unsorted_writes(checked_df.sparkSession):
        return write_table(verdict_df, path, "verdict").filter(
            F.col("verdict") == QUARANTINED
        )
