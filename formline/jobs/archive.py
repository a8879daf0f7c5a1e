"""Jobs that backfill the fixture archive from raw dumps and update it by season or by match.

Every change creates a new version. Earlier versions stay readable, so past training data is reproducible.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formline.functions.outcomes import win_flag
from formline.operators.versions import upsert_latest, get_latest_per_key
from formline.sources import dumps
from formline.sources.feeds import ARCHIVE_FOLDER
from formline.sources.schemas import (
    DUMPED_FIXTURES,
    FIXTURES,
    LONG,
    struct,
    field_types,
)
from formline.sources.tables import SeasonTable, distinct_partition_values
from formline.sources.versioned import VersionedTable
from formline.workspace import Scratch

# Ordering columns that determine a fixture's latest version. Rows not from an update have no `update_id` and lose ties.
VERSION_COLUMNS = ["updated", "update_id"]

# Schema shared by all archive files, whichever job wrote them. Columns missing from the source are null.
ARCHIVED_FIXTURES_SCHEMA = struct(
    **{**field_types(FIXTURES), **field_types(DUMPED_FIXTURES)},
    update_id=LONG,
    line_id=LONG,
)


def get_fixture_archive(
    spark: SparkSession, output: str, schema: StructType = FIXTURES
) -> VersionedTable:
    """Return the fixture archive under `output`, using `schema` as the read schema."""
    return VersionedTable(spark, f"{output}/fixtures.{ARCHIVE_FOLDER}", schema)


def archive_fixtures(fixtures: DataFrame, output: str) -> VersionedTable:
    """Archive typed fixtures, overwriting the season partitions present in the input."""
    _replace_seasons(fixtures, output)
    return get_fixture_archive(fixtures.sparkSession, output)


def get_rejected_archive(spark: SparkSession, output: str) -> SeasonTable:
    """Return the table of rejected backfill lines and their reasons, partitioned by requested season."""
    return SeasonTable(
        spark, f"{output}/rejected_lines", dumps.REJECTED_LINES_SCHEMA, "season"
    )


def backfill_seasons(
    lines: DataFrame,
    output: str,
    first_season: int = dumps.FIRST_SEASON,
    last_season: int = dumps.LAST_SEASON,
) -> VersionedTable:
    """Overwrite a range of seasons from raw dumps, keeping the last valid line received for each match.

    Matches are also deduplicated against the archive's other seasons, so ids stay unique. Invalid lines
    go to `rejected_lines`, as do lines for seasons not covered by this or any earlier run.
    Each line is parsed only once.
    """
    spark = lines.sparkSession
    target_seasons = set(range(first_season, last_season + 1))
    archive = get_fixture_archive(spark, output, ARCHIVED_FIXTURES_SCHEMA)
    rejected_table = get_rejected_archive(spark, output)
    rejected_table.recover()
    other_seasons = set(archive.seasons()) - target_seasons
    prior_rejects_df = rejected_table.read(
        set(rejected_table.seasons()) - target_seasons
    ).filter(F.col("reason") != dumps.OUT_OF_RANGE)
    processed_seasons = other_seasons.union(
        distinct_partition_values(prior_rejects_df, "season")
    )

    with Scratch(spark) as scratch, ThreadPoolExecutor(1) as pool:
        parsed_df = scratch.stage(dumps.parse_lines(lines, first_season, last_season))
        rejected_df = dumps.rejected_lines(parsed_df).filter(
            ~F.col("season").isin(processed_seasons)
        )
        quarantine_seasons = (
            target_seasons.union(rejected_table.seasons()) - processed_seasons
        )
        quarantine_future = pool.submit(
            rejected_table.rewrite_seasons, quarantine_seasons, lambda _: rejected_df
        )

        valid_df = dumps.accepted_lines(parsed_df).to(ARCHIVED_FIXTURES_SCHEMA)
        conflicting_seasons = distinct_partition_values(
            archive.read(other_seasons).join(valid_df, "id", "semi")
        )
        archive.rewrite_seasons(
            target_seasons.union(conflicting_seasons),
            lambda existing_df: upsert_latest(
                existing_df.filter(F.col("year").isin(conflicting_seasons)),
                valid_df,
                ["id"],
                ["line_id"],
            ),
        )
        quarantine_future.result()
    return get_fixture_archive(spark, output, DUMPED_FIXTURES)


def replace_season(updates: DataFrame, output: str, season: int) -> VersionedTable:
    """Overwrite one season with the latest update per match. If it has no updates, the archive is unchanged."""
    _replace_seasons(
        get_latest_per_key(
            updates.filter(updates["year"] == season), ["id"], VERSION_COLUMNS
        ),
        output,
    )
    return get_fixture_archive(updates.sparkSession, output)


def upsert_fixtures(updates: DataFrame, output: str) -> VersionedTable:
    """Upsert `updates` into the archive, keeping each match's latest version in that version's season partition.

    The winning `update_id` is stored with the row, so merges are idempotent and order-independent.
    """
    archive = get_fixture_archive(
        updates.sparkSession, output, ARCHIVED_FIXTURES_SCHEMA
    )
    archive.merge_newest(updates.to(ARCHIVED_FIXTURES_SCHEMA), ["id"], VERSION_COLUMNS)
    return get_fixture_archive(updates.sparkSession, output)


def record_history(
    fixtures: DataFrame, updates: DataFrame, output: str
) -> VersionedTable:
    """Initialize the archive with `fixtures` as version 0, then add a version per year in which `updates` arrived.

    Each version records its year and a hash of its update ids, so a rerun or restart adds only missing versions,
    and a year with new updates gets an additional version. An existing archive keeps its initial version.
    """
    archive = get_fixture_archive(
        fixtures.sparkSession, output, ARCHIVED_FIXTURES_SCHEMA
    )
    existing_notes = [version.note for version in archive.history()]
    if not existing_notes:
        archive.replace_seasons(fixtures.to(ARCHIVED_FIXTURES_SCHEMA), note={})
    with Scratch(fixtures.sparkSession) as scratch:
        staged_updates = scratch.stage(
            updates.withColumn("received_year", F.year("received")), "received_year"
        )
        ids_by_year = (
            staged_updates.select("received_year", "update_id")
            .distinct()
            .groupBy("received_year")
        )
        for year_digest in sorted(
            ids_by_year.agg(
                F.bit_xor(F.xxhash64("update_id")).alias("deliveries")
            ).collect()
        ):
            if year_digest.asDict() not in existing_notes:
                year_updates = staged_updates.filter(
                    F.col("received_year") == year_digest.received_year
                ).to(ARCHIVED_FIXTURES_SCHEMA)
                archive.merge_newest(
                    year_updates, ["id"], VERSION_COLUMNS, year_digest.asDict()
                )
    return get_fixture_archive(fixtures.sparkSession, output)


def get_match_changes(archive: VersionedTable) -> DataFrame:
    """Return matches inserted, changed or removed per version, with the changed columns and old and new labels.

    Changes to `updated` alone are ignored. `received_year` is null for versions written by other jobs.
    """
    old, new = F.col("old"), F.col("new")
    compared_cols = [name for name in FIXTURES.names if name != "updated"]
    changed_cols = F.array_compact(
        F.array(
            *(F.when(~old[name].eqNullSafe(new[name]), name) for name in compared_cols)
        )
    )
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "removed")
        .otherwise("changed")
    )
    received_years = F.lit(
        [(version.note or {}).get("received_year") for version in archive.history()]
    ).cast("array<int>")
    changes_df = archive.changes(["id"]).select(
        "version",
        F.get(received_years, F.col("version")).alias("received_year"),
        "id",
        F.coalesce(new.year, old.year).alias("year"),
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", changed_cols)
        .otherwise(F.array())
        .alias("changed_columns"),
        win_flag(old.hscore, old.ascore).alias("old_home_win"),
        win_flag(new.hscore, new.ascore).alias("new_home_win"),
    )
    return changes_df.filter("change_kind <> 'changed' OR size(changed_columns) > 0")


def _replace_seasons(fixtures: DataFrame, output: str) -> None:
    get_fixture_archive(
        fixtures.sparkSession, output, ARCHIVED_FIXTURES_SCHEMA
    ).replace_seasons(fixtures.to(ARCHIVED_FIXTURES_SCHEMA))
