"""Queries that load, archive and export the feeds."""

from pyspark.sql import DataFrame, SparkSession

from formline.jobs import archive
from formline.metrics import FEED_FIELDS
from formline.operators.json_keys import detect_schema_changes, profile_keys
from formline.operators.reshape import pack
from formline.plans.fixtures import preprocess_fixtures
from formline.queries.shared_sql import (
    FLAT_PLAYERS,
    IS_LATEST,
    MATCHES,
    MERGED_FIXTURES,
    format_sql_list,
)
from formline.sources import csv_files
from formline.sources.dumps import FIRST_SEASON, LAST_SEASON
from formline.sources.feeds import open_feeds
from formline.sources.schemas import (
    DUMPED_FIXTURES,
    FIXTURES,
    TEXT,
    UNUSED_PLAYER_FIELDS,
)
from formline.workspace import new_folder_path


def read_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the player feed as a flat, typed table, with unused fields and metrics packed into two array columns."""
    return pack(
        open_feeds(spark, folder).players,
        {"unused_fields": UNUSED_PLAYER_FIELDS, "metrics": FEED_FIELDS},
    )


FLAT_PLAYER_STATS_SQL = f"""WITH {FLAT_PLAYERS}
SELECT * EXCLUDE ({", ".join(UNUSED_PLAYER_FIELDS + FEED_FIELDS)}),
       [{", ".join(UNUSED_PLAYER_FIELDS)}] AS unused_fields, [{", ".join(FEED_FIELDS)}] AS metrics
FROM flat_players"""


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the nested results feed as a flat table, including venue state and weather."""
    return open_feeds(spark, folder).results


FLAT_RESULTS_SQL = """
SELECT id, year, venue.name AS venue_name, venue.state AS venue_state, weather.kind AS weather_kind,
       if(isnan(weather.tempInCelsius), NULL, weather.tempInCelsius) AS weather_tempInCelsius,
       weather.description AS weather_description, periods
FROM match_results"""


def backfill_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all raw fixture dumps into typed rows, archive them by season and return the archived rows."""
    return archive.backfill_seasons(
        open_feeds(spark, folder).dumps, new_folder_path(spark, "backfill")
    ).read()


_JSON_TEXT = (
    "CASE WHEN json_type(doc, '$.{0}') = 'VARCHAR' THEN doc ->> '$.{0}' END AS \"{0}\""
)
_JSON_WHOLE = """TRY_CAST(CASE
    WHEN json_type(doc, '$.{0}') = 'VARCHAR' THEN regexp_extract(doc ->> '$.{0}', '^-?[0-9]+$')
    ELSE regexp_extract(doc ->> '$.{0}', '^(-?[0-9]+)([.]0+)?$', 1) END AS {1}) AS "{0}" """
_JSON_COLUMNS = ", ".join(
    (_JSON_TEXT if field.dataType == TEXT else _JSON_WHOLE).format(
        field.name, field.dataType.simpleString()
    )
    for field in DUMPED_FIXTURES
)

TYPED_LINES = f"""typed_lines AS (
    SELECT *, coalesce(id IS NOT NULL AND year = season AND season BETWEEN 1899 AND 2025, false) AS is_sound
    FROM (
        SELECT line_id, season, {_JSON_COLUMNS}
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc FROM fixture_dumps)))"""

BACKFILLED_SEASONS_SQL = f"""WITH {TYPED_LINES}
SELECT * EXCLUDE (line_id, season, is_sound) FROM typed_lines
WHERE is_sound QUALIFY line_id = max(line_id) OVER (PARTITION BY id)"""


def dump_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the schema of the raw fixture dumps by counting values per season, JSON path and type."""
    return profile_keys(open_feeds(spark, folder).dumps, "body", ["season"]).drop(
        "parent"
    )


DUMP_KEY_PROFILE_SQL = r"""
WITH nodes AS (
    SELECT line_id, fullkey, type, atom FROM fixture_dumps, json_tree(CASE WHEN json_valid(body) THEN body END)
    QUALIFY count(*) OVER (PARTITION BY line_id) = count(DISTINCT fullkey) OVER (PARTITION BY line_id))
SELECT season, coalesce(replace(regexp_replace(fullkey, '\[[0-9]+\]', '[]', 'g'), '"', ''), '$') AS path,
       CASE coalesce(type, '') WHEN '' THEN 'malformed' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
           WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'flag' WHEN 'NULL' THEN 'null'
           ELSE if(type = 'DOUBLE' OR TRY_CAST(atom::VARCHAR AS BIGINT) IS NULL, 'decimal', 'whole') END AS kind,
       count(*) AS n_values
FROM fixture_dumps LEFT JOIN nodes USING (line_id) GROUP BY ALL"""


def dump_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift between seasons of fixture dumps: added keys, removed keys and changes of dominant type."""
    return detect_schema_changes(dump_key_profile(spark, folder), "season")


DUMP_SCHEMA_CHANGES_SQL = f"""
WITH usual AS (
    SELECT season, path, first(kind ORDER BY kind = 'null', n_values DESC, kind) AS new_kind
    FROM ({DUMP_KEY_PROFILE_SQL}) WHERE kind <> 'malformed' GROUP BY ALL),
earlier AS (SELECT season + 1 AS season, path, new_kind AS old_kind FROM usual)
SELECT season, path, old_kind, new_kind FROM earlier FULL JOIN usual USING (season, path)
WHERE old_kind IS DISTINCT FROM new_kind
    AND season IN (SELECT season FROM earlier INTERSECT SELECT season FROM usual)"""


def read_season_parquet(
    spark: SparkSession, folder: str, season: int = FIRST_SEASON
) -> DataFrame:
    """Archive all fixtures partitioned by season, then read back only the requested partition."""
    return archive.archive_fixtures(
        open_feeds(spark, folder).fixtures, new_folder_path(spark, "archive")
    ).read([season])


FIRST_SEASON_SQL = "SELECT * FROM fixtures WHERE year = 1899"


def write_season_parquet(
    spark: SparkSession, folder: str, season: int = LAST_SEASON
) -> DataFrame:
    """Archive all fixtures, overwrite one season with its latest updates and return the archived rows."""
    feeds = open_feeds(spark, folder)
    output_path = new_folder_path(spark, "archive")
    archive.archive_fixtures(feeds.fixtures, output_path)
    return archive.replace_season(feeds.updates, output_path, season).read()


REPLACED_SEASON_SQL = f"""
WITH fetched AS (SELECT * EXCLUDE (update_id, received) FROM fixture_updates WHERE year = 2025 QUALIFY {IS_LATEST})
SELECT * FROM fixtures WHERE year NOT IN (SELECT year FROM fetched) UNION ALL SELECT * FROM fetched"""


def upsert_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all fixtures, upsert the updates by id and return the archived rows."""
    feeds = open_feeds(spark, folder)
    output_path = new_folder_path(spark, "archive")
    archive.archive_fixtures(feeds.fixtures, output_path)
    return archive.upsert_fixtures(feeds.updates, output_path).read()


UPSERTED_FIXTURES_SQL = f"WITH {MERGED_FIXTURES} SELECT * FROM merged_fixtures"


def fixture_archive_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive fixtures with one version per year of updates and return each version's inserted or changed matches."""
    feeds = open_feeds(spark, folder)
    return archive.get_match_changes(
        archive.record_history(
            feeds.fixtures, feeds.updates, new_folder_path(spark, "archive")
        )
    )


_CHANGED_COLUMNS_SQL = format_sql_list(
    "CASE WHEN new.{name} IS DISTINCT FROM old.{name} THEN '{name}' END",
    [name for name in FIXTURES.names if name != "updated"],
)

CHANGED_MATCHES_SQL = f"""
WITH years AS (
    SELECT received_year, (row_number() OVER (ORDER BY received_year))::INT AS version
    FROM (SELECT DISTINCT year(received)::INT AS received_year FROM fixture_updates)
    UNION ALL SELECT NULL, 0),
archived AS (
    SELECT * FROM (SELECT * FROM fixtures UNION ALL BY NAME SELECT * FROM fixture_updates)
    JOIN years ON received IS NULL OR year(received) <= received_year
    QUALIFY {IS_LATEST.replace("BY id", "BY version, id")})
SELECT new.version, new.received_year, new.id, new.year, if(old.id IS NULL, 'inserted', 'changed') AS change_kind,
       list_filter([{_CHANGED_COLUMNS_SQL}], lambda name: name IS NOT NULL AND old.id IS NOT NULL) AS changed_columns,
       (old.hscore > old.ascore)::INT AS old_home_win, (new.hscore > new.ascore)::INT AS new_home_win
FROM archived new LEFT JOIN archived old ON old.id = new.id AND old.version = new.version - 1
WHERE new.version > 0 AND (old.id IS NULL OR len(changed_columns) > 0)"""


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned match table to CSV, writing nulls as NA, and read the files back."""
    feeds = open_feeds(spark, folder)
    output_path = new_folder_path(spark, "matches")
    matches = preprocess_fixtures(feeds.fixtures, feeds.venue_rules)
    csv_files.write_csv(matches, output_path)
    return csv_files.read_csv(spark, output_path, matches.schema)


CSV_ROUND_TRIP_COLUMNS = f"""* REPLACE ({format_sql_list("nullif({name}, 'NA') AS {name}", ["region", "venue", "hteam", "ateam"])})"""

EXPORTED_MATCHES_SQL = f"WITH {MATCHES} SELECT {CSV_ROUND_TRIP_COLUMNS} FROM matches"
