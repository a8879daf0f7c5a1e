"""Input feeds: one table per feed, validated against its declared schema on read."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline import presets
from formline.operators.reshape import flat_schema, union_by_name
from formline.session import apply_default_settings
from formline.sources import schemas
from formline.sources.audit import FINDINGS_SCHEMA, audit_files
from formline.sources.folders import Location
from formline.sources.landed import (
    FORMATS,
    read_drifted_parquet,
    read_landed,
    read_season_files,
    list_season_files,
)
from formline.sources.manifest import FileSet, resolve_feed_files
from formline.sources.tables import create_empty_df, create_local_df
from formline.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Extension of a Parquet directory with schema drift between seasons.
DRIFTED_FOLDER = "seasons"

# Extension of a versioned table, such as the fixture archive.
ARCHIVE_FOLDER = "archive"

# A directory with no extension holds one file or subdirectory per season, each with its own format and schema.
BY_SEASON = ""

_SCHEMAS = {
    "fixtures": schemas.FIXTURES,
    "player_stats": schemas.PLAYER_STATS,
    "match_results": schemas.MATCH_RESULTS,
    "fixture_updates": schemas.FIXTURE_UPDATES,
    "fixture_dumps": schemas.FIXTURE_DUMPS,
    "team_aliases": schemas.TEAM_ALIASES,
    "venue_regions": schemas.VENUE_REGIONS,
}

# Feeds that the season filter applies to.
_SEASON_FILTERED_FEEDS = ("fixtures", "player_stats", "match_results")

_REQUIRED_FIELDS = {
    "fixtures": schemas.REQUIRED_FIXTURE_FIELDS,
    "player_stats": schemas.REQUIRED_PLAYER_FIELDS,
}


@dataclass(frozen=True)
class Feeds:
    """The source tables in an input directory, optionally filtered by season.

    Each table is a file or directory named `<name>.parquet`, `.json`, `.csv`, `.seasons` or `.archive`, or a
    `<name>` directory of per-season data in mixed formats. The first of these that exists is read. Archives are
    read as of `archive_version`, which defaults to the latest version.
    """

    spark: SparkSession
    folder: str
    seasons: tuple[int, ...] | None = None
    multi_line_csv: bool = True
    archive_version: int | None = None

    def for_seasons(self, seasons: Iterable[int]) -> "Feeds":
        """Return a copy with a season filter that is pushed down to the scans."""
        return replace(self, seasons=tuple(seasons))

    @cached_property
    def fixtures(self) -> DataFrame:
        """One row per scheduled match, including unplayed matches."""
        return self._read("fixtures", self.seasons)

    @cached_property
    def players(self) -> DataFrame:
        """One row per player and match, with the nested fields flattened."""
        return self._read("player_stats", self.seasons)

    @cached_property
    def results(self) -> DataFrame:
        """Venue state and weather for played matches, with the nested fields flattened."""
        return self._read("match_results", self.seasons)

    @cached_property
    def updates(self) -> DataFrame:
        """All re-fetched fixture versions. Never filtered by season, since an update can change a match's season."""
        return self._read("fixture_updates")

    @cached_property
    def dumps(self) -> DataFrame:
        """Raw, unparsed lines from the per-season fixture fetches."""
        return self._read("fixture_dumps")

    @cached_property
    def aliases(self) -> DataFrame:
        """Team alias lookup table. If missing, logs a warning and falls back to the national league preset."""
        default_rows = [
            (alias, team)
            for team, aliases in presets.ALIASES_BY_TEAM.items()
            for alias in aliases
        ]
        return self._lookup("team_aliases", default_rows)

    @cached_property
    def venue_rules(self) -> DataFrame:
        """Ordered venue-to-region rules. If missing, logs a warning and falls back to the national league preset."""
        pairs = [
            (venue, region)
            for region, venues in presets.VENUES_BY_REGION.items()
            for venue in venues
        ]
        default_rows = [(rule_id, *pair) for rule_id, pair in enumerate(pairs, start=1)]
        return self._lookup("venue_regions", default_rows)

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a feed's Parquet files as a stream, using its declared schema without flattening.

        A backlog is processed in micro-batches of up to `max_bytes_per_batch`, but always at least one file.
        """
        path = self._path(name)
        if Location(self.spark, path).is_file():
            # The file stream source requires a directory or a glob, so express a single file as a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(_SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)

    def audit(self) -> DataFrame:
        """Report how each landed file differs from its `feed`'s declared schema, skipping archives (not landed)."""
        findings = [
            create_empty_df(
                self.spark,
                schemas.struct(
                    feed=schemas.TEXT, **schemas.field_types(FINDINGS_SCHEMA)
                ),
            )
        ]
        for name, schema in _SCHEMAS.items():
            if files := self._files(
                name, self.seasons if name in _SEASON_FILTERED_FEEDS else None
            ):
                findings.append(
                    audit_files(files, schema).withColumn("feed", F.lit(name))
                )
        return union_by_name(findings)

    def _files(self, name: str, seasons: tuple[int, ...] | None) -> dict[str, FileSet]:
        if (extension := self._ending(name)) in (None, ARCHIVE_FOLDER):
            return {}
        if extension == BY_SEASON:
            return list_season_files(self.spark, self._path(name, extension), seasons)
        return {
            "parquet" if extension == DRIFTED_FOLDER else extension: resolve_feed_files(
                self.spark, self._path(name, extension), seasons
            )
        }

    def _path(self, name: str, extension: str = "parquet") -> str:
        return f"{self.folder}/{name}.{extension}".removesuffix(".")

    def _ending(self, name: str) -> str | None:
        extensions = (*FORMATS, DRIFTED_FOLDER, ARCHIVE_FOLDER, BY_SEASON)
        return next(
            (
                ext
                for ext in extensions
                if Location(self.spark, self._path(name, ext)).exists()
            ),
            None,
        )

    def _read(self, name: str, seasons: tuple[int, ...] | None = None) -> DataFrame:
        extension = "parquet" if (detected := self._ending(name)) is None else detected
        path = self._path(name, extension)
        schema = _SCHEMAS[name]
        if extension == ARCHIVE_FOLDER:
            return VersionedTable(self.spark, path, flat_schema(schema)).read(
                seasons, self.archive_version
            )
        if name == "fixtures" and self.archive_version is not None:
            raise ValueError(
                f"{path} is not an archive, so it has no version {self.archive_version}"
            )
        if extension == DRIFTED_FOLDER:
            return read_drifted_parquet(self.spark, path, schema, seasons)
        if extension == BY_SEASON:
            required_columns = _REQUIRED_FIELDS.get(name, flat_schema(schema).names)
            return read_season_files(
                self.spark, path, schema, required_columns, seasons, self.multi_line_csv
            )
        return read_landed(
            self.spark, path, schema, extension, seasons, self.multi_line_csv
        )

    def _lookup(self, name: str, default_rows: list[tuple]) -> DataFrame:
        if self._ending(name) is not None:
            return self._read(name)
        log.warning(
            "%s has no %s table, so the national league's is used", self.folder, name
        )
        return create_local_df(self.spark, default_rows, _SCHEMAS[name])


def open_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Open the feeds in `folder`, applying default settings since the session may have been created elsewhere."""
    return Feeds(apply_default_settings(spark), folder)
