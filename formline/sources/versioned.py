"""A season-partitioned table with full version history and atomic commits.

Data files are immutable. Each write creates a new folder under `data` containing plain Parquet partitioned by
season, then publishes a small manifest under `versions` that maps every season to its folder.
The manifest rename is the commit: a failure before it leaves the old version, and a failure after it the new one.
Reads have snapshot isolation: each uses the manifest it started with and is unaffected by later writes.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formline.functions.sql_text import quoted
from formline.operators.columns import select_columns
from formline.operators.joins import join_on
from formline.operators.reshape import union_by_name
from formline.operators.versions import upsert_latest
from formline.sources.folders import Location, OwnedFolder
from formline.sources.tables import create_empty_df, distinct_partition_values


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. The failed write changes nothing and can be retried."""


@dataclass(frozen=True)
class Version:
    """A manifest: the folder of each season, a digest of the rows first written to each folder, and a `note`."""

    number: int = -1
    seasons: Mapping[int, str] = field(default_factory=dict)
    digests: Mapping[str, str] = field(default_factory=dict)
    note: Mapping[str, int | str] | None = None

    def seasons_unlike(self, other: "Version") -> set[int]:
        """Return the seasons that map to different folders in the two versions or exist in only one."""
        return {season for season, _ in self.seasons.items() ^ other.seasons.items()}


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at `path`, read with `schema` and partitioned by `column`, a non-null integer."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str = "year"

    def history(self) -> list[Version]:
        """Return all versions in order, starting from 0."""
        return [self._manifest(number) for number in self._numbers()]

    def version(self, number: int | None = None) -> Version:
        """Return the given version (default: latest). Before the first write, the latest is empty and numbered -1."""
        numbers = self._numbers()
        if number is not None and number not in numbers:
            raise LookupError(f"{self.path} has no version {number}")
        return (
            self._manifest(numbers[-1] if number is None else number)
            if numbers
            else Version()
        )

    def seasons(self) -> list[int]:
        """List the seasons in the latest version."""
        return sorted(self.version().seasons)

    def read(
        self, seasons: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given seasons (default: all) as of `version`, without listing other partitions' files."""
        return self._rows(self.version(version), seasons)

    def changes(self, keys: Sequence[str]) -> DataFrame:
        """Return the change feed: the `old` and `new` row (null if absent) per changed key and `version` above 0.

        Only seasons whose folder differs between consecutive versions are read, and all are compared in one join.
        """

        def build_join_side(alias: str, number: int, rows: DataFrame) -> DataFrame:
            return rows.select(
                F.lit(number).alias("version"), *keys, F.struct("*").alias(alias)
            )

        old_dfs, new_dfs = (
            [build_join_side(alias, 0, self._rows(Version()))]
            for alias in ("old", "new")
        )
        for before, after in pairwise(self.history()):
            changed_seasons = before.seasons_unlike(after)
            old_dfs.append(
                build_join_side(
                    "old", after.number, self._rows(before, changed_seasons)
                )
            )
            new_dfs.append(
                build_join_side("new", after.number, self._rows(after, changed_seasons))
            )
        return (
            union_by_name(old_dfs)
            .join(union_by_name(new_dfs), ["version", *keys], "full")
            .filter("NOT old <=> new")
        )

    def replace_seasons(self, rows: DataFrame, note: Mapping | None = None) -> None:
        """Commit a version that overwrites the season partitions present in `rows`. Other seasons keep their files.

        A write that is empty or repeats the last write to its seasons creates no version, unless it has
        a `note` to record. Concurrent jobs are safe as long as they write different seasons.
        """
        self._commit(self.version(), rows, (), note, is_independent=True)

    def rewrite_seasons(
        self,
        seasons: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        note: Mapping | None = None,
    ) -> None:
        """Apply `transform` to `seasons` and commit as in `replace_seasons`. A season left with no rows is removed."""
        base = self.version()
        self._commit(base, transform(self._rows(base, seasons)), seasons, note)

    def merge_newest(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        version_columns: Sequence[str],
        note: Mapping | None = None,
    ) -> None:
        """Upsert `updates_df`, keeping the latest row per key even if that moves the key to another season.

        Only the partitions that contain or receive one of the updated keys are rewritten.
        """
        base = self.version()
        matched_df = join_on(
            self._rows(base), updates_df.select(*keys).distinct(), keys, "semi"
        )
        seasons = distinct_partition_values(
            matched_df.select(self.column).union(updates_df.select(self.column)),
            self.column,
        )
        self._commit(
            base,
            upsert_latest(self._rows(base, seasons), updates_df, keys, version_columns),
            seasons,
            note,
        )

    def restore(self, number: int, seasons: Collection[int] | None = None) -> None:
        """Roll back the given seasons (default: all) to version `number` by committing a new version.

        Only a manifest is written, and rolled-back versions stay readable. Fails if a required folder has been expired.
        """
        base = self.version()
        target = self.version(number)
        rollback_seasons = {
            season
            for season in base.seasons_unlike(target)
            if seasons is None or season in seasons
        }
        restored_folders = {
            season: folder
            for season, folder in target.seasons.items()
            if season in rollback_seasons
        }
        for season, folder in restored_folders.items():
            if not (self._data / f"{folder}/{self.column}={season}").exists():
                raise LookupError(
                    f"Season {season} of version {number} of {self.path} has been expired"
                )
        retained_folders = {
            season: folder
            for season, folder in base.seasons.items()
            if season not in rollback_seasons
        }
        if not self._publish(
            base,
            retained_folders | restored_folders,
            {**base.digests, **target.digests},
            None,
        ):
            raise self._overtaken(base)

    def unused_folders(self, oldest_wanted: int = 0) -> list[str]:
        """List the folders not referenced by version `oldest_wanted` or later, including orphans from failed writes.

        They are never deleted automatically. Expire them only while no write is running.
        """
        referenced_folders = {
            folder
            for version in self.history()[oldest_wanted:]
            for folder in version.seasons.values()
        }
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in referenced_folders
        ]

    @property
    def _data(self) -> Location:
        return Location(self.spark, f"{self.path}/data")

    def _manifest_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{number:08}.json")

    def _numbers(self) -> list[int]:
        names = Location(self.spark, f"{self.path}/versions").names()
        return [
            int(name.removesuffix(".json"))
            for name in names
            if re.fullmatch(r"\d+\.json", name)
        ]

    def _manifest(self, number: int) -> Version:
        manifest = Version(**json.loads(self._manifest_file(number).read_text()))
        return replace(
            manifest,
            seasons={
                int(season): folder for season, folder in manifest.seasons.items()
            },
        )

    def _seasons_in(self, folder: Location) -> set[int]:
        prefix = f"{self.column}="
        return {
            int(name.removeprefix(prefix))
            for name in folder.names()
            if name.startswith(prefix)
        }

    def _rows(
        self, version: Version, seasons: Collection[int] | None = None
    ) -> DataFrame:
        seasons_by_folder = defaultdict(list)
        for season, folder in sorted(version.seasons.items()):
            if seasons is None or season in seasons:
                seasons_by_folder[f"{self.path}/data/{folder}"].append(season)

        def read_folder(folder: str, folder_seasons: list[int]) -> DataFrame:
            reader = self.spark.read.schema(self.schema).option("basePath", folder)
            return reader.parquet(
                *(f"{folder}/{self.column}={season}" for season in folder_seasons)
            )

        folder_dfs = [read_folder(*entry) for entry in seasons_by_folder.items()] or [
            create_empty_df(self.spark, self.schema)
        ]
        return select_columns(union_by_name(folder_dfs), self.schema.names)

    def _commit(
        self,
        base: Version,
        rows: DataFrame,
        replaced_seasons: Collection[int],
        note: Mapping | None,
        is_independent: bool = False,
    ) -> None:
        """Write and commit `rows`. If not derived from this table, they can be rebased onto a concurrent commit without a rewrite."""
        folder = OwnedFolder(self._data)
        folder_name = folder.path.rpartition("/")[2]
        digest = self._write(rows, folder.path)
        written_seasons = self._seasons_in(folder)

        def get_season_digests(folders: Mapping[int, str]) -> dict[int, str]:
            return {season: digests[name] for season, name in folders.items()}

        while True:
            retained_folders = {
                season: name
                for season, name in base.seasons.items()
                if season not in replaced_seasons
            }
            season_folders, digests = retained_folders | dict.fromkeys(
                written_seasons, folder_name
            ), {**base.digests, folder_name: digest}
            if get_season_digests(season_folders) == get_season_digests(base.seasons):
                season_folders = base.seasons
            if self._publish(base, season_folders, digests, note):
                break
            latest = self.version()
            if (
                not is_independent
                or latest.number == base.number
                or written_seasons & base.seasons_unlike(latest)
            ):
                folder.discard()
                raise self._overtaken(base)
            base = latest
        if folder_name not in season_folders.values():
            folder.discard()

    def _publish(
        self,
        base: Version,
        season_folders: Mapping[int, str],
        digests: Mapping,
        note: Mapping | None,
    ) -> bool:
        """Publish the version after `base` if there is anything to record. Return False if another job did so first."""
        if season_folders == base.seasons and note is None:
            return True
        version = Version(
            base.number + 1,
            season_folders,
            {folder: digests[folder] for folder in season_folders.values()},
            note,
        )
        return self._manifest_file(version.number).publish_text(
            json.dumps(asdict(version), sort_keys=True)
        )

    def _overtaken(self, base: Version) -> ConcurrentWriteError:
        return ConcurrentWriteError(
            f"Version {base.number + 1} of {self.path} was written by another job"
        )

    def _write(self, rows: DataFrame, path: str) -> str:
        """Write `rows` partitioned by season and return an order-independent digest of them."""
        # xxhash64 skips nulls, so pair each value with a null flag to preserve its column position.
        hash_args = ", ".join(
            f"{name}, isnull({name})" for name in map(quoted, self.schema.names)
        )
        observation = Observation()
        digest = F.expr(
            f"string(sum(CAST(xxhash64({hash_args}) AS DECIMAL(28)))) AS digest"
        )
        rebalanced_df = select_columns(rows, self.schema.names).hint(
            "rebalance", self.column
        )
        rebalanced_df.observe(observation, digest).write.parquet(
            path, "append", self.column
        )
        return observation.get["digest"]
