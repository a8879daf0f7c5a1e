"""Plain Parquet tables partitioned by season, with writes that are safe to retry after a failure.

Any Parquet reader can open them, but a `MergeOnReadTable` must be read through that class to resolve its current rows.
Each table supports a single writer at a time.
"""

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from formline.functions.sql_text import quoted
from formline.operators.columns import select_columns
from formline.operators.joins import join_on
from formline.operators.reshape import union_by_name
from formline.operators.sieve import HASH_COLUMN, hash_columns, split_by_bloom_filter
from formline.operators.versions import upsert_latest, get_latest_per_key
from formline.session import unsorted_writes
from formline.sources.folders import Location, OwnedFolder, overwrite_writer

DELIVERY = "delivery"

# Compact a partition once it contains files from this many separate writes.
COMPACT_AFTER_WRITES = 32

_STAGING_FOLDER = "_staging"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_EMPTY_PARTITION_PREFIX = "_EMPTIES_"


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and no Python worker has to unpickle it."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .where(F.lit(False))
        .select("row.*")
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite `path` with `rows` as Parquet and return a DataFrame that reads the written files."""
    overwrite_writer(rows, path, partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_delivery_number(rows: DataFrame, delivery: int) -> DataFrame:
    """Add a column with the given delivery number."""
    return rows.withColumn(DELIVERY, F.lit(delivery).cast("long"))


def distinct_partition_values(rows: DataFrame, column: str = "year") -> list[int]:
    """Return the sorted distinct values of a partition column. Safe to collect, as there is one per partition."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


@dataclass(frozen=True)
class SeasonTable:
    """A Parquet table partitioned by an integer column, normally the season."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str = "year"

    def seasons(self) -> list[int]:
        """List the stored seasons from the partition directory names, without reading any data."""
        prefix = f"{self.column}="
        names = Location(self.spark, self.path).names()
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def read(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Read the given seasons (default: all) in schema column order, without listing other partitions' files.

        A rewrite is committed once it is fully staged. Until it is published, its partitions are read from
        staging, so a failure at any point leaves them either all old or all new.
        """
        staged_dfs, pending_seasons = [], set()
        for staging_dir in self._unfinished_stages():
            rows = self._staged_rows(staging_dir)
            pending_seasons.update(
                distinct_partition_values(rows, self.column),
                _emptied_partitions(staging_dir),
            )
            staged_dfs.append(
                rows
                if seasons is None
                else rows.where(F.col(self.column).isin(list(seasons)))
            )
        selected_seasons = [
            season
            for season in sorted({*self.seasons()} - pending_seasons)
            if seasons is None or season in seasons
        ]
        paths = (
            [self.path]
            if seasons is None and not pending_seasons
            else map(self._folder, selected_seasons)
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        existing_df = (
            reader.parquet(*paths)
            if selected_seasons
            else create_empty_df(self.spark, self.schema)
        )
        return union_by_name(
            [select_columns(existing_df, self.schema.names), *staged_dfs]
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        rebalanced_df = _rebalance(select_columns(rows, self.schema.names), self.column)
        overwrite_writer(rebalanced_df, self.path, self.column).parquet(self.path)

    def replace_seasons(self, rows: DataFrame) -> None:
        """Overwrite the season partitions present in `rows`.

        The data is fully staged before any partition is replaced, and other partitions are left untouched.
        If `rows` is derived from this table, use `rewrite_seasons`.
        """
        self.recover()
        self._stage_and_publish(select_columns(rows, self.schema.names), set())

    def rewrite_seasons(
        self, seasons: Collection[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given seasons by applying `transform` to their rows. `transform` must be idempotent.

        The existing rows are the only copy, so the result is fully staged first. If the job
        fails while publishing, `recover` completes the rewrite.
        """
        if not seasons:
            return
        self.recover()
        rows = select_columns(transform(self.read(seasons)), self.schema.names)
        existing_seasons = set(seasons).intersection(self.seasons())
        if existing_seasons:
            self._stage_and_publish(rows, existing_seasons)
        else:
            self._publish(rows)

    def recover(self) -> None:
        """Publish any rewrite that an earlier run staged but did not complete. The staged files are left in place."""
        for staging_dir in self._unfinished_stages():
            self._publish_stage(staging_dir)
            (staging_dir / _PUBLISHED).touch()

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append `rows` as new files without modifying existing ones.

        Disabling `rebalance` skips the shuffle and sort, so each task writes one file per season in its input.
        """
        self.recover()
        rows = select_columns(rows, self.schema.names)
        if rebalance:
            _rebalance(rows, self.column).write.parquet(
                self.path, "append", self.column
            )
        else:
            with unsorted_writes(rows.sparkSession):
                rows.write.parquet(self.path, "append", self.column)

    def compact(
        self,
        seasons: Iterable[int],
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact the `seasons` that have reached `COMPACT_AFTER_WRITES` writes, applying `transform` to their rows."""

        def count_writes(season: int) -> int:
            file_names = " ".join(Location(self.spark, self._folder(season)).names())
            return len(set(re.findall(r"part-\d+-([\w-]{36})", file_names)))

        self.rewrite_seasons(
            [
                season
                for season in seasons
                if count_writes(season) >= COMPACT_AFTER_WRITES
            ],
            transform,
        )

    def upsert(self, rows: DataFrame, replaced: DataFrame) -> None:
        """Delete the existing rows that match `replaced` on all of its columns, then insert `rows`.

        `replaced` holds the keys and must include the partition column. A key with no new rows is deleted.
        """
        self.rewrite_seasons(
            distinct_partition_values(replaced, self.column),
            lambda existing_df: join_on(
                existing_df, replaced, replaced.columns, "anti"
            ).unionByName(rows),
        )

    def merge_newest(
        self, updates_df: DataFrame, keys: Sequence[str], version: Sequence[str]
    ) -> None:
        """Upsert `updates_df`, keeping the latest row per key even if that moves the key to another season.

        Only the partitions that contain or receive one of the updated keys are rewritten.
        """
        self.recover()
        matched_df = join_on(
            self.read(), updates_df.select(*keys).distinct(), keys, "semi"
        )
        seasons = distinct_partition_values(
            matched_df.select(self.column).union(updates_df.select(self.column)),
            self.column,
        )
        self.rewrite_seasons(
            seasons,
            lambda existing_df: upsert_latest(existing_df, updates_df, keys, version),
        )

    def _stage_and_publish(self, rows: DataFrame, replaced: set[int]) -> None:
        staging_dir = OwnedFolder(Location(self.spark, self.path) / _STAGING_FOLDER)
        rows.write.parquet((staging_dir / "rows").path)
        for season in replaced and replaced.difference(
            distinct_partition_values(self._staged_rows(staging_dir), self.column)
        ):
            (staging_dir / f"{_EMPTY_PARTITION_PREFIX}{season}").touch()
        (staging_dir / _READY).touch()
        self._publish_stage(staging_dir)
        staging_dir.discard(_READY)

    def _unfinished_stages(self) -> list[Location]:
        staging_root = Location(self.spark, self.path) / _STAGING_FOLDER
        staging_dirs = (staging_root / name for name in staging_root.names())
        return [
            staging_dir
            for staging_dir in staging_dirs
            if {_READY, _PUBLISHED}.intersection(staging_dir.names()) == {_READY}
        ]

    def _folder(self, season: int) -> str:
        return f"{self.path}/{self.column}={season}"

    def _staged_rows(self, staging_dir: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet((staging_dir / "rows").path)

    def _publish_stage(self, staging_dir: Location) -> None:
        self._publish(self._staged_rows(staging_dir))
        empty_df = create_empty_df(self.spark, self.schema).drop(self.column)
        for season in _emptied_partitions(staging_dir):
            empty_df.write.mode("overwrite").parquet(self._folder(season))

    def _publish(self, rows: DataFrame) -> None:
        _replace_partitions(
            select_columns(rows, self.schema.names), self.path, self.column
        )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table for frequent small upserts: writes append their rows, and reads return the latest row per key.

    Writes are idempotent. Superseded rows are removed when their partition is compacted.
    """

    files: SeasonTable
    keys: Sequence[str]
    version: Sequence[str] = (DELIVERY,)
    is_present: str = "true"

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows`, evaluating them twice. A row that fails `is_present` is a tombstone that deletes its key."""
        self.files.append(rows)
        dedup_keys = list(dict.fromkeys([self.files.column, *self.keys]))
        self.files.compact(
            distinct_partition_values(rows, self.files.column),
            lambda df: get_latest_per_key(df, dedup_keys, self.version),
        )

    def read(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Return the current row for each key. Only filter by `seasons` if keys never move between partitions."""
        return (
            get_latest_per_key(self.files.read(seasons), self.keys, self.version)
            .where(self.is_present)
            .drop(DELIVERY)
        )


@dataclass(frozen=True)
class DeliveryLog:
    """An append-only table partitioned by season, with each row tagged by its delivery (batch) number.

    Appending a delivery again replaces its rows in the affected seasons, so retries and restarts add no duplicates.
    Disable `rebalance` for wide rows read directly from files to avoid shuffling them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str = "year"
    rebalance: bool = True

    def append(self, rows: DataFrame, delivery: int) -> None:
        """Append the rows of one delivery."""
        self._append(rows, delivery, self._stored_seasons_of(rows))

    def append_new(self, rows: DataFrame, delivery: int, key: str) -> None:
        """Deduplicate `rows` and append those not in any earlier delivery. Null equals null and NaN equals NaN.

        Duplicates share a season and `key`, so only that column is scanned in the affected partitions,
        and full rows are compared only against the range of deliveries with a matching key.
        A row with a unique hash must be new, so only the rest are shuffled and compared field by field.
        """
        columns = self.schema.names
        seasons = self._stored_seasons_of(rows)
        keys_df = rows.select(key).distinct()
        # Hashes depend on data types, so cast to the table schema first.
        rows = rows.select(
            *(
                F.col(quoted(field.name)).cast(field.dataType)
                for field in self.schema.toNullable()
            )
        )
        hashes_df = rows.select(hash_columns(columns))
        overlapping_df = self._span_sharing(keys_df, seasons, delivery)
        if overlapping_df is not None:
            hashes_df = hashes_df.union(
                join_on(
                    overlapping_df.select(key, hash_columns(columns)),
                    keys_df,
                    [key],
                    "semi",
                ).select(HASH_COLUMN)
            )
        duplicate_hashes_df = hashes_df.groupBy(HASH_COLUMN).count().where("count > 1")

        unique_df, candidates_df = split_by_bloom_filter(
            rows, columns, duplicate_hashes_df
        )
        if overlapping_df is None:
            candidates_df = candidates_df.distinct()
        else:
            # Avoid `join_on`: it would rename every hashed column, which hangs query planning for wide rows.
            _, existing_candidates_df = split_by_bloom_filter(
                overlapping_df, columns, duplicate_hashes_df
            )
            candidates_df = candidates_df.subtract(existing_candidates_df)
        if not self.rebalance:
            # Deduplication shuffled these rows across all tasks, each of which would write a tiny file per season.
            candidates_df = _rebalance(candidates_df, self.column)
        self._append(unique_df.unionByName(candidates_df), delivery, seasons)

    def read(
        self, seasons: Collection[int] | None = None, without: int | None = None
    ) -> DataFrame:
        """Read the given seasons (default: all), excluding delivery `without`. Valid until the next append."""
        rows = self._table.read(seasons)
        return (
            rows if without is None else rows.where(F.col(DELIVERY) != without)
        ).drop(DELIVERY)

    def _stored_seasons_of(self, rows: DataFrame) -> set[int]:
        self._table.recover()
        existing_seasons = set(self._table.seasons())
        return existing_seasons and existing_seasons.intersection(
            distinct_partition_values(rows, self.column)
        )

    def _span_sharing(
        self, keys_df: DataFrame, seasons: set[int], before_delivery: int
    ) -> DataFrame | None:
        """Read `seasons` from the first to the last earlier delivery matching `keys_df`. Return None if none match."""
        if not seasons:
            return None
        earlier_df = self._table.read(seasons).where(F.col(DELIVERY) < before_delivery)
        first, last = (
            join_on(earlier_df, keys_df, keys_df.columns, "semi")
            .agg(F.min(DELIVERY), F.max(DELIVERY))
            .first()
        )
        return (
            None
            if first is None
            else earlier_df.where(F.col(DELIVERY).between(first, last)).drop(DELIVERY)
        )

    def _append(self, rows: DataFrame, delivery: int, seasons: set[int]) -> None:
        rows, is_current_delivery = (
            with_delivery_number(select_columns(rows, self.schema.names), delivery),
            F.col(DELIVERY) == delivery,
        )
        if (
            seasons
            and not self._table.read(seasons).where(is_current_delivery).isEmpty()
        ):
            self._table.rewrite_seasons(
                seasons,
                lambda existing_df: existing_df.where(~is_current_delivery).unionByName(
                    rows
                ),
            )
        else:
            self._table.append(rows, self.rebalance)
            self._table.compact(seasons)

    @property
    def _table(self) -> SeasonTable:
        schema = StructType([*self.schema, StructField(DELIVERY, LongType())])
        return SeasonTable(self.spark, self.path, schema, self.column)


def _emptied_partitions(staging_dir: Location) -> list[int]:
    return [
        int(marker.removeprefix(_EMPTY_PARTITION_PREFIX))
        for marker in staging_dir.names(f"{_EMPTY_PARTITION_PREFIX}*")
    ]


def _rebalance(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by `column`, so small partitions are written as one file and large ones are split across tasks."""
    return rows.hint("rebalance", column)


def _replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    writer = _rebalance(rows, column).write.partitionBy(column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
