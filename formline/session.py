"""Spark session setup and the default settings that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These can be changed on a running session. They affect performance only, never results.
QUERY_SETTINGS = {
    # Whole-stage codegen on rows wider than the 61 metrics and their keys generates a method of over 8,000 bytes,
    # which the JVM never JIT-compiles. A full scan of the player feed then runs about four times slower.
    "spark.sql.codegen.maxFields": "70",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window functions and writes partitioned by season can take seconds on a few megabytes, so still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# These take effect only when `build_session` starts a new session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A 61-metric plan generates dozens of classes; the default cache size of 100 causes constant recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Streaming state is never evicted, so store it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each open file uses memory, so a task writing to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("formline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = QUERY_SETTINGS
) -> SparkSession:
    """Apply any `settings` that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers (one open file per partition), unless already configured.

    By default each task first sorts by the partition columns, and wide rows then spill at many times their stored size.
    """
    return _temporary_default_settings(
        spark, {_OPEN_FILES_SETTING: str(MAX_OPEN_FILES)}
    )


def zstd_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use Zstandard compression for Parquet writes, unless a codec is already configured.

    The default, Snappy, only compresses repeated byte sequences, which are rare in metric columns.
    """
    return _temporary_default_settings(
        spark, {"spark.sql.parquet.compression.codec": "zstd"}
    )


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
