"""Persist intermediate results to the cluster's shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formline.functions.sql_text import quoted
from formline.sources.folders import Location, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _create_temporary_folder(sc.master))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, which enables column pruning and gives the planner accurate size statistics.

    Iterative algorithms must use this or a `Scratch`. A checkpoint inherits the planner's size estimate, which
    every join multiplies, so after about a dozen iterations computing the estimate takes longer than the job.
    """
    return Scratch(rows.sparkSession).stage(rows, partition_by)


class Scratch:
    """A group of staging tables, deleted together on `discard`, context manager exit or application shutdown."""

    def __init__(self, spark: SparkSession):
        self._folder = OwnedFolder(Location(spark, get_shared_folder(spark)))
        self._folder.discard_on_exit()

    def stage(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `rows` to Parquet, optionally partitioned by `partition_by`, and read them back."""
        path = self._new_path()
        rows.write.parquet(path, partitionBy=partition_by)
        staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        return (
            staged_df.select(*map(quoted, rows.columns)) if partition_by else staged_df
        )

    def stage_counting(
        self, rows: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Stage `rows` and count those matching `condition` in the same pass."""
        observation = Observation()
        staged_df = self.stage(
            rows.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
        )
        return staged_df, observation.get["rows"]

    def stage_in_buckets(
        self, rows: DataFrame, num_buckets: int, keys: Sequence[str], order_by: str
    ) -> DataFrame:
        """Stage `rows` as a bucketed table so that joins on `keys` can read it without a shuffle.

        Spark stores bucketing metadata only in the catalog, so the table is registered there temporarily.
        """
        spark = rows.sparkSession
        table_name = f"formline_{uuid.uuid4().hex}"
        rows.write.bucketBy(num_buckets, *keys).sortBy(order_by).saveAsTable(
            table_name, "parquet", path=self._new_path()
        )
        staged_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return staged_df

    def discard(self) -> None:
        """Delete the staging tables. They must not be read afterwards."""
        self._folder.discard()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def _new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"


def _create_temporary_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="formline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
