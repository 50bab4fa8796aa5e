"""Staging of intermediate tables in shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from adloom.sinks.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adloom-"))
    return sc.getCheckpointDir()


class Scratch(Folder):
    """A temporary staging directory for one run, created under the shared folder.

    As a context manager, it is deleted on exit. Otherwise it is retained until Spark exits, so the
    caller can still read the staged results.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{shared_folder(spark)}/adloom-{uuid.uuid4().hex}")
        self.spark = spark
        self._files.mkdirs(self._hadoop_path(self.path))
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise `df` as Parquet and read it back, truncating its lineage.

        `partition_by` enables partition pruning for later filters on those columns.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_and_count(
        self, df: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Stage `df` and count the rows matching `condition` in the same pass."""
        observation = Observation()
        staged_df = self.stage(
            df.observe(observation, expr(f"count_if({condition}) AS matches"))
        )
        return staged_df, observation.get["matches"]

    def stage_bucketed(
        self, dfs: Iterable[DataFrame], key: str, num_buckets: int, dealt: bool = False
    ) -> DataFrame:
        """Stage one or more DataFrames in turn into a bucketed table, so joins and grouping on `key` avoid a shuffle.

        Set `dealt` to skip repartitioning when each bucket's rows are already in a single partition.
        Spark only supports bucketed writes to a named table, so one is created and then dropped; its files remain.
        """
        table_name = f"adloom_{uuid.uuid4().hex}"
        try:
            for df in dfs:
                writer = (
                    (df if dealt else df.repartition(num_buckets, key))
                    .write.bucketBy(num_buckets, key)
                    .sortBy(key)
                )
                writer.saveAsTable(
                    table_name,
                    "parquet",
                    "append",
                    path=f"{self.path}/{table_name}",
                    compression="zstd",
                )
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._hadoop_path(self.path), True)
        self._files.cancelDeleteOnExit(self._hadoop_path(self.path))


def materialise(df: DataFrame) -> DataFrame:
    """Stage `df` in a dedicated scratch directory that is retained until Spark exits."""
    return Scratch(df.sparkSession).stage(df)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
