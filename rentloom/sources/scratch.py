"""Persist intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from rentloom.errors import JobError
from rentloom.sources.files import unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    folder = local_folder(spark)
    if not folder:
        raise JobError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def local_folder(spark: SparkSession) -> str | None:
    """Create a temporary directory, deleted on process exit. Return None outside local mode."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        return None
    folder = tempfile.mkdtemp(prefix="rentloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame and truncate its lineage. Best for results read in full."""
    spark = df.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back.

    Unlike a checkpoint, this allows column pruning on later reads and gives the planner accurate
    size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = path or new_folder(spark, "scratch")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
