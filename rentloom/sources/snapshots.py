"""Silver layer: cleaned batches stored as CSV and Parquet, partitioned by snapshot date."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.concurrency import run_concurrently
from rentloom.errors import JobError
from rentloom.functions.text import empty_to_null
from rentloom.operators.frames import replace_nan_with_null
from rentloom.schemas import LISTING_SCHEMA, to_ddl
from rentloom.sources import files
from rentloom.sources.exports import FORMAT_OPTIONS

SNAPSHOT_SCHEMA = {
    "row_id": "bigint",
    "run_id": "string",
    "snapshot_at": "timestamp_ntz",
    **LISTING_SCHEMA,
}
PARTITION_SCHEMA = {"year": "int", "month": "int", "day": "int"}


def write_snapshots(rows: DataFrame, root: str, only_day: date | None = None) -> None:
    """Append cleaned rows to the ``csv`` and ``parquet`` datasets under ``root``.

    The write is idempotent: rows already in a dataset are skipped, so retries create no duplicates
    and never overwrite a file. An empty batch writes nothing.

    If the batch is known to be non-empty and from one day, pass ``only_day`` to skip the date scan.
    """
    day = F.col("snapshot_at").cast("date")
    first_day = last_day = only_day
    if only_day is None:
        first_day, last_day = rows.select(F.min(day), F.max(day)).first()
    if first_day is None:
        return
    output_df = replace_nan_with_null(rows.select(*SNAPSHOT_SCHEMA)).withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
    )
    tasks = [
        partial(_append, output_df, root, fmt, first_day, last_day)
        for fmt in FORMAT_OPTIONS
    ]
    run_concurrently(rows.sparkSession, tasks)


def _append(
    rows: DataFrame, root: str, file_format: str, first_day: date, last_day: date
) -> None:
    existing_df = read_snapshots(rows.sparkSession, root, file_format)
    in_range_df = existing_df.filter(F.col("snapshot_day").between(first_day, last_day))
    new_df = rows.join(in_range_df, ["row_id", "run_id"], "left_anti")
    if first_day < last_day:
        # Rebalance so small date partitions get one file and skewed ones are split across tasks.
        new_df = new_df.hint("rebalance", *PARTITION_SCHEMA)
    new_df.write.save(
        f"{root}/{file_format}",
        file_format,
        "append",
        list(PARTITION_SCHEMA),
        **FORMAT_OPTIONS[file_format],
    )


def read_snapshots(
    spark: SparkSession, root: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all snapshots with the partition date as ``snapshot_day``. Empty CSV strings become null."""
    schema = to_ddl({**SNAPSHOT_SCHEMA, **PARTITION_SCHEMA})
    path = f"{root}/{file_format}"
    if files.exists(spark, path):
        df = spark.read.load(path, file_format, schema, **FORMAT_OPTIONS[file_format])
    else:
        df = spark.createDataFrame([], schema).limit(0)
    if file_format == "csv":
        string_columns = [
            name for name, data_type in LISTING_SCHEMA.items() if data_type == "string"
        ]
        df = df.withColumns({name: empty_to_null(name) for name in string_columns})
    return df.withColumn("snapshot_day", F.make_date(*PARTITION_SCHEMA)).drop(
        *PARTITION_SCHEMA
    )


def mark_latest(rows: DataFrame, root: str) -> DataFrame:
    """Add an ``is_latest`` flag, true for rows of the run with the latest snapshot under ``root``."""
    latest_run_expr = F.max(F.struct("snapshot_at", "run_id")).run_id
    latest_run_id = (
        read_snapshots(rows.sparkSession, root).select(latest_run_expr).scalar()
    )
    return rows.withColumn("is_latest", F.col("run_id").eqNullSafe(latest_run_id))


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest run under ``root``, looking up its ID in the last date partition only."""
    df = read_snapshots(spark, root)
    last_day = df.select(F.max("snapshot_day")).first()[0]
    return df.filter(
        F.col("run_id")
        == get_latest_run_id(df.filter(F.col("snapshot_day") == last_day))
    )


def get_latest_run_id(rows: DataFrame) -> str:
    """Return the latest snapshot's run ID (highest on ties), or raise ``JobError`` if there is none."""
    run_id = rows.select(F.max(F.struct("snapshot_at", "run_id")).run_id).first()[0]
    if run_id is None:
        raise JobError("there is no cleaned snapshot")
    return run_id
