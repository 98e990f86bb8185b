"""Readers for input tables.

A data directory stores each table as ``<name>.parquet``, either a file or a directory. A populated
workspace is also a valid data directory, so every report can run on job output too.

Compute-heavy jobs pass ``spread`` to repartition the input across all cores when it is a single
file with too few row groups for a parallel scan. Tables that already split well, as large ones
do, are not repartitioned.
"""

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from rentloom.errors import JobError
from rentloom.operators.frames import add_missing_columns, replace_nan_with_null
from rentloom.schemas import STORE_TABLES, TABLE_SCHEMAS, to_ddl
from rentloom.sources import files
from rentloom.sources.snapshots import (
    get_latest_run_id,
    read_latest_snapshot,
    read_snapshots,
)
from rentloom.sources.store import Store

STORES_DIR = "stores"
SILVER_DIR = "silver"


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path within a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the table with its declared schema, replacing NaN with null."""
    df = _read(spark, spark.read.schema(to_ddl(TABLE_SCHEMAS[name])), data_dir, name)
    return _prepare_rows(df, table_path(data_dir, name), spread)


def read_as_stored(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the table with its stored schema, for jobs that validate it. NaN becomes null."""
    return _prepare_rows(
        _read(spark, spark.read, data_dir, name), table_path(data_dir, name), spread
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest run of ``silver_annonces`` with its stored schema. NaN becomes null."""
    if files.exists(spark, table_path(data_dir, "silver_annonces")):
        df = read_as_stored(spark, data_dir, "silver_annonces")
        return df.filter(df["run_id"] == get_latest_run_id(df))
    return replace_nan_with_null(
        read_latest_snapshot(spark, f"{data_dir}/{SILVER_DIR}").drop("snapshot_day")
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read the table as a file stream with its declared schema, replacing NaN with null."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    path = table_path(data_dir, name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if its path is a glob pattern.
    return _prepare_rows(reader.parquet(re.sub(r"(.)$", r"[\1]", path)), path, spread)


def _read(
    spark: SparkSession, reader: DataFrameReader, data_dir: str, name: str
) -> DataFrame:
    path = table_path(data_dir, name)
    if files.exists(spark, path):
        return reader.parquet(path)
    if name == "silver_annonces" and files.exists(spark, f"{data_dir}/{SILVER_DIR}"):
        snapshots_df = read_snapshots(spark, f"{data_dir}/{SILVER_DIR}")
        return add_missing_columns(snapshots_df, TABLE_SCHEMAS[name]).select(
            *TABLE_SCHEMAS[name]
        )
    for store, tables in STORE_TABLES.items():
        if name in tables and files.exists(spark, f"{data_dir}/{STORES_DIR}/{store}"):
            return Store(spark, f"{data_dir}/{STORES_DIR}/{store}").read(name)
    raise JobError(f"{data_dir} holds no table {name}")


def _prepare_rows(df: DataFrame, path: str, spread: bool) -> DataFrame:
    if spread:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_row_groups = files.count_row_groups(df.sparkSession, path)
        if num_row_groups and 2 * num_row_groups < parallelism:
            df = df.repartition(parallelism, df.columns[0])
    return replace_nan_with_null(df)
