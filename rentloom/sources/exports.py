"""Timestamped CSV and Parquet exports for tools outside Spark."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentloom.concurrency import run_concurrently
from rentloom.errors import JobError
from rentloom.sources import files
from rentloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# RFC 4180 CSV that round-trips surrounding spaces, quotes, backslashes, newlines and microseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable, so keep them small.
    "maxRecordsPerFile": "500000",
}
FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "parquet": {}}

ExportPaths = dict[str, str]


def dated_path(root: str, name: str, clock: datetime) -> str:
    """Return a unique timestamped path under ``root/YYYY/MM/DD``, so earlier exports are kept."""
    return (
        f"{root}/{clock:%Y/%m/%d}/{files.unique_name(f'{name}_{clock:%Y%m%d_%H%M%S}')}"
    )


def export_csv(rows: DataFrame, root: str, name: str, clock: datetime) -> str:
    """Write the rows as CSV with a header and return the output path."""
    path = f"{dated_path(root, name, clock)}.csv"
    rows.write.options(**CSV_OPTIONS).csv(path)
    return path


def export_table(rows: DataFrame, root: str, name: str, clock: datetime) -> ExportPaths:
    """Write the rows as Parquet and CSV and return the paths by format. Skip empty input."""
    path = dated_path(root, name, clock)
    parquet_df = materialize(rows, f"{path}.parquet")
    if parquet_df.isEmpty():
        # Checking before the write would compute aggregates twice, so delete the output instead.
        files.remove(rows.sparkSession, f"{path}.parquet")
        log.warning("%s is empty and was not exported", name)
        return {}
    parquet_df.write.options(**CSV_OPTIONS).csv(f"{path}.csv")
    return {file_format: f"{path}.{file_format}" for file_format in FORMAT_OPTIONS}


def export_tables(
    tables: Mapping[str, DataFrame], root: str, clock: datetime
) -> dict[str, ExportPaths]:
    """Export several tables with the same timestamp. Raise if a write fails or all are empty."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(export_table, df, root, name, clock) for name, df in tables.items()
    ]
    exports = dict(zip(tables, run_concurrently(spark, writes)))
    if not any(exports.values()):
        raise JobError(f"nothing to export: {', '.join(tables)} are all empty")
    return exports


def read_export(
    spark: SparkSession, file_format: str, path: str, schema: StructType
) -> DataFrame:
    """Read an export using the given schema."""
    return spark.read.load(path, file_format, schema, **FORMAT_OPTIONS[file_format])
