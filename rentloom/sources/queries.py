"""Predefined queries over landed files and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.schemas import LISTING_SCHEMA
from rentloom.sources import bronze, snapshots
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import SILVER_DIR, read_table
from rentloom.sources.workspace import Workspace


def read_bronze_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all landed records as strings with a fixed schema; skip and report malformed files."""
    parsed_df = materialize(
        bronze.parse_files(bronze.read_landed_files(spark, data_dir))
    )
    Workspace(spark, root=out_dir).report(
        "unreadable_files", bronze.unreadable_files(parsed_df)
    )
    return bronze.explode_text_records(parsed_df)


def read_latest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the latest landed file only."""
    return bronze.explode_text_records(bronze.read_latest_file(spark, data_dir))


def silver_snapshot_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cleaned batches as dated CSV and Parquet; return the CSV rows with ``is_latest``."""
    root = Workspace(spark, root=out_dir).path(SILVER_DIR)
    snapshots.write_snapshots(read_table(spark, data_dir, "silver_annonces"), root)
    snapshots_df = snapshots.mark_latest(
        snapshots.read_snapshots(spark, root, "csv"), root
    )
    return snapshots_df.select(
        "row_id", "run_id", "snapshot_day", "is_latest", *LISTING_SCHEMA
    )
