"""Entry points for running the streaming jobs on a data directory.

Each job processes the available files, stops, and returns its output table. When rerun with the
same ``out_dir``, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from rentloom.schemas import FACT_FIELDS, LISTING_SCHEMA
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources import bronze
from rentloom.sources.tables import read_table, stream_table
from rentloom.sources.workspace import Workspace
from rentloom.streaming import loads, monitors
from rentloom.warehouse.dimensions import DIMENSIONS
from rentloom.warehouse.star import flatten


def stream_bronze_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate incoming bronze files and upsert their records into a staging table."""
    workspace = Workspace(spark, root=out_dir)
    store = workspace.store("streamed_staging")
    landing_df = bronze.stream_landed_files(spark, data_dir, settings.files_per_batch)
    loads.stage_files(landing_df, store, settings)
    if bronze.has_bronze_tree(spark, data_dir):
        workspace.report("empty_files", bronze.empty_files(spark, data_dir))
    return loads.STAGED.read(store.version())


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean staged listings as they arrive and keep the latest valid version of each link."""
    store = Workspace(spark, root=out_dir).store("streamed_listings")
    staged_df = stream_table(
        spark, data_dir, "raw_annonces", settings.files_per_batch, spread=True
    )
    cities_df = read_table(spark, data_dir, "cities")
    loads.clean_listings(staged_df, cities_df, store, settings)
    value_columns = [
        name
        for name in LISTING_SCHEMA
        if name not in ("lien", "etage", "is_grande_ville")
    ]
    return loads.LISTINGS.read(store.version()).select("lien", "id", *value_columns)


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load incoming snapshots into the star schema and return the facts joined to their dimensions."""
    store = Workspace(spark, root=out_dir).store("streamed_star")
    snapshots_df = stream_table(
        spark, data_dir, "silver_annonces", settings.files_per_batch, spread=True
    )
    loads.stream_into_star(snapshots_df, store, settings)
    return flatten(loads.streamed_star(store.version())).select(
        "row_id",
        "lien",
        *[field for field in FACT_FIELDS if field != "lien"],
        *[key for dimension in DIMENSIONS for key in dimension.keys],
    )


def stream_city_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update price statistics per city as re-scraped listings replace their earlier versions."""
    store = Workspace(spark, root=out_dir).store("streamed_prices")
    snapshots_df = stream_table(
        spark, data_dir, "silver_annonces", settings.files_per_batch
    )
    monitors.track_city_prices(snapshots_df, store)
    return store.read(monitors.CITY_PRICES)


def stream_new_listing_urls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add each rental link that is not already stored to the fetch queue exactly once."""
    store = Workspace(spark, root=out_dir).store("fetch_queue")
    anchors_df = stream_table(spark, data_dir, "crawl_links", settings.files_per_batch)
    history_df = read_table(spark, data_dir, "clean_annonces")
    loads.queue_new_links(anchors_df, history_df, store)
    return store.read(loads.QUEUE)


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor data quality per scrape day and alert on low price or city fill rates."""
    store = Workspace(spark, root=out_dir).store("daily_quality")
    staged_df = stream_table(
        spark, data_dir, "raw_annonces", settings.files_per_batch, spread=True
    )
    monitors.monitor_daily_quality(staged_df, store, settings)
    return monitors.DAILY_QUALITY.read(store.version())
