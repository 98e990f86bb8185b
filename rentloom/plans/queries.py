"""Load jobs that run on a data directory. Each returns its output, read back from disk."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentloom.cleaning import runs
from rentloom.errors import JobError
from rentloom.harvest import landing, saved
from rentloom.harvest.crawls import read_saved_crawls
from rentloom.operators.frames import replace_nan_with_null
from rentloom.operators.grouping import deduplicate_by_key
from rentloom.plans import audits, stages
from rentloom.plans.daily import DailyLoad
from rentloom.schemas import BRONZE_FIELDS, FACT_FIELDS
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources import bronze, exports
from rentloom.sources.files import unique_name
from rentloom.sources.tables import read_as_stored, read_table
from rentloom.sources.workspace import Workspace
from rentloom.warehouse import star, views

# Callback for non-fatal errors, after which the job still returns its rows.
OnFailure = Callable[[JobError], None]


def end_to_end_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    on_failure: OnFailure | None = None,
) -> DataFrame:
    """Run the full daily load on saved crawls and return the loaded listings as stored.

    If the star schema has orphaned rows, its export is skipped, staging is retained and the
    error is passed to ``on_failure``.
    """
    load = DailyLoad(Workspace(spark, data_dir, out_dir), settings)
    load.stage_crawls(*read_saved_crawls(spark, data_dir))
    result = load.finish()
    if result.orphans and on_failure:
        on_failure(result.orphans)
    return audits.reconstruct_stored_listings(load.workspace, result.survivors)


def restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    on_failure: OnFailure | None = None,
) -> DataFrame:
    """Simulate recovery: stop a load of landed files after the clean stage, then resume it.

    Returns each link's price in all three stores, to verify that none was lost or duplicated.
    """
    interrupted_load = DailyLoad(Workspace(spark, data_dir, out_dir), settings)
    interrupted_load.stage_new_files(data_dir)
    interrupted_load.clean()

    resumed_load = DailyLoad(
        Workspace(spark, root=interrupted_load.workspace.root), settings
    )
    result = resumed_load.finish()
    if result.orphans and on_failure:
        on_failure(result.orphans)
    return audits.get_prices_by_store(resumed_load.workspace, result.survivors)


def _landed_records(harvested_df: DataFrame) -> DataFrame:
    records_df = bronze.with_text_fields(landing.visited_records(harvested_df))
    return records_df.select("crawl_id", "visit_no", *BRONZE_FIELDS).drop("error")


def harvest_to_bronze(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert saved crawls to bronze records, skipping listings that are already stored."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _landed_records(
        stages.harvest(workspace, *read_saved_crawls(spark, data_dir), settings)
    )


def harvest_from_html(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full harvest on raw HTML, from search result links to bronze records."""
    crawls = saved.read_html_crawls(spark, data_dir, settings)
    return _landed_records(
        stages.harvest(Workspace(spark, data_dir, out_dir), *crawls, settings)
    )


def harvest_to_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Land each crawl in bronze, read it back, validate and stage it; return per-crawl metrics."""
    workspace = Workspace(spark, data_dir, out_dir)
    harvested_df = stages.harvest(
        workspace, *read_saved_crawls(spark, data_dir), settings
    )
    # Omit the data directory so that staging is not seeded with its existing rows.
    summary_df = stages.stage_each_crawl(
        Workspace(spark, root=workspace.root), harvested_df, settings
    )
    return summary_df.withColumnRenamed("row_count", "records").select(
        *("crawl_id", "records", "failed_rule"),
        *("bad_prix", "bad_lien", "artefact_ville", "repeated_liens", "warnings"),
        *("daily", "low_fields", "critical_fields", "staged"),
    )


def staging_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the landed files and upsert their records into staging, one run per file."""
    workspace = Workspace(spark, data_dir, out_dir)
    files_df = bronze.read_landed_files(spark, data_dir)
    return stages.stage_files(workspace, files_df, settings=settings).drop(
        "id", "loaded_at"
    )


def _clean_and_publish_runs(
    workspace: Workspace, run_id: str | None, settings: Settings
) -> stages.PublishResult:
    spark = workspace.spark
    data_dir = workspace.data_dir
    staged_df = runs.filter_by_run(
        read_as_stored(spark, data_dir, "raw_annonces", spread=True), run_id
    )
    cleaned_runs = runs.clean_runs(
        staged_df, read_table(spark, data_dir, "cities"), settings
    )
    return stages.publish_cleaned(workspace, cleaned_runs, settings=settings)


def clean_by_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Clean each staged run, or only ``run_id``, then publish and return the runs that pass."""
    result = _clean_and_publish_runs(
        Workspace(spark, data_dir, out_dir), run_id, settings
    )
    return result.rows.drop("loaded_at")


def clean_run_warnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Clean and publish staged runs; return the soft-rule findings before and after cleaning."""
    return _clean_and_publish_runs(
        Workspace(spark, data_dir, out_dir), run_id, settings
    ).findings


def clean_whole_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the staging backlog as one batch and return the clean store, one row per link."""
    staged_df = read_as_stored(spark, data_dir, "raw_annonces", spread=True)
    run_id = unique_name("backlog")
    cleaned_runs = runs.clean_as_one_run(
        staged_df, read_table(spark, data_dir, "cities"), run_id, settings
    )
    workspace = Workspace(spark, data_dir, out_dir)
    published_df = stages.publish_cleaned(
        workspace, cleaned_runs, settings=settings
    ).rows
    listings_df = workspace.store("clean").read("clean_annonces")
    if published_df.isEmpty():
        # Nothing was merged, so the store may still contain duplicate links.
        listings_df = deduplicate_by_key(
            replace_nan_with_null(listings_df), "lien", ["id"]
        )
    return listings_df.drop("id")


def star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    on_failure: OnFailure | None = None,
) -> DataFrame:
    """Load the full clean store into the star schema; return all facts with their dimensions.

    If there are orphaned rows, the export is skipped and the error is passed to ``on_failure``.
    """
    listings_df = read_as_stored(spark, data_dir, "clean_annonces", spread=True)
    result = stages.publish_star(
        Workspace(spark, data_dir, out_dir), listings_df, settings=settings
    )
    if result.orphans and on_failure:
        on_failure(result.orphans)
    return star.flatten(result.tables).select(
        "lien",
        *[field for field in FACT_FIELDS if field != "lien"],
        *("ville", "quartier", "region_label"),
        *("nb_chambres", "nb_salles_bain", "etage"),
        *("date_jour", "loaded_at"),
    )


def feature_store_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all clean listings into the feature store, export the batch and return the store."""
    listings_df = read_as_stored(spark, data_dir, "clean_annonces", spread=True)
    workspace = Workspace(spark, data_dir, out_dir)
    return stages.publish_features(workspace, listings_df, settings=settings).drop("id")


def bi_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the three star schema views as dated CSV and Parquet; return their control totals."""
    tables = views.define_views(star.read_star(spark, data_dir))
    export_dir = Workspace(spark, root=out_dir).path("exports", "star")
    return audits.compute_control_totals(
        tables, exports.export_tables(tables, export_dir, settings.clock)
    )
