"""Predefined queries that demonstrate individual warehouse steps and the star schema views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.schemas import TABLE_SCHEMAS
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.tables import read_as_stored, read_table
from rentloom.sources.workspace import Workspace
from rentloom.warehouse import (
    dates,
    dimensions,
    loads,
    migrations,
    reconciliation,
    star,
    views,
)

PRICE_TABLES = (star.FACT_TABLE, dimensions.LOCATION.table)


def schema_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the feature store to the current schema and return its rows."""
    store = Workspace(spark, data_dir, out_dir).store("features")
    migrations.migrate(store)
    return store.read("feature_store").select(*TABLE_SCHEMAS["feature_store"])


def clean_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert a backlog of cleaned snapshots into the clean store, reporting each row's outcome."""
    backlog_df = read_as_stored(spark, data_dir, "silver_annonces")
    with Workspace(spark, data_dir, out_dir).store("clean").transaction() as draft:
        merged_df = loads.load_clean(
            draft, backlog_df, ["snapshot_at", "row_id"], settings
        )
    return merged_df.drop("id")


def _upsert_dimension(
    workspace: Workspace, dimension: dimensions.Dimension, settings: Settings = DEFAULTS
) -> DataFrame:
    listings = read_table(workspace.spark, workspace.data_dir, "clean_annonces")
    keyed_df = dimensions.with_natural_keys(listings, settings)
    with workspace.store("star").transaction() as draft:
        merged_df = dimensions.upsert_dimension(draft, dimension, keyed_df, ["id"])
    members = dimensions.deduplicate_members(dimension, merged_df)
    other_columns = [name for name in members.columns if name not in dimension.keys]
    return members.select(*dimension.keys, *other_columns)


def _with_is_new(members: DataFrame) -> DataFrame:
    flagged_df = members.withColumn("outcome", F.col("outcome") == "inserted")
    return flagged_df.withColumnRenamed("outcome", "is_new")


def dim_location_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the clean store's locations into the location dimension, preserving existing ids."""
    return _upsert_dimension(
        Workspace(spark, data_dir, out_dir), dimensions.LOCATION
    ).drop("listings")


def dim_features_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new combinations of bedrooms, bathrooms and floor into the features dimension."""
    return _with_is_new(
        _upsert_dimension(Workspace(spark, data_dir, out_dir), dimensions.FEATURES)
    )


def dim_date_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert new scrape dates into the date dimension."""
    members = _upsert_dimension(
        Workspace(spark, data_dir, out_dir), dimensions.DATE, settings
    )
    return _with_is_new(members).drop("listings")


def reject_or_commit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Commit each staged run with its date keys, or reject it entirely, and report each outcome."""
    workspace = Workspace(spark, root=out_dir)
    staged_df = read_table(spark, data_dir, "raw_annonces", spread=True)
    unparseable_df = dates.rejected_rows(dates.with_date_key(staged_df, settings))
    rejected_df = workspace.report(
        "rejected_rows", unparseable_df.select("id", "run_id", "scraped_at")
    )
    with workspace.store("dated_runs").transaction() as draft:
        accepted_df = dates.filter_accepted_runs(staged_df, rejected_df)
        written_df = draft.replace(
            "annonces", dates.with_date_key(accepted_df, settings)
        )
    return dates.summarize_run_outcomes(staged_df, rejected_df, written_df)


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity between the fact table and all three dimensions."""
    return star.build_integrity_report(star.read_star(spark, data_dir))


def store_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report links that are missing, stale or extra in the star schema or the feature store."""
    clean_df = read_table(spark, data_dir, "clean_annonces")
    features_df = read_as_stored(spark, data_dir, "feature_store")
    return reconciliation.reconcile(
        clean_df, star.read_star(spark, data_dir), features_df, settings
    )


def listings_full_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``annonces_full``: one denormalized row per listing."""
    return views.register_view(star.read_star(spark, data_dir), "annonces_full")


def price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and prices per city and price type; also the SQL view ``prix_par_ville``."""
    return views.register_view(
        star.read_star(spark, data_dir, PRICE_TABLES), "prix_par_ville"
    )


def price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``prix_par_quartier``: counts and prices per known district."""
    return views.register_view(
        star.read_star(spark, data_dir, PRICE_TABLES), "prix_par_quartier"
    )
