"""Built-in queries that demonstrate each cleaning step on the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.cleaning import fields, runs, trimming
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.files import unique_name
from rentloom.sources.tables import read_table
from rentloom.sources.workspace import Workspace


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_annonces", spread=True)


def _read_staging_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_staging(spark, data_dir), read_table(spark, data_dir, "cities")


def _read_prices_and_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.with_numbers(_read_staging(spark, data_dir)).select(
        "id", *trimming.TRIMMED_FIELDS
    )


def staging_latest_per_lien(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged row for each link across all runs, including retries."""
    return runs.latest_per_link(_read_staging(spark, data_dir))


def parse_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraped prices, surface areas and room counts, and add the price per square metre."""
    return fields.with_numbers(_read_staging(spark, data_dir)).select(
        "id", "prix", "surface_m2", "nb_chambres", "nb_salles_bain", "prix_par_m2"
    )


def standardize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize French and Arabic city spellings, and add the region and large-city flag."""
    standardized = fields.with_standardized_city(
        *_read_staging_and_cities(spark, data_dir)
    )
    return standardized.select(
        "id", "ville", "matched", "region_label", "is_grande_ville"
    )


def clean_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear placeholder district names and apply French capitalisation rules."""
    is_known = (F.col("quartier") != "").alias("quartier_known")
    return fields.with_district(_read_staging(spark, data_dir)).select(
        "id", "quartier", is_known
    )


def listing_defaults(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill missing titles, price types and scrape timestamps with defaults."""
    filled = fields.with_defaults(_read_staging(spark, data_dir), settings)
    return filled.select("id", "titre", "prix_type", "scraped_at", "time_defaulted")


def classify_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify prices by type and band, flagging likely daily rents."""
    typed = fields.to_typed_listings(
        *_read_staging_and_cities(spark, data_dir), settings
    )
    return typed.select("id", "prix", "is_grande_ville", "prix_type", "categorie_prix")


def plausibility_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each staged listing with its rejection reason, or 'kept' for a plausible rental."""
    typed = fields.to_typed_listings(
        *_read_staging_and_cities(spark, data_dir), settings
    )
    return typed.select("id", "prix", "surface_m2", "ville", "verdict")


def impute_floor_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing floors, room counts and bathroom counts with per-run medians."""
    parsed = fields.with_numbers(_read_staging(spark, data_dir))
    return runs.impute_by_run(parsed.select("id", "run_id", *runs.IMPUTATION_FLAGS))


def quantile_trim(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Trim outliers by price, then by surface area (the top and bottom 1% by default)."""
    trimmed, report = trimming.trim_outliers(
        _read_prices_and_surfaces(spark, data_dir), settings
    )
    Workspace(spark, root=out_dir).report("trims", report)
    return trimmed


def approx_quantile_trim(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Trim using approximate quantiles, write the remaining rows and return the trim report."""
    df = _read_prices_and_surfaces(spark, data_dir)
    trimmed, report = trimming.trim_outliers(df, settings, trimming.estimated_cutoffs)
    trimmed.write.parquet(
        Workspace(spark, root=out_dir).path("trimmed", unique_name("rows"))
    )
    return report


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each run's dropped row counts by step, outcome and surface area coverage."""
    return runs.clean_runs(
        *_read_staging_and_cities(spark, data_dir), settings
    ).funnel.select(
        "run_id",
        "staged",
        "duplicates",
        *runs.FUNNEL_STEPS,
        "drop_rate",
        "outcome",
        "with_surface",
        "with_price_m2",
        "surface_status",
    )


def unmapped_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spellings missing from the lookup, which can split a city across report groups."""
    staged = read_table(spark, data_dir, "raw_annonces")
    return fields.find_unmapped_spellings(staged, read_table(spark, data_dir, "cities"))
