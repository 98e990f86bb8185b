"""Query entry points for market reports, data profiling and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.concurrency import run_concurrently
from rentloom.models.features import with_features
from rentloom.quality.gates import with_all_columns
from rentloom.quality.scorecard import report_scores
from rentloom.reports import (
    distributions,
    duplicates,
    exploration,
    frequencies,
    market,
    trends,
)
from rentloom.reports.history import build_price_history
from rentloom.reports.scopes import (
    filter_market_listings,
    filter_scraped_properties,
    filter_study_listings,
)
from rentloom.schemas import LISTING_SCHEMA
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources import bronze
from rentloom.sources.scratch import materialize
from rentloom.sources.tables import latest_snapshot, read_table
from rentloom.sources.workspace import Workspace
from rentloom.warehouse.star import FACT_TABLE, read_star

LABEL_FIELDS = ("ville", "region_label", "categorie_prix", "prix_type")
NUMERIC_FIELDS = ("prix", "surface_m2", "nb_chambres", "nb_salles_bain", "prix_par_m2")
AUDITED_FIELDS = ("prix", "surface_m2", "prix_par_m2")
CORRELATED_FIELDS = (
    "log_prix",
    "surface_m2",
    "nb_chambres",
    "nb_salles_bain",
    "total_rooms",
    "prix_par_m2",
    "is_meuble",
    "is_bureau",
    "is_grande_ville",
)


def _read_market_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_market_listings(read_table(spark, data_dir, "clean_annonces"))


def _read_study_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_study_listings(read_table(spark, data_dir, "clean_annonces"))


def _read_scraped_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_scraped_properties(read_table(spark, data_dir, "raw_annonces"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight rental market KPIs."""
    return market.headline_figures(_read_market_listings(spark, data_dir))


def city_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing count, price, surface area and price per square metre by city."""
    return market.city_statistics(_read_market_listings(spark, data_dir))


def approx_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each city's price quartiles and 1st and 99th percentiles in a single pass."""
    return market.estimated_city_quantiles(_read_market_listings(spark, data_dir))


def category_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each city's listings in each price band."""
    return market.bands_by_city(_read_market_listings(spark, data_dir))


def property_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offices, villas, studios and flats by listing share, price and surface area."""
    return market.property_type_statistics(_read_market_listings(spark, data_dir))


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the five market dashboard tables as CSV and return the listing table."""
    listings = _read_market_listings(spark, data_dir)
    root = Workspace(spark, root=out_dir).path("exports")
    market.export_dashboard(listings, f"{root}/dashboard", settings.clock)
    return market.listing_table(listings)


def latest_snapshot_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the latest cleaned snapshot, refresh the dashboard from it and return the metrics."""
    snapshot = materialize(latest_snapshot(spark, data_dir))
    workspace = Workspace(spark, root=out_dir)
    cities = read_table(spark, data_dir, "cities")
    root = workspace.path("exports", "dashboard")
    listings = filter_market_listings(
        with_all_columns(snapshot).select(*LISTING_SCHEMA)
    )
    tasks = [
        lambda: report_scores(workspace, snapshot, cities, settings),
        lambda: market.export_dashboard(listings, root, settings.clock),
    ]
    run_id = F.lit(snapshot.first().run_id).alias("run_id")
    report = market.build_review_report(*run_concurrently(spark, tasks))
    return report.select("section", "item", run_id, "figure", "line_no")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each listing's asking price history from the cleaned snapshots."""
    return build_price_history(read_table(spark, data_dir, "silver_annonces"))


def city_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend in median monthly rent per city."""
    star = read_star(spark, data_dir, (FACT_TABLE, "dim_localisation", "dim_temps"))
    return trends.monthly_trend(star)


def high_value_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's districts by rent per square metre."""
    return trends.district_premiums(
        read_star(spark, data_dir, (FACT_TABLE, "dim_localisation"))
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for city, region, price band and price type."""
    return frequencies.rank_labels_by_frequency(
        _read_study_listings(spark, data_dir), LABEL_FIELDS
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics for each city, region, price band and price type."""
    return frequencies.price_box_plot_stats(
        _read_study_listings(spark, data_dir), LABEL_FIELDS
    )


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent district values in the raw scrapes."""
    return frequencies.most_frequent(
        _read_scraped_properties(spark, data_dir), "quartier", 10
    )


def top_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-priced raw listings to help spot sale offers and scraping errors."""
    return frequencies.highest_prices(_read_scraped_properties(spark, data_dir), 5)


def scrape_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scrape duration and listings per minute for each run."""
    snapshots = read_table(spark, data_dir, "silver_annonces")
    return frequencies.scrape_throughput(filter_market_listings(snapshots))


def cumulative_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number listings in scrape order for plotting cumulative volume."""
    return frequencies.number_by_scrape_time(_read_market_listings(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listings staged per day, per month and overall."""
    return frequencies.distinct_links_by_period(
        read_table(spark, data_dir, "raw_annonces")
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, quartiles and skew of each numeric feature."""
    features = with_features(_read_study_listings(spark, data_dir))
    return distributions.describe(features, (*NUMERIC_FIELDS, "log_prix"))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each numeric feature."""
    bins = dict.fromkeys(NUMERIC_FIELDS, 15) | {"log_prix": 20}
    return distributions.histograms(
        with_features(_read_study_listings(spark, data_dir)), bins
    )


def surface_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per hexagonal bin of surface area against price."""
    listings = filter_scraped_properties(read_table(spark, data_dir, "clean_annonces"))
    valid_listings = listings.filter("surface_m2 > 0 AND prix > 0")
    cells = distributions.hexagonal_density(valid_listings, "surface_m2", "prix")
    return cells.withColumnsRenamed(
        {"centre_x": "centre_surface", "centre_y": "centre_prix"}
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among log price and eight features."""
    listings = filter_study_listings(
        read_table(spark, data_dir, "clean_annonces", spread=True)
    )
    return distributions.correlations(with_features(listings), CORRELATED_FIELDS)


def _find_outliers(snapshots: DataFrame, fences: DataFrame) -> DataFrame:
    keep_cols = ["row_id", "run_id", "titre", "ville"]
    return distributions.find_outlier_rows(snapshots, AUDITED_FIELDS, fences, keep_cols)


def iqr_outlier_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count price and surface area outliers (1.5 * IQR rule) and write their rows to a report."""
    snapshots = read_table(spark, data_dir, "silver_annonces")
    fences = distributions.outlier_fences(snapshots, AUDITED_FIELDS)
    outliers = Workspace(spark, root=out_dir).report(
        "outliers", _find_outliers(snapshots, fences)
    )
    return distributions.outlier_audit(snapshots, fences, outliers)


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows flagged by the outlier audit, with title and city for review."""
    snapshots = read_table(spark, data_dir, "silver_annonces")
    return _find_outliers(
        snapshots, distributions.outlier_fences(snapshots, AUDITED_FIELDS)
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned snapshot rows for each combination of null numeric columns."""
    snapshots = read_table(spark, data_dir, "silver_annonces")
    return distributions.missing_patterns(snapshots, (*NUMERIC_FIELDS, "age_bien"))


def missing_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column of the clean listings table."""
    return distributions.missing_shares(read_table(spark, data_dir, "clean_annonces"))


def duplicate_liens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows with a duplicate link, to trace scraper loops and retried runs."""
    return duplicates.find_duplicate_links(
        read_table(spark, data_dir, "raw_annonces", spread=True)
    )


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored listings that match on city, price and surface area and may be duplicates."""
    return duplicates.find_near_duplicates(
        read_table(spark, data_dir, "clean_annonces", spread=True)
    )


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rows by property across re-scrapes, price changes and reposts under new links."""
    return duplicates.group_reposts(read_table(spark, data_dir, "silver_annonces"))


def bronze_exploration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile raw scrapes before cleaning: null counts, skew, fill values and price correlation.

    Also writes reports with the duplicate link count and the counts per city and price type.
    """
    records = bronze.explode_text_records(
        bronze.parse_files(bronze.read_landed_files(spark, data_dir))
    )
    workspace = Workspace(spark, root=out_dir)
    parsed = materialize(exploration.parse_numbers_strictly(records))
    counts = frequencies.count_labels(parsed, ["ville", "prix_type"])
    tasks = [
        lambda: exploration.profile_numeric_fields(parsed),
        lambda: workspace.report(
            "bronze_repeats", exploration.extra_rows(parsed, "lien")
        ),
        lambda: workspace.report("bronze_label_counts", counts),
    ]
    return run_concurrently(spark, tasks)[0]
