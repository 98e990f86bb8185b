"""Tables for the rental market dashboard."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.concurrency import run_concurrently
from rentloom.functions.listings import ordinal_encode, property_type
from rentloom.functions.statistics import decimal_mean, percentage
from rentloom.operators.frames import stack_rows, union_all
from rentloom.operators.ordering import number_rows
from rentloom.operators.quantiles import exact_medians
from rentloom.sources.exports import export_csv
from rentloom.sources.scratch import checkpoint
from rentloom.vocabulary import PRICE_BANDS

PRICE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def headline_figures(listings: DataFrame) -> DataFrame:
    """Return the eight market KPIs as rows of ``metric`` and ``metric_value``."""
    median = exact_medians(listings, [], prix=F.col("prix")).scalar()
    kpis = listings.select(
        F.count("*").alias("total_listings"),
        F.count_distinct("ville").alias("cities_covered"),
        decimal_mean(F.col("prix")).alias("avg_price"),
        decimal_mean(F.col("surface_m2"), 1).alias("avg_surface"),
        decimal_mean(F.col("prix_par_m2"), 1).alias("avg_price_m2"),
        F.rint(
            percentage(F.count_if("is_grande_ville"), F.count("is_grande_ville"))
        ).alias("big_city_pct"),
        F.rint(percentage(F.count("surface_m2"), F.count("*"))).alias(
            "surface_fill_pct"
        ),
    ).withColumn("median_price", F.rint(median))
    metrics = {
        name: {"metric_value": F.col(name).cast("double")} for name in kpis.columns
    }
    return kpis.select(stack_rows("metric", metrics))


def city_statistics(listings: DataFrame) -> DataFrame:
    """Aggregate listing count, price, surface area and price per square metre by city."""
    located = listings.dropna(subset="ville")
    price = F.col("prix")
    price_m2 = F.col("prix_par_m2")
    stats = located.groupBy("ville").agg(
        F.count("*").alias("listings"),
        decimal_mean(price).alias("mean_prix"),
        F.rint(F.min(price)).alias("min_prix"),
        F.rint(F.max(price)).alias("max_prix"),
        decimal_mean(F.col("surface_m2")).alias("mean_surface"),
        decimal_mean(price_m2).alias("mean_prix_m2"),
    )
    valid_price_m2 = F.when(F.col("surface_m2").isNotNull(), price_m2)
    medians = exact_medians(
        located, ["ville"], median_prix=price, median_prix_m2=valid_price_m2
    )
    return stats.join(medians, "ville").select(
        "ville",
        "listings",
        F.rint("median_prix").alias("median_prix"),
        *(
            "mean_prix",
            "min_prix",
            "max_prix",
            "mean_surface",
            "mean_prix_m2",
            "median_prix_m2",
        ),
    )


def estimated_city_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles per city, with a relative rank error within 1/``accuracy``."""
    estimates = F.percentile_approx("prix", list(PRICE_QUANTILES.values()), accuracy)
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(PRICE_QUANTILES)
    ]
    located = listings.dropna(subset="ville")
    return located.groupBy("ville").agg(F.count("*").alias("listings"), *quantile_cols)


def bands_by_city(listings: DataFrame) -> DataFrame:
    """Return the count and share of each city's listings in each price band."""
    keys = ["ville", "categorie_prix"]
    counts = (
        listings.dropna(subset=keys).groupBy(keys).agg(F.count("*").alias("listings"))
    )
    city_total = F.sum("listings").over(Window.partitionBy("ville"))
    return counts.select(
        *keys,
        ordinal_encode(F.col("categorie_prix"), PRICE_BANDS).alias("band_order"),
        "listings",
        (F.col("listings") / city_total).alias("city_share"),
    )


def with_property_type(listings: DataFrame) -> DataFrame:
    """Add a ``property_type`` column derived from the listing title."""
    return listings.withColumn("property_type", property_type("titre"))


def property_type_statistics(listings: DataFrame) -> DataFrame:
    """Compute the listing share, median price and mean surface area per property type."""
    classified = with_property_type(listings)
    stats = classified.groupBy("property_type").agg(
        F.count("*").alias("listings"),
        decimal_mean(F.col("surface_m2")).alias("mean_surface"),
    )
    medians = exact_medians(classified, ["property_type"], median_prix=F.col("prix"))
    return stats.join(medians, "property_type").select(
        "property_type",
        "listings",
        (F.col("listings") / listings.select(F.count("*")).scalar()).alias("share"),
        F.rint("median_prix").alias("median_prix"),
        "mean_surface",
    )


def listing_table(listings: DataFrame) -> DataFrame:
    """Build the dashboard's listing table, replacing the title with the property type."""
    return with_property_type(listings).drop("id", "titre", "loaded_at")


DASHBOARD_TABLES = {
    "listings_full": listing_table,
    "city_stats": city_statistics,
    "price_category_by_city": bands_by_city,
    "property_type_stats": property_type_statistics,
    "kpi_summary": headline_figures,
}
# Sort keys for the ordered exports: metric descending, then name ascending.
DASHBOARD_RANKING_COLUMNS = {
    "city_stats": ("median_prix", "ville"),
    "property_type_stats": ("listings", "property_type"),
}


def export_dashboard(
    listings: DataFrame, root: str, timestamp: datetime
) -> dict[str, DataFrame]:
    """Write the five dashboard tables as CSV with a shared timestamp and return them by name."""

    def export_table(name: str) -> DataFrame:
        df = DASHBOARD_TABLES[name](listings)
        if name in DASHBOARD_RANKING_COLUMNS:
            metric_col, item_col = DASHBOARD_RANKING_COLUMNS[name]
            df = checkpoint(df).orderBy(F.desc(metric_col), item_col)
        export_csv(df, root, name, timestamp)
        return df

    tasks = [partial(export_table, name) for name in DASHBOARD_TABLES]
    return dict(zip(DASHBOARD_TABLES, run_concurrently(listings.sparkSession, tasks)))


def build_review_report(
    scores: DataFrame, dashboard: dict[str, DataFrame]
) -> DataFrame:
    """Union scorecard and dashboard metrics as ``section``, ``item``, ``figure``, ``line_no``."""

    def build_section(name: str, df: DataFrame, metric: str, item: str) -> DataFrame:
        return df.selectExpr(
            f"'{name}' section", f"{item} item", f"double({metric}) figure"
        )

    def build_ranked_section(name: str, table_name: str) -> DataFrame:
        rows = build_section(
            name, dashboard[table_name], *DASHBOARD_RANKING_COLUMNS[table_name]
        )
        return number_rows(rows, [F.desc("figure"), "item"], "line_no")

    sections = [
        build_section("check", scores, "violations", "check_name"),
        build_section("kpi", dashboard["kpi_summary"], "metric_value", "metric"),
        build_ranked_section("city", "city_stats"),
        build_ranked_section("property_type", "property_type_stats"),
    ]
    return union_all(sections).withColumn("line_no", F.col("line_no").cast("int"))
