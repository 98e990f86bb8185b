"""Reporting views over the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.statistics import decimal_mean
from rentloom.schemas import FACT_FIELDS
from rentloom.vocabulary import SUSPECT_DAILY
from rentloom.warehouse.dimensions import LOCATION
from rentloom.warehouse.star import FACT_TABLE, Star, flatten

MIN_DISTRICT_LISTINGS = 3


def _has_trusted_price_type() -> Column:
    """Exclude suspect daily rents, which would bias monthly figures low, and null price types."""
    return F.col("prix_type") != SUSPECT_DAILY


def full_listings(star: Star) -> DataFrame:
    """Return one denormalized row per listing with a trusted price type."""
    return (
        flatten(star)
        .filter(_has_trusted_price_type())
        .select(
            "id_annonce",
            *("ville", "quartier", "quartier_known", "region_label", "is_grande_ville"),
            *("nb_chambres", "nb_salles_bain", "etage"),
            *("date_jour", "annee", "trimestre", "mois"),
            *FACT_FIELDS,
        )
    )


def _aggregate_prices(
    facts: DataFrame, locations: DataFrame, *group_keys: str
) -> DataFrame:
    price = F.col("prix")
    return (
        facts.filter(price.isNotNull() & _has_trusted_price_type())
        .join(locations, LOCATION.id_column)
        .groupBy(*group_keys, "region_label", "prix_type")
        .agg(
            F.count("*").alias("nb_annonces"),
            decimal_mean(price, half_even=False).alias("prix_moyen"),
            decimal_mean(F.col("prix_par_m2"), half_even=False).alias("prix_m2_moyen"),
            F.min(price).alias("prix_min"),
            F.max(price).alias("prix_max"),
        )
    )


def prices_by_city(star: Star) -> DataFrame:
    """Listing counts and prices per city and price type, the dearest first."""
    return _aggregate_prices(star[FACT_TABLE], star[LOCATION.table], "ville").orderBy(
        F.desc("prix_moyen")
    )


def prices_by_district(star: Star) -> DataFrame:
    """Aggregate listing counts and prices by known district and price type.

    Drops groups smaller than ``MIN_DISTRICT_LISTINGS``. Sorts by city, then mean price descending.
    """
    prices_df = _aggregate_prices(
        star[FACT_TABLE],
        star[LOCATION.table].filter("quartier_known"),
        "ville",
        "quartier",
    )
    filtered_df = prices_df.filter(F.col("nb_annonces") >= MIN_DISTRICT_LISTINGS)
    return filtered_df.orderBy("ville", F.desc("prix_moyen"))


VIEWS = {
    "annonces_full": full_listings,
    "prix_par_ville": prices_by_city,
    "prix_par_quartier": prices_by_district,
}


def register_view(star: Star, name: str) -> DataFrame:
    """Register the named reporting view as a temporary view and return it."""
    view = VIEWS[name](star)
    view.createOrReplaceTempView(name)
    return view


def define_views(star: Star) -> dict[str, DataFrame]:
    """Register all reporting views as temporary views and return them keyed by name."""
    return {name: register_view(star, name) for name in VIEWS}
