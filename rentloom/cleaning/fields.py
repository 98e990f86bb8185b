"""Row-level cleaning transformations for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom import vocabulary as words
from rentloom.functions import listings
from rentloom.functions.numbers import first_count, first_number
from rentloom.functions.text import (
    empty_to_null,
    first_matching_label,
    or_default,
    strip,
    title_case,
)
from rentloom.functions.times import parse_time
from rentloom.operators.frames import add_missing_columns
from rentloom.schemas import STAGED_FIELDS
from rentloom.settings import DEFAULTS, Settings


def with_numbers(staged: DataFrame) -> DataFrame:
    """Parse price, surface area and room counts as numbers, and add the price per square metre."""
    numeric_columns = {
        "prix": first_number("prix"),
        "surface_m2": first_number("surface"),
        "nb_chambres": first_count("nb_chambres"),
        "nb_salles_bain": first_count("nb_salles_bain"),
    }
    price_per_m2 = listings.price_per_m2(F.col("prix"), F.col("surface_m2"))
    return (
        staged.withColumns(numeric_columns)
        .withColumn("prix_par_m2", price_per_m2)
        .drop("surface")
    )


def _city_spelling_lookup(cities: DataFrame) -> DataFrame:
    spellings = cities.select(F.explode("spellings").alias("spelling"), "ville")
    return spellings.groupBy("spelling").agg(F.min("ville").alias("_standard"))


def with_standardized_city(staged: DataFrame, cities: DataFrame) -> DataFrame:
    """Standardize city names and add ``matched``, the region and the large-city flag.

    Names missing from the lookup fall back to title case.
    """
    normalized = staged.withColumn(
        "spelling", listings.normalize_city_spelling("ville")
    )
    standardized = normalized.join(
        _city_spelling_lookup(cities), "spelling", "left"
    ).withColumns(
        {
            "ville": F.coalesce("_standard", title_case(strip(or_default("ville")))),
            "matched": F.col("_standard").isNotNull(),
        }
    )
    enriched = standardized.drop("spelling", "_standard").join(
        cities.drop("spellings"), "ville", "left"
    )
    return enriched.fillna({"region_label": words.OTHER, "is_grande_ville": False})


def with_district(staged: DataFrame) -> DataFrame:
    """Standardize district names."""
    return staged.withColumn("quartier", listings.clean_district("quartier"))


def with_defaults(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse ``scraped_at`` and fill missing titles, price types and timestamps with defaults."""
    return staged.withColumn("scraped_at", parse_time("scraped_at")).withColumns(
        {
            "titre": or_default(empty_to_null(strip("titre")), words.NO_TITLE),
            "prix_type": or_default("prix_type", words.MONTHLY),
            "scraped_at": F.coalesce("scraped_at", settings.now),
            "time_defaulted": F.col("scraped_at").isNull(),
        }
    )


def with_price_class(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag monthly rents that are likely daily rates, and add the price band."""
    price = F.col("prix")
    price_type = F.col("prix_type")
    checked_type = listings.checked_price_type(
        price, price_type, F.col("is_grande_ville"), settings
    )
    band = listings.price_band(price, price_type)
    return rows.withColumn("prix_type", checked_type).withColumn("categorie_prix", band)


def with_verdict(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``verdict``: the first matching rejection reason, or 'kept' if all checks pass."""
    price = F.col("prix")
    rejection_rules = {
        "no_price": price.isNull(),
        "low_price": price < settings.min_price,
        "sale_price": (price > settings.max_monthly_price)
        & (F.col("prix_type") == words.MONTHLY),
        "bad_city": F.col("ville").isin(
            "", *[name.title() for name in words.SITE_SECTIONS]
        ),
        "oversize": F.col("surface_m2") > settings.max_surface,
    }
    return rows.withColumn("verdict", first_matching_label(rejection_rules, "kept"))


def to_typed_listings(
    staged: DataFrame, cities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply all row-level cleaning steps. No rows are dropped, and the floor is left unparsed."""
    conformed = add_missing_columns(staged, dict.fromkeys(STAGED_FIELDS, "string"))
    return (
        with_standardized_city(conformed, cities)
        .transform(with_numbers)
        .transform(with_district)
        .transform(with_defaults, settings)
        .transform(with_price_class, settings)
        .transform(with_verdict, settings)
    )


def find_unmapped_spellings(staged: DataFrame, cities: DataFrame) -> DataFrame:
    """Return city spellings missing from the lookup, with counts and first and last load times."""
    normalized = staged.withColumn(
        "spelling", listings.normalize_city_spelling("ville")
    )
    return (
        normalized.join(_city_spelling_lookup(cities), "spelling", "left_anti")
        .filter(listings.names_a_city("ville"))
        .groupBy("spelling")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("lien").alias("listings"),
            F.count_distinct("run_id").alias("runs"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
