"""Column expressions that normalise and classify listing fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentloom import vocabulary as words
from rentloom.functions.numbers import ascii_digits
from rentloom.functions.text import (
    contains_any,
    first_matching_label,
    french_title_case,
    label_by_keywords,
    or_default,
    strip,
)
from rentloom.settings import DEFAULTS, Settings

MAX_FLOOR = 50


def clean_district(text: Column | str) -> Column:
    """Normalise a district name. Nulls and placeholders such as "toute la ville" become empty."""
    trimmed = strip(or_default(text))
    lowered = F.lower(trimmed)
    return (
        F.when(lowered.isin(*words.DISTRICT_PLACEHOLDERS), "")
        .when(lowered.isin(*words.TOWN_CENTRE_SPELLINGS), words.TOWN_CENTRE)
        .otherwise(french_title_case(trimmed))
    )


def normalize_city_spelling(text: Column | str) -> Column:
    """Trim and lowercase a scraped city name to match the city lookup key."""
    return F.lower(strip(or_default(text)))


def names_a_city(text: Column | str) -> Column:
    """Check that a scraped city is neither blank nor a site section name."""
    return ~normalize_city_spelling(text).isin("", *words.SITE_SECTIONS)


def floor_number(text: Column | str) -> Column:
    """Parse a floor: 0 for "rez" (ground), else the first number; null if missing or too high."""
    number = F.regexp_substr(ascii_digits(text), F.lit("[0-9]+")).cast("double")
    is_ground_floor = F.rlike(text, F.lit("(?i)rez"))
    return F.when(is_ground_floor, 0).when(number <= MAX_FLOOR, number.try_cast("int"))


def floor_label(floor: Column) -> Column:
    """Format a floor number for storage. The site shows 0 when the floor is unspecified."""
    return F.when(floor == 0, words.NO_FLOOR).otherwise(floor.cast("string"))


def floor_key(label: Column | str) -> Column:
    """Normalise a floor label to an integer string ("03" becomes "3"); empty for non-integers."""
    trimmed = strip(label)
    return (
        F.when(trimmed.rlike(r"\A[+-]?0+\z"), "0")
        .when(
            trimmed.rlike(r"\A[+-]?[0-9]+\z"),
            F.regexp_replace(trimmed, r"\A\+?(-?)0*", "$1"),
        )
        .otherwise("")
    )


def price_per_m2(price: Column, surface: Column) -> Column:
    """Compute price per m2, rounded half to even to two decimals; null unless surface > 0."""
    return F.when(surface > 0, F.rint(F.try_divide(price, surface) * 100) / 100)


def checked_price_type(
    price: Column, price_type: Column, big_city: Column, settings: Settings = DEFAULTS
) -> Column:
    """Return the price type, flagging monthly rents below the city threshold as likely daily."""
    min_rent = F.when(big_city, settings.suspect_below_big_city).otherwise(
        settings.suspect_below_elsewhere
    )
    is_suspect = (price_type == words.MONTHLY) & (price < min_rent)
    return F.when(is_suspect, words.SUSPECT_DAILY).otherwise(price_type)


def price_band(price: Column, price_type: Column) -> Column:
    """Assign a price band using the bounds for its price type. Unknown types use sale bounds."""

    def get_band(bounds: Mapping[str, int]) -> Column:
        return first_matching_label(
            {band: price < bound for band, bound in bounds.items()},
            words.PRICE_BANDS[-1],
        )

    return (
        F.when(price.isNull(), words.UNKNOWN_BAND)
        .when(
            price_type.isin(words.MONTHLY, words.SUSPECT_DAILY),
            get_band(words.MONTHLY_BOUNDS),
        )
        .when(price_type == words.DAILY, get_band(words.DAILY_BOUNDS))
        .otherwise(get_band(words.SALE_BOUNDS))
    )


def property_type(title: Column | str) -> Column:
    """Classify the property type from keywords in the title."""
    return label_by_keywords(F.lower(title), words.PROPERTY_TYPES, words.OTHER)


def title_flag(title: Column | str, keywords: tuple[str, ...]) -> Column:
    """Return 1 if the lowercased title contains any of the keywords, else 0."""
    return or_default(contains_any(F.lower(title), keywords), False).cast("int")


def ordinal_encode(
    label: Column, categories: tuple[str, ...], start: int = 1
) -> Column:
    """Encode a label as its index in ``categories``, counted from ``start``; null if unknown."""
    return F.coalesce(
        *[F.when(label == name, code) for code, name in enumerate(categories, start)]
    )
