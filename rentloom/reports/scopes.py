"""Listing filters for reports. The site's course offers appear under a spurious city value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.vocabulary import COURSES_AS_CLEANED, COURSES_AS_SCRAPED


def exclude_cities(listings: DataFrame, *cities: str) -> DataFrame:
    """Exclude listings in the given cities, keeping rows with a null city."""
    return listings.filter(F.col("ville").isNull() | ~F.col("ville").isin(*cities))


def filter_scraped_properties(listings: DataFrame) -> DataFrame:
    """Exclude course offers, matching on their raw scraped city value."""
    return exclude_cities(listings, COURSES_AS_SCRAPED)


def filter_market_listings(listings: DataFrame) -> DataFrame:
    """Select listings for market metrics, excluding course offers and null prices."""
    return exclude_cities(listings, COURSES_AS_SCRAPED, COURSES_AS_CLEANED).dropna(
        subset="prix"
    )


def filter_study_listings(listings: DataFrame) -> DataFrame:
    """Exclude course offers and empty-string cities for feature analysis, keeping null prices."""
    return exclude_cities(listings, "", COURSES_AS_SCRAPED, COURSES_AS_CLEANED)
