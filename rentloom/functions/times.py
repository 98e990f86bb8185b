"""Column expressions for scrape timestamps and calendar fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?Z?)?\z"
)


def parse_time(text: Column | str) -> Column:
    """Parse an ISO 8601 date or UTC timestamp; return null for anything else.

    The format is validated first because a cast alone would also accept "2026" or "12:00".
    """
    return F.regexp_substr(text, F.lit(ISO_TIMESTAMP_PATTERN)).try_cast("timestamp_ntz")


def iso_text(time: Column) -> Column:
    """Format a timestamp as ISO 8601, including microseconds only when they are non-zero.

    Uses a cast because ``date_format`` would convert through the session time zone.
    """
    text = F.translate(time.cast("string"), " ", "T")
    padded = F.rpad(text, len("YYYY-MM-DDThh:mm:ss.ffffff"), "0")
    return F.when(text.contains("."), padded).otherwise(text)


def calendar_fields(date: Column | str) -> dict[str, Column]:
    """Extract the year, quarter, month, day of month and weekday (Monday is 0) from a date."""
    return {
        "annee": F.year(date),
        "trimestre": F.quarter(date),
        "mois": F.month(date),
        "jour": F.dayofmonth(date),
        "jour_semaine": F.weekday(date),
    }
