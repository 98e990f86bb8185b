"""Column expressions that parse numbers from scraped text."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentloom.functions.text import empty_to_null, strip

MAX_COUNT = 32_767
THOUSANDS_SEPARATORS = " \u00a0\u202f"


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(0x80, sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def ascii_digits(text: Column | str) -> Column:
    """Convert all Unicode decimal digits, such as Arabic-Indic, to ASCII."""
    return F.translate(text, *_build_digit_translation())


def first_number(text: Column | str) -> Column:
    """Extract the first unsigned number: 4500 from "4 500 DH", 85.5 from "85,5 m2"."""
    digits, replacements = _build_digit_translation()
    # translate() deletes characters with no replacement, which drops the thousands separators.
    normalised = F.translate(
        text, digits + "," + THOUSANDS_SEPARATORS, replacements + "."
    )
    return F.regexp_substr(normalised, F.lit(r"[0-9]+(?:\.[0-9]+)?")).cast("double")


def first_count(text: Column | str, highest: int = MAX_COUNT) -> Column:
    """Extract the first number, truncated to an integer; null outside 1 to ``highest``."""
    number = first_number(text)
    return F.when((number >= 1) & (number < highest + 1), number.try_cast("int"))


def all_digits(text: Column | str) -> Column:
    """Concatenate all digits in the text ("4.500 DH" becomes "4500"); null if there are none."""
    return empty_to_null(F.regexp_replace(ascii_digits(text), "[^0-9]+", ""))


def plain_number(text: Column | str) -> Column:
    """Parse text consisting only of a decimal number; return null for anything else."""
    decimal_pattern = F.lit(r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z")
    return F.regexp_substr(strip(text), decimal_pattern).cast("double")


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Spark treats NaN as a non-null value greater than all others."""
    return F.nanvl(number, F.lit(None))
