"""Pieces of DuckDB SQL from which each package's ``sql`` module is put together.

Those modules state the results of the queries a second time, in the plainest way and with no
regard for scale. No job runs them; the tests compare the two.
"""

from collections.abc import Iterable

FIXED_TIMESTAMP = "TIMESTAMP '2030-01-01 00:00:00'"
SITE_URL = "'https://listings.example'"
SPACE = r"[\s\v\x{85}\p{Z}]"
PRICE_BANDS = "('Très Bas', 'Bas', 'Moyen', 'Élevé', 'Luxe', 'Inconnu')"
COURSE_SECTION_NAMES = (
    "('COURS ET FORMATIONS', 'Cours Et Formations', 'cours et formations')"
)

# The zeros of the Arabic-Indic, Persian, Devanagari and full-width digits
ZERO_CODE_POINTS = (0x0660, 0x06F0, 0x0966, 0xFF10)
DIGITS = "".join(chr(zero + value) for zero in ZERO_CODE_POINTS for value in range(10))


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """The template once for each name, which replaces ``$``."""
    return separator.join(template.replace("$", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    """The union of the statement over all names."""
    return expand_template(template, names, " UNION ALL ")


def trimmed(text: str) -> str:
    """The text without outer white space."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+\\z', '', 'g')"


def filled(text: str) -> str:
    """Whether the text is not blank."""
    return f"coalesce({trimmed(text)} <> '', false)"


def is_city(text: str) -> str:
    """Whether the text is neither blank nor a site section."""
    return f"coalesce(lower({trimmed(text)}) NOT IN ('', 'cours et formations', 'stages'), false)"


def normalize_digits(text: str) -> str:
    """The text with ASCII digits."""
    return f"translate({text}, '{DIGITS}', '{'0123456789' * len(ZERO_CODE_POINTS)}')"


def number(text: str) -> str:
    """The first number in the text."""
    compact = rf"replace(regexp_replace({normalize_digits(text)}, '[ \xa0\x{{202f}}]', '', 'g'), ',', '.')"
    return rf"try_cast(regexp_extract({compact}, '[0-9]+(\.[0-9]+)?') AS DOUBLE)"


def parse_timestamp(text: str) -> str:
    """The time of a readable ISO 8601 text."""
    shape = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?)?"
    return f"""(CASE WHEN regexp_full_match({text}, '{shape}') AND {text} >= '0001'
        THEN try_cast(rtrim({text}, 'Z') AS TIMESTAMP) END)"""


def round_half_even(value: str) -> str:
    """The double rounded to a whole number, halves to even."""
    return f"if(abs(({value}) % 1) = 0.5, 2 * round(({value}) / 2), round({value}))"


def mean(value: str, scale: int = 1) -> str:
    """``scale`` times the mean, from an exact sum."""
    return (
        f"((sum({value}::VARCHAR::DECIMAL(38, 10)) * {scale})::DOUBLE / count({value}))"
    )


def count(condition: str) -> str:
    """The number of rows that meet the condition."""
    return f"count(*) FILTER ({condition})"


def with_nan_as_null(table: str) -> str:
    """A table of listings with NaN as null.

    NaN is found by its text. Parquet statistics omit it, and DuckDB trusts them over ``isnan``.
    """
    doubles = ("prix", "surface_m2", "prix_par_m2")
    columns = expand_template("if($::VARCHAR LIKE '%nan', NULL, $) AS $", doubles)
    return f"(SELECT * REPLACE ({columns}) FROM {table})"


CLEAN = with_nan_as_null("clean_annonces")
SILVER = with_nan_as_null("silver_annonces")
FACTS = with_nan_as_null("fact_annonce")
MARKET = f"""(FROM {CLEAN} WHERE prix IS NOT NULL
    AND coalesce(ville, '') NOT IN ('COURS ET FORMATIONS', 'Cours Et Formations'))"""
STUDY = f"""(FROM {CLEAN}
    WHERE ville IS NULL OR ville NOT IN ('', 'COURS ET FORMATIONS', 'Cours Et Formations'))"""
