"""Expectation suites for bronze records and cleaned snapshots."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom import vocabulary as words
from rentloom.quality import expectations as expect
from rentloom.quality.gates import CLEANED_COLUMNS, with_all_columns, with_region_known
from rentloom.quality.landed import REQUIRED_KEYS
from rentloom.schemas import BRONZE_FIELDS
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.bronze import with_text_fields

TIMESTAMP_PATTERN = r"(?U)\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}"


def _site_url_pattern(settings: Settings) -> str:
    return rf"\A{re.escape(settings.site)}/"


def check_bronze(
    records_df: DataFrame, group_cols: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the fifteen bronze expectations on ``record`` rows, per file or other group."""
    suite = [
        *[
            expect.expect_keys(f"exists_{key}", "record", [key])
            for key in REQUIRED_KEYS
        ],
        expect.expect_keys(
            "column_set", "record", [key for key in BRONZE_FIELDS if key != "error"]
        ),
        expect.expect_row_count_between(5, 10_000),
        expect.expect_not_null("prix", 0.5),
        expect.expect_not_null("ville", 0.5),
        expect.expect_not_null("titre", 0.8),
        expect.expect_not_null("scraped_at"),
        expect.expect_in_set("prix_type", words.SCRAPED_PRICE_TYPES, 0.95),
        expect.expect_regex_match("lien", _site_url_pattern(settings), 0.95),
        expect.expect_regex_match("scraped_at", TIMESTAMP_PATTERN),
        expect.expect_unique("lien"),
    ]
    return expect.evaluate(with_text_fields(records_df), group_cols, suite)


def check_silver(
    cleaned_df: DataFrame, cities_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the twenty-five silver expectations on each cleaned run."""
    suite = [
        *[expect.expect_column(cleaned_df, column) for column in CLEANED_COLUMNS],
        expect.expect_type(cleaned_df, "is_grande_ville", "boolean"),
        expect.expect_type(
            cleaned_df, "scraped_at", "timestamp_ntz", "timestamp", "date"
        ),
        expect.expect_row_count_between(2, 100_000),
        expect.expect_not_null("prix", 0.99),
        expect.expect_not_null("ville", 0.99),
        expect.expect_not_null("lien"),
        expect.expect_not_null("prix_type"),
        expect.between("prix", 100, 500_000, 0.99),
        expect.between("surface_m2", 5, 5_000, 0.9),
        expect.between("prix_par_m2", 1, 50_000, 0.9),
        expect.expect_in_set("prix_type", words.SCRAPED_PRICE_TYPES),
        expect.expect_in_set("categorie_prix", words.BAND_LABELS),
        expect.RowExpectation("set_region_label", F.col("region_known")),
        expect.expect_regex_match("lien", _site_url_pattern(settings)),
        expect.expect_unique("lien"),
    ]
    return expect.evaluate(
        with_region_known(with_all_columns(cleaned_df), cities_df), ["run_id"], suite
    )
