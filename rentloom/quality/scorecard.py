"""Data quality scorecard: eighteen checks to run on cleaned data before modelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom import vocabulary as words
from rentloom.functions.text import has_text, or_default
from rentloom.operators.frames import stack_rows
from rentloom.operators.grouping import find_duplicates
from rentloom.quality import rules
from rentloom.quality.gates import BATHS, PRICE_M2_TOLERANCE, ROOMS, with_all_columns
from rentloom.schemas import TABLE_SCHEMAS
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.workspace import Workspace

MAX_MONTHLY_PRICE = 500_000
MAX_SURFACE = 5_000
REQUIRED_FIELDS = ("prix", "ville", "lien")
IMPORTANT_FIELDS = ("surface_m2", "nb_chambres", "nb_salles_bain", "prix_par_m2")
REVIEW_COLUMNS = ("run_id", "lien", "titre", "prix", "prix_type", "ville", "surface_m2")
SUMMARY_SCHEMA = (
    "passed int, checks int, missing_columns array<string>, extra_columns array<string>"
)


def _with_listed_city(cleaned_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    city_lookup_df = cities_df.selectExpr(
        "ville", "region_label AS _region", "is_grande_ville AS _big"
    )
    return with_all_columns(cleaned_df).join(city_lookup_df, "ville", "left")


def _row_rules(settings: Settings) -> dict[str, Column]:
    """Return the row-level violation condition for every check except link uniqueness."""
    price = F.col("prix")
    surface = F.col("surface_m2")
    price_m2 = F.col("prix_par_m2")
    price_m2_mismatch = F.when(
        surface == 0, (price != 0) & price_m2.isNotNull()
    ).otherwise(F.abs(price_m2 - F.try_divide(price, surface)) > PRICE_M2_TOLERANCE)
    expected_region = F.col("_region")
    return {
        "prix_filled": price.isNull(),
        "ville_filled": F.col("ville").isNull(),
        "lien_filled": F.col("lien").isNull(),
        "prix_positive": price <= 0,
        "surface_positive": surface <= 0,
        "monthly_cap": (F.col("prix_type") == words.MONTHLY)
        & (price > MAX_MONTHLY_PRICE),
        "surface_cap": surface > MAX_SURFACE,
        "rooms_range": ~F.col("nb_chambres").between(*ROOMS),
        "baths_range": ~F.col("nb_salles_bain").between(*BATHS),
        "prix_type_valid": ~or_default("prix_type").isin(*words.SCRAPED_PRICE_TYPES),
        "category_valid": ~F.col("categorie_prix").isin(*words.BAND_LABELS),
        "lien_prefix": ~F.col("lien").startswith(settings.site),
        "ville_not_blank": ~has_text("ville"),
        "price_m2_consistent": price_m2_mismatch,
        "region_consistent": expected_region.isNotNull()
        & ~expected_region.eqNullSafe(F.col("region_label")),
        "big_city_consistent": F.col("is_grande_ville") != or_default("_big", False),
        "not_future": F.col("scraped_at") > settings.now,
    }


def score(
    cleaned_df: DataFrame, cities_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``violations`` count and ``passed`` flag for each ``check_name``."""
    checks = _row_rules(settings)
    counts_df = rules.count_conditions(
        _with_listed_city(cleaned_df, cities_df), [], checks
    )
    row_checks_df = counts_df.select(
        stack_rows("check_name", {c: {"violations": F.col(c)} for c in checks})
    )
    duplicates_df = (
        with_all_columns(cleaned_df)
        .groupBy("run_id", "lien")
        .count()
        .filter("count > 1")
    )
    uniqueness_check_df = duplicates_df.select(
        F.lit("lien_unique"), F.zeroifnull(F.sum("count"))
    )
    return row_checks_df.union(uniqueness_check_df).withColumn(
        "passed", F.col("violations") == 0
    )


def compute_completeness(cleaned_df: DataFrame) -> DataFrame:
    """Return fill rates for the required and important columns.

    Any null in a ``required`` column makes its status critical.
    """
    fields = (*REQUIRED_FIELDS, *IMPORTANT_FIELDS)
    counts_df = rules.count_conditions(
        with_all_columns(cleaned_df), [], {f: F.isnotnull(f) for f in fields}
    )
    is_required = F.col("field").isin(*REQUIRED_FIELDS)
    required_has_nulls = is_required & (F.col("filled") < F.col("row_count"))
    status = F.when(required_has_nulls, "critical").otherwise(F.col("status"))
    rates_df = rules.compute_fill_rates(counts_df, fields, "row_count")
    completeness_df = rates_df.withColumns({"required": is_required, "status": status})
    return completeness_df.select(
        "field", "required", "row_count", "filled", "fill_pct", "status"
    )


def verdict(scores_df: DataFrame) -> tuple[int, int]:
    """Return the number of passed checks and the total number of checks."""
    return tuple(scores_df.select(F.count_if("passed"), F.count("*")).first())


def report_scores(
    workspace: Workspace,
    cleaned_df: DataFrame,
    cities_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the scores; also write a summary with any missing or extra columns."""
    scores_df = workspace.report("scorecard", score(cleaned_df, cities_df, settings))
    summary = (
        *verdict(scores_df),
        *rules.diff_columns(cleaned_df, TABLE_SCHEMAS["silver_annonces"]),
    )
    workspace.report_values("scorecard_verdict", [summary], SUMMARY_SCHEMA)
    return scores_df


def find_violations(
    cleaned_df: DataFrame, cities_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per cleaned row and failed check, with the columns needed for review."""
    checks = _row_rules(settings) | {"lien_unique": F.col("copies").isNotNull()}
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    flagged_df = find_duplicates(
        with_all_columns(cleaned_df), ["run_id", "lien"], "row_id", "left"
    )
    return (
        _with_listed_city(flagged_df, cities_df)
        .withColumn("_failed", failed_checks)
        .select(
            "row_id",
            F.explode("_failed").alias("check_name"),
            *REVIEW_COLUMNS,
            F.size("_failed").alias("checks_failed"),
        )
    )
