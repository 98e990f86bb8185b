"""Quality gates that validate a run before cleaning and before publishing its cleaned rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom import vocabulary as words
from rentloom.errors import CleanValidationError
from rentloom.functions.listings import price_per_m2
from rentloom.functions.statistics import reaches_pct
from rentloom.functions.text import first_matching_label, has_text, or_default
from rentloom.operators.frames import (
    stack_rows,
    add_missing_columns,
    replace_nan_with_null,
)
from rentloom.quality import rules
from rentloom.schemas import STAGED_FIELDS, TABLE_SCHEMAS
from rentloom.settings import DEFAULTS, Settings

Counts = DataFrame | Mapping[str, Column]

RUN_KEYS = ["run_id"]
STAGED_COLUMNS = ("prix", "ville", "lien")
STAGED_SOFT_RULES = ("all_null_rows", "bad_liens", "artefact_villes")
CLEANED_COLUMNS = (
    "prix",
    "prix_type",
    "ville",
    "surface_m2",
    "lien",
    "scraped_at",
    "prix_par_m2",
    "categorie_prix",
    "region_label",
    "is_grande_ville",
)
MODEL_FIELDS = (
    "prix",
    "prix_type",
    "surface_m2",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "ville",
    "quartier",
    "prix_par_m2",
    "categorie_prix",
    "region_label",
    "is_grande_ville",
)
ROOMS, BATHS, AGES = (1, 20), (1, 10), (0, 200)
PRICE_M2_TOLERANCE = 1


def staged_conditions(
    staged_df: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, Column]:
    """Return the conditions the pre-clean gate counts. Raises if a required column is missing."""
    rules.require_columns(staged_df, STAGED_COLUMNS, CleanValidationError)
    core_columns = [
        name for name in (*STAGED_COLUMNS, "surface") if name in staged_df.columns
    ]
    return {
        "with_prix": F.col("prix").isNotNull(),
        "all_null_rows": F.coalesce(*core_columns).isNull(),
        "bad_liens": ~or_default("lien").startswith(settings.site),
        "artefact_villes": F.col("ville").isin(*words.COURSES_SPELLINGS),
    }


def staged_rules(counts: Counts, settings: Settings) -> dict[str, Column]:
    """Return the pre-clean gate's hard rules, based on a run's ``row_count`` and ``with_prix``."""
    row_count = counts["row_count"]
    return {
        "min_rows": row_count < settings.min_staged_rows,
        "prix_fill": ~reaches_pct(
            counts["with_prix"], row_count, settings.min_raw_fill_pct
        ),
    }


def validate_staged(staged_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each staged run's pre-clean validation result and three warning-only counts."""
    counts_df = rules.count_conditions(
        staged_df, RUN_KEYS, staged_conditions(staged_df, settings)
    )
    return rules.with_verdict(counts_df, staged_rules(counts_df, settings))


def require_cleanable(staged_df: DataFrame, settings: Settings = DEFAULTS) -> None:
    """Raise :class:`CleanValidationError` if a staged run violates a hard rule."""
    rules.require_passed(validate_staged(staged_df, settings), CleanValidationError)


def staged_fill_rates(staged_df: DataFrame) -> DataFrame:
    """Compute the rate of non-blank values for each staged run and text field."""
    conditions = {field: has_text(field) for field in STAGED_FIELDS}
    return _compute_run_fill_rates(
        rules.count_conditions(staged_df, RUN_KEYS, conditions), STAGED_FIELDS
    )


def _compute_run_fill_rates(counts_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    rates_df = rules.compute_fill_rates(counts_df, fields, "row_count")
    return rates_df.select(
        "run_id", "field", "row_count", "filled", "fill_pct", "status"
    )


def cleaned_conditions(cleaned_df: DataFrame) -> dict[str, Column]:
    """Return the conditions the post-clean gate counts.

    Raises if a required column is missing or the raw ``surface`` column is still present.
    """
    rules.require_columns(cleaned_df, CLEANED_COLUMNS, CleanValidationError)
    if "surface" in cleaned_df.columns:
        raise CleanValidationError(
            "no_raw_surface", "raw surface stands beside surface_m2"
        )
    return {
        "with_prix": F.col("prix").isNotNull(),
        "with_ville": has_text("ville"),
        "non_positive": F.col("prix") <= 0,
        "artefact_rows": F.col("ville").isin(*words.COURSES_SPELLINGS),
    }


def cleaned_rules(counts: Counts, settings: Settings) -> dict[str, Column]:
    """Return the post-clean gate's hard rules.

    ``counts`` holds ``row_count``, ``duplicate_rows`` and the :func:`cleaned_conditions` counts.
    """
    row_count = counts["row_count"]
    min_fill_pct = settings.min_clean_fill_pct
    return {
        "min_rows": row_count < settings.min_clean_rows,
        "prix_fill": ~reaches_pct(counts["with_prix"], row_count, min_fill_pct),
        "ville_fill": ~reaches_pct(counts["with_ville"], row_count, min_fill_pct),
        "prix_positive": counts["non_positive"] > 0,
        "no_duplicate_liens": counts["duplicate_rows"] > 0,
        "no_artefact_villes": counts["artefact_rows"] > 0,
    }


def validate_cleaned(cleaned_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each cleaned run's validation result, which determines if it can be published."""
    key_conditions = {"duplicate_rows": rules.is_duplicate_key()}
    counts_df = rules.count_conditions(
        replace_nan_with_null(cleaned_df),
        RUN_KEYS,
        cleaned_conditions(cleaned_df),
        "lien",
        key_conditions,
    )
    return rules.with_verdict(counts_df, cleaned_rules(counts_df, settings))


def require_publishable(cleaned_df: DataFrame, settings: Settings = DEFAULTS) -> None:
    """Raise :class:`CleanValidationError` if a cleaned run violates a hard rule."""
    rules.require_passed(validate_cleaned(cleaned_df, settings), CleanValidationError)


def with_region_known(cleaned_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Add ``region_known``: whether the region is in ``cities_df`` or 'Autre'; null if missing."""
    regions_df = cities_df.select(F.col("region_label").alias("_listed")).distinct()
    region = F.col("region_label")
    is_known = (region == words.OTHER) | F.col("_listed").isNotNull()
    joined_df = cleaned_df.join(regions_df, region == F.col("_listed"), "left")
    return joined_df.withColumn("region_known", is_known).drop("_listed")


def with_all_columns(cleaned_df: DataFrame) -> DataFrame:
    """Add missing snapshot columns as null and convert NaN to null, for checks that must not raise."""
    return replace_nan_with_null(
        add_missing_columns(cleaned_df, TABLE_SCHEMAS["silver_annonces"])
    )


def _unknown_label_conditions() -> dict[str, Column]:
    return {
        "prix_type": ~or_default("prix_type").isin(*words.PRICE_TYPES),
        "categorie_prix": ~F.col("categorie_prix").isin(*words.BAND_LABELS),
        "region_label": ~F.col("region_known"),
    }


def _price_m2_deviation() -> Column:
    return F.abs(
        F.col("prix_par_m2") - price_per_m2(F.col("prix"), F.col("surface_m2"))
    )


def _violation_conditions(settings: Settings) -> dict[str, Column]:
    """Return soft-rule violation conditions. Requires all snapshot columns and ``region_known``."""
    label_conditions = _unknown_label_conditions()
    return {
        "bad_prix_type": label_conditions["prix_type"],
        "bad_category": label_conditions["categorie_prix"],
        "bad_region": label_conditions["region_label"],
        "bad_surface": F.col("surface_m2") <= 0,
        "bad_rooms": ~F.col("nb_chambres").between(*ROOMS),
        "bad_baths": ~F.col("nb_salles_bain").between(*BATHS),
        "bad_age": ~F.col("age_bien").between(*AGES),
        "bad_time": or_default(F.col("scraped_at") > settings.now, True),
        "bad_price_m2": _price_m2_deviation() > PRICE_M2_TOLERANCE,
    }


def cleaned_warnings(
    cleaned_df: DataFrame, cities_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count non-blocking label, range and consistency violations for each cleaned run."""
    conditions = _violation_conditions(settings)
    counts_df = (
        with_region_known(with_all_columns(cleaned_df), cities_df)
        .groupBy(RUN_KEYS)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.max(F.when(conditions["bad_price_m2"], _price_m2_deviation())).alias(
                "max_deviation"
            ),
        )
    )
    return counts_df.withColumn("warnings", rules.warning_count(conditions))


def violating_ids(conditions: Mapping[str, Column]) -> dict[str, Column]:
    """Return one column per soft rule, holding the row's ID if it violates the rule.

    The findings report the minimum ID for each run.
    """
    return {
        _first_id_column_name(rule): F.when(condition, F.col("id"))
        for rule, condition in conditions.items()
    }


def _first_id_column_name(rule: str) -> str:
    return f"_first_{rule}"


def staged_findings(counts_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``checked``, ``violations`` and ``first_id`` for each run and soft rule.

    Only runs that pass the pre-clean gate are included. ``counts_df`` has one row per run:
    ``row_count``, the :func:`staged_conditions` counts and the minimum :func:`violating_ids`.
    """
    valid_runs_df = counts_df.filter(
        first_matching_label(staged_rules(counts_df, settings)).isNull()
    )
    return _unpivot_rule_counts(valid_runs_df, "before", STAGED_SOFT_RULES)


def _unpivot_rule_counts(
    counts_df: DataFrame, stage: str, soft_rules: Iterable[str]
) -> DataFrame:
    metrics_by_rule = {
        rule: {
            "checked": F.col("row_count"),
            "violations": F.col(rule),
            "first_id": F.col(_first_id_column_name(rule)),
        }
        for rule in soft_rules
    }
    return counts_df.select(
        *RUN_KEYS, F.lit(stage).alias("stage"), stack_rows("rule", metrics_by_rule)
    )


def _survivor_violation_conditions(settings: Settings) -> dict[str, Column]:
    """Return the violation conditions except ``bad_age``, as newly cleaned rows have no age."""
    return {
        rule: condition
        for rule, condition in _violation_conditions(settings).items()
        if rule != "bad_age"
    }


def _model_fields_filled() -> dict[str, Column]:
    return {field: F.col(field).isNotNull() for field in MODEL_FIELDS}


def compute_survivor_metrics(
    cleaned_df: DataFrame, cities_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the counts for each newly cleaned run's findings and fill rates in a single pass."""
    conditions = _survivor_violation_conditions(settings)
    enriched_df = with_region_known(with_all_columns(cleaned_df), cities_df)
    return rules.count_conditions(
        enriched_df,
        RUN_KEYS,
        conditions | _model_fields_filled(),
        least=violating_ids(conditions),
    )


def cleaned_findings(counts_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert :func:`compute_survivor_metrics` counts to findings, as in :func:`staged_findings`."""
    return _unpivot_rule_counts(
        counts_df, "after", _survivor_violation_conditions(settings)
    )


def unknown_labels(cleaned_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return unrecognised price types, price bands and regions, with their row and run counts."""
    label_checks = {
        field: {"label": F.col(field), "unknown": condition}
        for field, condition in _unknown_label_conditions().items()
    }
    return (
        with_region_known(with_all_columns(cleaned_df), cities_df)
        .select("run_id", stack_rows("field", label_checks))
        .filter(F.col("unknown") & F.col("label").isNotNull())
        .groupBy("field", "label")
        .agg(F.count("*").alias("row_count"), F.count_distinct("run_id").alias("runs"))
    )


def model_readiness(
    cleaned_df: DataFrame, counts_df: DataFrame | None = None
) -> DataFrame:
    """Compute the fill rate for each cleaned run and modelling column.

    Pass ``counts_df`` from :func:`compute_survivor_metrics` to avoid rescanning the rows.
    """
    if counts_df is None:
        counts_df = rules.count_conditions(
            with_all_columns(cleaned_df), RUN_KEYS, _model_fields_filled()
        )
    return _compute_run_fill_rates(counts_df, MODEL_FIELDS)
