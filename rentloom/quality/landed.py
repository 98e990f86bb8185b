"""Data quality checks for landed bronze files.

Each parsed file is one row with an array of records, so all per-file metrics are array expressions.
Validating a file and passing its records downstream requires no shuffle or join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom import vocabulary as words
from rentloom.errors import BronzeValidationError
from rentloom.functions.listings import names_a_city
from rentloom.functions.statistics import reaches_pct
from rentloom.functions.text import has_text, or_default, strip
from rentloom.functions.times import parse_time
from rentloom.operators.frames import alias_columns, with_columns_evaluated_once
from rentloom.quality import rules
from rentloom.schemas import BRONZE_FIELDS, SCRAPED_FIELDS
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.bronze import parse_files

Test = Callable[[Column], Column]

REQUIRED_KEYS = ("titre", "prix", "ville", "lien", "scraped_at")
PRICE_TEXT_PATTERN = r"(?U)\A[\d\s]+(?:[Dd][Hh])?\z"
MAX_REPORTED_RECORDS = 5
MAX_EXAMPLES = 3


def _lacks_required_key(record: Column) -> Column:
    return F.size(F.array_except(F.lit(list(REQUIRED_KEYS)), F.map_keys(record))) > 0


GATE_COUNTS: dict[str, Test] = {
    "error_records": lambda record: record["error"] != "",
    "missing_keys": _lacks_required_key,
    "with_prix": lambda record: has_text(record["prix"]),
    "with_ville": lambda record: names_a_city(record["ville"]),
}


def _count_matching_records(predicate: Test) -> Column:
    return F.zeroifnull(F.array_size(F.filter("records", predicate))).cast("bigint")


def _hard_rules(settings: Settings, incremental: bool) -> dict[str, Column]:
    """Return the failure condition for each hard rule.

    Incremental crawls have no minimum record count, as they may legitimately find few new listings.
    """
    total = F.col("row_count")
    min_fill_pct = settings.min_raw_fill_pct
    return {
        "min_records": total < (0 if incremental else settings.min_bronze_records),
        "required_keys": F.col("missing_keys") > 0,
        "prix_fill_rate": ~reaches_pct(F.col("with_prix"), total, min_fill_pct),
        "ville_fill_rate": ~reaches_pct(F.col("with_ville"), total, min_fill_pct),
    }


def validate_files(
    parsed_df: DataFrame, settings: Settings = DEFAULTS, incremental: bool = False
) -> DataFrame:
    """Add the hard gate counts, validation result and ``lacking_keys`` to each file.

    ``lacking_keys`` holds the 1-based positions of the first five records missing a required key.
    """
    positions = F.transform(
        "records", lambda record, i: F.when(_lacks_required_key(record), i + 1)
    )
    first_positions = F.slice(F.array_compact(positions), 1, MAX_REPORTED_RECORDS)
    counts = {"row_count": F.zeroifnull(F.array_size("records")).cast("bigint")}
    counts |= {
        name: _count_matching_records(predicate)
        for name, predicate in GATE_COUNTS.items()
    }
    failure_conditions = {
        "unreadable": F.col("records").isNull(),
        **_hard_rules(settings, incremental),
    }
    results_df = rules.with_verdict(
        with_columns_evaluated_once(parsed_df, counts), failure_conditions
    )
    return results_df.withColumn(
        "lacking_keys", F.when(F.col("missing_keys") > 0, first_positions)
    )


def require_valid_files(
    parsed_df: DataFrame, settings: Settings = DEFAULTS, incremental: bool = False
) -> None:
    """Raise :class:`BronzeValidationError` if any file fails a hard rule."""
    results_df = validate_files(parsed_df, settings, incremental).drop("records")
    rules.require_passed(results_df, BronzeValidationError)


def validate_batches(
    records_df: DataFrame,
    group_cols: Sequence[str],
    settings: Settings = DEFAULTS,
    incremental: bool = False,
) -> DataFrame:
    """Evaluate the hard gate and warnings per group of ``record`` rows, across source files."""
    record, link = F.col("record"), F.col("_link")
    conditions = {name: predicate(record) for name, predicate in GATE_COUNTS.items()}
    conditions |= {
        name: predicate(record[field])
        for name, (field, predicate) in _soft_rules(settings).items()
    }
    link_counts_df = rules.count_conditions(
        records_df.withColumn("_link", record["lien"]),
        [*group_cols, "_link"],
        conditions,
    )
    counts_df = link_counts_df.groupBy(*group_cols).agg(
        *alias_columns(
            {
                name: F.zeroifnull(F.sum(name))
                for name in (rules.KEY_COUNT_COLUMN, *conditions)
            }
        ),
        F.count_if(rules.is_duplicate_key() & (link != "")).alias("repeated_liens"),
    )
    results_df = rules.with_verdict(counts_df, _hard_rules(settings, incremental))
    return results_df.withColumn(
        "warnings", rules.warning_count(_warning_names(settings))
    )


def require_valid_batch(
    records_df: DataFrame, settings: Settings = DEFAULTS, incremental: bool = False
) -> dict[str, int]:
    """Validate ``record`` rows as a single batch, raising if a hard rule fails.

    Returns the count for each triggered warning, keyed by name.
    """
    result = validate_batches(records_df, [], settings, incremental).first()
    if not result.passed:
        raise rules.build_validation_error(result, BronzeValidationError)
    return {name: result[name] for name in _warning_names(settings) if result[name]}


def _warning_names(settings: Settings) -> list[str]:
    return [*_soft_rules(settings), "repeated_liens"]


def _soft_rules(settings: Settings) -> dict[str, tuple[str, Test]]:
    """Map each warning to the field it checks and a predicate that matches invalid values."""

    def is_invalid_timestamp(text: Column) -> Column:
        is_valid = (F.length(text) > len("YYYY-MM-DD")) & (
            parse_time(text) <= settings.now
        )
        return ~or_default(is_valid, False)

    return {
        "with_error": ("error", F.isnotnull),
        "bad_prix": (
            "prix",
            lambda text: (text != "") & ~strip(text).rlike(PRICE_TEXT_PATTERN),
        ),
        "bad_prix_type": ("prix_type", lambda text: ~text.isin("", *words.PRICE_TYPES)),
        "bad_lien": ("lien", lambda text: ~or_default(text).startswith(settings.site)),
        "bad_scraped_at": ("scraped_at", is_invalid_timestamp),
        "artefact_ville": (
            "ville",
            lambda text: strip(text).isin(*words.SECTION_SPELLINGS),
        ),
    }


def _extract_field_values(field: str) -> Column:
    return F.transform("records", lambda record: record[field])


def file_warnings(parsed_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return warning counts for each non-empty file, with up to three ``examples`` per warning."""

    def is_second_occurrence(link: Column, index: Column) -> Column:
        lag_1 = F.get("_links", index - 1)
        lag_2 = F.get("_links", index - 2)
        return (link != "") & (link == lag_1) & ~link.eqNullSafe(lag_2)

    violations = {
        name: F.filter(_extract_field_values(field), predicate)
        for name, (field, predicate) in _soft_rules(settings).items()
    }
    violations["repeated_liens"] = F.filter("_links", is_second_occurrence)
    with_links_df = with_columns_evaluated_once(
        _filter_non_empty_files(parsed_df),
        {"_links": F.sort_array(_extract_field_values("lien"))},
    )
    counts_df = with_links_df.select("file_path", *alias_columns(violations)).select(
        "file_path",
        *[F.size(name).cast("bigint").alias(name) for name in violations],
        F.struct(
            *[F.slice(name, 1, MAX_EXAMPLES).alias(name) for name in violations]
        ).alias("examples"),
    )
    return counts_df.withColumn("warnings", rules.warning_count(violations))


def file_fill_rates(parsed_df: DataFrame) -> DataFrame:
    """Return the fill rate of each scraped field per non-empty file, with price type counts."""

    def count_filled(field: str) -> Column:
        return _count_matching_records(lambda record: has_text(record[field]))

    counts = {field: count_filled(field) for field in SCRAPED_FIELDS} | {
        "total": F.size("records"),
        "monthly": _count_matching_records(
            lambda record: record["prix_type"] == words.MONTHLY
        ),
        "daily": _count_matching_records(
            lambda record: record["prix_type"] == words.DAILY
        ),
    }
    file_counts_df = _filter_non_empty_files(parsed_df).select(
        "file_path", *alias_columns(counts)
    )
    return rules.compute_fill_rates(file_counts_df, SCRAPED_FIELDS, "total").selectExpr(
        "file_path",
        "field",
        "filled",
        "total - filled AS missing",
        "fill_pct",
        "status",
        "monthly",
        "daily",
        "total - monthly - daily AS other_type",
    )


def _filter_non_empty_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.array_size("records") > 0)


def detect_schema_drift(landed_df: DataFrame) -> DataFrame:
    """Count absent, null, string and non-string values per day and JSON key, and flag drift."""
    records_df = parse_files(landed_df, "variant").select(
        F.col("written_at").cast("date").alias("landed_on"),
        F.explode("records").alias("record"),
    )
    # Append a null sentinel entry to each record so the same pass also counts records per day.
    entries = F.array_append(F.map_entries("record"), F.lit(None))
    value_type = F.schema_of_variant("value")
    key_counts_df = (
        records_df.select("landed_on", F.inline(entries))
        .groupBy("landed_on", "key")
        .agg(
            F.count("*").alias("present"),
            F.count_if(or_default(value_type == "VOID", True)).alias("json_null"),
            F.count_if(value_type == "STRING").alias("text_values"),
        )
    )
    # Expand the sentinel row to all expected keys so keys absent from every record are reported.
    has_key = F.col("key").isNotNull()
    fields = F.when(has_key, F.array("key")).otherwise(F.lit(list(BRONZE_FIELDS)))
    field_counts_df = (
        key_counts_df.withColumn("field", F.explode(fields))
        .groupBy("landed_on", "field")
        .agg(
            F.max(F.when(~has_key, F.col("present"))).alias("objects"),
            *[
                F.sum(F.when(has_key, F.col(name)).otherwise(0)).alias(name)
                for name in ("present", "json_null", "text_values")
            ],
        )
    )
    counts_df = field_counts_df.select(
        "landed_on",
        "field",
        F.col("field").isin(*BRONZE_FIELDS).alias("expected"),
        (
            F.max("objects").over(Window.partitionBy("landed_on")) - F.col("present")
        ).alias("absent"),
        "json_null",
        "text_values",
        F.expr("present - json_null - text_values AS other_values"),
    )
    return counts_df.withColumn(
        "drifted", F.expr("NOT expected OR absent > 0 OR other_values > 0")
    )
