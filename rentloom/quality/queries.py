"""Predefined data quality reports for landed files, staged runs and cleaned snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rentloom.quality import expectations, gates, landed, scorecard, suites
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources import bronze
from rentloom.sources.scratch import checkpoint
from rentloom.sources.tables import read_as_stored, read_table
from rentloom.sources.workspace import Workspace


def _read_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.parse_files(bronze.read_landed_files(spark, data_dir))


def _read_snapshots_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "silver_annonces"), read_table(
        spark, data_dir, "cities"
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing JSON keys, unexpected keys and type changes in landed files, per day."""
    return landed.detect_schema_drift(bronze.read_landed_files(spark, data_dir))


def bronze_hard_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report whether each landed file can be staged, and the first hard rule it fails.

    The written report also identifies records with missing required keys. To fail a job on invalid
    files, use :func:`rentloom.quality.landed.require_valid_files`.
    """
    results_df = landed.validate_files(
        _read_parsed_files(spark, data_dir), settings
    ).drop("records")
    report_df = Workspace(spark, root=out_dir).report("bronze_verdicts", results_df)
    return report_df.drop("written_at", "lacking_keys").withColumnRenamed(
        "row_count", "records"
    )


def bronze_soft_warnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return non-blocking warnings per landed file; the written report includes examples."""
    warnings_df = landed.file_warnings(_read_parsed_files(spark, data_dir), settings)
    return (
        Workspace(spark, root=out_dir)
        .report("bronze_warnings", warnings_df)
        .drop("examples")
    )


def bronze_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate of each scraped field per landed file."""
    return landed.file_fill_rates(_read_parsed_files(spark, data_dir))


def bronze_expectations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the bronze expectation suite on each landed file and write a per-file summary."""
    records_df = bronze.explode_records(_read_parsed_files(spark, data_dir))
    results_df = checkpoint(suites.check_bronze(records_df, ["file_path"], settings))
    summary_df = expectations.summarise(results_df, ["file_path"])
    Workspace(spark, root=out_dir).report("bronze_expectations", summary_df)
    return results_df


def silver_expectations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the results of the silver expectation suite for each cleaned snapshot."""
    cleaned_df = read_as_stored(spark, data_dir, "silver_annonces")
    results_df = suites.check_silver(
        cleaned_df, read_table(spark, data_dir, "cities"), settings
    )
    return expectations.summarise(results_df, ["run_id"]).drop("evaluated")


def pre_clean_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each staged run passes pre-clean validation, with its warning counts."""
    return gates.validate_staged(
        read_as_stored(spark, data_dir, "raw_annonces"), settings
    ).select(
        "run_id",
        "row_count",
        "with_prix",
        "failed_rule",
        "passed",
        "all_null_rows",
        "bad_liens",
        "artefact_villes",
    )


def staging_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate of each field per staged run, to detect broken extraction rules."""
    return gates.staged_fill_rates(read_table(spark, data_dir, "raw_annonces"))


def post_clean_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each cleaned snapshot can be published, and the first hard rule it fails."""
    return gates.validate_cleaned(
        read_as_stored(spark, data_dir, "silver_annonces"), settings
    ).select(
        "run_id",
        "row_count",
        "with_prix",
        "with_ville",
        "non_positive",
        "duplicate_rows",
        "artefact_rows",
        "failed_rule",
        "passed",
    )


def post_clean_warnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return non-blocking warnings per cleaned snapshot and write a report of unknown labels."""
    cleaned_df, cities_df = _read_snapshots_and_cities(spark, data_dir)
    Workspace(spark, root=out_dir).report(
        "unknown_labels", gates.unknown_labels(cleaned_df, cities_df)
    )
    return gates.cleaned_warnings(cleaned_df, cities_df, settings)


def unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrecognised price types, price bands and regions in cleaned snapshots."""
    return gates.unknown_labels(*_read_snapshots_and_cities(spark, data_dir))


def ml_readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate of each modelling column per cleaned snapshot."""
    return gates.model_readiness(read_table(spark, data_dir, "silver_annonces"))


def silver_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of required and important columns across all cleaned data."""
    return scorecard.compute_completeness(
        read_table(spark, data_dir, "silver_annonces")
    )


def silver_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the scorecard on cleaned data; also report the pass count and column mismatches."""
    cleaned_df = read_as_stored(spark, data_dir, "silver_annonces")
    cities_df = read_table(spark, data_dir, "cities")
    return scorecard.report_scores(
        Workspace(spark, root=out_dir), cleaned_df, cities_df, settings
    )


def rule_offenders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cleaned row that fails a scorecard check, once per failed check."""
    cleaned_df = read_table(spark, data_dir, "silver_annonces", spread=True)
    return scorecard.find_violations(
        cleaned_df, read_table(spark, data_dir, "cities"), settings
    )
