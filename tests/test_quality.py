"""Boundary tests for quality gates, warnings and expectations. All invalid input is synthetic."""

import pytest
from pyspark.sql import functions as F

from rentloom.errors import BronzeValidationError, CleanValidationError
from rentloom.quality import expectations, gates, landed, scorecard, suites
from rentloom.sources.bronze import explode_records, parse_files
from tests import rows
from tests.rows import collect_by_key, cleaned, frame, link, record, staged, omit_keys


def parse_bronze_files(spark, **files):
    file_rows = [
        rows.make_bronze_file(name, body) | {"file_path": name}
        for name, body in files.items()
    ]
    return parse_files(frame(spark, "bronze_files", file_rows))


def batch(row_factory, size: int, num_overridden: int = 0, **overrides) -> list[dict]:
    """Build ``size`` rows, applying ``overrides`` to the first ``num_overridden``."""
    return [
        row_factory(n, **(overrides if n < num_overridden else {})) for n in range(size)
    ]


def runs(spark, table_name: str, **batches):
    run_rows = [
        row | {"run_id": run_id}
        for run_id, batch_rows in batches.items()
        for row in batch_rows
    ]
    return frame(spark, table_name, run_rows)


def test_file_validation_reports_first_failed_hard_rule(spark):
    files_df = parse_bronze_files(
        spark,
        broken="<html>",
        four=batch(record, 4, 4, prix=None),
        five=batch(record, 5, 5, titre=None, extra="x"),
        keyless=[record(0)] + [omit_keys(record(n), "lien") for n in range(7)],
        half_priced=batch(record, 10, 5, prix=" "),
        unpriced=batch(record, 10, 6, prix=""),
        courses=batch(record, 10, 6, ville=" Cours et Formations"),
        errors=batch(record, 10, 2, error="timeout"),
    )
    results = collect_by_key(landed.validate_files(files_df), "file_path")
    assert {
        name: row.failed_rule for name, row in results.items() if not row.passed
    } == {
        "broken": "unreadable",
        "four": "min_records",
        "keyless": "required_keys",
        "unpriced": "prix_fill_rate",
        "courses": "ville_fill_rate",
    }
    assert results["keyless"].lacking_keys == [2, 3, 4, 5, 6]
    assert results["errors"].error_records == 2


def test_incremental_load_relaxes_min_records_rule(spark):
    files_df = parse_bronze_files(spark, one=[record(1)])
    landed.require_valid_files(files_df, incremental=True)
    with pytest.raises(BronzeValidationError) as exc_info:
        landed.require_valid_files(files_df)
    assert exc_info.value.rule == "min_records"


def test_batch_validation_aggregates_across_files(spark):
    files_df = parse_bronze_files(
        spark, good=batch(record, 3), bad=batch(record, 4, 4, prix=None)
    )
    with pytest.raises(BronzeValidationError, match="prix_fill_rate.*with_prix=3"):
        landed.require_valid_batch(explode_records(files_df))


def test_warnings_count_all_violations_and_keep_three_examples(spark):
    prices = ["12500dh", "N/A", "sur demande", "4.500 DH", " ", "", None]
    records = [record(n // 3, prix=price) for n, price in enumerate(prices)]
    result = landed.file_warnings(parse_bronze_files(spark, only=records)).first()
    assert (result.bad_prix, result.repeated_liens, result.warnings) == (4, 2, 2)
    assert result.examples.bad_prix == prices[1:4]
    assert result.examples.repeated_liens == [link(0), link(1)]


def test_pre_cleaning_validation(spark):
    raw_df = runs(
        spark,
        "raw_annonces",
        two=batch(staged, 2),
        blank=batch(staged, 3, 3, prix=""),
        half=batch(staged, 10, 5, prix=None),
        few=batch(staged, 10, 6, prix=None),
    )
    failed_rules = collect_by_key(
        gates.validate_staged(raw_df), "run_id", "failed_rule"
    )
    assert failed_rules == {
        "two": "min_rows",
        "blank": None,
        "half": None,
        "few": "prix_fill",
    }
    with pytest.raises(CleanValidationError, match="prix_fill: run_id=few"):
        gates.require_cleanable(raw_df.filter("run_id <> 'two'"))
    with pytest.raises(CleanValidationError, match="required_columns: missing lien"):
        gates.validate_staged(raw_df.drop("lien"))


def test_post_cleaning_validation(spark):
    silver_df = runs(
        spark,
        "silver_annonces",
        min_rows=batch(cleaned, 1),
        prix_fill=batch(cleaned, 10, 2, prix=float("nan")),
        ville_fill=batch(cleaned, 10, 2, ville=" "),
        prix_positive=batch(cleaned, 10, 1, prix=0.0),
        no_duplicate_liens=batch(cleaned, 10, 2, lien=None),
        no_artefact_villes=batch(cleaned, 10, 1, ville="cours et formations"),
        just=batch(cleaned, 10, 1, prix=None, ville=None),
    )
    failed_rules = collect_by_key(
        gates.validate_cleaned(silver_df), "run_id", "failed_rule"
    )
    assert failed_rules.pop("just") is None
    assert (
        failed_rules == {name: name for name in failed_rules} and len(failed_rules) == 6
    )
    with pytest.raises(CleanValidationError, match="prix_positive"):
        gates.require_publishable(silver_df.filter("run_id = 'prix_positive'"))
    with pytest.raises(CleanValidationError, match="no_raw_surface"):
        gates.validate_cleaned(silver_df.withColumn("surface", F.lit("90")))
    with pytest.raises(CleanValidationError, match="missing surface_m2"):
        gates.validate_cleaned(silver_df.withColumnRenamed("surface_m2", "surface"))


def test_warnings_handle_missing_optional_columns(spark, cities):
    silver_df = frame(
        spark, "silver_annonces", [cleaned(1, prix_par_m2=52.5), cleaned(2)]
    )
    result = gates.cleaned_warnings(
        silver_df.drop("age_bien", "nb_chambres"), cities
    ).first()
    assert (result.warnings, result.max_deviation) == (1, 2.5)


def test_expectation_passes_at_exact_mostly_threshold(spark):
    df = spark.range(101).selectExpr("nullif(id, 100) AS v", "least(id, 99) AS k")
    suite = [
        expectations.between("v", 0, 6, mostly=0.07),
        expectations.expect_in_set("v", range(7), mostly=0.08),
        expectations.expect_not_null("v"),
        expectations.expect_unique("k"),
        expectations.expect_row_count_between(101, 101),
    ]
    results_df = expectations.evaluate(df, [], suite)
    assert collect_by_key(
        results_df, "expectation", "evaluated", "unexpected", "success"
    ) == {
        "range_v": (100, 93, True),
        "set_v": (100, 93, False),
        "not_null_v": (101, 1, False),
        "unique_k": (101, 2, False),
        "row_count": (None, None, True),
    }


def test_missing_column_fails_only_its_existence_expectation(spark, cities):
    silver_df = frame(spark, "silver_annonces", batch(cleaned, 2)).drop(
        "categorie_prix"
    )
    summary = expectations.summarise(
        suites.check_silver(silver_df, cities), ["run_id"]
    ).first()
    assert (summary.evaluated, summary.failed_names) == (25, "exists_categorie_prix")


def test_valid_rows_pass_all_scorecard_checks(spark, cities):
    silver_df = frame(spark, "silver_annonces", batch(cleaned, 3))
    assert scorecard.verdict(scorecard.score(silver_df, cities)) == (18, 18)
