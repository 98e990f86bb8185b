"""Tests for cleaning step order, run isolation and outlier trimming."""

import math
from datetime import timedelta

import numpy as np
import pytest

from rentloom import Settings
from rentloom.cleaning import fields, queries, runs, trimming
from tests.rows import CITIES, CLOCK, NOON, collect_by_key, frame, link, staged


@pytest.fixture(scope="module")
def result(spark) -> runs.CleanedRuns:
    rows = [
        staged(1, nb_chambres=None, etage="RDC"),
        staged(2, nb_chambres="2", surface="800", etage="0"),
        staged(3, nb_chambres="7", surface="850", etage="0"),
        staged(4, nb_chambres="30", prix="1 287 000 DH"),
        staged(5, lien=link(2), loaded_at=NOON + timedelta(hours=1)),
        *[staged(10 + n, run_id="tiny") for n in range(2)],
        *[
            staged(20 + n, run_id="fifth", ville="gv" if n < 2 else "")
            for n in range(10)
        ],
        *[
            staged(40 + n, run_id="lossy", ville="gv" if n < 2 else "")
            for n in range(11)
        ],
        *[staged(100 + n, run_id="short", prix=str(3000 + n)) for n in range(29)],
        *[
            staged(200 + n, run_id="long", prix=str(3000 + n), surface=str(n))
            for n in range(30)
        ],
    ]
    return runs.clean_runs(
        frame(spark, "raw_annonces", rows), frame(spark, "cities", CITIES)
    )


def test_medians_include_oversize_rows_but_exclude_other_dropped_rows_and_runs(result):
    actual = collect_by_key(
        result.survivors.where("run_id = 'run'"), "id", "nb_chambres", "etage"
    )
    assert actual == {1: (4, "Non précisé"), 2: (2, "Non précisé")}


def test_failed_runs_report_failed_rule_and_produce_no_rows(result):
    failed_df = result.funnel.where("outcome <> 'passed'")
    assert collect_by_key(failed_df, "run_id", "outcome", "failed_rule") == {
        "tiny": ("failed_before", "min_rows"),
        "lossy": ("failed_after", "drop_rate"),
    }
    assert {row.run_id for row in result.survivors.collect()} == {
        "run",
        "fifth",
        "short",
        "long",
    }


def test_each_trim_requires_thirty_values_in_remaining_rows(result):
    trim_counts = collect_by_key(
        result.funnel, "run_id", "price_trimmed", "surface_trimmed"
    )
    assert (trim_counts["short"], trim_counts["long"]) == ((0, 0), (2, 0))


def test_funnel_counts_reconcile_with_staged_row_count(result):
    for run in result.funnel.collect():
        assert (
            run.duplicates + sum(run[step] for step in runs.FUNNEL_STEPS) == run.staged
        )


def test_missing_optional_staging_columns_use_defaults(spark, cities):
    raw_df = frame(spark, "raw_annonces", [staged(1, ville=" غراندفيل")])
    row = fields.to_typed_listings(
        raw_df.drop("titre", "prix_type", "scraped_at"), cities
    ).first()
    assert (row.titre, row.prix_type, row.scraped_at) == (
        "Sans titre",
        "mensuel",
        CLOCK,
    )
    assert (row.ville, row.region_label, row.verdict) == ("Grandville", "Nord", "kept")


def test_thresholds_are_configurable(spark, cities):
    raw_df = frame(spark, "raw_annonces", [staged(1)])
    typed_df = fields.to_typed_listings(raw_df, cities, Settings(max_surface=50))
    assert typed_df.first().verdict == "oversize"


def test_small_batch_is_not_trimmed(spark):
    df = spark.range(29).selectExpr("double(id) AS prix", "double(null) AS surface_m2")
    trimmed_df, report_df = trimming.trim_outliers(
        df, cutoffs=trimming.estimated_cutoffs
    )
    assert trimmed_df.count() == 29
    assert [tuple(row) for row in report_df.collect()] == [
        ("prix", 29, None, None, 0, 29),
        ("surface_m2", 0, None, None, 0, 29),
    ]


def test_approximate_cutoffs_are_within_tolerance_and_counts_exact(
    spark, sample_data, tmp_path
):
    report = collect_by_key(
        queries.approx_quantile_trim(spark, sample_data, str(tmp_path)), "field"
    )
    remaining = queries.parse_listing_numbers(spark, sample_data).toPandas()
    for field in trimming.TRIMMED_FIELDS:
        stats = report[field]
        values = np.sort(remaining[field].dropna())
        for quantile, cutoff in ((0.01, stats.cut_low), (0.99, stats.cut_high)):
            lower_bound = values[math.floor((quantile - 0.001) * len(values)) - 1]
            assert (
                lower_bound
                <= cutoff
                <= values[math.ceil((quantile + 0.001) * len(values)) - 1]
            )
        is_outlier = (remaining[field] < stats.cut_low) | (
            remaining[field] > stats.cut_high
        )
        remaining = remaining[~is_outlier]
        assert stats.value_count == len(values)
        assert (stats.removed, stats.remaining) == (is_outlier.sum(), len(remaining))
    assert spark.read.parquet(f"{tmp_path}/trimmed/*").count() == len(remaining)
