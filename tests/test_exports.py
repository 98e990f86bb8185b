"""Read back exported files and reports and compare them with the expected contents."""

from datetime import datetime

import pandas as pd
import pytest

from rentloom.errors import JobError
from rentloom.schemas import FEATURE_FIELDS
from rentloom.sources import snapshots
from rentloom.sources.exports import read_export
from rentloom.sources.tables import read_table
from tests.comparing import QUERIES, assert_same_rows, run_sql, get_reference_sql
from tests.rows import (
    CITIES,
    collect_by_key,
    cleaned,
    read_exported_csv,
    frame,
    read_report,
    write_tables,
)

DASHBOARD_QUERIES = {
    "listings_full": "dashboard_export",
    "city_stats": "city_market_stats",
    "price_category_by_city": "category_by_city",
    "property_type_stats": "property_type_stats",
    "kpi_summary": "kpi_summary",
}
EXPORT_TIMESTAMP = "20300101_000000"


def test_dashboard_exports_share_timestamp_and_match_reference_sql(
    spark, sample_data, tmp_path
):
    QUERIES["dashboard_export"](spark, sample_data, str(tmp_path))
    export_dirs = {}
    for table, query in DASHBOARD_QUERIES.items():
        [export_dirs[table]] = tmp_path.glob(
            f"exports/dashboard/2030/01/01/{table}_{EXPORT_TIMESTAMP}*.csv"
        )
        expected = run_sql(get_reference_sql(query), sample_data)
        schema = QUERIES[query](spark, sample_data).schema
        assert list(read_exported_csv(export_dirs[table])[0]) == expected.column_names
        actual_df = read_export(spark, "csv", str(export_dirs[table]), schema)
        expected_df = spark.createDataFrame(expected, schema)
        assert_same_rows(actual_df.fillna(""), expected_df.fillna("").toArrow())

    for table, sort_column in (
        ("city_stats", "median_prix"),
        ("property_type_stats", "listings"),
    ):
        values = [
            float(row[sort_column]) for row in read_exported_csv(export_dirs[table])
        ]
        assert values == sorted(values, reverse=True)


def test_exports_feature_matrix_and_reports_imputations(spark, sample_data, tmp_path):
    matrix = QUERIES["ml_ready_export"](spark, sample_data, str(tmp_path)).drop("id")
    [export_dir] = tmp_path.glob(
        f"exports/models/2030/01/01/ml_ready_{EXPORT_TIMESTAMP}*.csv"
    )
    assert list(read_exported_csv(export_dir)[0]) == matrix.columns
    assert_same_rows(
        read_export(spark, "csv", str(export_dir), matrix.schema), matrix.toArrow()
    )

    imputations = collect_by_key(
        read_report(spark, tmp_path, "feature_fills"), "feature", "median", "nulls"
    )
    imputed_counts_df = matrix.where("has_surface = 0").groupBy("surface_m2").count()
    assert imputed_counts_df.collect() == [imputations["surface_m2"]]


def test_exports_feature_batch_as_csv_and_parquet(spark, sample_data, tmp_path):
    QUERIES["feature_store_load"](spark, sample_data, str(tmp_path))
    batch_df = read_table(spark, sample_data, "clean_annonces").select(*FEATURE_FIELDS)
    for fmt in ("csv", "parquet"):
        [export_dir] = tmp_path.glob(
            f"exports/features/2030/01/01/features_{EXPORT_TIMESTAMP}*.{fmt}"
        )
        actual_df = read_export(spark, fmt, str(export_dir), batch_df.schema)
        assert_same_rows(actual_df.fillna(""), batch_df.fillna("").toArrow())


def test_writes_auxiliary_metrics_as_reports(spark, sample_data, tmp_path):
    out = str(tmp_path)
    trimmed_df = QUERIES["quantile_trim"](spark, sample_data, out)
    stats = collect_by_key(read_report(spark, out, "trims"), "field")
    assert (
        stats["surface_m2"].remaining == trimmed_df.count()
        and stats["prix"].removed > 0
    )

    QUERIES["feature_analysis"](spark, sample_data, out)
    overview = run_sql(get_reference_sql("engineered_feature_overview"), sample_data)
    assert_same_rows(read_report(spark, out, "derived_features"), overview)

    QUERIES["bronze_exploration"](spark, sample_data, out)
    records = run_sql(get_reference_sql("read_bronze_records"), sample_data).to_pandas()
    assert read_report(spark, out, "bronze_repeats").collect() == [
        (records.lien.duplicated().sum(),)
    ]
    cities_df = read_report(spark, out, "bronze_label_counts").where("field = 'ville'")
    assert (
        collect_by_key(cities_df, "label", "listings")
        == records.ville.value_counts().to_dict()
    )


def test_scorecard_reports_result_with_missing_and_unexpected_columns(spark, tmp_path):
    data = write_tables(tmp_path, cities=CITIES)
    silver_pdf = pd.DataFrame([cleaned(1, nb_chambres=99)]).drop(
        columns=["titre", "loaded_at"]
    )
    silver_pdf.to_parquet(tmp_path / "silver_annonces.parquet", coerce_timestamps="us")
    QUERIES["silver_scorecard"](spark, data, f"{data}/out")
    report_df = read_report(spark, f"{data}/out", "scorecard_verdict")
    assert report_df.collect() == [(17, 18, ["age_bien", "titre"], ["id"])]


def test_review_uses_only_latest_snapshot_across_date_partitions(spark, tmp_path):
    data = write_tables(tmp_path, cities=CITIES)
    review = QUERIES["latest_snapshot_review"]
    with pytest.raises(JobError, match="no cleaned snapshot"):
        review(spark, data)

    latest = {"run_id": "a", "snapshot_at": datetime(2026, 11, 1)}
    rows = [
        cleaned(1),
        cleaned(2, **latest),
        cleaned(3, **latest, ville="Zed", prix=9000.0),
    ]
    snapshots.write_snapshots(frame(spark, "silver_annonces", rows), f"{data}/silver")
    actual = collect_by_key(
        review(spark, data, f"{data}/out"), "item", "run_id", "figure", "line_no"
    )
    assert (
        actual["total_listings"] == ("a", 2, None)
        and actual["price_m2_consistent"][1] == 1
    )
    assert (actual["Zed"], actual["Grandville"]) == (("a", 9000, 1), ("a", 4500, 2))
    [city_stats_dir] = tmp_path.glob("out/exports/dashboard/*/*/*/city_stats*")
    assert [row["ville"] for row in read_exported_csv(city_stats_dir)] == [
        "Zed",
        "Grandville",
    ]
