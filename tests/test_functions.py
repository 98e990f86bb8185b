"""Unit tests for column expressions, covering each rule's boundary values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rentloom.functions import listings, numbers, statistics, text, times
from tests.rows import NBSP, THIN_SPACE


def evaluate_column_function(spark, function, inputs, schema="a string") -> dict:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = spark.createDataFrame(rows, schema)
    outputs = df.select(function(*[F.col(name) for name in df.columns])).collect()
    return {value: output[0] for value, output in zip(inputs, outputs)}


TEXT_CASES = {
    text.strip: {f"{NBSP} a b\n{THIN_SPACE}": "a b", text.WHITE_SPACE: "", None: None},
    text.has_text: {"a": True, text.WHITE_SPACE: False, "": False, None: False},
    numbers.first_number: {
        "4 500 DH": 4500,
        f"12{THIN_SPACE}500{NBSP}DH": 12500,
        "4.500 DH": 4.5,
        "85,5 m²": 85.5,
        "85m2": 85,
        "-3": 3,
        "٧٥": 75,
        "m²": None,
        None: None,
    },
    numbers.first_count: {
        "2,9": 2,
        "0": None,
        "32767.9": 32767,
        "32768": None,
        "9" * 400: None,
    },
    numbers.all_digits: {"4 500,50 DH": "450050", "٤.5": "45", "N/A": None},
    numbers.plain_number: {" -1.5 ": -1.5, "1.": None, "85 m²": None, "1" * 19: None},
    listings.clean_district: {
        "ROUTE DE L'OASIS": "Route de L'oasis",
        f"les{NBSP} jardins  DU golf": "Les Jardins du Golf",
        " centre-VILLE ": "Centre Ville",
        "Toute la ville": "",
        None: "",
    },
    listings.floor_number: {
        "Rez de chaussée": 0,
        "3ème": 3,
        "50": 50,
        "51": None,
        "RDC": None,
    },
    listings.floor_key: {
        " 03": "3",
        "0": "0",
        "-0": "0",
        "-07": "-7",
        "+4": "4",
        "": "",
        None: "",
    },
    listings.names_a_city: {
        "Grandville": True,
        " STAGES ": False,
        NBSP: False,
        None: False,
    },
    listings.property_type: {
        "Studio dans un IMMEUBLE": "Bureau / Commercial",
        "Studio de villa": "Villa / Riad",
        "Appart": "Appartement",
        None: "Autre",
    },
    times.parse_time: {
        "2026-05-02": datetime(2026, 5, 2),
        "2026-03-08 02:30:00.5Z": datetime(2026, 3, 8, 2, 30, 0, 500_000),
        "2026-02-29": None,
        "2026-05-02T23:59:60": None,
        "2026-05-02T10:00:00+01:00": None,
        " 2026-05-02": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function_returns_expected_values(spark, function):
    assert (
        evaluate_column_function(spark, function, list(TEXT_CASES[function]))
        == TEXT_CASES[function]
    )


def test_title_case_matches_python_str_title(spark):
    names = [
        "m'zor-PLAGE",
        "el  ÉTOILE 2ème",
        "e\N{COMBINING ACUTE ACCENT}cole",
        "حيx",
        "a_b",
        "",
    ]
    assert evaluate_column_function(spark, text.title_case, names) == {
        name: name.title() for name in names
    }


def test_iso_text_matches_python_isoformat(spark):
    timestamps = [datetime(2026, 3, 8, 2, 30), datetime(2026, 1, 1, 0, 0, 0, 120_000)]
    actual = evaluate_column_function(
        spark, times.iso_text, timestamps, "a timestamp_ntz"
    )
    assert actual == {timestamp: timestamp.isoformat() for timestamp in timestamps}


def test_flags_only_monthly_rents_below_city_threshold_as_suspect(spark):
    expected = {
        (999.0, "mensuel", True): "journalier_suspect",
        (1000.0, "mensuel", True): "mensuel",
        (399.0, "mensuel", False): "journalier_suspect",
        (400.0, "mensuel", False): "mensuel",
        (300.0, "inconnu", True): "inconnu",
        (None, "mensuel", True): "mensuel",
    }
    schema = "a double, b string, c boolean"
    assert (
        evaluate_column_function(
            spark, listings.checked_price_type, list(expected), schema
        )
        == expected
    )


def test_price_bands_depend_on_price_type(spark):
    expected = {
        (2999.0, "mensuel"): "Très Bas",
        (3000.0, "mensuel"): "Bas",
        (25000.0, "mensuel"): "Luxe",
        (500.0, "journalier"): "Moyen",
        (500.0, "journalier_suspect"): "Très Bas",
        (500.0, ""): "Bas",
        (None, "mensuel"): "Inconnu",
    }
    assert (
        evaluate_column_function(
            spark, listings.price_band, list(expected), "a double, b string"
        )
        == expected
    )


def test_price_per_m2_rounds_half_to_even(spark):
    expected = {(1.0, 8.0): 0.12, (3.0, 8.0): 0.38, (1.0, 0.0): None, (None, 8.0): None}
    assert (
        evaluate_column_function(
            spark, listings.price_per_m2, list(expected), "a double, b double"
        )
        == expected
    )


def test_decimal_mean_handles_rounding_ties_and_large_values(spark):
    df = spark.createDataFrame(
        [(0.1, 1e30), (0.2, 1e30), (7.2, 4e30)], "a double, b double"
    )
    a = F.col("a")
    b = F.col("b")
    mean = statistics.decimal_mean
    actual = df.select(mean(a), mean(a, half_even=False), mean(b)).first()
    assert tuple(actual) == pytest.approx((2, 3, 2e30))


def test_undefined_statistics_are_null(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "double(id) AS x", "0.1D AS flat"
    )
    x, constant = F.col("x"), F.col("flat")
    stats_df = df.select(
        statistics.correlation(x, constant),
        statistics.correlation(x, F.when(x == 1, x)),
        statistics.sample_skewness(F.when(x < 2, x)),
        statistics.sample_skewness(constant),
    )
    assert tuple(stats_df.first()) == (None, None, None, 0)
