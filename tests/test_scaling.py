"""Test scalability: efficient query plans and identical results without broadcast joins."""

import pytest

from tests.comparing import (
    QUERIES,
    assert_same_rows,
    plan_of,
    run_sql,
    get_reference_sql,
)
from tests.rows import fetch, make_bronze_file, record, staged, write_tables


@pytest.mark.parametrize(
    "name",
    [
        "parse_listing_numbers",
        "clean_districts",
        "page_attributes",
        "bronze_fill_rates",
    ],
)
def test_row_level_queries_do_not_shuffle(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        raw_annonces=[staged(1)],
        listing_pages=[fetch(1)],
        bronze_files=[make_bronze_file("one", [record(1)])],
    )
    assert "Exchange" not in plan_of(QUERIES[name](spark, data_dir))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_data):
    plan = plan_of(QUERIES["category_by_city"](spark, sample_data))
    assert "ReadSchema: struct<prix:double,ville:string,categorie_prix:string>" in plan
    assert "PushedFilters: [Or(IsNull(ville),Not(In(ville" in plan


def test_skewed_partition_is_split_when_dimension_is_not_broadcast(
    like_a_cluster, configure, tmp_path
):
    for start in range(0, 8_000, 2_000):
        facts = [
            {
                "id_localisation": 1 if n % 2 else n,
                "prix": n * 1.37,
                "prix_type": "mensuel",
            }
            for n in range(start, start + 2_000)
        ]
        write_tables(tmp_path, fact_annonce=facts)
    data_dir = write_tables(
        tmp_path, dim_localisation=[{"id_localisation": 1, "ville": "Grandville"}]
    )
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    prices = QUERIES["price_by_city"](like_a_cluster, data_dir)
    assert [row.nb_annonces for row in prices.collect()] == [4_000]
    assert "skew=true" in plan_of(prices)


@pytest.mark.parametrize(
    "name", ["cleaning_funnel", "crawl_summary", "star_load", "city_target_encoding"]
)
def test_results_match_without_broadcasts_or_ansi_mode(
    like_a_cluster, configure, sample_data, name
):
    configure({"spark.sql.ansi.enabled": "false"})
    result = QUERIES[name](like_a_cluster, sample_data)
    assert_same_rows(result, run_sql(get_reference_sql(name), sample_data))
