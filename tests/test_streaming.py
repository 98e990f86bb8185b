"""Test that streaming results are independent of arrival order, batch size and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rentloom import Settings
from rentloom.errors import JobError
from rentloom.sources.store import Store
from rentloom.sources.tables import stream_table
from rentloom.streaming import loads, monitors, sinks
from rentloom.warehouse import star
from tests.comparing import QUERIES, assert_same_rows, run_sql, get_reference_sql
from tests.rows import (
    collect_by_key,
    cleaned,
    make_bronze_file,
    link,
    record,
    read_report,
    staged,
    write_tables,
)

STREAMED_TABLES = {
    "stream_bronze_staging": "bronze_files",
    "stream_clean_listings": "raw_annonces",
    "stream_star_load": "silver_annonces",
    "stream_city_prices": "silver_annonces",
    "stream_new_listing_urls": "crawl_links",
    "stream_daily_quality": "raw_annonces",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_handles_out_of_order_rows_and_batch_replay(
    spark, sample_data, tmp_path, monkeypatch, name
):
    for static_table in ("cities", "clean_annonces"):
        shutil.copy(Path(sample_data) / f"{static_table}.parquet", tmp_path)
    table = pq.read_table(Path(sample_data) / f"{STREAMED_TABLES[name]}.parquet")
    shuffled = table.take(random.Random(3).sample(range(len(table)), len(table)))
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    source_dir = tmp_path / f"{STREAMED_TABLES[name]}.parquet"
    source_dir.mkdir()
    commit_once = sinks.commit_once

    def fail_after_commit(*args):
        commit_once(*args)
        raise ConnectionError

    pq.write_table(shuffled[: len(table) // 3], source_dir / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Connection"
    ):
        patch.setattr(sinks, "commit_once", fail_after_commit)
        QUERIES[name](spark, data_dir, output_dir)

    pq.write_table(shuffled[len(table) // 3 :], source_dir / "second.parquet")
    assert_same_rows(
        QUERIES[name](spark, data_dir, output_dir),
        run_sql(get_reference_sql(name), sample_data),
    )


def test_keyed_table_stays_correct_and_compacted_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_PARTS", 2)
    store = Store(spark, str(tmp_path))
    table = sinks.KeyedTable("rows", "key", ["age"])
    for age in (3, 5, 1, 4):
        with store.transaction() as txn:
            batch = spark.range(2).selectExpr("nullif(id, 0) AS key", f"{age} AS age")
            table.upsert(txn, batch)
            sinks.append_log(txn, "log", batch)
    version = store.version()
    actual = {tuple(row) for row in table.read(version).collect()}
    assert actual == {(1, 5), (None, 1), (None, 3), (None, 4), (None, 5)}
    assert version.read("log").count() == 8
    assert len(version.paths("rows")) <= 2 and len(version.paths("log")) <= 2


def test_compaction_does_not_rewrite_large_base_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_PARTS", 2)
    store = Store(spark, str(tmp_path))
    table = sinks.KeyedTable("rows", "key", ["age"])
    for age, size in enumerate((20_000, 3, 2, 1)):
        with store.transaction() as txn:
            table.upsert(
                txn, spark.range(size).selectExpr("id AS key", f"{age} AS age")
            )
    base_path, delta_path = store.version().paths("rows")
    assert [base_path] == store.version(1).paths("rows") and spark.read.parquet(
        delta_path
    ).count() == 3
    age_counts = table.read(store.version()).groupBy("age").count()
    assert collect_by_key(age_counts, "age", "count") == {0: 19_997, 1: 1, 2: 1, 3: 1}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_empty_input_directory_produces_empty_table(spark, tmp_path, name):
    (tmp_path / f"{STREAMED_TABLES[name]}.parquet").mkdir()
    assert QUERIES[name](
        spark, write_tables(tmp_path, cities=[], clean_annonces=[])
    ).isEmpty()


def test_batch_size_is_configurable(spark, tmp_path):
    for row_id, price in enumerate([300.0, None, 100.0]):
        data_dir = write_tables(
            tmp_path, silver_annonces=[cleaned(row_id, lien=link(1), prix=price)]
        )
    output_dir = f"{tmp_path}/out"
    prices = QUERIES["stream_city_prices"](
        spark, data_dir, output_dir, Settings(files_per_batch=1)
    )
    assert prices.collect() == [("Grandville", "mensuel", 1, 100, 100, 100)]
    assert Store(spark, f"{output_dir}/stores/streamed_prices").version().number == 3


def test_city_prices_use_latest_versions_without_stateful_operators(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/prices")
    batches = [
        ([(5, 1, 900.0), (6, 2, 200.0), (7, 3, 400.0)], (3, 500, 200, 900)),
        ([(1, 1, 50.0), (8, 2, None), (7, 3, 400.0)], (2, 650, 400, 900)),
        ([(9, 1, 600.0), (2, 2, 70.0)], (2, 500, 400, 600)),
    ]
    for versions, expected in batches:
        rows = [
            cleaned(row_id, lien=link(n), prix=price) for row_id, n, price in versions
        ]
        data_dir = write_tables(tmp_path, silver_annonces=rows)
        query = monitors.track_city_prices(
            stream_table(spark, data_dir, "silver_annonces"), store
        )
        assert store.read(monitors.CITY_PRICES).collect() == [
            ("Grandville", "mensuel", *expected)
        ]
        assert not query.lastProgress.stateOperators


def test_rejects_store_with_price_counts_but_no_listing_versions(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/out/stores/streamed_prices")
    with store.transaction() as txn:
        txn.declare(monitors.PRICE_COUNTS, monitors.PRICE_DELTA_SCHEMA)
    data_dir = write_tables(tmp_path, silver_annonces=[cleaned(1)])
    with pytest.raises(JobError, match="new folder"):
        QUERIES["stream_city_prices"](spark, data_dir, f"{tmp_path}/out")


def test_dimension_surrogate_keys_are_stable_across_batches(spark, tmp_path):
    for city in ("Zed", "Abe"):
        data_dir = write_tables(
            tmp_path, silver_annonces=[cleaned(ord(city[0]), ville=city)]
        )
    store = Store(spark, f"{tmp_path}/star")
    snapshots = stream_table(spark, data_dir, "silver_annonces", files_per_batch=1)
    loads.stream_into_star(snapshots, store).awaitTermination()
    v1_rows, v2_rows = (
        set(store.version(n).read("dim_localisation").collect()) for n in (1, 2)
    )
    assert v1_rows < v2_rows
    star.require_integrity(loads.streamed_star(store.version()))


def test_stages_valid_landing_files_and_reports_invalid_files(spark, tmp_path):
    for file in (
        make_bronze_file("good", [record(1)]),
        make_bronze_file("bad", [record(2, prix=None)]),
    ):
        path = tmp_path / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["body"])
    (tmp_path / "bronze" / "empty.json").touch()
    QUERIES["stream_bronze_staging"](spark, str(tmp_path), f"{tmp_path}/out")
    assert read_report(spark, tmp_path / "out", "empty_files").collect() == [
        ("bronze/empty.json",)
    ]
    store = Store(spark, f"{tmp_path}/out/stores/streamed_staging")
    assert list(collect_by_key(loads.STAGED.read(store.version()), "lien")) == [link(1)]
    failed_rules = collect_by_key(
        store.read(loads.FAILED_FILES), "file_path", "failed_rule"
    )
    assert failed_rules == {"bronze/2026/05/02/bad.json": "prix_fill_rate"}


def test_dropped_rows_are_counted_by_reason(spark, cities, tmp_path):
    rows = [staged(1), staged(2, lien=None), staged(3, prix="9"), staged(4, prix="99")]
    stream_df = stream_table(
        spark, write_tables(tmp_path, raw_annonces=rows), "raw_annonces"
    )
    store = Store(spark, f"{tmp_path}/listings")
    loads.clean_listings(stream_df, cities, store).awaitTermination()
    dropped_counts = collect_by_key(
        store.read(loads.DROPPED_ROWS), "reason", "row_count"
    )
    assert dropped_counts == {"no_link": 1, "low_price": 2}
