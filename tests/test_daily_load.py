"""CLI tests for the daily load: successful runs, rejected batches and crash recovery."""

import json

import pytest

from rentloom.cli import main
from rentloom.plans.daily import DailyLoad
from rentloom.sources import exports
from rentloom.sources.tables import read_table
from rentloom.sources.workspace import Workspace
from rentloom.warehouse import star
from tests.rows import (
    CITIES,
    make_crawl_link,
    collect_by_key,
    cleaned,
    read_exported_csv,
    fetch,
    frame,
    make_bronze_file,
    link,
    record,
    read_report,
    staged,
    write_tables,
)

LOADED_TABLES = ("clean_annonces", "fact_annonce", "feature_store", "silver_annonces")


def make_crawl_tables(crawl_id: int, ids: range) -> dict[str, list[dict]]:
    return {
        "crawl_links": [make_crawl_link(crawl_id, 1, n, link(n)) for n in ids],
        "listing_pages": [
            fetch(n, crawl_id=crawl_id, fetch_id=10 * crawl_id + n) for n in ids
        ],
    }


def read_links(spark, out: str, table: str) -> set[str]:
    return set(collect_by_key(read_table(spark, out, table), "lien"))


def test_next_load_completes_crashed_run(spark, tmp_path, monkeypatch, caplog):
    data = write_tables(tmp_path, cities=CITIES, **make_crawl_tables(1, range(1, 7)))
    out = f"{tmp_path}/out"
    command = ["load", "--data", data, "--out", out]

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(star, "upsert_table", raise_connection_error)
        main(command)
    assert len(read_links(spark, out, "raw_annonces")) == 6
    assert len(read_links(spark, out, "clean_annonces")) == 6
    assert all(table.isEmpty() for table in star.read_star(spark, out).values())

    write_tables(tmp_path, **make_crawl_tables(2, range(5, 10)))
    assert main(command) == 0
    for table in LOADED_TABLES:
        assert read_links(spark, out, table) == set(map(link, range(1, 10)))
    assert len(collect_by_key(read_table(spark, out, "silver_annonces"), "row_id")) == 9
    assert read_links(spark, out, "raw_annonces") == set()
    assert main(["resume", "--out", out]) == 1
    assert len(list((tmp_path / "out" / "bronze").rglob("*.json"))) == 2

    assert main(["expect", "silver", "--data", out]) == 0
    assert main(["expect", "bronze", "--data", out]) == 1
    assert "1 of 2 bronze batches met all expectations" in caplog.text

    save_path = f"{tmp_path}/saved"
    assert main(["query", "kpi_summary", "--data", out, "--save", save_path]) == 0
    assert (
        collect_by_key(spark.read.parquet(save_path), "metric", "metric_value")[
            "total_listings"
        ]
        == 9
    )


def test_next_load_retries_failed_export(spark, tmp_path, monkeypatch):
    data = write_tables(tmp_path, cities=CITIES, **make_crawl_tables(1, range(1, 7)))
    out = tmp_path / "out"
    command = ["load", "--data", data, "--out", str(out)]
    export_table = exports.export_table

    def fail_features_export(df, root, name, timestamp):
        if name == "features":
            raise ConnectionError
        return export_table(df, root, name, timestamp)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(exports, "export_table", fail_features_export)
        main(command)
    write_tables(tmp_path, **make_crawl_tables(2, range(7, 12)))
    assert main(command) == 0
    export_dirs = out.glob("exports/features/*/*/*/*.csv")
    exported_links = [
        row["lien"] for path in export_dirs for row in read_exported_csv(path)
    ]
    assert sorted(exported_links) == sorted(map(link, range(1, 12)))


def test_orphan_facts_block_export_and_retain_staging_until_repaired(spark, tmp_path):
    orphan = cleaned(99, id_annonce=99, id_localisation=50)
    out = tmp_path / "out"
    tables = {
        "cities": CITIES,
        "fact_annonce": [orphan],
        "clean_annonces": [cleaned(98)],
    }
    data = write_tables(tmp_path, **tables, **make_crawl_tables(1, range(1, 7)))
    assert (
        main(["query", "star_load", "--data", data, "--save", f"{tmp_path}/facts"]) == 1
    )
    assert spark.read.parquet(f"{tmp_path}/facts").count() == 2

    assert main(["load", "--data", data, "--out", str(out)]) == 1
    assert [path.name for path in out.glob("exports/*")] == ["features"]
    assert len(read_links(spark, str(out), "raw_annonces")) == 6
    assert len(read_links(spark, str(out), "fact_annonce")) == 7

    missing_dim_df = frame(
        spark, "dim_localisation", [{"id_localisation": 50, "ville": "Perdue"}]
    )
    with Workspace(spark, root=str(out)).store("star").transaction() as txn:
        txn.append("dim_localisation", missing_dim_df)
    assert main(["resume", "--out", str(out)]) == 0
    assert read_links(spark, str(out), "raw_annonces") == set() and any(
        out.glob("exports/star")
    )
    assert len(list(out.glob("exports/features/*/*/*/*.csv"))) == 1


def test_incremental_load_ingests_only_unprocessed_files(spark, tmp_path):
    data = write_tables(tmp_path, cities=CITIES)
    out = f"{tmp_path}/out"
    command = [
        "load",
        "--source",
        "bronze",
        "--through",
        "clean",
        "--data",
        data,
        "--out",
        out,
    ]
    bronze_dir = tmp_path / "bronze"
    bronze_dir.mkdir()

    def write_bronze_file(name: str, ids: range, **changes) -> None:
        (bronze_dir / f"{name}.json").write_text(
            json.dumps([record(n, **changes) for n in ids])
        )

    write_bronze_file("m", range(4))
    write_bronze_file("unpriced", range(50, 54), prix=None)
    assert main(command) == 0
    write_bronze_file("refused", range(60, 64), prix="1 DH")
    assert main(command) == 1
    write_bronze_file("a [late]", range(2, 6), prix="5 000 DH")
    assert main(command) == main(command) == 0

    prices = collect_by_key(read_table(spark, out, "clean_annonces"), "lien", "prix")
    assert prices == {link(n): 4500 if n < 2 else 5000 for n in range(6)}
    assert (
        len(collect_by_key(read_report(spark, out, "bronze_warnings"), "file_path"))
        == 4
    )
    failures = collect_by_key(
        read_report(spark, out, "failed_files"), "file_path", "failed_rule"
    )
    assert failures == {"bronze/unpriced.json": "prix_fill_rate"}
    assert (
        read_links(spark, out, "raw_annonces")
        == read_links(spark, out, "fact_annonce")
        == set()
    )
    assert (
        read_report(spark, out, "clean_findings")
        .select("run_id", "stage")
        .distinct()
        .count()
        == 5
    )


def test_run_id_cleans_only_that_run_and_unknown_id_writes_nothing(spark, tmp_path):
    rows = [staged(n, run_id="ab"[n % 2], nb_chambres=str(3 * n + 1)) for n in range(8)]
    data = write_tables(tmp_path, cities=CITIES, raw_annonces=rows)
    out = tmp_path / "out"
    command = [
        "query",
        "clean_run_warnings",
        "--data",
        data,
        "--out",
        str(out),
        "--run-id",
    ]
    assert main([*command, "c"]) == 1 and not out.exists()
    assert main([*command, "b"]) == 0
    assert read_links(spark, str(out), "clean_annonces") == set(map(link, (1, 3, 5, 7)))
    violations_df = read_report(spark, out, "clean_findings").filter("violations > 0")
    assert violations_df.collect() == [("b", "after", "bad_rooms", 4, 1, 7)]


def test_crawl_without_new_listings_fails_and_writes_no_bronze(spark, tmp_path):
    existing = [cleaned(n) for n in range(1, 4)]
    data = write_tables(
        tmp_path,
        cities=CITIES,
        clean_annonces=existing,
        **make_crawl_tables(1, range(1, 4)),
    )
    assert main(["load", "--data", data, "--out", f"{tmp_path}/out"]) == 1
    assert not (tmp_path / "out" / "bronze").exists()


def test_rejected_batch_stays_in_staging_and_leaves_stores_unchanged(
    spark, tmp_path, caplog
):
    low_price_file = make_bronze_file(
        "cheap", [record(n, prix="150 DH", prix_type="journalier") for n in range(6)]
    )
    data = write_tables(tmp_path, cities=CITIES, bronze_files=[low_price_file])
    out = f"{tmp_path}/out"
    assert main(["load", "--source", "bronze", "--data", data, "--out", out]) == 1
    assert "load failed: min_rows" in caplog.text
    assert len(read_links(spark, out, "raw_annonces")) == 6
    assert not any(read_links(spark, out, table) for table in LOADED_TABLES[:3])

    assert main(["resume", "--out", out, "--set", "min_price=100"]) == 0
    assert len(read_links(spark, out, "fact_annonce")) == 6
    assert DailyLoad(Workspace(spark, root=out)).open_run() is None


def test_exit_code_reflects_expectation_results(spark, tmp_path):
    files = [make_bronze_file("good", [record(n) for n in range(5)])]
    snapshot = [cleaned(1), cleaned(1)]
    data = write_tables(
        tmp_path, cities=CITIES, bronze_files=files, silver_annonces=snapshot
    )
    assert main(["expect", "bronze", "--data", data]) == 0
    assert main(["expect", "silver", "--data", data]) == 1


def test_invalid_data_dir_does_not_create_workspace(spark, tmp_path):
    assert (
        main(["migrate", "--data", f"{tmp_path}/none", "--out", f"{tmp_path}/out"]) == 1
    )
    assert main(["query", "kpi_summary", "--data", str(tmp_path)]) == 1
    assert not list(tmp_path.iterdir())


def test_list_command_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "price_by_city                Counts and prices per city"
        in capsys.readouterr().out
    )
