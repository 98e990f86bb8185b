"""Tests for publishing cleaned runs: scan counts and data quality findings."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from rentloom import Settings
from rentloom.cleaning import runs
from rentloom.plans import queries as jobs
from rentloom.quality import gates, rules
from rentloom.sources.snapshots import read_snapshots
from rentloom.sources.workspace import Workspace
from rentloom.warehouse import loads
from tests.rows import (
    CITIES,
    CLOCK,
    collect_by_key,
    cleaned,
    frame,
    link,
    read_report,
    staged,
    write_tables,
)

# Synthetic rows: duplicate links and IDs, a blank row, an undersized run and a run with a null ID.
EDGE_CASE_ROWS = [
    staged(1, lien=link(6), ville="COURS ET FORMATIONS"),
    staged(2, lien=None, prix=None, ville=None, surface=None),
    staged(3, lien=None, nb_chambres="25"),
    *[staged(4, lien="elsewhere", surface=None, nb_chambres="30")] * 2,
    staged(5, prix_type="annuel"),
    staged(6),
    staged(7, run_id="tiny", lien="elsewhere"),
    *[staged(n, run_id=None, lien="") for n in (8, 9, 10)],
]


@dataclass
class PublishRun:
    out: Path
    findings: DataFrame
    # Input files of each DataFrame that was written or collected
    actions: list[list[str]]

    def reads_of(self, dir_name: str) -> int:
        return sum(
            any(f"/{dir_name}/" in path for path in paths) for paths in self.actions
        )


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> PublishRun:
    base_dir = tmp_path_factory.mktemp("publishing")
    actions = []
    data_dir = write_tables(
        base_dir,
        cities=CITIES,
        raw_annonces=EDGE_CASE_ROWS,
        clean_annonces=[cleaned(50)],
    )

    def track_input_files(action):
        def wrapper(df: DataFrame):
            actions.append(df.inputFiles())
            return action(df)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(track_input_files(dataframe_cls.write.fget)),
        )
        patch.setattr(
            dataframe_cls, "collect", track_input_files(dataframe_cls.collect)
        )
        findings_df = jobs.clean_run_warnings(spark, data_dir, f"{base_dir}/out")
    return PublishRun(base_dir / "out", findings_df, actions)


def test_staging_is_read_once(published):
    assert published.reads_of("raw_annonces.parquet") == 1


def test_findings_and_fill_rates_share_one_scan_of_cleaned_rows(published):
    # The other three scans write the two snapshots and the clean store.
    assert published.reads_of("backlog_batch") == 4


def test_max_id_is_recorded_without_scanning_merged_store(spark, published):
    version = Workspace(spark, root=str(published.out)).store("clean").version()
    max_id = max(collect_by_key(version.read("clean_annonces"), "id"))
    assert max_id > 50 and version.notes[loads.HIGHEST_IDS] == {"id": max_id}
    assert published.reads_of("clean_annonces") == 0


def test_empty_batch_leaves_max_id_unchanged(spark, tmp_path):
    store = Workspace(spark, root=str(tmp_path)).store("clean")
    max_ids = []
    for batch in ([], [cleaned(1)], []):
        with store.transaction() as txn:
            loads.load_clean(txn, frame(spark, "clean_annonces", batch), ["id"])
        max_ids.append(store.version().notes[loads.HIGHEST_IDS]["id"])
    assigned_id = store.read("clean_annonces").first().id
    assert max_ids == [0, assigned_id, assigned_id]


def test_pre_cleaning_findings_include_duplicate_and_dropped_rows(published):
    actual = published.findings.filter("stage = 'before'").drop("stage").collect()
    assert sorted(map(tuple, actual), key=str) == [
        ("run", "all_null_rows", 7, 1, 2),
        ("run", "artefact_villes", 7, 1, 1),
        ("run", "bad_liens", 7, 4, 2),
        (None, "all_null_rows", 3, 0, None),
        (None, "artefact_villes", 3, 0, None),
        (None, "bad_liens", 3, 3, 8),
    ]


def test_post_cleaning_findings_list_all_rules_for_published_runs(published):
    after_df = published.findings.filter("stage = 'after'")
    passing_rules = (
        "bad_category",
        "bad_region",
        "bad_surface",
        "bad_baths",
        "bad_time",
        "bad_price_m2",
    )
    assert collect_by_key(
        after_df, "rule", "run_id", "checked", "violations", "first_id"
    ) == {
        "bad_prix_type": ("run", 4, 1, 5),
        "bad_rooms": ("run", 4, 2, 3),
        **dict.fromkeys(passing_rules, ("run", 4, 0, None)),
    }


def test_reported_fill_rates_match_published_rows(spark, published):
    fill_rates = collect_by_key(
        read_report(spark, published.out, "clean_fill_rates"), "field"
    )
    silver_df = read_snapshots(spark, f"{published.out}/silver")
    assert fill_rates == collect_by_key(gates.model_readiness(silver_df), "field")
    assert fill_rates["surface_m2"] == ("run", "surface_m2", 4, 3, 75, "low")


@pytest.mark.parametrize("key", [None, "lien"])
def test_count_conditions_also_returns_minimums(spark, key):
    raw_df = frame(spark, "raw_annonces", EDGE_CASE_ROWS)
    counts_df = rules.count_conditions(
        raw_df, ["run_id"], {}, key, least={"first": raw_df["id"]}
    )
    assert collect_by_key(counts_df, "run_id", "first") == {
        "run": 1,
        "tiny": 7,
        None: 8,
    }


def test_backlog_findings_use_latest_row_per_link(spark, cities):
    backlog = runs.clean_as_one_run(
        frame(spark, "raw_annonces", EDGE_CASE_ROWS), cities, "backlog"
    )
    before_df = backlog.findings().filter("stage = 'before'")
    assert collect_by_key(before_df, "rule", "checked", "violations", "first_id") == {
        "all_null_rows": (5, 0, None),
        "artefact_villes": (5, 0, None),
        "bad_liens": (5, 3, 3),
    }


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_snapshots_are_partitioned_by_processing_date(spark, published, file_format):
    silver_df = read_snapshots(spark, f"{published.out}/silver", file_format)
    assert collect_by_key(silver_df, "row_id", "snapshot_day") == dict.fromkeys(
        (3, 4, 5, 6), CLOCK.date()
    )


@pytest.mark.parametrize("rows", [[], [staged(n, prix="1 DH") for n in range(3)]])
def test_skips_snapshot_when_cleaned_output_is_empty(spark, tmp_path, rows):
    lenient_settings = Settings(min_clean_rows=0, min_survivor_pct=0)
    data_dir = write_tables(tmp_path, cities=CITIES, raw_annonces=rows)
    findings_df = jobs.clean_run_warnings(
        spark, data_dir, f"{tmp_path}/out", lenient_settings
    )
    assert [row.stage for row in findings_df.collect()] == ["before"] * len(rows)
    assert not (tmp_path / "out" / "silver").exists()
