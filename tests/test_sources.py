"""Test stores, snapshots, exports and the bronze readers."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit
from zipfile import ZipFile

import pytest

from rentloom.errors import CommitConflictError, JobError
from rentloom.quality.landed import detect_schema_drift
from rentloom.quality.queries import bronze_hard_gate
from rentloom.shipping import ship_package
from rentloom.sources import bronze, exports, queries, snapshots
from rentloom.sources.scratch import shared_folder
from rentloom.sources.store import Store
from rentloom.sources.workspace import Workspace
from tests.rows import CLOCK, collect_by_key, cleaned, frame, make_bronze_file, record


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.replace("a", spark.range(1))
    with store.transaction() as txn:
        txn.replace("a", spark.range(2))
        txn.append("b", spark.range(3))
        assert store.read("a").count() == 1
        assert "b" not in store.version().tables
    assert (store.read("a").count(), store.read("b").count()) == (2, 3)
    assert store.version(1).read("a").count() == 1


def test_failed_transaction_is_not_committed(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(OSError), store.transaction() as txn:
        txn.replace("a", spark.range(1))
        raise OSError
    assert store.version().number == 0


def test_concurrent_commit_raises_conflict_for_slower_writer(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(CommitConflictError), store.transaction() as slower_txn:
        slower_txn.notes["by"] = "slower"
        with store.transaction() as faster_txn:
            faster_txn.notes["by"] = "faster"
    assert store.version().notes == {"by": "faster"}


def test_transaction_increments_latest_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for expected_version in range(1, 20):
        with store.transaction() as txn:
            assert txn.number == expected_version


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs:///shared"


def test_package_is_shipped_to_executors_once(spark):
    for _ in range(2):
        ship_package(spark)
    [archive] = [
        path for path in spark.sparkContext.listFiles if "rentloom-code" in path
    ]
    assert "rentloom/harvest/markup.py" in ZipFile(urlsplit(archive).path).namelist()


def test_snapshots_round_trip_through_csv_without_duplicates(spark, tmp_path):
    titles = [' "a", b ', "\\", '\\"', "x\r\ny\rz\n", "#شقة 🏠", "NULL"]
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 1)
    rows = [
        cleaned(n, titre=t, prix=0.1 + 0.2, scraped_at=timestamp)
        for n, t in enumerate(titles)
    ]
    later_row = cleaned(
        9, titre="", run_id="later", snapshot_at=datetime(2026, 12, 31, 23, 59)
    )
    root = str(tmp_path)
    snapshots.write_snapshots(frame(spark, "silver_annonces", rows[:3]), root)
    snapshots.write_snapshots(frame(spark, "silver_annonces", [*rows, later_row]), root)

    actual = collect_by_key(snapshots.read_snapshots(spark, root, "csv"), "row_id")
    assert [actual[n].titre for n in sorted(actual)] == [*titles, None]
    assert (actual[0].prix, actual[0].scraped_at) == (0.1 + 0.2, timestamp)
    assert actual[9].snapshot_day == date(2026, 12, 31)
    assert (
        collect_by_key(snapshots.read_snapshots(spark, root), "row_id").keys()
        == actual.keys()
    )
    assert list(
        collect_by_key(snapshots.read_latest_snapshot(spark, root), "row_id")
    ) == [9]


def test_empty_batch_writes_no_snapshot(spark, tmp_path):
    snapshots.write_snapshots(frame(spark, "silver_annonces", []), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_exports_skip_empty_tables_and_keep_earlier_files(spark, tmp_path, caplog):
    tables = {"full": spark.range(2), "void": spark.range(0)}
    for _ in range(2):
        exported = exports.export_tables(tables, str(tmp_path), CLOCK)
    assert exported["void"] == {} and "void is empty" in caplog.text
    assert len(list(tmp_path.glob("2030/01/01/full_20300101_000000*"))) == 4


def test_exports_fail_if_all_tables_are_empty_or_write_fails(spark, tmp_path):
    with pytest.raises(JobError, match="all empty"):
        exports.export_tables({"void": spark.range(0)}, str(tmp_path), CLOCK)
    (tmp_path / "taken").touch()
    with pytest.raises(Exception, match="taken"):
        exports.export_tables({"full": spark.range(1)}, str(tmp_path / "taken"), CLOCK)


def write_landing_files(root: Path, files: dict[str, str]) -> str:
    for name, body in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(body, encoding="utf-8")
    return str(root)


def test_reads_nested_directories_and_reports_malformed_files(spark, tmp_path, caplog):
    body = make_bronze_file("any", [record(1, surface=85), record(2, titre=" شقة ")])[
        "body"
    ]
    old_path = "bronze/2026/05/02/a b.json"
    new_path = "bronze/2026/11/01/z.json"
    # The latest file is intentionally truncated.
    data_dir = write_landing_files(
        tmp_path / "data",
        {old_path: body, new_path: body[:-30], "bronze/notes.txt": "x"},
    )
    output_dir = str(tmp_path / "out")

    records = queries.read_bronze_records(spark, data_dir, output_dir)
    assert collect_by_key(records, "seq", "file_path", "titre", "surface") == {
        1: (old_path, "Appartement 1", "85"),
        2: (old_path, " شقة ", "90"),
    }
    unreadable_df = Workspace(spark, root=output_dir).read_report("unreadable_files")
    assert list(collect_by_key(unreadable_df, "file_path")) == [new_path]
    assert queries.read_latest_bronze(spark, data_dir).isEmpty()
    assert f"unreadable: {new_path}" in caplog.text


def test_parser_requires_single_strict_json_array_of_objects(spark):
    # All bodies except the first two are intentionally malformed.
    bodies = ["[]", " [{}]\n"]
    bodies += ["{}", "[{}],[{}]", "[{}]]", "[{'a': 1}]", '[{"a": NaN}]', "[{},]", ""]
    files = frame(
        spark,
        "bronze_files",
        [make_bronze_file(str(n), body) for n, body in enumerate(bodies)],
    )
    parsed = bronze.parse_files(files).orderBy("file_path").collect()
    assert [row.records for row in parsed] == [[], [{}], *[None] * 7]


def test_parser_preserves_numeric_literals_and_last_value_of_duplicate_key(spark):
    numbers = ["12500000.0", "85.50", "1e3", "-0", "-1.5E-7", "7", "1" + "0" * 30]
    text = 'say \\": 1.50, ' * 5_000
    fields = "".join(f'"{n}" : {number} ,' for n, number in enumerate(numbers))
    bodies = [f'[{{"text": "{text}", {fields} "twice": 1, "twice": true}}]']
    # These are intentionally malformed; quoting their numbers must not make them valid JSON.
    bodies += [
        '[{"a": 1.5, 2: 3}]',
        '[{"a": 1.5, "b": 01}]',
        '[{"a": 1.}]',
        '[{"a": 1.5.2}]',
    ]
    files = frame(
        spark,
        "bronze_files",
        [make_bronze_file(str(n), body) for n, body in enumerate(bodies)],
    )
    parsed = bronze.parse_files(files).orderBy("file_path").collect()
    expected = {str(n): number for n, number in enumerate(numbers)}
    expected |= {"text": text.replace("\\", ""), "twice": "true"}
    assert [row.records for row in parsed] == [[expected], *[None] * 4]
    drift = collect_by_key(
        detect_schema_drift(files), "field", "absent", "other_values"
    )
    assert drift["twice"] == (0, 1) and drift["prix"] == (1, 0)


def test_empty_latest_file_is_unreadable_without_fallback_to_older_file(
    spark, tmp_path, caplog
):
    old_path = "bronze/2026/05/01/a.json"
    new_path = "bronze/2026/05/02/é +%20[1].json"
    body = make_bronze_file("any", [record(n) for n in range(5)])["body"]
    data_dir = write_landing_files(tmp_path / "my data", {old_path: body, new_path: ""})
    assert queries.read_latest_bronze(spark, data_dir).isEmpty()
    assert f"unreadable: {new_path}" in caplog.text
    failed_rules = collect_by_key(
        bronze_hard_gate(spark, data_dir), "file_path", "failed_rule"
    )
    assert failed_rules == {old_path: None, new_path: "unreadable"}

    write_landing_files(Path(data_dir), {new_path: body})
    assert {
        row.file_path for row in queries.read_latest_bronze(spark, data_dir).collect()
    } == {new_path}
    assert len(bronze.read_tree_files(spark, data_dir, [new_path]).inputFiles()) == 1
