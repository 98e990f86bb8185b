"""Test upserts, atomic star schema loads and migrations."""

import pytest
from pyspark.sql import functions as F

from rentloom.errors import IntegrityError, ValidationError
from rentloom.plans import stages
from rentloom.sources.workspace import Workspace
from rentloom.warehouse import dimensions, loads, migrations, star
from rentloom.warehouse.queries import dim_features_upsert
from tests.rows import (
    CLOCK,
    NOON,
    collect_by_key,
    cleaned,
    frame,
    link,
    staged,
    write_tables,
)


def create_workspace(spark, root, **tables) -> Workspace:
    return Workspace(spark, write_tables(root / "data", **tables), str(root / "out"))


def test_upsert_updates_all_values_preserves_ids_and_is_idempotent(spark, tmp_path):
    store = create_workspace(
        spark, tmp_path, clean_annonces=[cleaned(1), cleaned(2)]
    ).store("clean")
    changed_row = cleaned(7, lien=link(1), prix=float("nan"), titre=None)
    batch = frame(spark, "clean_annonces", [changed_row, cleaned(3)])
    states = []
    for _ in range(2):
        with store.transaction() as txn:
            loads.load_clean(txn, batch, ["id"])
        states.append(collect_by_key(store.read("clean_annonces"), "lien"))
    updated, unchanged, inserted = (states[0][link(n)] for n in (1, 2, 3))
    assert (updated.id, updated.prix, updated.titre, updated.loaded_at) == (
        1,
        None,
        None,
        CLOCK,
    )
    assert (unchanged.id, unchanged.loaded_at) == (2, NOON) and inserted.id > 2
    assert states[1] == states[0] and "outcome" not in unchanged.asDict()


@pytest.mark.parametrize(
    ("broadcast_limit", "parts"), [(10, [1, 2, 2]), (0, [1, 1, 1])]
)
def test_small_batches_avoid_full_rewrite_and_produce_same_rows(
    spark, tmp_path, monkeypatch, broadcast_limit, parts
):
    monkeypatch.setattr("rentloom.operators.upsert.MAX_BROADCAST_KEYS", broadcast_limit)
    existing_rows = [
        cleaned(1),
        cleaned(2, lien=link(1), prix=2.0),
        cleaned(3, lien=None, prix=3.0),
    ]
    store = create_workspace(spark, tmp_path, clean_annonces=existing_rows).store(
        "clean"
    )
    batches = [cleaned(4, prix=4.0), cleaned(5, prix=5.0), cleaned(4, prix=6.0)]
    outcomes = ["inserted", "inserted", "updated"]
    for row, outcome, part_count in zip(batches, outcomes, parts):
        with store.transaction() as txn:
            written_df = loads.load_clean(
                txn, frame(spark, "clean_annonces", [row]), ["id"]
            )
        changed_df = written_df.filter("outcome <> 'kept'")
        assert collect_by_key(changed_df, "lien", "outcome") == {row["lien"]: outcome}
        assert len(store.version().paths("clean_annonces")) == part_count
    rows = collect_by_key(store.read("clean_annonces"), "id", "lien", "prix")
    assert set(rows.values()) == {(link(1), 2), (None, 3), (link(4), 6), (link(5), 5)}


def test_upsert_rewrites_only_affected_file_until_small_files_are_compacted(
    like_a_cluster, tmp_path, monkeypatch
):
    spark = like_a_cluster
    existing_rows = [cleaned(n) for n in range(100)]
    store = create_workspace(
        spark, tmp_path / "a b", clean_annonces=existing_rows
    ).store("clean")

    def upsert_and_list_files(row: dict) -> set[str]:
        with store.transaction() as txn:
            loads.load_clean(txn, frame(spark, "clean_annonces", [row]), ["id"])
        return set(store.read("clean_annonces").inputFiles())

    before = upsert_and_list_files(cleaned(100))
    after = upsert_and_list_files(cleaned(7, prix=7.0))
    assert len(before) > 10 and len(before - after) == 1
    monkeypatch.setattr(loads, "MAX_SMALL_FILES", 10)
    assert len(upsert_and_list_files(cleaned(101))) <= 3
    prices = collect_by_key(store.read("clean_annonces"), "lien", "prix")
    assert prices == {link(n): 7 if n == 7 else 4500 for n in range(102)}
    assert len(collect_by_key(store.read("clean_annonces"), "id")) == 102


def test_staged_run_is_isolated_from_later_staging_loads(spark, tmp_path):
    store = Workspace(spark, root=str(tmp_path)).store("staging")
    run_rows = [staged(1), staged(2)]
    other_rows = [staged(2, prix="other"), staged(3)]
    for load, rows in ((loads.stage_run, run_rows), (loads.load_staging, other_rows)):
        with store.transaction() as txn:
            load(txn, frame(spark, "raw_annonces", rows), ["id"])
    prices = collect_by_key(loads.read_staged_run(store.version()), "lien", "prix")
    assert prices == {row["lien"]: row["prix"] for row in run_rows}


@pytest.mark.parametrize(
    ("load", "spoil", "rule"),
    [
        (loads.load_clean, lambda df: df.drop("region_label"), "required_columns"),
        (loads.load_features, lambda df: df.drop("titre"), "required_columns"),
        (loads.load_features, lambda df: df.limit(0), "not_empty"),
        (
            loads.load_features,
            lambda df: df.withColumn("prix", F.lit(float("nan"))),
            "any_price",
        ),
        (
            star.load_star,
            lambda df: df.withColumn("scraped_at", F.col("titre")),
            "readable_dates",
        ),
    ],
)
def test_invalid_batch_is_rejected_before_any_write(spark, tmp_path, load, spoil, rule):
    store = Workspace(spark, root=str(tmp_path)).store("any")
    batch = frame(spark, "clean_annonces", [cleaned(1), cleaned(2, titre="2026-05-02")])
    with pytest.raises(ValidationError) as exc_info, store.transaction() as txn:
        load(txn, spoil(batch), ["id"])
    assert exc_info.value.rule == rule
    assert not list(tmp_path.iterdir())


def test_publish_star_is_idempotent_and_writes_exports(spark, tmp_path):
    workspace = Workspace(spark, root=str(tmp_path))
    missing_values = {
        "nb_chambres": None,
        "etage": "Non précisé",
        "ville": None,
        "scraped_at": None,
    }
    listings = [cleaned(1), cleaned(2, **missing_values), cleaned(3, **missing_values)]
    batch = frame(spark, "clean_annonces", listings)
    first, second = (
        {name: set(df.collect()) for name, df in result.tables.items()}
        for result in (stages.publish_star(workspace, batch) for _ in range(2))
    )
    assert first == second
    assert [len(rows) for rows in first.values()] == [3, 2, 2, 2]
    assert spark.sql("SELECT sum(nb_annonces) FROM prix_par_ville").first()[0] == 3
    assert len(list(tmp_path.glob("exports/star/2030/01/01/annonces_full*"))) == 4


def test_existing_orphan_fact_stays_unmatched_and_blocks_exports(spark, tmp_path):
    orphan = cleaned(9, id_annonce=9, id_localisation=1)
    workspace = create_workspace(spark, tmp_path, fact_annonce=[orphan])
    tables = stages.publish_star(
        workspace, frame(spark, "clean_annonces", [cleaned(1)])
    ).tables
    assert collect_by_key(star.flatten(tables), "lien", "ville") == {
        link(9): None,
        link(1): "Grandville",
    }
    assert not (tmp_path / "out" / "exports").exists()
    with pytest.raises(IntegrityError, match=r"in dim_localisation \(1 facts\)$"):
        star.require_integrity(tables)

    daily_result = stages.publish_star(
        workspace, frame(spark, "clean_annonces", [cleaned(2)]), "a run"
    )
    assert (
        daily_result.orphans.rule == "no_orphans"
        and not (tmp_path / "out" / "exports").exists()
    )


def test_duplicate_dimension_member_keeps_both_ids_but_is_counted_once(spark, tmp_path):
    duplicates = [cleaned(n, id_caracteristiques=n) for n in (8, 5)]
    listings = [cleaned(1), cleaned(2), cleaned(3, etage="9")]
    workspace = create_workspace(
        spark, tmp_path, dim_caracteristiques=duplicates, clean_annonces=listings
    )
    members = dim_features_upsert(spark, workspace.data_dir, workspace.root)
    assert collect_by_key(members, "etage", "is_new", "listings") == {
        "3": (False, 2),
        "9": (True, 1),
    }
    assert collect_by_key(members, "etage", "id_caracteristiques")["3"] == 5
    dim_df = workspace.store("star").read("dim_caracteristiques")
    assert (
        sorted(collect_by_key(dim_df, "id_caracteristiques"))[:2] == [5, 8]
        and dim_df.count() == 3
    )


def test_dimension_with_duplicate_surrogate_keys_is_not_committed(spark, tmp_path):
    members = [{"id_caracteristiques": 1, "etage": floor} for floor in "12"]
    store = create_workspace(spark, tmp_path, dim_caracteristiques=members).store(
        "star"
    )
    keyed_df = dimensions.with_natural_keys(
        frame(spark, "clean_annonces", [cleaned(1)])
    )
    with pytest.raises(
        IntegrityError, match="repeat 1 ids"
    ), store.transaction() as txn:
        dimensions.upsert_dimension(txn, dimensions.FEATURES, keyed_df, ["id"])
    assert store.version().number == 1


def test_migrations_are_atomic_and_idempotent(spark, sample_data, tmp_path):
    store = Workspace(spark, sample_data, str(tmp_path)).store("features")
    invalid_migration = migrations.AddColumn("feature_store", "in_no_layout")
    with pytest.raises(KeyError):
        migrations.migrate(store, [*migrations.SCHEMA_CHANGES, invalid_migration])
    assert "age_bien" in store.read("feature_store").columns

    assert len(migrations.migrate(store)) == 3
    assert "age_bien" not in store.read("feature_store").columns
    assert migrations.migrate(store) == [] and store.version().number == 2
