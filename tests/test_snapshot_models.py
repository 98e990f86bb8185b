"""Test per-snapshot model ranking against reference loops over each snapshot's feature matrix."""

from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest

from rentloom.models import per_snapshot, queries, small_trees, sql, validation
from rentloom.models.features import LABEL
from rentloom.models.matrix import FEATURES
from rentloom.sources.tables import read_table
from tests.comparing import run_sql
from tests.rows import collect_by_key, cleaned, frame, read_report
from tests.test_models import ridge_predictions

REFERENCE_MODELS = {
    "ridge": ridge_predictions,
    "median": lambda x, y, x_test: np.median(y),
}


@pytest.fixture(scope="module")
def ranking(spark, sample_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("ranking")
    scores = queries.leave_one_out_ranking(
        spark, sample_data, str(output_dir)
    ).toPandas()
    assert (
        len(
            collect_by_key(
                read_report(spark, output_dir, "best_snapshot_models"), "run_id"
            )
        )
        == len(scores) / 4
    )
    return scores


def compute_greedy_tree_sse(x: np.ndarray, y: np.ndarray, depth: int) -> float:
    """Return the sum of squared errors of a regression tree built with greedy splits."""
    masks = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    if not depth or not masks:
        return y.var() * len(y)
    left = min(
        masks,
        key=lambda mask: compute_greedy_tree_sse(x, y[mask], 0)
        + compute_greedy_tree_sse(x, y[~mask], 0),
    )
    return sum(
        compute_greedy_tree_sse(x[mask], y[mask], depth - 1) for mask in (left, ~left)
    )


def test_batched_trees_match_individually_fitted_trees():
    rng = np.random.default_rng(0)
    x = rng.integers(6, size=(60, 4))
    y = rng.normal(size=60)
    weights = rng.integers(3, size=(5, 60))
    predictions = small_trees.fit_predict_trees(
        small_trees.bin_features(x), y, weights, depth=3
    )
    for sample_weights, predicted in zip(weights, predictions):
        expected = compute_greedy_tree_sse(
            x.repeat(sample_weights, axis=0), y.repeat(sample_weights), depth=3
        )
        assert sample_weights @ (y - predicted) ** 2 == pytest.approx(expected)


@pytest.mark.parametrize(
    "predict",
    [small_trees.boosted_predictions, partial(small_trees.forest_predictions, seed=1)],
)
def test_held_out_label_does_not_leak_into_its_prediction(predict):
    rng = np.random.default_rng(0)
    train_masks = ~np.eye(9, dtype=bool)
    bins = rng.integers(4, size=(9, 3))
    y = rng.normal(size=9)
    for row in (0, 8):
        y_perturbed = y + 100 * ~train_masks[row]
        assert (
            predict(bins, y_perturbed, train_masks)[row, row]
            == predict(bins, y, train_masks)[row, row]
        )


@pytest.mark.parametrize("method", ["leave_one_out", "five_fold"])
def test_median_and_ridge_match_reference_and_trees_beat_median(
    ranking, sample_data, method
):
    scores = ranking[ranking.method == method]
    errors = scores.groupby("model").mae_log.mean()
    assert max(errors.forest, errors.boosting) < 0.95 * errors["median"]
    for run_id, actual in list(scores.set_index("model").groupby("run_id"))[:4]:
        run_query = (
            f"SELECT *, row_id AS id FROM silver_annonces WHERE run_id = '{run_id}'"
        )
        statement = f"WITH clean_annonces AS ({run_query}) FROM ({sql.ML_READY_EXPORT}) ORDER BY id"
        matrix = run_sql(statement, sample_data).to_pandas()
        x, y = matrix[list(FEATURES)].to_numpy(), matrix[LABEL].to_numpy()
        assert set(actual.n_rows) == {len(y)} and actual.r2.isna().all() == (
            len(y) < 20
        )
        if len(y) < 20:
            x = (x - x.mean(axis=0)) / np.where(
                np.ptp(x, axis=0), x.std(axis=0), np.inf
            )
        folds = np.array_split(np.arange(len(y)), len(y) if len(y) < 20 else 5)
        for name, predict in REFERENCE_MODELS.items():
            residuals = [
                y[f] - predict(np.delete(x, f, 0), np.delete(y, f), x[f]) for f in folds
            ]
            assert actual.mae_log[name] == pytest.approx(
                np.mean([abs(r).mean() for r in residuals])
            )


def test_large_snapshot_gets_same_median_and_ridge_scores(
    spark, sample_data, ranking, monkeypatch
):
    largest = ranking[ranking.n_rows == ranking.n_rows.max()].set_index("model")
    monkeypatch.setattr(per_snapshot, "MAX_ROWS_PER_TASK", 20)
    for name, fit in validation.TREE_MODELS.items():
        monkeypatch.setitem(
            validation.TREE_MODELS, name, partial(fit, trees=1, depth=1)
        )
    snapshots = read_table(spark, sample_data, "silver_annonces")
    snapshot_df = snapshots.where(snapshots.run_id == largest.run_id.iloc[0])
    actual = collect_by_key(
        per_snapshot.rank_by_run(snapshot_df), "model", "n_rows", "r2", "mae_log"
    )
    assert len(actual) == 4
    for name in ("median", "ridge"):
        assert actual[name] == pytest.approx(
            tuple(largest.loc[name, ["n_rows", "r2", "mae_log"]])
        )


def test_degenerate_snapshots(spark):
    rows = [
        cleaned(0, run_id="single"),
        *(cleaned(n, run_id="constant") for n in range(1, 21)),
    ]
    rows += [cleaned(n, run_id="unmeasured", surface_m2=None) for n in range(30, 35)]
    actual = per_snapshot.rank_by_run(frame(spark, "silver_annonces", rows))
    assert set(collect_by_key(actual, "model_rank", "run_id", "r2").values()) == {
        ("constant", 0)
    }


def test_batched_boosting_shares_rounds_and_matches_individual_fits(monkeypatch):
    rng = np.random.default_rng(0)
    grow_spy = Mock(wraps=small_trees._grow)
    datasets = [
        (rng.integers(n, size=(n, 3)), rng.normal(size=n), ~np.eye(n, dtype=bool))
        for n in (2, 5, 9, 14)
    ]
    expected = [small_trees.boosted_predictions(*dataset) for dataset in datasets]
    monkeypatch.setattr(small_trees, "ROWS_AT_ONCE", 100)
    monkeypatch.setattr(small_trees, "_grow", grow_spy)
    actual = list(small_trees.fit_predict_boosted_batch(datasets))
    np.testing.assert_equal(actual, expected)
    assert grow_spy.call_count == 2 * 100


def test_split_search_skips_leaf_nodes(monkeypatch):
    search_spy = Mock(wraps=small_trees._best_cuts)
    monkeypatch.setattr(small_trees, "_best_cuts", search_spy)
    bins = np.arange(3)[:, None]
    y = np.array([1.0, 2.0, 9.0])
    assert small_trees.fit_predict_trees(
        bins, y, np.ones((1, 3)), depth=7
    ).tolist() == [[1, 2, 9]]
    assert [call.args[-1] for call in search_spy.call_args_list] == [1, 1]
