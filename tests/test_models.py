"""Tests that compare linear models with NumPy and check the holdout accuracy of the other models."""

import math
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom import Settings
from rentloom.models import estimator, queries, ridge, splits, trees, validation
from rentloom.models.features import LABEL
from rentloom.models.matrix import FEATURES, build_feature_matrix
from rentloom.sources.tables import read_table
from tests.rows import collect_by_key, read_report


@pytest.fixture(scope="module")
def matrix(spark, sample_data):
    return build_feature_matrix(read_table(spark, sample_data, "clean_annonces"))


@pytest.fixture(scope="module")
def arrays(matrix) -> tuple[np.ndarray, np.ndarray]:
    pdf = matrix.orderBy("id").toPandas()
    return pdf[list(FEATURES)].to_numpy(), pdf[LABEL].to_numpy()


def ridge_predictions(x: np.ndarray, y: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """Return ridge predictions using least squares augmented with one L2 penalty row per weight."""
    n_features = x.shape[1]
    design = np.block(
        [[np.ones((len(x), 1)), x], [np.zeros((n_features, 1)), np.eye(n_features)]]
    )
    coefficients = np.linalg.lstsq(design, np.append(y, np.zeros(n_features)))[0]
    return coefficients[0] + scored @ coefficients[1:]


def compute_relative_error(split, label, predicted) -> float:
    """Return the test MAE relative to a baseline that always predicts the training median."""
    is_test = split == "test"
    median = label[split == "train"].median()
    return (predicted - label)[is_test].abs().mean() / (median - label)[
        is_test
    ].abs().mean()


def test_ridge_matches_least_squares_solution(spark, sample_data, arrays, tmp_path):
    result_pdf = (
        queries.ridge_price_model(spark, sample_data, str(tmp_path))
        .orderBy("id")
        .toPandas()
    )
    expected = ridge_predictions(*arrays, arrays[0])
    np.testing.assert_allclose(result_pdf.predicted_log, expected, atol=1e-9)
    np.testing.assert_allclose(result_pdf.predicted_prix, np.expm1(expected), rtol=1e-8)
    terms = collect_by_key(
        read_report(spark, tmp_path, "ridge_weights"), "term", "value"
    )
    weights = [terms[feature] for feature in FEATURES]
    np.testing.assert_allclose(terms["intercept"] + arrays[0] @ weights, expected)


def test_ridge_handles_constant_collinear_and_large_offset_features(spark):
    df = spark.range(50).selectExpr(
        "3D a", "1e6 + id AS b", "2D * id AS c", "sin(id) + id AS y"
    )
    model = ridge.fit_ridge(df, "abc", "y")
    values = df.toPandas().to_numpy()
    actual = [row[0] for row in df.select(model.prediction()).collect()]
    x = values[:, :3] - values[0, :3]
    np.testing.assert_allclose(actual, ridge_predictions(x, values[:, 3], x), atol=1e-7)


def test_split_is_uniform_and_scaling_uses_only_training_rows(
    spark, sample_data, arrays, tmp_path
):
    result_pdf = (
        queries.split_and_scale(spark, sample_data, str(tmp_path))
        .orderBy("id")
        .toPandas()
    )
    sizes = collect_by_key(
        read_report(spark, tmp_path, "split_sizes"), "split_name", "count"
    )
    assert sizes == result_pdf.split_name.value_counts().to_dict()
    is_test = (result_pdf.split_name == "test").to_numpy()
    for subset in (is_test, *np.array_split(is_test, 2)):
        assert abs(subset.sum() - 0.2 * len(subset)) <= 2 * math.sqrt(len(subset))
    x_train = arrays[0][~is_test]
    expected = (arrays[0] - x_train.mean(axis=0)) / x_train.std(axis=0)
    np.testing.assert_allclose(result_pdf[list(FEATURES)], expected, atol=1e-9)


def test_constant_feature_is_centred_but_not_scaled(spark):
    df = spark.range(100, numPartitions=7).selectExpr(
        "id", "if(id = 99, 2.1D, 0.1D) AS x"
    )
    scaled = collect_by_key(
        splits.standardise(df, df.where("id < 99"), ["x"]), "id", "x"
    )
    assert (scaled[0], scaled[99]) == pytest.approx((0, 2))


@pytest.mark.parametrize(
    "query", [queries.forest_price_model, queries.boosted_price_model]
)
def test_tree_models_beat_median_baseline_on_holdout(
    spark, sample_data, arrays, tmp_path, query
):
    result_pdf = query(spark, sample_data, str(tmp_path)).toPandas()
    errors = (result_pdf.predicted_log - result_pdf.log_prix)[
        result_pdf.split_name == "test"
    ].abs()
    assert read_report(
        spark, tmp_path, "model_scores"
    ).first().mae_log == pytest.approx(errors.mean())
    assert (
        len(result_pdf) == len(arrays[1])
        and np.isfinite(result_pdf.predicted_log).all()
    )
    assert (
        compute_relative_error(
            result_pdf.split_name, result_pdf.log_prix, result_pdf.predicted_log
        )
        < 0.6
    )


def test_forest_is_independent_of_partitioning_and_row_order(matrix, configure):
    def fit_and_predict(train_df):
        forest = trees.fit_forest(train_df, FEATURES, LABEL, trees=3, depth=4)
        return collect_by_key(forest.predict(matrix), "id", trees.PREDICTION)

    expected = fit_and_predict(matrix.coalesce(1))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert fit_and_predict(
        matrix.orderBy(F.desc("id")).repartition(7)
    ) == pytest.approx(expected)


def test_forest_resamples_rows_with_identical_features_individually(spark):
    df = spark.range(40).selectExpr("id", "1D AS x", "double(id * id) AS y")
    forests = [
        trees.fit_forest(df, ["x"], "y", Settings(seed=seed), trees=1)
        for seed in (1, 2)
    ]
    assert len({forest.predict(df).first().predicted_log for forest in forests}) == 2


def test_ranking_query_reports_best_model(spark, sample_data, tmp_path, monkeypatch):
    for name, fit in validation.TREE_MODELS.items():
        monkeypatch.setitem(
            validation.TREE_MODELS, name, partial(fit, trees=2, depth=2)
        )
    ranking_df = queries.baseline_model_ranking(spark, sample_data, str(tmp_path))
    assert ranking_df.columns == ["model", "r2", "mae_log", "mae_factor", "model_rank"]
    by_rank = collect_by_key(ranking_df, "model_rank")
    assert by_rank[4].model == "median"
    assert read_report(spark, tmp_path, "best_model").collect() == [by_rank[1]]


def test_aggregating_duplicate_rows_does_not_change_tree(spark):
    rows = [(0.0, 1.0)] * 8 + [(0.0, 10.0), (1.0, 4.0), (2.0, 20.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    stump = trees.fit_boosting(df, ["x"], "y", trees=1, depth=1)
    actual = collect_by_key(
        stump.predict(df.select("x").distinct()), "x", trees.PREDICTION
    )
    assert actual == pytest.approx({0: 2.2, 1: 2.2, 2: 20})


def test_boosting_trains_on_bins_for_high_cardinality_input(spark, monkeypatch):
    monkeypatch.setattr(trees, "POINTS_PER_TASK", 100)
    monkeypatch.setattr(trees, "_examples", Mock(wraps=trees._examples))
    df = spark.range(3_200).selectExpr(
        "floor(9 * sqrt(id)) / 2D AS x", "1D AS constant", "id"
    )
    df = df.selectExpr("*", "x / 10 + cos(id) AS y")
    model = trees.fit_boosting(df, ["x", "constant"], "y", trees=1, depth=2)
    assert trees._examples.call_args.args[0].count() == 32
    result_pdf = model.predict(df).toPandas()
    assert (
        list(result_pdf) == [*df.columns, trees.PREDICTION] and len(result_pdf) == 3_200
    )
    leaf_means = result_pdf.groupby(trees.PREDICTION).y.mean()
    assert len(leaf_means) == 4 and list(leaf_means) == pytest.approx(
        list(leaf_means.index)
    )
    assert (
        result_pdf.y - result_pdf[trees.PREDICTION]
    ).var() < 0.15 * result_pdf.y.var()


def test_price_category_is_among_most_important_features(spark, sample_data):
    result_pdf = queries.forest_feature_importance(spark, sample_data).toPandas()
    assert set(result_pdf.feature) == set(
        FEATURES
    ) and result_pdf.importance.sum() == pytest.approx(1)
    top_features = set(result_pdf.feature[result_pdf.importance_rank <= 3])
    assert "categorie_prix_enc" in top_features and "has_surface" not in top_features


def test_cross_validation_matches_reference_loop(matrix, arrays):
    x, y = arrays
    small_tree_models = {
        name: partial(fit, trees=5) for name, fit in validation.TREE_MODELS.items()
    }
    metrics = collect_by_key(
        validation.rank_baselines(matrix, tree_models=small_tree_models), "model"
    )
    reference_models = {
        "ridge": ridge_predictions,
        "median": lambda x, y, scored: np.median(y),
    }
    for name, predict in reference_models.items():
        scores = []
        for fold in np.array_split(np.arange(len(y)), 5):
            errors = y[fold] - predict(
                np.delete(x, fold, 0), np.delete(y, fold), x[fold]
            )
            scores.append(
                (1 - np.mean(errors**2) / y[fold].var(), np.abs(errors).mean())
            )
        assert [metrics[name].r2, metrics[name].mae_log] == pytest.approx(
            np.mean(scores, 0), abs=1e-9
        )
    assert all(
        metrics[name].mae_log < 0.6 * metrics["median"].mae_log
        for name in small_tree_models
    )
    ranked_by_r2 = sorted(metrics.values(), key=lambda row: -row.r2)
    assert [row.model_rank for row in ranked_by_r2] == [1, 2, 3, 4]


def test_leave_one_out_reports_mae_and_null_r2(matrix, arrays):
    small_df = matrix.orderBy("id").limit(6)
    y = arrays[1][:6]
    metrics = collect_by_key(
        validation.rank_baselines(small_df, Settings(folds=6), {}), "model"
    )
    expected = np.mean([abs(y[n] - np.median(np.delete(y, n))) for n in range(6)])
    assert (
        metrics["median"].mae_log == pytest.approx(expected)
        and metrics["ridge"].r2 is None
    )


def test_estimator_beats_median_baseline_without_holdout_leakage(spark, sample_data):
    result_pdf = queries.rent_estimator(spark, sample_data).orderBy("id").toPandas()
    assert (result_pdf.estimated_prix > 0).all() and (
        result_pdf.split_name == "unpriced"
    ).any()
    log_prices = np.log1p(result_pdf.prix), np.log1p(result_pdf.estimated_prix)
    assert compute_relative_error(result_pdf.split_name, *log_prices) < 0.8

    listings_df = read_table(spark, sample_data, "feature_store").drop(
        "prix_par_m2", "categorie_prix"
    )
    factor = F.when(splits.split_name() == "test", 50).otherwise(1)
    perturbed_df = estimator.estimate_rents(
        listings_df.withColumn("prix", F.col("prix") * factor)
    )
    np.testing.assert_allclose(
        perturbed_df.orderBy("id").toPandas().estimated_prix, result_pdf.estimated_prix
    )
