"""Predefined queries for feature tables and price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.models import (
    estimator,
    features,
    per_snapshot,
    ridge,
    splits,
    trees,
    validation,
)
from rentloom.models.features import LABEL
from rentloom.models.matrix import FEATURES, build_feature_matrix, get_labelled_listings
from rentloom.models.trees import PREDICTION
from rentloom.operators.frames import create_small_df
from rentloom.reports.scopes import filter_study_listings
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.exports import export_csv
from rentloom.sources.scratch import checkpoint
from rentloom.sources.tables import read_table
from rentloom.sources.workspace import Workspace


def _load_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_features(
        filter_study_listings(read_table(spark, data_dir, "clean_annonces"))
    )


def _load_feature_matrix(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    return build_feature_matrix(
        read_table(spark, data_dir, "clean_annonces", spread=True), workspace
    )


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive seven modelling features from each listing's price, size, rooms and title."""
    return _load_listing_features(spark, data_dir).select("id", *features.DERIVED)


def engineered_feature_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count and three example values for each derived feature."""
    return features.summarise_derived_features(_load_listing_features(spark, data_dir))


def feature_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate candidate features by completeness and correlation with the log price."""
    features_df = _load_listing_features(spark, data_dir)
    Workspace(spark, root=out_dir).report(
        "derived_features", features.summarise_derived_features(features_df)
    )
    return features.evaluate_candidate_features(features_df)


def ml_ready_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the null-free matrix of twelve features and the log price, and export it as CSV."""
    workspace = Workspace(spark, root=out_dir)
    matrix = _load_feature_matrix(spark, data_dir, workspace)
    export_csv(
        matrix.drop("id"),
        workspace.path("exports", "models"),
        "ml_ready",
        settings.clock,
    )
    return matrix


def city_target_encoding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each city's median log price, overall (fold 0) and on each fold's training rows."""
    labelled = get_labelled_listings(read_table(spark, data_dir, "clean_annonces"))
    folds_df = splits.with_folds(labelled.select("id", "ville", LABEL), settings.folds)
    return splits.compute_target_encodings(folds_df, "ville", LABEL, settings.folds)


def split_and_scale(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the matrix 80/20 and standardise its features using training set statistics only."""
    df = splits.with_split(_load_feature_matrix(spark, data_dir), settings)
    Workspace(spark, root=out_dir).report(
        "split_sizes", df.groupBy("split_name").count()
    )
    scaled = splits.standardise(df, splits.part(df, splits.TRAIN), FEATURES)
    return scaled.select("id", "split_name", *FEATURES, LABEL)


def ridge_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the ridge baseline on all listings, score them and report the model's coefficients."""
    matrix = _load_feature_matrix(spark, data_dir)
    model = ridge.fit_ridge(matrix, FEATURES, LABEL)
    terms = [("intercept", model.intercept), *model.weights.items()]
    workspace = Workspace(spark, root=out_dir)
    workspace.report_values("ridge_weights", terms, "term string, value double")
    scored = matrix.select("id", LABEL, model.prediction().alias(PREDICTION))
    return scored.withColumn("predicted_prix", F.expm1(PREDICTION))


def _train_and_score(
    model_name: str, matrix: DataFrame, out_dir: str | None, settings: Settings
) -> DataFrame:
    df = splits.with_split(matrix, settings)
    fit = validation.TREE_MODELS[model_name]
    model = fit(splits.part(df, splits.TRAIN), FEATURES, LABEL, settings)
    scored = checkpoint(model.predict(df).select("id", "split_name", LABEL, PREDICTION))
    _report_scores(model_name, scored, out_dir)
    return scored


def _report_scores(model_name: str, scored: DataFrame, out_dir: str | None) -> None:
    workspace = Workspace(scored.sparkSession, root=out_dir)
    workspace.report(
        "model_scores", validation.evaluate_on_test_set(model_name, scored)
    )


def forest_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the random forest baseline, score all listings and report test metrics."""
    return _train_and_score(
        "forest", _load_feature_matrix(spark, data_dir), out_dir, settings
    )


def boosted_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the gradient boosting baseline, score all listings and report test metrics."""
    return _train_and_score(
        "boosting", _load_feature_matrix(spark, data_dir), out_dir, settings
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the twelve features by their importance in a 200-tree random forest."""
    forest = trees.fit_forest(
        _load_feature_matrix(spark, data_dir), FEATURES, LABEL, settings, trees=200
    )
    ranked = sorted(forest.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_small_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def baseline_model_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the four baseline price models by five-fold cross-validation and report the best."""
    ranking = validation.rank_baselines(_load_feature_matrix(spark, data_dir), settings)
    Workspace(spark, root=out_dir).report(
        "best_model", ranking.filter("model_rank = 1")
    )
    return ranking


def leave_one_out_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the four baselines per cleaned snapshot, using leave-one-out for the smallest ones."""
    snapshots = read_table(spark, data_dir, "silver_annonces")
    ranking = checkpoint(per_snapshot.rank_by_run(snapshots, settings))
    Workspace(spark, root=out_dir).report(
        "best_snapshot_models", ranking.filter("model_rank = 1")
    )
    return ranking


def rent_estimator(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate rents for listings in the feature store, including those without a price."""
    listings = read_table(spark, data_dir, "feature_store", spread=True)
    scored = estimator.estimate_rents(listings, settings)
    _report_scores("rent estimator", scored, out_dir)
    return scored.drop(LABEL, PREDICTION)
