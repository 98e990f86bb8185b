"""Evaluate log-price predictions and compare baseline models using cross-validation."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.concurrency import run_concurrently
from rentloom.errors import JobError
from rentloom.functions.statistics import has_variation
from rentloom.functions.text import or_default
from rentloom.models import ridge, splits, trees
from rentloom.models.features import LABEL
from rentloom.models.matrix import FEATURES
from rentloom.models.trees import PREDICTION
from rentloom.operators.frames import alias_columns, stack_rows, union_all
from rentloom.operators.ordering import get_top_rows
from rentloom.operators.quantiles import quantiles_of_counts, value_counts
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import checkpoint

TREE_MODELS = {"boosting": trees.fit_boosting, "forest": trees.fit_forest}


def regression_metrics() -> dict[str, Column]:
    """Return aggregates for R-squared (null for constant labels) and MAE in log units and DH."""
    label = F.col(LABEL)
    prediction = F.col(PREDICTION)
    unexplained_ratio = F.try_divide(F.avg((prediction - label) ** 2), F.var_pop(label))
    return {
        "r2": F.when(has_variation(label), 1 - unexplained_ratio),
        "mae_log": F.avg(F.abs(prediction - label)),
        "mae_dh": F.avg(F.abs(F.exp(prediction) - F.exp(label))),
    }


def evaluate_on_test_set(model_name: str, scored_df: DataFrame) -> DataFrame:
    """Compute a model's regression metrics on the test set."""
    return splits.part(scored_df, splits.TEST).select(
        F.lit(model_name).alias("model"), *alias_columns(regression_metrics())
    )


def rank_baselines(
    matrix: DataFrame,
    settings: Settings = DEFAULTS,
    tree_models: Mapping[str, Callable[..., trees.TreeModel]] = TREE_MODELS,
    constant_r2: float | None = None,
) -> DataFrame:
    """Rank the median, ridge and tree models by mean R-squared across held-out folds.

    A fold with constant labels scores ``constant_r2``, or is excluded from the mean if that is
    None. In leave-one-out cross-validation, only the error metrics are therefore defined.
    """
    folded = splits.with_folds(matrix, settings.folds)
    moments = ridge.compute_moments(folded, FEATURES, LABEL, by="fold")
    if len(moments.parts) < 2:
        raise JobError("cross-validation needs rows in at least two folds")

    def fit_predict_fold(model_name: str, fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        model = tree_models[model_name](
            folded.filter(~is_held_out), FEATURES, LABEL, settings
        )
        scored_df = model.predict(folded.filter(is_held_out))
        return scored_df.select(
            "fold", LABEL, F.lit(model_name).alias("model"), PREDICTION
        )

    def compute_fold_metrics(predict: Callable[[], DataFrame]) -> DataFrame:
        return checkpoint(
            predict().groupBy("model", "fold").agg(*alias_columns(regression_metrics()))
        )

    predict_fns = [
        partial(fit_predict_fold, name, fold)
        for name in tree_models
        for fold in moments.parts
    ]
    predict_fns.append(
        partial(_predict_simple_baselines, folded, moments, settings.folds)
    )
    fold_metrics = run_concurrently(
        matrix.sparkSession, [partial(compute_fold_metrics, fn) for fn in predict_fns]
    )
    mean_metrics = (
        union_all(fold_metrics)
        .groupBy("model")
        .agg(
            F.avg(or_default("r2", constant_r2)).alias("r2"),
            F.avg("mae_log").alias("mae_log"),
        )
        .withColumn("mae_factor", F.expm1("mae_log"))
    )
    ranked_df = get_top_rows(
        mean_metrics, [F.desc("r2"), "model"], len(tree_models) + 2
    )
    return checkpoint(
        ranked_df.select(*mean_metrics.columns, F.col("place").alias("model_rank"))
    )


def _predict_simple_baselines(
    folded: DataFrame, moments: ridge.Moments, folds: int
) -> DataFrame:
    """Return out-of-fold median and ridge predictions for every row."""
    counts = splits.compute_training_counts(
        value_counts(folded, ["fold"], LABEL), [], folds
    )
    medians = quantiles_of_counts(counts, ["fold"], {"median": 0.5}).collect()

    def select_by_fold(predictions: dict[int, Column | float]) -> dict[str, Column]:
        cases = [
            F.when(F.col("fold") == fold, value) for fold, value in predictions.items()
        ]
        return {PREDICTION: F.coalesce(*cases)}

    model_predictions = {
        "ridge": select_by_fold(
            {fold: moments.fit(without=fold).prediction() for fold in moments.parts}
        ),
        "median": select_by_fold({row.fold: row.median for row in medians}),
    }
    return folded.select("fold", LABEL, stack_rows("model", model_predictions))
