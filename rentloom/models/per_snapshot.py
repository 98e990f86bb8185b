"""Compare the baseline price models separately on each cleaned snapshot.

There are thousands of snapshots, and nearly all are tiny. Spark distributes these across tasks, a
few hundred per task, which build the feature matrices and run cross-validation in NumPy. Snapshots
too large for a single task use the same distributed models as a full table.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.models import small_trees, validation
from rentloom.models.features import LABEL
from rentloom.models.matrix import (
    FEATURES,
    build_feature_matrix,
    get_labelled_listings,
    with_ordinals,
)
from rentloom.operators.frames import union_all
from rentloom.settings import DEFAULTS, Settings
from rentloom.shipping import ship_package
from rentloom.sources.scratch import checkpoint

SCORES = (
    "run_id string, model string, method string, n_rows long, r2 double, mae_log double"
)
LEAVE_ONE_OUT = "leave_one_out"
FOLDS = "five_fold"
MIN_ROWS_FOR_FOLDS = 20
MAX_ROWS_PER_TASK = 50_000
MEAN_ROWS_PER_TASK = 10_000


def rank_by_run(snapshots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each model's cross-validation scores and rank within each run.

    Runs with fewer than twenty usable rows are scored by leave-one-out on standardised features,
    which gives no R². Runs with fewer than two are skipped.
    """
    listings = snapshots.withColumnRenamed("row_id", "id")
    feature_exprs = [
        f"double({name}) AS {name}" for name in FEATURES if name != "ville_target_enc"
    ]
    df = with_ordinals(get_labelled_listings(listings))
    df = df.selectExpr("run_id", "id", "ville", *feature_exprs, LABEL)
    run_sizes = checkpoint(df.groupBy("run_id").count())
    is_large = F.col("count") > MAX_ROWS_PER_TASK
    large_run_ids = [row.run_id for row in run_sizes.where(is_large).collect()]
    small_row_count = (
        run_sizes.where(~is_large).select(F.zeroifnull(F.sum("count"))).first()[0]
    )

    ship_package(df.sparkSession)
    # The data is small but compute-heavy, so set the partition count explicitly, not by byte size.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(small_row_count / MEAN_ROWS_PER_TASK))
    small_runs = df.where(~F.col("run_id").isin(large_run_ids)).repartition(
        n_partitions, "run_id"
    )
    scores = [small_runs.mapInPandas(partial(_score_small_runs, settings), SCORES)]
    for run_id in large_run_ids:
        matrix = build_feature_matrix(listings.where(F.col("run_id") == run_id))
        if n_rows := matrix.count():
            ranking = validation.rank_baselines(matrix, settings, constant_r2=0.0)
            metadata = {
                "run_id": F.lit(run_id),
                "method": F.lit(FOLDS),
                "n_rows": F.lit(n_rows),
            }
            scores.append(
                ranking.select("model", "r2", "mae_log").withColumns(metadata)
            )

    rank_window = Window.partitionBy("run_id").orderBy(F.desc("r2"), "mae_log", "model")
    rank_columns = {
        "mae_factor": F.expm1("mae_log"),
        "model_rank": F.row_number().over(rank_window),
    }
    return union_all(scores).withColumns(rank_columns)


def _score_small_runs(
    settings: Settings, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Score each run in a partition. Scores do not depend on which runs share the partition."""
    runs = [
        (run_id, y, *_prepare_cv_folds(x, settings))
        for run_id, x, y in _iter_run_matrices(list(batches))
    ]
    datasets = [(small_trees.bin_features(x), y, train) for _, y, _, x, train in runs]
    boosting_by_run = small_trees.fit_predict_boosted_batch(datasets)
    scores = []
    for (run_id, y, method, x, train), dataset, boosting_predictions in zip(
        runs, datasets, boosting_by_run
    ):
        predictions = {
            "median": [
                np.full(len(y), np.median(y[train_mask])) for train_mask in train
            ],
            "ridge": [
                _fit_predict_ridge(x[train_mask], y[train_mask], x)
                for train_mask in train
            ],
            "forest": small_trees.forest_predictions(*dataset, settings.seed),
            "boosting": boosting_predictions,
        }
        residuals = y - np.stack(list(predictions.values()), axis=1)
        errors = [
            error.compress(test_mask, axis=1)
            for test_mask, error in zip(~train, residuals)
        ]
        r2s = np.column_stack(
            [_r2(y[test_mask], error) for test_mask, error in zip(~train, errors)]
        )
        maes = np.column_stack([np.abs(error).mean(axis=1) for error in errors])
        for model, r2, mae in zip(predictions, r2s.mean(axis=1), maes.mean(axis=1)):
            scores.append(
                (run_id, model, method, len(y), r2 if method == FOLDS else None, mae)
            )
    if scores:
        yield pd.DataFrame(scores)


def _iter_run_matrices(
    batches: list[pd.DataFrame],
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield the id, features and labels of each run that can be scored, smallest run first."""
    if not batches:
        return
    pdf = pd.concat(batches).sort_values("id", ignore_index=True)
    pdf["run"] = pdf.run_id.factorize()[0]
    pdf["ville_target_enc"] = pdf.groupby(["run", "ville"])[LABEL].transform("median")
    features = pdf[list(FEATURES)]
    x = features.fillna(features.groupby(pdf.run).transform("median")).to_numpy(float)
    run_ids = pdf.run_id.to_numpy()
    y = pdf[LABEL].to_numpy()
    for indices in sorted(pdf.groupby("run").indices.values(), key=len):
        if len(indices) > 1 and not np.isnan(x[indices]).any():
            yield run_ids[indices[0]], x[indices], y[indices]


def _prepare_cv_folds(
    x: np.ndarray, settings: Settings
) -> tuple[str, np.ndarray, np.ndarray]:
    """Return a run's cross-validation method, preprocessed features and per-fold training masks."""
    if len(x) < MIN_ROWS_FOR_FOLDS:
        x = np.divide(
            x - x.mean(0), x.std(0), out=np.zeros_like(x), where=np.ptp(x, axis=0) > 0
        )
        return LEAVE_ONE_OUT, x, ~np.eye(len(x), dtype=bool)
    fold_sizes = [len(fold) for fold in np.array_split(x, settings.folds)]
    return FOLDS, x, ~np.eye(settings.folds, dtype=bool).repeat(fold_sizes, axis=1)


def _fit_predict_ridge(
    x: np.ndarray, y: np.ndarray, x_predict: np.ndarray
) -> np.ndarray:
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean())
    )
    return y.mean() + (x_predict - x.mean(axis=0)) @ weights


def _r2(labels: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Compute R² for each row of ``errors``."""
    if not np.ptp(labels):
        return np.zeros(len(errors))
    return 1 - np.mean(errors**2, axis=1) / labels.var()
