"""Random forests and gradient-boosted trees, trained by MLlib except for forests of large tables.

A forest draws its bootstrap samples from the rows. Boosting does not resample, so rows with equal
features are first merged into one point with their mean label and their number as weight. Under
squared error that changes no split and no leaf, and its hundreds of passes then run over the
distinct feature vectors. Where those are many, the ones in the same bins are merged too, since no
split tells them apart, and the bins then bound the work of a pass.

Neither model depends on the cluster, or on how its input is ordered and partitioned.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.errors import JobError
from rentloom.models.large_forest import (
    Forest,
    compute_bin_thresholds,
    fit_large_forest,
)
from rentloom.operators.frames import alias_columns
from rentloom.settings import DEFAULTS, Settings
from rentloom.sources.scratch import checkpoint

PREDICTION = "predicted_log"
COLUMNS = {"featuresCol": "_vector", "predictionCol": PREDICTION}

# Every tree level is a job of its own, so a task must hold enough points to be worth starting.
POINTS_PER_TASK = 100_000
# MLlib keeps a count per row and tree, and each task reads all of its own again on every level.
FOREST_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble with the names of its features, and the bins it was fitted on, if any."""

    features: Sequence[str]
    ensemble: RandomForestRegressionModel | GBTRegressionModel | Forest
    bins: Bucketizer | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the column ``predicted_log``."""
        if isinstance(self.ensemble, Forest):
            return rows.withColumn(PREDICTION, self.ensemble.prediction(self.features))
        return self.ensemble.transform(
            _with_vector(rows, self.features, self.bins)
        ).drop("_vector")

    def importances(self) -> dict[str, float]:
        """Each feature's share of the squared error that the splits remove."""
        if isinstance(self.ensemble, Forest):
            return dict(zip(self.features, self.ensemble.importances().tolist()))
        return dict(
            zip(self.features, self.ensemble.featureImportances.toArray().tolist())
        )


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: Settings = DEFAULTS,
    trees: int = 100,
    depth: int = 7,
) -> TreeModel:
    """A random forest on rows with a unique ``id``; every split may choose among all features.

    Rows that would overfill ``settings.forest_partitions`` tasks go to :func:`grow_forest`. It fits
    the same kind of forest to all of them, with its own bins and random draws.
    """
    if rows.count() > settings.forest_partitions * FOREST_ROWS_PER_TASK:
        return TreeModel(
            features, fit_large_forest(rows, features, label, settings, trees, depth)
        )
    arranged = rows.repartition(settings.forest_partitions, "id").sortWithinPartitions(
        "id"
    )
    forest = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        seed=settings.seed,
        **COLUMNS,
    )
    examples = _examples(arranged, features, F.col(label).alias("label"))
    return TreeModel(features, forest.fit(examples))


def fit_boosting(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: Settings = DEFAULTS,
    trees: int = 100,
    depth: int = 3,
    rate: float = 0.1,
) -> TreeModel:
    """Gradient-boosted trees with squared loss."""
    # A sum of decimals does not depend on the order of the rows.
    mean = F.avg(F.col(label).cast("decimal(24, 12)")).cast("double").alias("label")
    points = checkpoint(rows.groupBy(*features).agg(mean, F.count("*").alias("weight")))
    bins = _fit_bins(points, features) if points.count() > POINTS_PER_TASK else None
    if bins:
        points = checkpoint(_aggregate_by_bins(points, bins))
    tasks = max(1, math.ceil(points.count() / POINTS_PER_TASK))
    arranged = points.repartition(tasks, *features).sortWithinPartitions(*features)
    boosting = GBTRegressor(
        maxIter=trees, maxDepth=depth, stepSize=rate, seed=settings.seed, **COLUMNS
    ).setWeightCol("weight")
    return TreeModel(
        features, boosting.fit(_examples(arranged, features, "label", "weight")), bins
    )


def _fit_bins(points: DataFrame, features: Sequence[str]) -> Bucketizer:
    # Even a constant feature must have two bins; its second stays empty.
    thresholds = compute_bin_thresholds(points, features, F.col("weight"))
    edges = [
        [-math.inf, *(own.tolist() or [sys.float_info.max]), math.inf]
        for own in thresholds
    ]
    outputs = [f"_bin_{name}" for name in features]
    return Bucketizer(splitsArray=edges, inputCols=list(features), outputCols=outputs)


def _aggregate_by_bins(points: DataFrame, bins: Bucketizer) -> DataFrame:
    """One point for each combination of bins, with the bins' numbers as its features."""
    numbers = dict(zip(bins.getInputCols(), map(F.col, bins.getOutputCols())))
    total = F.sum((F.col("label") * F.col("weight")).cast("decimal(28, 12)")).cast(
        "double"
    )
    figures = {"label": total / F.sum("weight"), "weight": F.sum("weight")}
    return (
        bins.transform(points)
        .groupBy(*alias_columns(numbers))
        .agg(*alias_columns(figures))
    )


def _with_vector(
    rows: DataFrame, features: Sequence[str], bins: Bucketizer | None = None
) -> DataFrame:
    if bins:
        return _with_vector(bins.transform(rows), bins.getOutputCols()).drop(
            *bins.getOutputCols()
        )
    return rows.withColumn("_vector", array_to_vector(F.array(*features)))


def _examples(
    rows: DataFrame, features: Sequence[str], *others: Column | str
) -> DataFrame:
    examples = checkpoint(_with_vector(rows, features).select("_vector", *others))
    if examples.isEmpty():
        raise JobError("there are no rows to fit the trees on")
    return examples
