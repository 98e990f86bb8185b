"""A random forest for tables where a full scan per tree level is too expensive.

Rows with identical feature bins form a cell and follow the same path through every tree. Each tree
draws its bootstrap sample at row level, then aggregates it into a sample count and a label sum per
cell. Under squared error, this aggregation leaves all splits and leaf values unchanged. The trees
are then grown level by level on the cells, whose count is bounded by the possible bin combinations.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.models.small_trees import MAX_BINS
from rentloom.operators.ordering import number_rows, with_running_total
from rentloom.settings import Settings
from rentloom.shipping import ship_package
from rentloom.sources.scratch import checkpoint

Batches = Iterator[pa.RecordBatch]

POINTS_PER_TASK = 100_000
CELLS_PER_TASK = 20_000
# Gains within this relative tolerance are treated as ties, so rounding errors cannot decide a split.
TOLERANCE = 1e-9
SPLITS = "tree int, node long, feature long, bin long, gain double, left double, right double"


@dataclass(frozen=True)
class Forest:
    """A forest stored as arrays indexed by tree and node.

    The root is node 1, and node ``n`` has children 2n and 2n + 1. A row goes to the left child if
    its bin for the split feature is at most the node's split bin.
    """

    thresholds: Sequence[np.ndarray]
    features: np.ndarray
    bins: np.ndarray
    gains: np.ndarray
    means: np.ndarray

    def nodes(self, tree: int, cells: np.ndarray, level: int) -> np.ndarray:
        """Return the node that each binned row reaches at the given tree level."""
        nodes = np.ones(len(cells), np.intp)
        row_offsets = np.arange(len(cells)) * cells.shape[1]
        for _ in range(level):
            row_bins = cells.take(row_offsets + self.features[tree].take(nodes))
            nodes = 2 * nodes + (row_bins > self.bins[tree].take(nodes))
        return nodes

    def prediction(self, features: Sequence[str]) -> Column:
        """Return a column with the mean prediction across all trees."""

        def predict(packed: pa.Array) -> pa.Array:
            encoded = packed.dictionary_encode()
            depth = self.bins.shape[1].bit_length() - 1
            cells = _unpack_rows(encoded.dictionary, np.uint8, len(features))
            predictions = (
                means[self.nodes(tree, cells, depth)]
                for tree, means in enumerate(self.means)
            )
            return pa.array(sum(predictions) / len(self.means)).take(encoded.indices)

        return F.arrow_udf(predict, "double")(_encode_bins(features, self.thresholds))

    def importances(self) -> np.ndarray:
        """Return each feature's normalised gain, averaged over trees with at least one split."""
        importances = np.zeros(len(self.thresholds))
        for features, gains in zip(self.features, self.gains):
            importances += np.bincount(features, gains, len(importances)) / (
                gains.sum() or 1
            )
        return importances / (importances.sum() or 1)


def fit_large_forest(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: Settings,
    trees: int,
    depth: int,
) -> Forest:
    """Fit a forest on rows without nulls, collecting only the thresholds and the chosen splits."""
    ship_package(rows.sparkSession)
    thresholds = compute_bin_thresholds(rows, features, F.lit(1))
    shape = (trees, 1 << depth)
    labelled = rows.select(
        _encode_bins(features, thresholds), F.col(label).cast("double").alias("label")
    )
    points = _dealt(
        labelled.groupBy("cell", "label").count(), ["cell", "label"], POINTS_PER_TASK
    )
    sampled = points.withColumn("task", F.spark_partition_id()).mapInArrow(
        partial(_bootstrap, trees, settings.seed), "cell binary, sums binary"
    )
    cells = checkpoint(_dealt(sampled, ["cell"], CELLS_PER_TASK))

    splits = np.zeros(shape, np.intp), np.zeros(shape, np.uint8), np.zeros(shape)
    forest = Forest(thresholds, *splits, np.zeros((trees, 2 << depth)))
    for level in range(depth):
        _add_level(forest, cells, level)
    return forest


def compute_bin_thresholds(
    rows: DataFrame, features: Sequence[str], weight: Column
) -> list[np.ndarray]:
    """Return each feature's thresholds as the midpoints between adjacent bins.

    Low-cardinality features get one bin per distinct value; the rest use weighted quantile bins.
    """
    values = F.posexplode(F.array(*features).cast("array<double>")).alias(
        "feature", "value"
    )
    by_value = rows.select(values, weight.alias("weight")).groupBy("feature", "value")
    counts = checkpoint(by_value.agg(F.sum("weight").alias("count")))
    feature_stats = (
        counts.groupBy("feature").agg(F.count("*"), F.sum("count")).collect()
    )
    low_cardinality = [
        feature for feature, n_distinct, _ in feature_stats if n_distinct <= MAX_BINS
    ]
    cumulative = with_running_total(
        counts, ["feature"], ["value"], F.col("count"), "through"
    )
    quantile_bin = F.floor(
        (F.col("through") - F.col("count") / 2) * MAX_BINS / feature_stats[0][2]
    )
    bin_id = F.when(F.col("feature").isin(low_cardinality), F.col("through")).otherwise(
        quantile_bin
    )
    bin_ranges = cumulative.groupBy("feature", bin_id).agg(
        F.min("value"), F.max("value")
    )
    thresholds = [[] for _ in features]
    for (feature, _, _, bin_max), (next_feature, _, next_min, _) in pairwise(
        sorted(bin_ranges.collect())
    ):
        if feature == next_feature:
            thresholds[feature].append(bin_max / 2 + next_min / 2)
    return [np.array(edges) for edges in thresholds]


def _encode_bins(features: Sequence[str], thresholds: Sequence[np.ndarray]) -> Column:
    """Encode each row's bin indices as a binary value with one byte per feature."""

    def pack_bins(*columns: pa.Array) -> pa.Array:
        bins = [
            np.searchsorted(edges, np.asarray(x))
            for edges, x in zip(thresholds, columns)
        ]
        return _pack_rows(np.column_stack(bins).astype(np.uint8))

    return F.arrow_udf(pack_bins, "binary")(*features).alias("cell")


def _dealt(rows: DataFrame, order: Sequence[str], per_task: int) -> DataFrame:
    """Repartition into deterministic, sorted partitions that do not depend on the cluster."""
    rows = checkpoint(rows)
    n_partitions = math.ceil(rows.count() / per_task)
    if n_partitions <= 1:
        return rows.repartition(1).sortWithinPartitions(*order)
    numbered = number_rows(rows, order, "place")
    partition_id = F.expr(f"int((place - 1) DIV {per_task})")
    return (
        numbered.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("place")
        .drop("place")
    )


def _bootstrap(trees: int, seed: int, batches: Batches) -> Batches:
    """Yield the bootstrap sample count and label sum for each cell and tree.

    Each row is sampled Poisson(1) times, so n identical rows are sampled Poisson(n) times in total.
    """
    rng = None
    for batch in batches:
        rng = rng or np.random.default_rng([seed % 2**64, batch["task"][0].as_py()])
        sample_counts = rng.poisson(
            np.asarray(batch["count"])[:, None], (len(batch), trees)
        )
        cell_starts = np.flatnonzero(
            np.diff(batch["cell"].dictionary_encode().indices, prepend=-1)
        )
        stats = sample_counts, sample_counts * np.asarray(batch["label"])[:, None]
        sums = np.hstack([np.add.reduceat(stat, cell_starts) for stat in stats])
        yield pa.record_batch(
            {"cell": batch["cell"].take(cell_starts), "sums": _pack_rows(sums)}
        )


def _add_level(forest: Forest, cells: DataFrame, level: int) -> None:
    widths = np.array([len(edges) + 1 for edges in forest.thresholds])

    def find_splits(histograms: pa.Table) -> pa.Table:
        return _find_best_splits(histograms, widths, level)

    sums = cells.mapInArrow(
        partial(_build_histograms, forest, widths, level), "tree int, sums binary"
    )
    best_splits = sums.groupBy("tree").applyInArrow(find_splits, SPLITS).toArrow()
    tree, node, feature, split_bin, gain, left_mean, right_mean = map(
        np.asarray, best_splits.columns
    )
    forest.features[tree, node], forest.bins[tree, node] = feature, split_bin
    forest.gains[tree, node] = gain
    forest.means[tree, 2 * node], forest.means[tree, 2 * node + 1] = (
        left_mean,
        right_mean,
    )


def _build_histograms(
    forest: Forest, widths: np.ndarray, level: int, batches: Batches
) -> Batches:
    """Yield the partition's sample counts and label sums by feature, bin and node for each tree."""
    if not (batches := list(batches)):
        return
    rows = pa.concat_batches(batches)
    n_trees = len(forest.bins)
    n_nodes = 1 << level
    cells = _unpack_rows(rows["cell"], np.uint8, len(widths))
    cell_stats = _unpack_rows(rows["sums"], float, 2 * n_trees)
    offsets = cells.T.astype(np.intp, "C") * n_nodes
    for tree in range(n_trees):
        histogram_indices = offsets + (forest.nodes(tree, cells, level) - n_nodes)
        sums = [
            np.bincount(indices, stat, n_bins * n_nodes)
            for stat in cell_stats[:, tree::n_trees].T.copy()
            for indices, n_bins in zip(histogram_indices, widths)
        ]
        packed = _pack_rows(np.concatenate(sums)[None])
        yield pa.record_batch({"tree": pa.array([tree], pa.int32()), "sums": packed})


def _find_best_splits(histograms: pa.Table, widths: np.ndarray, level: int) -> pa.Table:
    """Return the highest-gain split per node of one tree; nodes with no gain send all rows left."""
    nodes = np.arange(1 << level)
    sums = sum(np.frombuffer(packed.as_py()) for packed in histograms["sums"])
    by_feature = np.split(
        sums.reshape(2, -1, len(nodes)), np.cumsum(widths)[:-1], axis=1
    )
    cumulative = [histogram.cumsum(axis=1) for histogram in by_feature]
    left_size, left = np.concatenate(cumulative, axis=1)
    right_size, right = np.concatenate(
        [totals[:, -1:] - totals for totals in cumulative], axis=1
    )
    left = left / np.maximum(left_size, 1)
    right = right / np.maximum(right_size, 1)
    gains = (
        left_size
        * right_size
        / np.maximum(left_size + right_size, 1)
        * (left - right) ** 2
    )
    gains[np.isclose(left, right, rtol=TOLERANCE, atol=0)] = 0
    best = (gains >= gains.max(axis=0) * (1 - TOLERANCE)).argmax(axis=0)
    best = np.where(gains.any(axis=0), best, len(gains) - 1)
    feature = np.repeat(np.arange(len(widths)), widths)[best]
    return pa.table(
        {
            "tree": pa.repeat(histograms["tree"][0], len(nodes)),
            "node": nodes + len(nodes),
            "feature": feature,
            "bin": best - (np.cumsum(widths) - widths)[feature],
            "gain": gains[best, nodes],
            "left": left[best, nodes],
            "right": right[best, nodes],
        }
    )


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row as an Arrow binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def _unpack_rows(packed: pa.Array, dtype: type, n_columns: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(-1, n_columns)
