"""Tests for the large-table random forest against greedy search, bootstrap moments and MLlib."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentloom import Settings
from rentloom.models import large_forest, trees
from tests.rows import collect_by_key
from tests.test_snapshot_models import compute_greedy_tree_sse

FEATURES = ["smooth", "rare", "constant"]


@pytest.fixture
def rows(spark):
    features = "sin(id) AS smooth", "double(id % 50 > 0) AS rare", "1D AS constant"
    label = "smooth + 4 * rare + cos(7 * id) / 10 AS y"
    return spark.range(2_000).selectExpr("id", *features).selectExpr("*", label)


def test_partitions_scale_with_row_count_without_losing_accuracy(rows, monkeypatch):
    def fit_and_evaluate() -> tuple[dict[str, float], float]:
        forest = trees.fit_forest(rows, FEATURES, "y", trees=20, depth=3)
        mae_expr = F.avg(F.abs(F.col("y") - F.col(trees.PREDICTION)))
        return forest.importances(), forest.predict(rows).select(mae_expr).first()[0]

    def spy_repartition(*args):
        partitioned_df = original_repartition(*args)
        partition_sizes.append(
            [
                size
                for _, size in partitioned_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return partitioned_df

    expected_importances, expected_mae = fit_and_evaluate()
    original_repartition = large_forest._dealt
    partition_sizes = []
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(large_forest, "POINTS_PER_TASK", 200)
    monkeypatch.setattr(large_forest, "_dealt", spy_repartition)
    importances, mae = fit_and_evaluate()
    assert partition_sizes[0] == [200] * 10 and sum(partition_sizes[1]) < 2 * 32 + 10
    assert (
        importances == pytest.approx(expected_importances, abs=0.03)
        and importances["constant"] == 0
    )
    assert sum(importances.values()) == pytest.approx(1) and mae < 1.1 * expected_mae


def test_large_forest_is_independent_of_partitioning_and_row_order(
    rows, configure, monkeypatch
):
    def fit_and_predict(train_df):
        forest = large_forest.fit_large_forest(
            train_df, FEATURES, "y", Settings(), trees=3, depth=2
        )
        return collect_by_key(
            trees.TreeModel(FEATURES, forest).predict(rows), "id", trees.PREDICTION
        )

    monkeypatch.setattr(large_forest, "POINTS_PER_TASK", 700)
    expected = fit_and_predict(rows.coalesce(1))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "90",
        }
    )
    assert fit_and_predict(rows.orderBy(F.desc("id")).repartition(7)) == pytest.approx(
        expected
    )


def test_bootstrap_samples_rows_within_a_cell_independently():
    points = {
        "cell": [b"a", b"a"],
        "label": [0.0, 1.0],
        "count": [300, 100],
        "task": [0, 0],
    }
    (sampled_batch,) = large_forest._bootstrap(5_000, 42, [pa.record_batch(points)])
    sample_sizes, label_sums = np.frombuffer(sampled_batch["sums"][0].as_py()).reshape(
        2, -1
    )
    assert [sample_sizes.mean(), label_sums.mean()] == pytest.approx(
        [400, 100], rel=0.01
    )
    assert [sample_sizes.var(), label_sums.var()] == pytest.approx([400, 100], rel=0.1)


def test_trees_fit_on_cell_aggregates_match_trees_fit_on_sampled_rows(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(6, size=(60, 4), dtype=np.uint8)
    y = rng.normal(size=60)
    weights = rng.integers(3, size=(5, 60))
    sums = np.vstack([weights, weights * y]).T
    table = pa.table(
        {"cell": large_forest._pack_rows(x), "sums": large_forest._pack_rows(sums)}
    )
    splits = np.zeros((5, 8), np.intp), np.zeros((5, 8), np.uint8), np.zeros((5, 8))
    forest = large_forest.Forest([np.arange(5) + 0.5] * 4, *splits, np.zeros((5, 16)))
    for level in range(3):
        large_forest._add_level(
            forest, spark.createDataFrame(table).repartition(3), level
        )
    for tree, tree_weights in enumerate(weights):
        predicted = forest.means[tree, forest.nodes(tree, x, 3)]
        expected_sse = compute_greedy_tree_sse(
            x.repeat(tree_weights, axis=0), y.repeat(tree_weights), depth=3
        )
        assert tree_weights @ (y - predicted) ** 2 == pytest.approx(expected_sse)
