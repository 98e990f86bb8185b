"""Test temperature mixing: exponent bisection and how closely samples match the target weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom.llm import rows
from rentloom.llm.mixing import MixTarget, mix_sources, solve_exponent
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    frame,
    with_conflicting_columns,
    words_of,
)

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 16 + ["books"] * 3 + [None]
ROWS = [(n, "word " * (n % 7), SOURCES[n % 20]) for n in range(2_000)]
TARGET = MixTarget(blocks_per_source=16)


def weights_for(target: MixTarget) -> np.ndarray:
    exponent = solve_exponent(np.array([10.0, 980.0]), np.array([2.0, 1.0]), target)
    raw_weights = np.array([10, 10, 980]) ** exponent
    return raw_weights / raw_weights.sum()


def test_exponent_reaches_target_entropy_unless_limited_by_max_epochs():
    weights = weights_for(MixTarget(entropy=1.2, max_epochs=100))
    assert -weights @ np.log2(weights) == pytest.approx(1.2)
    assert weights_for(MixTarget(entropy=1.2, max_epochs=3))[0] == pytest.approx(0.03)


def test_unreachable_entropy_clamps_to_nearest_bound():
    assert weights_for(MixTarget(entropy=9, max_epochs=100)) == pytest.approx(
        [1 / 3] * 3, abs=1e-6
    )
    assert weights_for(MixTarget(entropy=0)) == pytest.approx([0.01, 0.01, 0.98])


def test_each_source_meets_token_budget_with_at_most_one_partial_epoch(spark):
    mixed_pdf = mix_sources(
        frame(spark, ROWS, SOURCED_DOCUMENT_SCHEMA), TARGET
    ).toPandas()
    total_tokens = sum(len(words_of(text)) + 1 for _, text, _ in ROWS)
    source_groups = [group for _, group in mixed_pdf.groupby("source", dropna=False)]
    assert len(source_groups) == 3 and sum(
        group.weight.iloc[0] for group in source_groups
    ) == pytest.approx(1)
    assert not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    for group in source_groups:
        assert abs(group.n_tokens.sum() - group.weight.iloc[0] * total_tokens) <= 4
        repeat_counts = group.doc_id.value_counts()
        assert repeat_counts.max() <= min(repeat_counts.min() + 1, TARGET.max_epochs)
        first_half_fraction = (
            group.n_tokens[group.position < 0.5].sum() / group.n_tokens.sum()
        )
        assert 0.49 < first_half_fraction < 0.62
    assert mixed_pdf.weight[mixed_pdf.source == "web"].iloc[0] < 0.6


def test_sampling_depends_on_seed_but_not_query_plan(spark, monkeypatch, configure):
    def collect_sample(docs_df, target=TARGET):
        return row_multiset(mix_sources(docs_df, target), "doc_id", "epoch", "position")

    docs_df = frame(spark, ROWS, SOURCED_DOCUMENT_SCHEMA)
    baseline = collect_sample(docs_df)
    assert collect_sample(docs_df, MixTarget(blocks_per_source=16, seed=1)) != baseline
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_sample(docs_df.repartition(5)) == baseline


def test_proportional_mix_keeps_each_edge_case_row_once(spark):
    edge_case_rows = [(*row, SOURCES[-(n % 3)]) for n, row in enumerate(EDGE_CASE_ROWS)]
    docs_df = with_conflicting_columns(
        frame(spark, edge_case_rows, SOURCED_DOCUMENT_SCHEMA)
    )
    mixed_df = mix_sources(docs_df, MixTarget(max_epochs=1))
    assert row_multiset(mixed_df, "doc_id", "text", "source", "draw") == row_multiset(
        docs_df, *docs_df.columns[:3], "draw"
    )
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    assert all(
        row.n_tokens == len(words_of(row.text)) + 1 for row in mixed_df.collect()
    )


def test_uses_custom_token_counts_with_minimum_of_one(spark):
    docs_df = frame(
        spark, [(1, "5", "a"), (2, None, "a"), (3, "-2", "a")], SOURCED_DOCUMENT_SCHEMA
    )
    mixed_df = mix_sources(docs_df, tokens=F.col("text").cast("int"))
    assert set(row_multiset(mixed_df, "doc_id", "n_tokens")) == {(1, 5), (2, 1), (3, 1)}


def test_empty_corpus_returns_no_rows_and_infeasible_target_raises(spark):
    assert mix_sources(frame(spark, [], SOURCED_DOCUMENT_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(size=2, max_epochs=1)
