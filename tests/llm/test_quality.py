"""Test the quality rules and quality classifier on clean and deliberately corrupted prose."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rentloom.llm.boosting import BoostingConfig, fit_trees
from rentloom.llm.quality_classifier import (
    HashedFeatures,
    SubwordConfig,
    score_quality,
    train_classifier,
)
from rentloom.llm.quality_rules import apply_rules, fit_rules, with_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    row_multiset,
    frame,
    prose,
    with_conflicting_columns,
    words_of,
)

LABEL_SCHEMA = "doc_id long, label int"
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$ "),
]


def is_good(doc_id: int) -> bool:
    return doc_id % 4 > 0


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [(n, prose(n, 60 + n % 90)) for n in range(400)]
    rows = [
        (n, text if is_good(n) else TEXT_CORRUPTIONS[n % 3](text)) for n, text in texts
    ]
    return with_conflicting_columns(frame(spark, rows + EDGE_CASE_ROWS))


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(n, int(is_good(n))) for n in range(300)]
    return frame(
        spark,
        [*label_rows, label_rows[0], (1_000, 0), (1_001, None), (None, 1)],
        LABEL_SCHEMA,
    )


def reference_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def test_statistics_match_reference_counts(spark):
    boundary_rows = [
        (n, text) for n, text in enumerate(["a b", "c a b", "c", "a b c a b"] * 2)
    ]
    for row in with_statistics(
        frame(spark, boundary_rows + EDGE_CASE_ROWS).coalesce(1)
    ).collect():
        expected = reference_counts(row.text)
        assert {name: row[name] for name in expected} == expected


def test_trees_fit_nonlinear_boundary_and_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (4_000, 3))
    labels = (
        np.sin(5 * features[:, 0]) - np.cos(4 * features[:, 1]) + features[:, 2] ** 2
        > 0.3
    ).astype(float)
    unconstrained = fit_trees(
        features[:3_000], labels[:3_000], np.zeros(3), BoostingConfig()
    )
    assert (
        np.mean((unconstrained.predict(features[3_000:]) > 0.5) == labels[3_000:])
        > 0.94
    )

    constrained = fit_trees(features, labels, np.array([1, -1, 0]), BoostingConfig())
    for delta in ([0.1, 0, 0], [0, -0.1, 0], [0.7, -0.3, 0]):
        assert (
            constrained.predict(features + delta)
            >= constrained.predict(features) - 1e-12
        ).all()
        assert (
            unconstrained.predict(features + delta)
            < unconstrained.predict(features) - 0.1
        ).any()
    assert constrained.predict(features).std() > 0.1


def test_tree_splits_at_midpoint_between_feature_values():
    features = np.repeat([[0.0], [1.0]], 50, axis=0)
    trees = fit_trees(features, 1 - features[:, 0], np.array([-1]), BoostingConfig())
    assert (trees.predict(np.array([[0.49], [0.51]])) > 0.5).tolist() == [True, False]


def test_rules_classify_held_out_and_edge_case_documents(corpus, labels):
    stats_df = with_statistics(corpus)
    results = apply_rules(stats_df, fit_rules(stats_df, labels)).collect()
    assert len(results) == 400 + len(EDGE_CASE_ROWS) and {
        row.label for row in results
    } == {"mine"}
    assert all(row.kept == is_good(row.doc_id) for row in results[300:400])
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_classifier_scores_held_out_and_edge_case_documents(corpus, labels):
    scored = score_quality(corpus, train_classifier(corpus, labels)).collect()
    assert len(scored) == 400 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert all((row.score > 0.5) == is_good(row.doc_id) for row in scored[300:400])
    assert len({row.score for row in scored if not words_of(row.text)}) == 1
    assert scored[-1].score > 0.9


def test_scoring_and_training_use_same_features():
    config = SubwordConfig(hash_bits=10)
    features = HashedFeatures(pa.array(EDGE_CASE_TEXTS[1:]), config)
    weights = np.random.default_rng(0).normal(size=1 << config.hash_bits)
    bag_means = [
        weights[buckets] @ frequencies for buckets, frequencies in features.bags()
    ]
    np.testing.assert_allclose(features.means(weights), bag_means, atol=1e-6)
    assert HashedFeatures(pa.array(["été a"]), config).ngram_counts.tolist() == [
        4 + 3 + 2,
        2 + 1,
    ]


def test_empty_training_data_gives_neutral_scores(spark):
    empty_docs_df = frame(spark, [])
    empty_labels_df = frame(spark, [], LABEL_SCHEMA)
    single_doc_df = frame(spark, [(1, prose(1, 60))])
    trees = fit_rules(with_statistics(empty_docs_df), empty_labels_df)
    assert row_multiset(
        apply_rules(with_statistics(single_doc_df), trees), "score", "kept"
    ) == {(0.5, True): 1}
    assert apply_rules(with_statistics(empty_docs_df), trees).collect() == []

    model = train_classifier(empty_docs_df, empty_labels_df)
    assert row_multiset(
        score_quality(single_doc_df.union(frame(spark, [(1, None)])), model), "score"
    ) == {(0.5,): 2}
    assert score_quality(empty_docs_df, model).collect() == []
