"""Test language model token counts, probability normalization and improvement on held-out text."""

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rentloom.llm import lm_scoring
from rentloom.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from rentloom.llm.maxent import ModelShape, tokenize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    frame,
    prose,
    with_conflicting_columns,
    words_of,
)

SMALL_TRAINING_CONFIG = TrainingConfig(
    ModelShape(16, hash_bits=12), shortlist_size=300, rounds=2, tokens_per_shard=6_000
)


def make_patterned_text(seed: int) -> str:
    """Generate "openN <random word> closeN" trigrams, in which the first token predicts the third."""
    rng = Random(seed)
    digits = rng.choices("1234", k=30)
    return " ".join(f"open{n} {prose(rng.random(), 1)} close{n}" for n in digits)


TRAINING_ROWS = [(n, make_patterned_text(n)) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(frame(spark, TRAINING_ROWS), SMALL_TRAINING_CONFIG)


def test_counts_and_base_scores_are_exact_on_and_off_shortlist(spark):
    train_rows = EDGE_CASE_ROWS[3:]
    test_rows = [*EDGE_CASE_ROWS, (7, "never seen ba")]
    trained_model = train_language_model(
        frame(spark, train_rows), replace(SMALL_TRAINING_CONFIG, tokens_per_shard=10**6)
    )
    actual = score_documents(
        with_conflicting_columns(frame(spark, test_rows)), trained_model
    ).collect()

    counts = Counter(
        token for _, text in train_rows for token in [*words_of(ascii_lower(text)), ""]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in test_rows:
        token_counts = [counts[token] for token in [*words_of(ascii_lower(text)), ""]]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                round(base_score, 4),
            )
        )
    assert Counter((*row[:3], round(row.base_score, 4)) for row in actual) == Counter(
        expected
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_next_token_probabilities_sum_to_one(model):
    counts = {bytes(token).decode(): count for token, count in model.counts.collect()}
    counts["unknown"] = 0
    tokens = tokenize(pa.array([f"open1 ba {token}" for token in counts]))
    lift = model.maxent.log10_lift(tokens, model.maxent.shortlist.ranks(tokens))
    unigram_probs = (np.array(list(counts.values())) + 1) / model.maxent.shortlist.mass
    probs = dict(zip(counts, unigram_probs * 10 ** lift[tokens.bounds[:-1] + 2]))
    assert sum(probs.values()) == pytest.approx(1, abs=1e-5)
    assert probs["close1"] > 2 * probs["close2"]


def test_held_out_score_exceeds_unigram_and_shuffled_baselines(spark, model):
    text = make_patterned_text(1_000)
    shuffled_text = " ".join(Random(0).sample(text.split(), len(text.split())))
    scores_df = score_documents(frame(spark, [(1, text), (2, shuffled_text)]), model)
    original, shuffled = sorted(scores_df.collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > original.base_score + 10
        and original.score > shuffled.score + 10
    )


def test_predicts_rare_words_from_preceding_suffixes(spark):
    def make_inflected_text(seed: int, suffixes: list[str]) -> str:
        stems = Random(seed).choices(range(400), k=60)
        return " ".join(
            f"w{stem}{suffixes[n % len(suffixes)]}" for n, stem in enumerate(stems)
        )

    suffixes = ["ir", "os", "en"]
    rows = [(n, make_inflected_text(n, [suffixes[n % 3]])) for n in range(300)]
    config = replace(
        SMALL_TRAINING_CONFIG, shortlist_size=2_000, rounds=1, tokens_per_shard=10**6
    )
    maxent_model = train_language_model(frame(spark, rows), config).maxent
    tokens = tokenize(
        pa.array([make_inflected_text(900, ["ir"]), make_inflected_text(900, suffixes)])
    )
    lift = maxent_model.log10_lift(tokens, maxent_model.shortlist.ranks(tokens))
    same_suffix_lift, alternating_suffix_lift = lift.reshape(2, -1).mean(axis=1)
    assert same_suffix_lift > 0.1 and alternating_suffix_lift < -0.5


def test_model_is_independent_of_partitioning_and_batch_size(spark, model, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    retrained_model = train_language_model(
        frame(spark, TRAINING_ROWS[::-1]).repartition(3), SMALL_TRAINING_CONFIG
    )
    np.testing.assert_array_equal(retrained_model.maxent.weights, model.maxent.weights)


def test_deeper_tree_aggregation_gives_same_mean_weights(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FAN_IN", 2)
    retrained_model = train_language_model(
        frame(spark, TRAINING_ROWS), SMALL_TRAINING_CONFIG
    )
    np.testing.assert_allclose(
        retrained_model.maxent.weights, model.maxent.weights, atol=0.01
    )


def test_training_and_scoring_handle_empty_tables(spark):
    empty_model = train_language_model(
        frame(spark, []), replace(SMALL_TRAINING_CONFIG, rounds=1)
    )
    assert tuple(score_documents(frame(spark, [(1, "a b")]), empty_model).first()) == (
        1,
        3,
        0,
        0,
        0,
    )
    assert score_documents(frame(spark, []), empty_model).collect() == []
