"""Quality rules: two fixed checks, plus boosted trees trained on labelled documents.

The trees use only text statistics. Monotonic constraints keep them interpretable as rules: more
symbols, repetition, capitals or exclamation marks never raise a score, even with noisy labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.batches import annotate
from rentloom.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from rentloom.llm.rows import unambiguous_labels, collect_sample
from rentloom.llm.text_statistics import COUNTS, count_statistics
from rentloom.shipping import ship_package

WORSE, FREE, BETTER = -1, 0, 1
# Ratio features for the trees: (numerator, denominator, monotonic constraint).
FEATURES = (
    ("n_symbols", "n_words", WORSE),
    ("n_repeat_words", "n_words", WORSE),
    ("n_dup_lines", "n_lines", WORSE),
    ("n_top_word", "n_words", WORSE),
    ("n_capitals", "word_chars", WORSE),
    ("n_exclamations", "n_words", WORSE),
    ("n_distinct_words", "n_words", BETTER),
    ("n_digits", "word_chars", FREE),
    ("n_stops", "n_words", FREE),
    ("word_chars", "n_words", FREE),
    ("n_words", "n_lines", FREE),
)


@dataclass(frozen=True)
class RulesConfig:
    """Thresholds for the fixed checks and the model score, plus training settings."""

    min_words: int = 50
    max_repeat_pct: int = 50
    min_score: float = 0.5
    # The trees are fitted on a hash sample of at most this many labelled documents.
    max_training_rows: int = 50_000
    boosting: BoostingConfig = BoostingConfig()
    seed: int = 42


DEFAULT_RULES_CONFIG = RulesConfig()


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns from :func:`count_statistics`; all are 0 for null text."""
    return annotate(
        docs, count_statistics, ", ".join(f"{name} long" for name in COUNTS)
    )


def fit_rules(
    statistics: DataFrame, labels: DataFrame, config: RulesConfig = DEFAULT_RULES_CONFIG
) -> BoostedTrees:
    """Fit the trees on :func:`with_statistics` output and ``labels`` (``doc_id``, ``label``).

    Label 1 means good quality. Null and conflicting labels are ignored. With no labels, the trees
    score everything 0.5.
    """
    features = statistics.select("doc_id", _feature_vector().alias("features"))
    valid_labels = unambiguous_labels(labels, features)
    sample = collect_sample(
        features, valid_labels, config.max_training_rows, config.seed
    )
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    constraints = np.array([constraint for _, _, constraint in FEATURES])
    return fit_trees(
        feature_matrix, sample["label"].to_numpy(), constraints, config.boosting
    )


def apply_rules(
    statistics: DataFrame,
    trees: BoostedTrees,
    config: RulesConfig = DEFAULT_RULES_CONFIG,
) -> DataFrame:
    """Add ``base_failed``, the model ``score`` and ``kept`` to every row, including duplicates.

    A text fails the fixed checks if it is too short (including null or empty) or if too many of its
    words are in repeated windows. It is kept if it passes both and scores at least ``min_score``.
    """
    ship_package(statistics.sparkSession)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(trees.predict(_to_feature_matrix(features)))

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > config.max_repeat_pct * n_words
    failed = (n_words < config.min_words) | is_repetitive
    scored = statistics.withColumns(
        {"base_failed": failed, "score": score(_feature_vector())}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= config.min_score)
    )


def _feature_vector() -> Column:
    return F.array(
        *[F.col(numer) / F.greatest(denom, F.lit(1)) for numer, denom, _ in FEATURES]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
