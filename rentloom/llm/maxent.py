"""A hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

    P(word | history) = P(class | history) * P(unit | class, history) * P(word | unit)

The most frequent words get singleton classes, and the next ones fill classes of ``width`` units.
Rare words share a unit by suffix, which is a strong signal of language and part of speech, and
split its probability in proportion to their counts. Histories also consist of units, so what is
learned from one rare word as context generalizes to all rare words with the same suffix.

Both softmax layers start from the add-one unigram model and add one hashed row of weights per
history feature. With all weights zero, the model therefore reduces to that unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rentloom.llm.batches import string_bytes
from rentloom.llm.words import (
    hash_to_bucket,
    combine_hashes,
    lag_within_text,
    hash_spans,
    hash_strings,
    split_words,
)

# Words are never empty, so the empty string can serve as the end-of-text token.
END = b""
SUFFIX_BYTES = 2
# Number of history features used to predict a unit. Trigrams are too sparse within a class to help.
FEATURES_IN_CLASS = 2
BATCH_TOKENS = 1_024
# Keeps float32 exponentials finite.
MAX_LOGIT = 30.0


@dataclass(frozen=True)
class ModelShape:
    """Weight matrix shape: ``2 ** hash_bits`` rows by ``width`` columns (a multiple of 16)."""

    width: int = 32
    hash_bits: int = 17

    def zeros(self) -> np.ndarray:
        """Return the zero-initialized weights of an untrained model."""
        return np.zeros((1 << self.hash_bits, self.width), np.float32)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens. Text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i+1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters, split each text into words and append :data:`END`."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], pa.large_binary())]
    )
    ids = np.insert(words.ids, words.bounds[1:], len(vocabulary) - 1)
    return Tokens(vocabulary, ids, words.bounds + np.arange(len(words.bounds)))


@dataclass(frozen=True)
class Shortlist:
    """The most frequent tokens and their counts in rank order, plus corpus-wide totals."""

    tokens: pa.Array
    counts: np.ndarray
    total: int
    distinct: int

    @property
    def mass(self) -> int:
        """The total count after add-one smoothing, including one for the unknown token."""
        return self.total + self.distinct + 1

    @cached_property
    def _ranks_by_hash(self) -> pd.Series:
        hashes, ranks = np.unique(hash_strings(self.tokens), return_index=True)
        return pd.Series(ranks, hashes)

    def ranks(self, tokens: Tokens) -> np.ndarray:
        """Look up each token's rank. Tokens not on the shortlist get rank ``len(self.tokens)``."""
        unlisted_rank = len(self.tokens)
        hashes = hash_strings(tokens.vocabulary)
        ranks = self._ranks_by_hash.reindex(hashes, fill_value=unlisted_rank).to_numpy(
            copy=True
        )
        hits = np.flatnonzero(ranks < unlisted_rank)
        is_collision = pc.not_equal(
            self.tokens.take(ranks[hits]), tokens.vocabulary.take(hits)
        )
        ranks[hits[np.asarray(is_collision)]] = unlisted_rank
        return ranks[tokens.ids]


@dataclass(frozen=True)
class MaxEntModel:
    """Model weights and the shortlist that defines the output units."""

    shortlist: Shortlist
    shape: ModelShape
    weights: np.ndarray

    @cached_property
    def _unit_of_rank(self) -> np.ndarray:
        """Unit id (``class * width + member``) by rank. The last class holds unlisted tokens."""
        width = self.shape.width
        n_listed = len(self.shortlist.counts)
        first_full_class = 3 * width // 8
        first_shared_class = 7 * width // 8
        singleton_units = np.arange(first_full_class) * width
        word_units = np.append(
            singleton_units,
            np.arange(first_full_class * width, first_shared_class * width),
        )
        suffix_ranks = _suffix_ranks(
            self.shortlist.tokens[len(word_units) :],
            self.shortlist.counts[len(word_units) :],
        )
        unlisted_unit = (width - 1) * width
        suffix_units = np.minimum(
            first_shared_class * width + suffix_ranks, unlisted_unit - 1
        )
        return np.concatenate([word_units[:n_listed], suffix_units, [unlisted_unit]])

    @cached_property
    def _priors(self) -> np.ndarray:
        """Unigram probabilities of the classes (row 0), then of the units within each class."""
        width = self.shape.width
        smoothed = self.shortlist.counts + 1
        masses = np.append(smoothed, self.shortlist.mass - smoothed.sum())
        unit_masses = np.bincount(self._unit_of_rank, masses, width**2).reshape(
            width, width
        )
        priors = np.vstack([unit_masses.sum(axis=1), unit_masses])
        return (priors / np.maximum(priors.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )

    @cached_property
    def _has_several_units(self) -> np.ndarray:
        return np.count_nonzero(self._priors[1:], axis=1) > 1

    def log10_lift(self, tokens: Tokens, ranks: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of each token's model probability to its unigram probability."""
        units = self._unit_of_rank[ranks]
        features = _history_features(units, tokens.bounds)
        lift = np.zeros(len(units))
        for token_indices, rows, prior_rows, targets in self._decisions(
            features, units
        ):
            scores, totals = self._scores(rows, prior_rows)
            target_probs = scores[np.arange(len(targets)), targets] / totals
            lift[token_indices] += np.log10(
                target_probs / self._priors[prior_rows, targets]
            )
        return lift

    def learn(
        self, tokens: Tokens, learning_rate: float, update_counts: np.ndarray
    ) -> None:
        """Run one pass of mini-batch gradient descent over the tokens, updating weights in place.

        ``update_counts`` tracks updates per weight row. A row's step size decays with the square
        root of its count, and a row shared within a batch moves by at most the mean gradient.
        """
        order = np.random.default_rng(len(tokens.ids)).permutation(len(tokens.ids))
        units = self._unit_of_rank[self.shortlist.ranks(tokens)]
        features = _history_features(units, tokens.bounds).take(order, axis=1)
        for _, rows, prior_rows, targets in self._decisions(features, units[order]):
            gradient, totals = self._scores(rows, prior_rows)
            gradient /= totals[:, None]
            gradient[np.arange(len(targets)), targets] -= 1

            prev_counts = update_counts.take(rows)
            np.add.at(update_counts, rows.ravel(), 1)
            steps = -1 / np.maximum(
                np.sqrt(prev_counts + 1) / learning_rate,
                update_counts.take(rows) - prev_counts,
            )
            _scatter_add(
                self.weights, rows, gradient * steps.astype(np.float32)[:, :, None]
            )

    def _decisions(self, features: np.ndarray, units: np.ndarray) -> Iterator[tuple]:
        """Yield token indices, weight rows, prior rows and targets per batch: class, then unit."""
        classes, members = np.divmod(units, self.shape.width)
        for start in range(0, len(units), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            rows = hash_to_bucket(features[:, batch], self.shape.hash_bits)
            yield batch, rows, np.zeros_like(classes[batch]), classes[batch]

            token_indices = start + np.flatnonzero(
                self._has_several_units[classes[batch]]
            )
            histories = features[:FEATURES_IN_CLASS].take(token_indices, axis=1)
            unit_features = combine_hashes(
                histories, classes[token_indices].view(np.uint64)
            )
            rows = hash_to_bucket(unit_features, self.shape.hash_bits)
            yield token_indices, rows, classes[token_indices] + 1, members[
                token_indices
            ]

    def _scores(
        self, rows: np.ndarray, prior_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the numerators and the denominator of each softmax."""
        scores = self.weights.take(rows[0], axis=0)
        for row in rows[1:]:
            scores += self.weights.take(row, axis=0)
        np.exp(scores.clip(-MAX_LOGIT, MAX_LOGIT, out=scores), out=scores)
        scores *= self._priors.take(prior_rows, axis=0)
        return scores, np.einsum("ij->i", scores)


def _scatter_add(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` to ``table[rows]``, summing duplicates. Pairing cells halves the indexing."""
    pairs = table.view(np.complex64)
    flat_indices = (rows * pairs.shape[1])[..., None] + np.arange(pairs.shape[1])
    np.add.at(pairs.ravel(), flat_indices.ravel(), updates.ravel().view(np.complex64))


def _suffix_ranks(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Return the frequency rank of each word's suffix, where 0 is the most frequent."""
    data, offsets = string_bytes(words)
    starts = np.maximum(offsets[:-1], offsets[1:] - SUFFIX_BYTES)
    _, suffix_ids = np.unique(
        hash_spans(data, starts, offsets[1:]), return_inverse=True
    )
    return np.argsort(np.argsort(-np.bincount(suffix_ids, counts), kind="stable"))[
        suffix_ids
    ]


def _history_features(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each token's bigram (lag 1), skip-gram (lag 2) and trigram (both lags) contexts."""
    lag_1 = lag_within_text((units + 1).astype(np.uint64), bounds)
    lag_2 = lag_within_text(lag_1, bounds)
    histories = [lag_1, lag_2, combine_hashes(lag_2, lag_1)]
    return np.stack(
        [combine_hashes(history, kind) for kind, history in enumerate(histories, 1)]
    )
