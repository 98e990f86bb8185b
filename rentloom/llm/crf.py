"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Token features are row indices into a weight table, and sequences are slices of one flat token
array. Operations are vectorised across sequences, so Python loops over time steps, not tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rentloom.llm.batches import lengths_to_offsets, concat_ranges

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterised by ``weights[feature, tag]`` and ``transitions[tag, next tag]``.

    Every sequence is implicitly padded with an ``OUTSIDE`` token at each end.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per token and tag. ``features`` has one column per token."""
        return sum(self.weights.take(row, axis=0) for row in features)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact highest-scoring tags for the sequences delimited by ``offsets``.

        Where the ``OUTSIDE`` score leads by more than two transitions could recover, every optimal
        path uses that tag. Pruning those tokens leaves Viterbi short segments, even in long texts.
        """
        scores = self.emissions(features)
        max_incoming_gain = (self.transitions - self.transitions[:, [OUTSIDE]]).max(
            axis=0
        )
        max_outgoing_gain = (self.transitions - self.transitions[OUTSIDE]).max(axis=1)
        is_candidate = np.zeros(len(scores), bool)
        for tag in (BEGIN, INSIDE):
            is_candidate |= (
                scores[:, tag] + max_incoming_gain[tag] + max_outgoing_gain[tag]
                >= scores[:, OUTSIDE]
            )

        tokens = np.flatnonzero(is_candidate)
        is_segment_start = (np.diff(tokens, prepend=-2) > 1) | np.isin(tokens, offsets)
        segment_offsets = np.append(np.flatnonzero(is_segment_start), len(tokens))
        tags = np.full(len(scores), OUTSIDE)
        tags[tokens] = viterbi(scores[tokens], segment_offsets, self.transitions)
        return tags


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag path for each non-empty sequence delimited by ``offsets``."""
    best_scores = _add_boundary_transitions(scores, offsets, transitions)
    backpointers = np.zeros(scores.shape, np.int64)
    steps = list(_iter_time_steps(offsets))
    for tokens in steps:
        path_scores = best_scores[tokens - 1, :, None] + transitions
        backpointers[tokens] = path_scores.argmax(axis=1)
        best_scores[tokens] += path_scores.max(axis=1)
    tags = best_scores.argmax(axis=1)
    for tokens in reversed(steps):
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def expected_counts(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and total expected transition counts by forward-backward."""
    scores = _add_boundary_transitions(scores, offsets, transitions)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    steps = list(_iter_time_steps(offsets))
    for tokens in steps:
        forward[tokens] = _normalise_rows(
            forward[tokens - 1] @ exp_transitions * exp_scores[tokens]
        )
    for tokens in reversed(steps):
        backward[tokens - 1] = _normalise_rows(
            (backward[tokens] * exp_scores[tokens]) @ exp_transitions.T
        )

    tag_probs = _normalise_rows(forward * backward)
    tokens = np.delete(np.arange(len(tag_probs)), offsets[:-1])
    pairwise = (
        forward[tokens - 1, :, None]
        * exp_transitions
        * (backward * exp_scores)[tokens, None, :]
    )
    pairwise = (pairwise / pairwise.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return tag_probs, pairwise + _boundary_counts(tag_probs, offsets)


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    table_size: int,
    *,
    epochs: int = 3,
    batch_size: int = 128,
    learning_rate: float = 0.3,
    dropout: float = 0.1,
    seed: int = 42,
) -> LinearChainCRF:
    """Fit a CRF by maximising the likelihood of ``tags`` with AdaGrad on sequence mini-batches.

    Feature dropout keeps the model from overfitting to any single feature.
    """
    model = LinearChainCRF(
        np.zeros((table_size, len(TAGS)), np.float32), np.zeros((len(TAGS),) * 2)
    )
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    rng = np.random.default_rng(seed)
    lengths = np.diff(offsets)
    order = np.concatenate(
        [rng.permutation(np.flatnonzero(lengths)) for _ in range(epochs)]
    )
    for start in range(0, len(order), batch_size):
        batch = order[start : start + batch_size]
        tokens = concat_ranges(offsets[batch], lengths[batch])
        batch_offsets = lengths_to_offsets(lengths[batch])
        batch_features = features[:, tokens]
        keep_mask = (rng.random(batch_features.shape) >= dropout)[:, :, None]
        scores = (model.weights.take(batch_features, axis=0) * keep_mask).sum(axis=0)
        expected_tags, expected_transitions = expected_counts(
            scores, batch_offsets, model.transitions
        )
        observed_tags, observed_transitions = _observed_counts(
            tags[tokens], batch_offsets
        )

        feature_ids, inverse = np.unique(batch_features, return_inverse=True)
        errors = ((observed_tags - expected_tags) * keep_mask).reshape(-1, len(TAGS))
        gradient = np.column_stack(
            [np.bincount(inverse.ravel(), column) for column in errors.T]
        )
        weight_accumulator[feature_ids] += gradient**2
        model.weights[feature_ids] += (
            learning_rate * gradient / np.sqrt(weight_accumulator[feature_ids])
        )
        transition_accumulator += (observed_transitions - expected_transitions) ** 2
        model.transitions[:] += (
            learning_rate
            * (observed_transitions - expected_transitions)
            / np.sqrt(transition_accumulator)
        )
    return model


def tagged_spans(
    tags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's first and last token index. An orphan ``INSIDE`` tag starts a new span."""
    in_span = tags != OUTSIDE
    is_continuation = np.zeros(len(tags) + 1, bool)
    is_continuation[1:-1] = (tags[1:] == INSIDE) & in_span[:-1]
    is_continuation[offsets] = False
    return np.flatnonzero(in_span & ~is_continuation[:-1]), np.flatnonzero(
        in_span & ~is_continuation[1:]
    )


def _iter_time_steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the token indices of all active sequences at each time step after the first."""
    tokens, ends = offsets[:-1], offsets[1:]
    while (has_next := tokens + 1 < ends).any():
        tokens = tokens[has_next] + 1
        ends = ends[has_next]
        yield tokens


def _add_boundary_transitions(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    scores = scores.astype(float)
    scores[offsets[:-1]] += transitions[OUTSIDE]
    scores[offsets[1:] - 1] += transitions[:, OUTSIDE]
    return scores


def _boundary_counts(tag_probs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(TAGS), len(TAGS)))
    counts[OUTSIDE] += tag_probs[offsets[:-1]].sum(axis=0)
    counts[:, OUTSIDE] += tag_probs[offsets[1:] - 1].sum(axis=0)
    return counts


def _observed_counts(
    tags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    one_hot = np.eye(len(TAGS))[tags]
    tokens = np.delete(np.arange(len(tags)), offsets[:-1])
    return one_hot, one_hot[tokens - 1].T @ one_hot[tokens] + _boundary_counts(
        one_hot, offsets
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
