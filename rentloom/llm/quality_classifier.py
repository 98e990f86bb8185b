"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Every word, word bigram and character n-gram is hashed to a learned embedding. A word's n-gram
embeddings are averaged first, so that long words do not outweigh short ones. Mean pooling gives
the document embedding, and a two-class softmax gives its score.

The model is trained with stochastic gradient descent on a bounded sample. Scoring needs no shuffle,
and computes the n-grams only once for each distinct word in a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rentloom.llm.batches import (
    annotate,
    chunks,
    lengths_to_offsets,
    concat_ranges,
    string_bytes,
    segment_sum,
)
from rentloom.llm.boosting import sigmoid
from rentloom.llm.rows import unambiguous_labels, collect_sample, text_or_empty
from rentloom.llm.words import (
    hash_to_bucket,
    combine_hashes,
    lag_within_text,
    split_words,
)

# Each word contributes a unigram embedding, a bigram embedding and its mean n-gram embedding.
VECTORS_PER_WORD = 3
# Marks the start and end of a word in its character n-grams; never occurs inside a word.
WORD_BOUNDARY = ord(" ")
# Learning rate of the softmax layer, as a fraction of the embedding learning rate.
OUTPUT_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class SubwordConfig:
    """Model and training hyperparameters."""

    hash_bits: int = 18
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    epochs: int = 5
    # Small samples get extra epochs to reach about this many SGD steps.
    min_steps: int = 10_000
    rate: float = 15.0
    # Training uses a hash sample of untruncated labelled texts within both of these limits.
    max_training_rows: int = 4_000
    max_training_bytes: int = 12 << 20
    seed: int = 42


DEFAULT_SUBWORD_CONFIG = SubwordConfig()


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model: one embedding per hash bucket, plus two-class softmax weights and biases."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray


def train_classifier(
    docs: DataFrame, labels: DataFrame, subwords: SubwordConfig = DEFAULT_SUBWORD_CONFIG
) -> QualityClassifier:
    """Train on the documents with a ``label`` (1 is good) in ``labels``, joined on ``doc_id``.

    Null and conflicting labels are ignored. With no labels, the model scores everything 0.5.
    """
    texts = docs.select("doc_id", text_or_empty())
    sample = collect_sample(
        texts,
        unambiguous_labels(labels, texts),
        subwords.max_training_rows,
        subwords.seed,
        subwords.max_training_bytes,
    )
    batches = chunks(sample.to_batches())
    bags = [
        bag
        for batch in batches
        for bag in HashedFeatures(batch["text"], subwords).bags()
    ]
    return _fit_sgd(bags, sample["label"].to_numpy().astype(int), subwords)


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1.

    Null or empty text has a zero embedding, so only the biases affect its score. IDs are not used.
    """
    # A two-class softmax depends only on the logit difference, which is linear in the embeddings.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    margins_bc = docs.sparkSession.sparkContext.broadcast(margins)
    bias = float(model.biases[1] - model.biases[0])
    return annotate(
        docs, partial(_score_texts, margins_bc, bias, model.subwords), "score double"
    )


def _score_texts(
    margins: Broadcast, bias: float, subwords: SubwordConfig, texts: pa.Array
) -> dict:
    return {
        "score": sigmoid(HashedFeatures(texts, subwords).means(margins.value) + bias)
    }


class HashedFeatures:
    """Hashed word, word bigram and character n-gram features for a batch of texts."""

    def __init__(self, texts: pa.Array, subwords: SubwordConfig):
        self.words = split_words(texts)
        hashes = self.words.hashes
        # Bigrams use the difference of their word hashes, so all doubled words share one embedding.
        bigrams = combine_hashes(hashes - lag_within_text(hashes, self.words.bounds), 1)
        self.own, self.pairs = (
            hash_to_bucket(h, subwords.hash_bits) for h in (hashes, bigrams)
        )
        ngrams, self.ngram_counts = _ngram_hashes(
            self.words.vocabulary, subwords.ngram_sizes
        )
        self.ngrams = hash_to_bucket(ngrams, subwords.hash_bits)
        self.ngram_offsets = lengths_to_offsets(self.ngram_counts)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``values`` over each text's features."""
        ngram_means = segment_sum(values[self.ngrams], self.ngram_offsets)
        ngram_means /= np.maximum(self.ngram_counts, 1)
        word_sums = values[self.own] + values[self.pairs] + ngram_means[self.words.ids]
        n_vectors = VECTORS_PER_WORD * np.maximum(self.words.counts, 1)
        return segment_sum(word_sums, self.words.bounds) / n_vectors

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their mean-pooling weights."""
        for start, stop in pairwise(self.words.bounds):
            ids, frequencies = np.unique(self.words.ids[start:stop], return_counts=True)
            counts = self.ngram_counts[ids]
            ngrams = self.ngrams[concat_ranges(self.ngram_offsets[ids], counts)]
            buckets = np.concatenate(
                [ngrams, self.own[start:stop], self.pairs[start:stop]]
            )
            weights = np.ones(len(buckets))
            weights[: len(ngrams)] = np.repeat(
                frequencies / np.maximum(counts, 1), counts
            )
            unique_buckets, inverse = np.unique(
                buckets.astype(np.int32), return_inverse=True
            )
            normalized = np.bincount(inverse, weights) / (
                VECTORS_PER_WORD * max(stop - start, 1)
            )
            yield unique_buckets, normalized.astype(np.float32)


def _ngram_hashes(
    words: pa.Array, sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all character n-gram hashes in word order, and the n-gram count per word."""
    data, offsets = string_bytes(words)
    delimited = (
        np.insert(data, offsets, WORD_BOUNDARY).tobytes().decode(errors="replace")
    )
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    boundaries = np.flatnonzero(code_points == WORD_BOUNDARY)
    # An n-gram may include its word's boundary markers but must not extend past them.
    max_lengths = (
        np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(boundaries[-1]) + 1
    )

    hashes = np.zeros(boundaries[-1], np.uint64)
    hashes_by_size = []
    for shift in range(max(sizes)):
        hashes = combine_hashes(hashes, np.roll(code_points, -shift)[:-1])
        hashes_by_size.append(hashes)
    is_valid = max_lengths[:, None] >= np.array(sizes)
    ngrams = np.column_stack([hashes_by_size[size - 1] for size in sizes])[is_valid]
    return ngrams, segment_sum(is_valid.ravel(), boundaries * len(sizes))


def _fit_sgd(
    bags: list[tuple], labels: np.ndarray, subwords: SubwordConfig
) -> QualityClassifier:
    """Run per-document SGD over shuffled epochs, decaying the learning rate linearly to zero.

    Each bucket has only a small weight in the document mean, so the embeddings use a much higher
    learning rate than the softmax layer, which is randomly initialized.
    """
    rng = np.random.default_rng(subwords.seed)
    embeddings = np.zeros((1 << subwords.hash_bits, subwords.dimensions), np.float32)
    output = rng.normal(size=(subwords.dimensions, 2)).astype(np.float32)
    biases = np.zeros(2, np.float32)

    epochs = max(subwords.epochs, subwords.min_steps // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, row in enumerate(order):
        buckets, weights = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ vectors
        logits = doc_embedding @ output + biases
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[row]] -= 1
        error *= subwords.rate * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(weights, output @ error)
        output -= OUTPUT_LEARNING_RATE * np.outer(doc_embedding, error)
        biases -= OUTPUT_LEARNING_RATE * error
    return QualityClassifier(subwords, embeddings, output, biases)
