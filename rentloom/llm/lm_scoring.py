"""Language-model scoring: train a maximum-entropy model on a corpus and score texts with it.

Token counts are stored in a table that grows with the corpus. Only a shortlist of the most
frequent tokens is broadcast. The rest are looked up with a join, which is salted because a word
that was rare or unseen in training may be frequent in the texts to score.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). Documents are hash
partitioned into rounds and shards. Each shard runs gradient descent from the round's weights, and
the shards' updates are averaged by tree aggregation. Every training token is used once, and shard
assignment depends only on the data, so the model is independent of the cluster and of the input
partitioning.
"""

from dataclasses import dataclass, replace
from functools import partial
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm.batches import Batches, annotate, chunks, map_batches, segment_sum
from rentloom.llm.maxent import MaxEntModel, ModelShape, Shortlist, tokenize
from rentloom.llm.rows import salted_join_by_bucket_counts, text_or_empty
from rentloom.sources.scratch import materialize

# A token uses one shortlist slot, plus one more for every this many bytes of its length.
BYTES_PER_PLACE = 32
MAX_LISTED_BYTES = 4_096
CHUNK_BYTES = 2 << 20

UPDATES = "shard long, block long, update binary, tokens long"
# Each update is split into this many blocks; one task averages a block over up to FAN_IN shards.
BLOCKS = 32
FAN_IN = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. No setting excludes any document or token."""

    shape: ModelShape = ModelShape()
    shortlist_size: int = 400_000
    rounds: int = 3
    # Each shard emits a full model update, so use larger shards for a very large corpus.
    tokens_per_shard: int = 3_000_000
    rate: float = 0.3


DEFAULT_TRAINING = TrainingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """The broadcast part of a model, and its full table of ``token`` and ``count`` values."""

    maxent: MaxEntModel
    counts: DataFrame


def train_language_model(
    docs: DataFrame, config: TrainingConfig = DEFAULT_TRAINING
) -> LanguageModel:
    """Train on all rows, including duplicates. With empty input, every text gets probability 1."""
    doc_hash = F.xxhash64("doc_id", F.octet_length(text_or_empty()))
    texts = docs.select(doc_hash.alias("draw"), text_or_empty())
    partial_counts = map_batches(
        texts.select("text"), _count_tokens, "token binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    shortlist = _build_shortlist(counts, config.shortlist_size)
    model = MaxEntModel(shortlist, config.shape, config.shape.zeros())
    n_shards = max(1, ceil(shortlist.total / config.rounds / config.tokens_per_shard))
    for round_index in range(config.rounds):
        round_texts = texts.filter(F.pmod("draw", F.lit(config.rounds)) == round_index)
        model = _train_round(
            model, round_texts, n_shards, config.rate / (1 + round_index)
        )
    return LanguageModel(model, counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every input row, including duplicates and rows with null ids.

    Returns only ``doc_id``, ``n_tokens`` (words plus the end token, so 1 for empty or null text),
    ``n_known`` (tokens seen in training), and the text's log10 probability as ``base_score`` under
    the add-one unigram model and as ``score`` under the maximum-entropy model.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.maxent)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    score_schema = (
        "n_tokens long, log_counts double, lift double, unlisted array<binary>"
    )
    scored = annotate(texts, partial(_score_texts, broadcast_model), score_schema)
    scored = materialize(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    unlisted = scored.select("row", F.explode("unlisted").alias("token"))
    matched = salted_join_by_bucket_counts(
        unlisted, model.counts, ["token"], ["row"]
    ).groupBy("row")
    matched = matched.agg(
        F.count("*").alias("n"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )

    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.zeroifnull("logs")
    base_score = log_counts - n_tokens * log10(model.maxent.shortlist.mass)
    shortlist_scores = scored.withColumn(
        "n_listed", n_tokens - F.size("unlisted")
    ).drop("unlisted")
    return shortlist_scores.join(matched, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.zeroifnull("n")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lift")).alias("score"),
    )


def _count_tokens(batches: Batches) -> Batches:
    for chunk in chunks(batches, size=CHUNK_BYTES):
        tokens = tokenize(chunk["text"])
        vocabulary = tokens.vocabulary.cast(pa.binary())
        yield pa.record_batch({"token": vocabulary, "count": np.bincount(tokens.ids)})


def _build_shortlist(counts: DataFrame, size: int) -> Shortlist:
    """Select the most frequent tokens, using the lowest count cutoff that fits ``size`` slots."""
    is_eligible = F.length("token") <= MAX_LISTED_BYTES
    token_slots = F.when(
        is_eligible, F.floor(F.length("token") / BYTES_PER_PLACE) + 1
    ).otherwise(0)
    # Safe to collect: n token occurrences produce fewer than sqrt(2n) distinct counts.
    histogram = counts.groupBy("count").agg(F.count("*"), F.sum(token_slots)).toArrow()
    frequencies, n_distinct, slots = map(
        np.asarray, histogram.sort_by([("count", "descending")])
    )
    count_cutoff = int(frequencies[np.cumsum(slots) > size].max(initial=0))
    top = counts.filter(is_eligible & (F.col("count") > count_cutoff)).toArrow()
    top = top.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = top["token"].combine_chunks().cast(pa.large_binary())
    return Shortlist(
        tokens,
        top["count"].to_numpy(),
        int(frequencies @ n_distinct),
        int(n_distinct.sum()),
    )


def _train_round(
    model: MaxEntModel, texts: DataFrame, n_shards: int, rate: float
) -> MaxEntModel:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    shard_id = F.pmod(F.xxhash64("draw"), F.lit(n_shards)).cast("int")
    ordered = texts.repartitionById(n_shards, shard_id).sortWithinPartitions(
        "draw", "text"
    )
    updates = map_batches(
        ordered.select("text"), partial(_train_shard, broadcast_model, rate), UPDATES
    )
    while n_shards > 1:
        n_shards = ceil(n_shards / FAN_IN)
        resharded = updates.withColumn("shard", F.col("shard") % n_shards)
        updates = resharded.groupBy("shard", "block").applyInArrow(
            _average_updates, UPDATES
        )
    blocks = updates.toArrow().sort_by("block")
    broadcast_model.unpersist()
    if not len(blocks):
        return model
    return replace(
        model,
        weights=model.weights + _decode_updates(blocks).reshape(model.weights.shape),
    )


def _train_shard(shared: Broadcast, rate: float, batches: Batches) -> Batches:
    initial_model = shared.value
    shard_id = TaskContext.get().partitionId()
    model = replace(initial_model, weights=initial_model.weights.copy())
    update_counts, n_tokens = np.zeros(len(model.weights), np.int64), 0
    for chunk in _deterministic_chunks(batches):
        tokens = tokenize(chunk["text"])
        model.learn(tokens, rate, update_counts)
        n_tokens += len(tokens.ids)
    if n_tokens:
        update = (
            (model.weights - initial_model.weights)
            .astype(np.float16)
            .reshape(BLOCKS, -1)
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard_id,
                    "block": block,
                    "update": values.tobytes(),
                    "tokens": n_tokens,
                }
                for block, values in enumerate(update)
            ]
        )


def _deterministic_chunks(batches: Batches) -> Batches:
    """Yield chunks whose boundaries depend only on the texts, not on Spark's batch boundaries."""
    remainder: list[pa.RecordBatch] = []
    for chunk in chunks(batches, size=CHUNK_BYTES):
        *full_chunks, last = chunks(
            [pa.concat_batches([*remainder, chunk])], size=CHUNK_BYTES
        )
        yield from full_chunks
        remainder = [last]
    yield from remainder


def _decode_updates(updates: pa.Table) -> np.ndarray:
    return np.stack(
        [np.frombuffer(update.as_buffer(), np.float16) for update in updates["update"]]
    )


def _average_updates(updates: pa.Table) -> pa.Table:
    """Average one block's updates, weighted by token count."""
    updates = updates.sort_by([("tokens", "ascending"), ("update", "ascending")])
    token_counts = updates["tokens"].to_numpy()
    mean = (token_counts / token_counts.sum()).astype(np.float32) @ _decode_updates(
        updates
    )
    key = updates.select(["shard", "block"])[:1].to_pydict()
    update = mean.astype(np.float16).tobytes()
    return pa.table({**key, "update": [update], "tokens": [token_counts.sum()]})


def _score_texts(shared: Broadcast, texts: pa.Array) -> dict:
    model, tokens = shared.value, tokenize(texts)
    ranks = model.shortlist.ranks(tokens)
    log_counts = np.log10(np.append(model.shortlist.counts, 0) + 1)
    unlisted = np.flatnonzero(ranks == len(model.shortlist.counts))
    words = tokens.vocabulary.take(tokens.ids[unlisted]).cast(pa.binary())
    return {
        "n_tokens": np.diff(tokens.bounds),
        "log_counts": segment_sum(log_counts[ranks], tokens.bounds),
        "lift": segment_sum(model.log10_lift(tokens, ranks), tokens.bounds),
        "unlisted": pa.ListArray.from_arrays(
            np.searchsorted(unlisted, tokens.bounds), words
        ),
    }
