"""Temperature mixing: compute a token budget per source and sample documents to fill it.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1
keeps the natural mix and 0 makes it uniform. Bisection finds the exponent whose weights have the
target entropy, and increases it if a small source would otherwise be repeated too often.

Each source's documents are hashed into blocks. Every epoch over a source reads its blocks in a
different seeded permutation until the source's token budget is reached; the last block is cut at
a document boundary. Sampling is planned on block totals, so a large source is never sorted or
collected, and the plan is applied to the documents in a single join.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.llm.rows import pack_rows, broadcast_if_small, text_or_empty, unpack_rows
from rentloom.llm.words import WORD_PATTERN
from rentloom.sources.scratch import materialize

BISECTION_STEPS = 60
BLOCK_KEY = ["source_key", "block"]


@dataclass(frozen=True)
class MixTarget:
    """Target distribution, size and sampling settings for a data mix."""

    # Entropy of the weights in bits. Defaults to interpolating by `evenness` from the natural
    # mix's entropy to the uniform mix's. A target outside that range is clamped.
    entropy: float | None = None
    evenness: float = 0.75
    # Maximum epochs per source, enforced even if the entropy then falls short of the target.
    max_epochs: float = 4.0
    # Token count of the mix, as a multiple of the corpus token count.
    size: float = 1.0
    blocks_per_source: int = 1_024
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.size <= self.max_epochs:
            raise ValueError("size must be above 0 and cannot exceed max_epochs")


DEFAULT_TARGET = MixTarget()


def solve_exponent(
    tokens: np.ndarray, n_sources: np.ndarray, target: MixTarget
) -> float:
    """Solve for the exponent, given that ``n_sources[i]`` sources have ``tokens[i]`` tokens each."""

    def weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (n_sources @ tokens**exponent)

    def entropy(exponent: float) -> float:
        return -n_sources @ (weights(exponent) * np.log2(weights(exponent)))

    def max_epochs(exponent: float) -> float:
        return target.size * np.max(weights(exponent) / weights(1.0))

    target_entropy = target.entropy
    if target_entropy is None:
        target_entropy = entropy(1.0) + target.evenness * (entropy(0.0) - entropy(1.0))
    return _bisect_threshold(
        lambda x: entropy(x) <= target_entropy and max_epochs(x) <= target.max_epochs
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def mix_sources(
    docs: DataFrame, target: MixTarget = DEFAULT_TARGET, tokens: Column | None = None
) -> DataFrame:
    """Sample documents by ``source``, returning each once per epoch in which it is sampled.

    Adds ``n_tokens``, the source's ``weight``, a zero-based ``epoch``, and a ``position`` from 0 to
    1. Ordering by position interleaves the sources' blocks in proportion to their weights. Each
    source meets its budget to within half a document.

    ``tokens`` is a document's token count, by default its words plus an end token. Nulls and values
    below 1 count as 1. A null source is treated as a separate source. Rows with the same source and
    id count separately but are sampled together; rows with a null id are sampled by their text.
    """
    if tokens is None:
        tokens = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) + 1
    fallback_key = F.when(F.col("doc_id").isNull(), text_or_empty())
    doc_hash = F.xxhash64("doc_id", fallback_key, F.lit(target.seed))
    rows = pack_rows(
        docs,
        source_key=F.xxhash64("source"),
        block=F.pmod(doc_hash, F.lit(target.blocks_per_source)),
        draw=doc_hash,
        n_tokens=F.greatest(tokens.cast("long"), F.lit(1)),
    )
    doc_sizes = materialize(rows.drop("row"))
    blocks = materialize(
        doc_sizes.groupBy(BLOCK_KEY).agg(F.sum("n_tokens").alias("block_tokens"))
    )
    schedule = _schedule_blocks(blocks, _compute_budgets(blocks, target), target.seed)
    plan = materialize(
        schedule.join(
            _partial_block_cutoffs(doc_sizes, schedule), [*BLOCK_KEY, "epoch"], "left"
        )
    )

    is_sampled = (F.col("room") >= F.col("block_tokens")) | (
        F.col("draw") <= F.col("last_draw")
    )
    sampled = rows.join(broadcast_if_small(plan), BLOCK_KEY).filter(is_sampled)
    return unpack_rows(sampled, "n_tokens", "weight", "epoch", "position")


def _compute_budgets(blocks: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's token count, weight and token budget."""
    totals = blocks.groupBy("source_key").agg(
        F.sum("block_tokens").alias("source_tokens")
    )
    # Safe to collect: n tokens in total produce fewer than sqrt(2n) distinct source sizes.
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    tokens, n_sources = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = solve_exponent(tokens, n_sources, target) if len(histogram) else 1.0
    weight = F.pow("source_tokens", exponent) / max(
        float(n_sources @ tokens**exponent), 1.0
    )
    budget = F.round(weight * float(target.size * (n_sources @ tokens))).cast("long")
    max_budget = F.floor(F.col("source_tokens") * target.max_epochs)
    return totals.withColumns({"weight": weight, "budget": F.least(budget, max_budget)})


def _schedule_blocks(blocks: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Return each epoch's blocks that start within budget, with the remaining budget (``room``)."""
    epochs = F.sequence(F.lit(0), F.expr("int(budget div source_tokens)"))
    epoch_blocks = blocks.join(budgets, "source_key").withColumn(
        "epoch", F.explode(epochs)
    )
    sort_key = F.xxhash64(*BLOCK_KEY, "epoch", F.lit(seed))
    epoch_window = Window.partitionBy("source_key", "epoch").orderBy(sort_key, "block")
    token_offset = F.sum("block_tokens").over(epoch_window) - F.col("block_tokens")
    remaining_budget = (
        F.col("budget") - F.col("epoch") * F.col("source_tokens") - token_offset
    )
    scheduled = epoch_blocks.withColumn("room", remaining_budget).filter(
        F.col("room") > 0
    )
    position = (1 - F.col("room") / F.col("budget")).alias("position")
    return scheduled.select(
        *BLOCK_KEY, "epoch", "block_tokens", "room", "weight", position
    )


def _partial_block_cutoffs(doc_sizes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Find the last document hash whose midpoint is within budget in each source's partial block."""
    partial_blocks = schedule.filter(F.col("room") < F.col("block_tokens"))
    groups = doc_sizes.join(partial_blocks, BLOCK_KEY).groupBy(
        *BLOCK_KEY, "epoch", "room", "draw"
    )
    groups = groups.agg(F.sum("n_tokens").alias("n_tokens"))
    running_total = F.sum("n_tokens").over(
        Window.partitionBy(BLOCK_KEY).orderBy("draw")
    )
    within_budget = groups.withColumn(
        "middle", running_total - F.col("n_tokens") / 2
    ).filter("middle <= room")
    return within_budget.groupBy(*BLOCK_KEY, "epoch").agg(
        F.max("draw").alias("last_draw")
    )
