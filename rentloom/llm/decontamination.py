"""Benchmark decontamination: find short test items inside long documents.

An item has leaked into a document that contains enough of its distinct word shingles. MinHash
alone cannot detect that, because a long document has low Jaccard similarity to a short item. So
the items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and each partition scans
documents in windows the size of its largest item.

If a document contains a fraction ``t`` of an item's ``q`` shingles, at any positions, then one of
its windows of ``w`` shingles has the item's MinHash under a random permutation with probability
at least ``t * q / (q + w)``. Each partition uses as many permutations as it needs to reach the
target miss rate. Every candidate is then verified against all shingles of the whole document.

The item index is broadcast, so no text is shuffled. A benchmark too large for one index is split
into blocks, each requiring one pass over the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm.batches import (
    Batches,
    bounded_slices,
    chunks,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sum,
)
from rentloom.llm.rows import (
    pack_rows,
    broadcast_if_small,
    document_key,
    text_or_empty,
    unpack_rows,
)
from rentloom.llm.words import ALPHANUMERIC, combine_hashes, split_words
from rentloom.operators.frames import union_all
from rentloom.sources.scratch import materialize

LEAK_SCHEMA = "key struct<doc_id: long, digest: long>, item_id long, containment double"
# Non-ASCII characters other than letters, digits and combining marks.
NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]+"

# Approximate index size per item, excluding up to four bytes per byte of its text.
BYTES_PER_SIGNATURE = 1_200
PREFILTER_BITS = 22
MAX_SHINGLES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Matching thresholds and resource limits for leak detection."""

    shingle_words: int = 5
    min_containment: float = 0.8
    # Probability that candidate generation misses a leak exactly at the threshold.
    miss_rate: float = 1e-9
    max_index_bytes: int = 64 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.min_containment <= 1
            and 0 < self.miss_rate < 1 <= self.shingle_words
        ):
            raise ValueError(
                "shares must lie between 0 and 1, and shingles need a word"
            )


DEFAULT_SEARCH_CONFIG = SearchConfig()


def find_leaks(
    docs: DataFrame, items: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each item found in a document.

    Words are case-insensitive runs of letters and digits, and shingles are compared by 64-bit hash.
    A text with too few words forms one shingle, so such an item only matches a document of exactly
    those words. Null and empty texts match nothing. Pairs from duplicate rows are deduplicated.
    """
    return _find_leaks_by_key(docs, items, config).select(
        "key.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Add a ``contaminated`` flag, the leak count ``n_items`` and the maximum ``containment``.

    The last two are 0 without a leak. Each row is checked on its own text, even if ids repeat.
    """
    leaks_by_key = _find_leaks_by_key(docs, items, config).groupBy("key")
    leak_stats = materialize(
        leaks_by_key.agg(F.count("*").alias("n"), F.max("containment").alias("most"))
    )
    joined = pack_rows(docs, key=document_key()).join(
        broadcast_if_small(leak_stats), "key", "left"
    )
    output_columns = {
        "contaminated": F.col("n").isNotNull(),
        "n_items": F.zeroifnull("n"),
        "containment": F.zeroifnull("most"),
    }
    return unpack_rows(joined.withColumns(output_columns), *output_columns)


def decontaminate(
    docs: DataFrame, items: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, leaving the rest unchanged."""
    leaked_keys = broadcast_if_small(
        _find_leaks_by_key(docs, items, config).select("key")
    )
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(leaked_keys, "key", "left_anti")
    )


def _find_leaks_by_key(
    docs: DataFrame, items: DataFrame, config: SearchConfig
) -> DataFrame:
    items = items.select(
        F.col("item_id").cast("long").alias("item_id"), text_or_empty()
    ).distinct()
    index_bytes = F.zeroifnull(
        F.sum(F.octet_length("text").cast("long") * 4 + BYTES_PER_SIGNATURE)
    )
    n_blocks = max(
        1, ceil(items.select(index_bytes).first()[0] / config.max_index_bytes)
    )
    texts = docs.select(document_key().alias("key"), text_or_empty())
    leaks = []
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex(block_items.toArrow(), config)
        )
        leaks.append(
            materialize(
                map_batches(
                    texts, partial(_search_partition, index), LEAK_SCHEMA
                ).distinct()
            )
        )
        index.destroy()
    return union_all(leaks)


def _search_partition(index: Broadcast, batches: Batches) -> Batches:
    for chunk in chunks(batches):
        leaks = list(index.value.leaks(chunk["text"]))
        if leaks:
            rows, item_indices, containment = map(
                np.concatenate, zip(*leaks, strict=True)
            )
            item_ids = index.value.item_ids.take(item_indices)
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(rows),
                    "item_id": item_ids,
                    "containment": containment,
                }
            )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts in order, and the per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_SEPARATORS, " "
    )
    words = split_words(normalized, ALPHANUMERIC)
    starts, lengths, offsets = words.shingles(width)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = combine_hashes(
            hashes, words.hashes.take(starts + step, mode="clip") * (step < lengths)
        )
    return hashes, offsets


class SizePartition:
    """MinHash index of items whose shingle counts are within a factor of two."""

    def __init__(
        self, items: np.ndarray, shingle_sets: list[np.ndarray], config: SearchConfig
    ):
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        self.window = int(sizes.max())
        hit_rate = config.min_containment * sizes.min() / (sizes.min() + self.window)
        n_permutations = ceil(log(config.miss_rate) / log1p(-hit_rate))
        rng = np.random.default_rng(config.seed)
        self.multipliers = (
            rng.integers(1 << 32, size=n_permutations, dtype=np.uint32) | 1
        )

        offsets = lengths_to_offsets(sizes)
        minhashes = self._minima(
            np.concatenate(shingle_sets), offsets[:-1], offsets[1:]
        )
        keys = _band_keys(np.arange(n_permutations)[:, None], minhashes).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.tile(items, n_permutations)[order]
        # A bitmap prefilter rejects nearly all windows without a binary search.
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[minhashes % len(prefilter)] = True
        self.screen = np.packbits(prefilter, bitorder="little")

    def _minima(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute the MinHash per permutation and window, clipping windows at their text's end."""
        indices = np.minimum(starts + np.arange(self.window)[:, None], ends - 1)
        values = (shingles >> np.uint64(32)).astype(np.uint32)[indices]
        return np.stack(
            [(values * multiplier).min(axis=0) for multiplier in self.multipliers]
        )

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield each text index with the items that share a MinHash with one of its windows."""
        n_windows = -(-np.diff(offsets) // self.window)
        text_indices = offsets_to_segment_ids(lengths_to_offsets(n_windows))
        starts = (
            offsets[text_indices]
            + concat_ranges(np.zeros_like(n_windows), n_windows) * self.window
        )
        minhashes = self._minima(shingles, starts, offsets[text_indices + 1])

        bits = minhashes & ((1 << PREFILTER_BITS) - 1)
        permutation, window = np.nonzero(
            self.screen.take(bits >> 3) >> (bits & 7) & 1 == 1
        )
        keys = _band_keys(permutation, minhashes[permutation, window])
        is_hit = self.keys.take(np.searchsorted(self.keys, keys), mode="clip") == keys
        hits = np.flatnonzero(is_hit)[np.argsort(window[is_hit])]
        text_indices, counts = np.unique(text_indices[window[hits]], return_counts=True)
        for text_index, (start, end) in zip(
            text_indices, pairwise(lengths_to_offsets(counts)), strict=True
        ):
            text_keys = np.unique(keys[hits[start:end]])
            left, right = (
                np.searchsorted(self.keys, text_keys, side)
                for side in ("left", "right")
            )
            yield text_index, np.unique(self.items[concat_ranges(left, right - left)])


def _band_keys(permutations: np.ndarray, minhashes: np.ndarray) -> np.ndarray:
    return permutations << 32 | minhashes


class ItemIndex:
    """Index of the distinct shingles of a block of benchmark items, partitioned by item size."""

    def __init__(self, items: pa.Table, config: SearchConfig):
        self.search = config
        self.item_ids = items["item_id"].combine_chunks()
        shingle_sets = []
        for chunk in chunks(items.to_batches()):
            hashes, offsets = shingle_hashes(chunk["text"], config.shingle_words)
            shingle_sets += map(np.unique, np.split(hashes, offsets[1:-1]))
        self.sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        self.offsets = lengths_to_offsets(self.sizes)
        self.shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets])

        _, size_classes = np.frexp(self.sizes)
        groups = [
            np.flatnonzero(size_classes == c) for c in np.unique(size_classes) if c
        ]
        self.partitions = [
            SizePartition(group, [shingle_sets[i] for i in group], config)
            for group in groups
        ]

    def leaks(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield verified leaks as arrays of text indices, item indices and containment scores."""
        shingles, offsets = shingle_hashes(texts, self.search.shingle_words)
        for partition in self.partitions:
            for text_index, candidates in partition.candidates(shingles, offsets):
                doc_shingles = np.sort(
                    shingles[offsets[text_index] : offsets[text_index + 1]]
                )
                for batch in bounded_slices(
                    self.sizes[candidates], MAX_SHINGLES_PER_BATCH
                ):
                    scores = self._containment(candidates[batch], doc_shingles)
                    is_leak = scores >= self.search.min_containment
                    yield np.full(is_leak.sum(), text_index), candidates[batch][
                        is_leak
                    ], scores[is_leak]

    def _containment(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        sizes = self.sizes[items]
        item_shingles = self.shingles[concat_ranges(self.offsets[items], sizes)]
        is_match = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        return segment_sum(is_match, lengths_to_offsets(sizes)) / sizes
