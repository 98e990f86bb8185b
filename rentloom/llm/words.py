"""Vectorised word splitting and hashing for batches of texts, using numpy arrays of UTF-8 bytes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from rentloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    string_bytes,
)

# Matches Spark's xxhash64 seed, so both produce the same hash for the same bytes.
HASH_SEED = 42
# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Longer spans are hashed individually.
MAX_VECTORISED_BYTES = 32

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Lookup tables marking which bytes can be part of a word. Non-ASCII bytes always can.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``k`` is ``data[starts[k]:ends[k]]``; text ``i`` has words ``bounds[i]:bounds[i+1]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = lengths_to_offsets(self.ends - self.starts)
        return binary_array(self.data[self.in_word], offsets).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words as bytes."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The index of each word in :attr:`vocabulary`."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first-word indices, lengths and per-text offsets of ``width``-word shingles.

        A shorter text produces one shingle of all its words; a text with no words produces none.
        """
        counts = self.counts
        n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        lengths = np.repeat(np.minimum(counts, width), n_shingles)
        return (
            concat_ranges(self.bounds[:-1], n_shingles),
            lengths,
            lengths_to_offsets(n_shingles),
        )


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``. Texts must be non-null."""
    data, offsets = string_bytes(texts)
    in_word = translate(data, word_bytes).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, offsets, in_word, starts, ends, np.searchsorted(starts, offsets))


def translate(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte to ``lookup_table[byte]``."""
    return np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)


def xxh64_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each ``data[start:end]``."""
    raw = data.tobytes()
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    hashes = (xxh64_intdigest(raw[start:end], HASH_SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(starts))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``.

    Faster than :func:`xxh64_spans` because it is vectorised across spans, eight bytes at a time.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    lengths = ends - starts
    lane = u64_view[starts] & masks.take(lengths, mode="clip")
    hashes = combine_hashes(lengths.astype(np.uint64), lane)
    for offset in range(8, MAX_VECTORISED_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        lane = u64_view[starts[active] + offset] & masks.take(
            lengths[active] - offset, mode="clip"
        )
        hashes[active] = combine_hashes(hashes[active], lane)
    active = np.flatnonzero(lengths > MAX_VECTORISED_BYTES)
    hashes[active] = xxh64_spans(data, starts[active], ends[active])
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string with :func:`hash_spans`. Strings must be non-null."""
    data, offsets = string_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned values into an order-sensitive 64-bit hash."""
    mixed = first ^ (first >> np.uint64(32))
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= GOLDEN_RATIO_64
    return mixed


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def lag_within_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the previous value (lag) within each text, or 0 at the start of a text."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[bounds] = 0
    return shifted[:-1]


def later(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the next value (lead) within each text, or 0 at the end of a text."""
    shifted = np.concatenate([values, np.zeros(1, values.dtype)])
    shifted[bounds] = 0
    return shifted[1:]
