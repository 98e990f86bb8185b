"""Exact full-text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa

from rentloom.llm.batches import segment_sum
from rentloom.llm.words import Words, split_words, translate

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_exclamations",
)
COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
NOT_LINE_FEED = bytes(byte != ord("\n") for byte in range(256))
REPEAT_WINDOW = 3


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNTS` statistics for each text.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by a repeated
    word trigram, and ``n_top_word`` is the count of the most frequent word.
    """
    words = split_words(texts)
    text_word_ids = _factorize_pairs(words.owners, words.ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, words.owners, np.bincount(text_word_ids)[text_word_ids]
    )
    is_char_start = words.in_word & (words.data & 0xC0 != 0x80)
    counts = {
        "n_words": words.counts,
        "word_chars": segment_sum(is_char_start, words.text_offsets),
        "n_repeat_words": segment_sum(
            _in_repeated_window(words, text_word_ids), words.bounds
        ),
        "n_distinct_words": segment_sum(
            _is_first_occurrence(text_word_ids), words.bounds
        ),
        "n_top_word": top_word_counts,
    }
    for name, characters in COUNTED_CHARACTERS.items():
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        counts[name] = segment_sum(
            translate(words.data, lookup_table), words.text_offsets
        )
    return counts | _count_lines(texts, words)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 31-bit values as 0-based codes, in order of first appearance."""
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(words: Words, text_word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram.

    ``text_word_ids`` are not shared between texts, so an n-gram spanning two texts never repeats.
    """
    ngram_ids = text_word_ids
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids = _factorize_pairs(ngram_ids[:-1], text_word_ids[offset:])
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _count_lines(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    lines = split_words(texts, NOT_LINE_FEED)
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    is_duplicate = ~_is_first_occurrence(_factorize_pairs(lines.owners, lines.ids))
    return {
        "n_lines": segment_sum(has_word, lines.bounds),
        "n_dup_lines": segment_sum(has_word & is_duplicate, lines.bounds),
    }
