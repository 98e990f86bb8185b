"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file type."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentloom.llm.batches import segment_sum
from rentloom.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    hash_to_bucket,
    lag_within_text,
    hash_spans,
    later,
    translate,
)

HASH_BITS = 18

LOWER, UPPER, DIGIT, FOREIGN, NOT_HEX = (1 << bit for bit in range(5))
CHARACTER_KINDS = bytes(
    LOWER * char.islower()
    | UPPER * char.isupper()
    | DIGIT * char.isdigit()
    | FOREIGN * (not char.isascii())
    | NOT_HEX * (char.isalpha() and char.lower() > b"f")
    for char in (bytes([byte]) for byte in range(256))
)
LOWER_CASE = bytes(range(256)).lower()

# Lower bin edges for token length and for the number of character class transitions.
LENGTH_BIN_EDGES = (2, 4, 6, 8, 12, 16, 20, 28, 40)
CHANGE_BIN_EDGES = (1, 2, 3, 5, 8, 13)
# Fractions of tokens followed by '=' or ':' above which a file is classified as code, then config.
ASSIGNMENT_BIN_EDGES = (0.06, 0.15)
PRIVATE_KEY_MARKER = "PRIVATE KEY-----"


def token_features(texts: pa.Array, tokens: Words) -> np.ndarray:
    """Return hashed feature indices into the weight table, with one column per token."""
    bounds = tokens.bounds
    word_hash = hash_spans(
        translate(tokens.data, LOWER_CASE), tokens.starts, tokens.ends
    )
    char_classes, length_bin, transition_bin = _shape_features(tokens)
    shape = char_classes << 8 | length_bin << 4 | transition_bin
    before, after = _surrounding_punctuation(tokens)
    prev_hash = lag_within_text(word_hash, bounds)
    values = [
        word_hash,
        shape,
        char_classes << 4 | transition_bin,
        prev_hash,
        prev_hash + char_classes,
        lag_within_text(prev_hash, bounds) + char_classes,
        later(word_hash, bounds),
        before << 8 | char_classes,
        after << 8 | char_classes,
        lag_within_text(shape, bounds) << 8 | before & 0xFF,
        later(shape, bounds) << 8 | after & 0xFF,
        _file_type_features(texts, tokens, after)[tokens.owners] << 8 | char_classes,
    ]
    features = np.empty((len(values), len(word_hash)), np.int32)
    for i, value in enumerate(values):
        features[i] = hash_to_bucket(
            (value + np.uint64(i << 40)) * GOLDEN_RATIO_64, HASH_BITS
        )
    return features


def _shape_features(tokens: Words) -> tuple[np.ndarray, ...]:
    """Return each token's character class bitmask, length bin and class transition count bin."""
    char_classes = translate(tokens.data, CHARACTER_KINDS)
    base_classes = char_classes & (NOT_HEX - 1)
    transitions = np.flatnonzero(
        (base_classes[1:] != base_classes[:-1])
        & tokens.in_word[1:]
        & tokens.in_word[:-1]
    )
    token_indices = np.searchsorted(tokens.starts, transitions, "right") - 1
    token_indices = token_indices[transitions + 1 < tokens.ends[token_indices]]
    return (
        np.bitwise_or.reduceat(char_classes, tokens.starts).astype(np.uint64),
        _bucketize(tokens.ends - tokens.starts, LENGTH_BIN_EDGES),
        _bucketize(
            np.bincount(token_indices, minlength=len(tokens.starts)), CHANGE_BIN_EDGES
        ),
    )


def _bucketize(values: np.ndarray, bin_edges: tuple[int, ...]) -> np.ndarray:
    bins = np.searchsorted(bin_edges, np.arange(bin_edges[-1] + 1), "right").astype(
        np.uint64
    )
    return bins.take(values, mode="clip")


def _surrounding_punctuation(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the two bytes before and after each token, packed with the nearest as the low byte.

    Letters and digits are masked to 0, and each text is padded with newlines.
    """
    punctuation = tokens.data * ~tokens.in_word
    punctuation = np.insert(punctuation, np.repeat(tokens.text_offsets, 2), ord("\n"))
    shift = 2 * tokens.owners + 2
    starts = tokens.starts + shift
    ends = tokens.ends + shift
    return (
        punctuation[starts - 2].astype(np.uint64) << 8 | punctuation[starts - 1],
        punctuation[ends + 1].astype(np.uint64) << 8 | punctuation[ends],
    )


def _file_type_features(
    texts: pa.Array, tokens: Words, after: np.ndarray
) -> np.ndarray:
    """Encode each text's type (prose, code or config) and whether it has a private key marker."""
    first = after.astype(np.uint8)
    second = (after >> 8).astype(np.uint8)
    is_assignment = (
        (first == ord("="))
        | (first == ord(":"))
        | (second == ord("="))
        | (second == ord(":"))
    )
    ratio = segment_sum(is_assignment, tokens.bounds) / np.maximum(tokens.counts, 1)
    is_key_file = np.asarray(pc.match_substring_regex(texts, PRIVATE_KEY_MARKER))
    return (2 * np.searchsorted(ASSIGNMENT_BIN_EDGES, ratio) + is_key_file).astype(
        np.uint64
    )
