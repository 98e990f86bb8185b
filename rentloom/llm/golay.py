"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Decoding a word and its 23 one-bit neighbours gives one or six codeword indices. Two
words within Hamming distance 2 share a neighbour, and therefore an index.
"""

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
INDEX_BITS = 12
CHECK_BITS = LENGTH - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101
CORRECTED_ERRORS = 3
MAX_INDICES = 6


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return a row of up to six nearby codeword indices per 23-bit word, padded with -1."""
    corrections = _build_syndrome_table()[_compute_syndromes(words)]
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> CHECK_BITS)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after polynomial division by the generator."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (GENERATOR << shift)
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word into its nearby codewords."""
    bits = [1 << position for position in range(LENGTH)]
    errors = np.array(
        [sum(c) for n in range(CORRECTED_ERRORS + 1) for c in combinations(bits, n)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bits])
    xor_masks = (
        flips ^ errors[np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)]
    )
    table = np.full((len(errors), MAX_INDICES), -1)
    for row, corrections in zip(table, map(np.unique, xor_masks), strict=True):
        row[: len(corrections)] = corrections
    return table
