"""Fuzzy hash keys based on the binary Golay code. Fingerprints within Hamming distance 4 always share a key.

The code is perfect: each 23-bit word is within 3 bits of exactly one of 4,096 codewords, its *nearest* codeword. It is
within 4 bits of either one or six, its *nearby* codewords. If two words differ in one bit, the nearest codeword of each
is nearby for the other. If they differ in two, the nearest codeword of an intermediate word is nearby for both.

A 64-bit fingerprint is split into three segments. With at most 4 differing bits, the pigeonhole principle gives:

* Either one segment matches exactly, and one of the other two differs in at most 2 bits. The first key type combines
  an exact segment with a nearby codeword of another segment.
* Or every segment differs in one bit, except that one may differ in two. The second key type combines a nearby codeword
  of every segment, at least one of which is the nearest.

This yields about 100 keys of 33 to 36 bits. Two unrelated fingerprints collide with a probability of about 1 in
2 million, compared with several per thousand for the 12 bits of a single codeword.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np

MAX_HAMMING_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_CODEWORDS = 6
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, ordered by Hamming weight and padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    patterns_by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _syndromes(np.array(patterns))):
        patterns_by_syndrome[syndrome].append(pattern)
    return np.array(
        [
            row + [-1] * (_MAX_NEARBY_CODEWORDS - len(row))
            for row in patterns_by_syndrome
        ],
        np.int32,
    )


_CORRECTION_TABLE = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row of nearby codeword indices per word, nearest first and padded with -1."""
    corrections = _CORRECTION_TABLE[_syndromes(words)]
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute all keys for signed 64-bit fingerprints, returning parallel arrays of keys and fingerprints."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    nearby = [nearby_codewords(segment) for segment in segments]
    # Keys built from a missing codeword (-1) are negative and are filtered out below.
    keys = [
        (table << 3 * _INDEX_BITS)
        | (segments[exact_idx][:, None] << _INDEX_BITS)
        | nearby[fuzzy_idx]
        for table, (exact_idx, fuzzy_idx) in enumerate(
            permutations(range(3), 2), start=1
        )
    ]
    first, second, third = np.array(
        [
            indices
            for indices in product(range(_MAX_NEARBY_CODEWORDS), repeat=3)
            if 0 in indices
        ]
    ).T
    keys.append(
        (nearby[0][:, first] << 2 * _INDEX_BITS)
        | (nearby[1][:, second] << _INDEX_BITS)
        | nearby[2][:, third]
    )
    key_matrix = np.hstack(keys)
    return key_matrix[key_matrix >= 0], np.repeat(
        fingerprints, (key_matrix >= 0).sum(axis=1)
    )
