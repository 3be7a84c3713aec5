"""Locality-sensitive hash (LSH) keys based on the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Two words at distance 2 or
less are both within distance 1 of an intermediate word, whose codeword is thus within distance 4
of both. List decoding each word to *all* codewords within distance 4 (either one or six) therefore
guarantees that the two words share a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

SEGMENT_BITS = 23
INDEX_BITS = 12
MAX_DISTANCE = 4

# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. Its multiples are the codewords.
_GENERATOR = 0xC75
_PARITY_BITS = SEGMENT_BITS - INDEX_BITS
_MAX_CODEWORDS = 6


def find_nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return 12-bit indices of codewords within distance 4 of each 23-bit word, padded with -1."""
    errors = _SYNDROME_TABLE[_compute_syndromes(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> _PARITY_BITS)


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute LSH keys such that 64-bit fingerprints within `MAX_DISTANCE` bits always share one.

    Each fingerprint is split into two 23-bit segments and an 18-bit tail. If neither segment has
    more than two of the four bit errors, the fingerprints share a codeword pair. Otherwise the
    other segment and the tail have at most one error in total, so one of them matches exactly.
    Returns parallel arrays of row indices and keys, with about 31 keys per fingerprint.
    """
    mask = (1 << SEGMENT_BITS) - 1
    segments = [(fingerprints >> (i * SEGMENT_BITS)) & mask for i in range(3)]
    first = find_nearby_codewords(segments[0])[:, :, None]
    second = find_nearby_codewords(segments[1])[:, None, :]
    pair_keys = np.where((first < 0) | (second < 0), -1, first << INDEX_BITS | second)
    exact_keys = [
        values | (i + 1) << 2 * INDEX_BITS for i, values in enumerate(segments)
    ]
    keys = np.column_stack([pair_keys.reshape(-1, _MAX_CODEWORDS**2), *exact_keys])
    return np.nonzero(keys >= 0)[0], keys[keys >= 0]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_PARITY_BITS, SEGMENT_BITS)):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _PARITY_BITS))
    return words


def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(SEGMENT_BITS), weight)
    ]
    table = np.full((1 << _PARITY_BITS, _MAX_CODEWORDS), -1, np.int32)
    counts = [0] * len(table)
    for pattern, syndrome in zip(
        patterns, _compute_syndromes(np.array(patterns)).tolist()
    ):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


_SYNDROME_TABLE = _build_syndrome_table()
