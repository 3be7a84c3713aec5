"""The CGK embedding of edit distance into Hamming distance, and bit-sampling LSH on top of it.

At each step, a random walk copies the symbol at its pointer to the output, and a random bit indexed
by step and symbol determines whether the pointer advances. Two walks that share the same bits
quickly resynchronize after an insertion or deletion, so a few edits change only a small part of the
output (Chakraborty, Goldenberg and Koucky, 2016). Sampled output positions form an LSH key.
"""

from __future__ import annotations

import numpy as np

# Code points are reduced modulo this size, which maps a-z and space to distinct symbols.
ALPHABET_SIZE = 32

_NUM_SYMBOL_PAIRS = ALPHABET_SIZE**2
_MAX_FILTER_BYTES = 8 << 20


def encode_symbol_pairs(
    code_points: np.ndarray, starts: np.ndarray, reach: int
) -> np.ndarray:
    """Pack each window's first ``reach`` symbols two per integer, with one column per window."""
    low, high = starts.min(), starts.max() + reach
    symbols = (code_points[low:high] % ALPHABET_SIZE).astype(np.int64)
    pairs = symbols[:-1] * ALPHABET_SIZE + symbols[1:]
    return pairs.take(np.arange(0, reach, 2)[:, None] + (starts - low))


class KeyFilter:
    """A single-hash Bloom filter. False positives are possible, but false negatives are not."""

    def __init__(self, capacity: int) -> None:
        self._bits = np.zeros(
            min(2 << capacity.bit_length(), _MAX_FILTER_BYTES), np.uint8
        )

    def add(self, keys: np.ndarray) -> None:
        """Add keys to the filter."""
        np.bitwise_or.at(self._bits, *self._places(keys))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        byte_indices, bit_masks = self._places(keys)
        return np.flatnonzero(self._bits.take(byte_indices) & bit_masks != 0)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> 3) & (len(self._bits) - 1), np.uint8(1) << (
            keys.astype(np.uint8) & 7
        )


class SampledWalk:
    """One LSH repetition: a random walk over ``reach`` symbols and its sampled output positions."""

    def __init__(self, reach: int, num_samples: int, rng: np.random.Generator) -> None:
        self.reach = reach
        # Each symbol is copied twice on average, so the expected walk length is 2 * reach.
        self.advances = rng.integers(0, 2, (2 * reach, ALPHABET_SIZE), dtype=bool)
        strata = np.array_split(np.arange(2 * reach), min(num_samples, 2 * reach))
        self.sampled = np.array([rng.choice(stratum) for stratum in strata])
        self._step_bits = ((2 * reach + 1) * _NUM_SYMBOL_PAIRS).bit_length()
        self._weights = np.zeros(self.advances.shape, np.int64)
        self._weights[self.sampled] = rng.integers(
            1 << 62, size=(len(self.sampled), ALPHABET_SIZE)
        )
        self._moves = self._tabulate()

    def embed(self, code_points: np.ndarray) -> np.ndarray:
        """Return the embedding of one window, padded with -1. Use `keys` to sample it efficiently."""
        output = np.full(len(self.advances), -1)
        pointer = 0
        for step, advances in enumerate(self.advances):
            if pointer < self.reach:
                output[step] = code_points[pointer] % ALPHABET_SIZE
                pointer += int(advances[output[step]])
        return output

    def keys(self, pairs: np.ndarray) -> np.ndarray:
        """Hash the sampled output positions of each window from `encode_symbol_pairs`."""
        return self._read(self._moves.take(pairs[0]), pairs[1:]) >> self._step_bits

    def beginnings(self, pairs: np.ndarray) -> KeyFilter:
        """Build a filter of these windows' prefix hashes, from the empty prefix to the full key."""
        num_windows = pairs.shape[1]
        symbols = np.zeros((num_windows, self.reach + 1), np.uint8)
        symbols[:, :-1:2], symbols[:, 1::2] = np.divmod(
            pairs.T.astype(np.uint16), ALPHABET_SIZE
        )
        pointers = np.arange(num_windows) * (self.reach + 1)
        keys = np.zeros(num_windows, np.int64)
        ends = pointers + self.reach
        prefix_filter = KeyFilter(num_windows * len(self.sampled))
        prefix_filter.add(keys[:1])
        for step, advances in enumerate(self.advances):
            current_symbols = symbols.take(pointers)
            is_active = pointers < ends
            if step in self.sampled:
                keys += self._weights[step].take(current_symbols) * is_active
                prefix_filter.add(keys)
            pointers += advances.take(current_symbols) & is_active
        return prefix_filter

    def keys_among(
        self, pairs: np.ndarray, prefix_filter: KeyFilter
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and `keys` of windows that may match a filter built by `beginnings`.

        Equal samples have equal prefix hashes, so a walk is pruned before its midpoint if its
        prefix hash is not in the filter. This skips most of the work without missing any match.
        """
        prefix_length = max(len(pairs) // 2 - 1, 1)
        states = self._read(self._moves.take(pairs[0]), pairs[1:prefix_length])
        candidates = prefix_filter.passing(states >> self._step_bits)
        keys = (
            self._read(
                states.take(candidates), pairs[prefix_length:].take(candidates, axis=1)
            )
            >> self._step_bits
        )
        matches = prefix_filter.passing(keys)
        return candidates[matches], keys[matches]

    def _read(self, states: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Advance the states in place by consuming the given symbol pairs."""
        index = np.empty_like(states)
        for pair in pairs:
            np.bitwise_and(states, (1 << self._step_bits) - 1, out=index)
            index += pair
            states += self._moves.take(index, mode="clip")
        return states

    def _tabulate(self) -> np.ndarray:
        """Precompute state deltas per symbol pair. A state packs the key (high bits) and step (low)."""
        num_steps = len(self.advances)
        weights = self._weights
        next_step = np.full((num_steps + 1, ALPHABET_SIZE), num_steps)
        key_delta = np.zeros((num_steps + 1, ALPHABET_SIZE), np.int64)
        for step in reversed(range(num_steps)):
            next_step[step] = np.where(
                self.advances[step], step + 1, next_step[step + 1]
            )
            key_delta[step] = weights[step] + np.where(
                self.advances[step], 0, key_delta[step + 1]
            )
        step_delta = next_step[next_step] - np.arange(num_steps + 1)[:, None, None]
        return (
            ((key_delta[:, :, None] + key_delta[next_step]) << self._step_bits)
            + step_delta * _NUM_SYMBOL_PAIRS
        ).ravel()
