"""Static hash tables with vectorized lookups.

Pass the most frequently queried keys first. They are then stored contiguously and found on the
first probe, so most lookups hit the CPU cache.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KEY_BATCH_SIZE = 1 << 15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit keys to slots in a table of size ``2 ** bits`` using Fibonacci hashing."""
    slots = keys.view(np.uint64) * _GOLDEN_RATIO
    slots >>= 64 - bits
    return slots.view(np.int64)


class KeyIndex:
    """Linear-probing hash index from distinct, non-negative 64-bit keys to their positions."""

    def __init__(self, keys: np.ndarray) -> None:
        self._bits = (2 * len(keys) + 1).bit_length()
        self._keys, self._slots = np.append(keys, -1), np.full(
            1 << self._bits, -1, np.int32
        )
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            self._insert(
                np.arange(start, min(start + _KEY_BATCH_SIZE, len(keys)))[::-1]
            )

    def _insert(self, pending: np.ndarray) -> None:
        slots = hash_to_slots(self._keys[pending], self._bits)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            has_collision = self._slots[slots] != pending
            pending = pending[has_collision]
            slots = (slots[has_collision] + 1) % len(self._slots)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the indexed array, or -1 if not found."""
        slots = hash_to_slots(keys, self._bits)
        positions = self._slots.take(slots).astype(np.intp)
        pending = np.flatnonzero(self._keys.take(positions) != keys)
        pending = pending[positions[pending] >= 0]
        while len(pending):
            slots[pending] += 1
            positions[pending] = candidates = self._slots.take(
                slots[pending], mode="wrap"
            )
            pending = pending[
                (self._keys.take(candidates) != keys[pending]) & (candidates >= 0)
            ]
        return positions


class WordIndex:
    """Hash index from distinct strings to their positions. Matches are verified by equality.

    Uses Python's built-in ``hash``, so an index is valid only in the process that built it.
    """

    def __init__(self, words: pa.Array) -> None:
        self._words, self._salt = words, b""
        while not np.diff(np.sort(hashes := self._hashes(words))).all():
            self._salt += b"."
        self._index = KeyIndex(hashes)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's position in the indexed array, or -1 if not found."""
        positions = self._index.places(self._hashes(words))
        candidates = self._words.take(pa.array(positions, mask=positions < 0))
        is_match = (
            pc.equal(candidates, words).fill_null(False).to_numpy(zero_copy_only=False)
        )
        return np.where(is_match, positions, -1)

    def _hashes(self, words: pa.Array) -> np.ndarray:
        hashes = np.empty(len(words), np.int64)
        for start in range(0, len(words), _KEY_BATCH_SIZE):
            batch = words.slice(start, _KEY_BATCH_SIZE).cast(pa.binary())
            salted = np.asarray(
                pc.binary_join_element_wise(batch, self._salt, b"")
            ).tolist()
            hashes[start : start + len(batch)] = np.fromiter(
                map(hash, salted), np.int64, len(batch)
            )
        return hashes & np.iinfo(np.int64).max
