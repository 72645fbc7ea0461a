"""Sparse storage for binned features whose values are mostly in bin 0, such as term weights."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_WORD_BITS = 64
_ONE = np.uint64(1)


@dataclass(frozen=True)
class SparseBins:
    """A bitmap of non-zero entries (``marks``) and their values in row-major order (``bins``)."""

    marks: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, dense_bins: np.ndarray) -> "SparseBins":
        """Build from a dense matrix of bin indices."""
        is_nonzero = dense_bins > 0
        packed_bytes = np.packbits(is_nonzero, axis=1, bitorder="little")
        bitmap = np.pad(packed_bytes, ((0, 0), (0, -packed_bytes.shape[1] % 8))).view(
            "<u8"
        )
        return cls(bitmap, dense_bins[is_nonzero])

    @classmethod
    def stacked(cls, blocks: Sequence["SparseBins"]) -> "SparseBins":
        """Concatenate blocks row-wise."""
        return cls(
            np.vstack([b.marks for b in blocks]), np.hstack([b.bins for b in blocks])
        )

    def __len__(self) -> int:
        return len(self.marks)

    def __getitem__(self, rows: np.ndarray | slice) -> "SparseBins":
        """Select rows by index. The indices must be unique and ascending."""
        row_mask = np.zeros(len(self), bool)
        row_mask[rows] = True
        row_lengths = np.diff(self._starts[:: self.marks.shape[1]])
        return SparseBins(self.marks[rows], self.bins[np.repeat(row_mask, row_lengths)])

    @property
    def nbytes(self) -> int:
        """Memory usage in bytes during tree training, including the cached offsets."""
        return self.marks.nbytes + self.bins.nbytes + self._starts.nbytes

    @cached_property
    def _starts(self) -> np.ndarray:
        return _cumulative_popcount(self.marks)

    def look_up(self, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the bin for each (row, feature) pair."""
        word_idx, masks = self._places(rows, features)
        result = np.zeros(len(rows), self.bins.dtype)
        nonzero = np.flatnonzero((self.marks.ravel()[word_idx] & masks) > 0)
        result[nonzero] = self.bins[
            _rank(self.marks, self._starts, word_idx[nonzero], masks[nonzero])
        ]
        return result

    def among(
        self, rows: np.ndarray, row_nodes: np.ndarray, node_features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each row's non-zero entries for the candidate features of its tree node.

        ``row_nodes`` holds each row's node, and ``node_features`` has one column of ascending
        feature indices per node. Each batch contains the entries' indices into ``rows``, their
        column-major indices into ``node_features``, and their bins.
        """
        node_bitmap = np.zeros((node_features.shape[1], self.marks.shape[1]), np.uint64)
        np.add.at(
            node_bitmap.ravel(),
            *map(np.ravel, self._places(np.arange(len(node_bitmap)), node_features))
        )
        node_offsets = _cumulative_popcount(node_bitmap)

        matches = self.marks.take(rows, axis=0)
        matches &= node_bitmap.take(row_nodes, axis=0)
        flat_idx = np.flatnonzero(matches > 0)
        remaining = matches.ravel()[flat_idx]
        width = matches.shape[1]
        while len(flat_idx):
            row_idx = flat_idx // width
            low_bits = remaining & -remaining
            word_idx = flat_idx - row_idx * width
            slots = _rank(
                node_bitmap,
                node_offsets,
                row_nodes[row_idx] * width + word_idx,
                low_bits,
            )
            entry_idx = _rank(
                self.marks, self._starts, rows[row_idx] * width + word_idx, low_bits
            )
            yield row_idx, slots, self.bins[entry_idx]
            pending = np.flatnonzero(remaining != low_bits)
            flat_idx = flat_idx[pending]
            remaining = remaining[pending] ^ low_bits[pending]

    def _places(
        self, rows: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_idx = features // _WORD_BITS
        masks = _ONE << (features - word_idx * _WORD_BITS).astype(np.uint64)
        return rows * self.marks.shape[1] + word_idx, masks


def _cumulative_popcount(bitmap: np.ndarray) -> np.ndarray:
    """Return the number of set bits before each word, followed by the total."""
    counts = np.zeros(bitmap.size + 1, np.int32)
    np.cumsum(np.bitwise_count(bitmap), dtype=np.int32, out=counts[1:])
    return counts


def _rank(
    bitmap: np.ndarray, offsets: np.ndarray, word_idx: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Count the set bits before each position, given as a word index and a single-bit mask."""
    rank_in_word = np.bitwise_count(bitmap.ravel()[word_idx] & (masks - _ONE))
    return np.add(offsets[word_idx], rank_in_word, dtype=np.intp)
