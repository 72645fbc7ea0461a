"""Prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990), pretrained on a corpus.

Each byte is encoded in the longest context seen in training. If it never followed that context, the
model emits an *escape* and backs off by dropping the oldest context byte, down to a uniform
distribution. After an escape, bytes seen in the longer context are *excluded* from the shorter one.

The context trie is a DataFrame with one row per node, so it need not fit in memory. A node's key
packs its path at one byte per symbol, with the newest in the lowest byte: a shift gives its parent
(its context), and a mask gives its suffix link. Any symbol that follows a context also follows its
suffix, so an escape always excludes the same symbols and its cost depends only on the context. A
text's code length is therefore a sum of weights over the nodes that occur in it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronkit.llm.additive import HeadLookup, Lookups, Weights, count_keys
from patronkit.llm.batches import broadcast_with_worker_cache
from patronkit.llm.key_index import KeyIndex, hash_to_slots
from patronkit.llm.unigram import plain_words
from patronkit.runtime import store

# 256 byte values plus an end-of-text symbol.
ALPHABET_SIZE = 257
MAX_ORDER = 6
# Lookups run in chunks that fit in the CPU cache; counting uses a larger sort buffer.
SYMBOLS_PER_CHUNK = 1 << 16
SORT_BUFFER_SYMBOLS = 1 << 21

# The text delimiters never occur in UTF-8. Symbols are stored as byte + 1, so none is zero.
_START, _END = b"\xfd", b"\xfe"
_MASKS = [(1 << 8 * symbols) - 1 for symbols in range(MAX_ORDER + 2)]
_PATH_BITS = _MASKS[-1].bit_length()
# Python worker memory per node: key, weight, cumulative weight and hash table slots.
_NODE_BYTES = 40
# Number of index bits in the direct-mapped cache of the most frequent full-length paths.
_SHORTCUT_BITS = 19


class EscapeMethod(NamedTuple):
    """Parameters for estimating the probability that an unseen symbol follows a context.

    Every count is reduced by ``discount``, and the escape gets a count of ``fixed`` plus
    ``per_symbol`` for each distinct symbol seen in the context.
    """

    discount: float
    fixed: float
    per_symbol: float


# Standard escape methods, keyed by their names in the literature.
ESCAPE_METHODS = {
    "A": EscapeMethod(0, 1, 0),
    "C": EscapeMethod(0, 0, 1),
    "D": EscapeMethod(0.5, 0, 0.5),
}


@dataclass(frozen=True)
class PpmSettings:
    """PPM model settings. ``order`` is the maximum context length in bytes.

    ``as_words`` normalizes texts with ``plain_words``, so that scores are comparable with those of
    word models. ``head_bytes`` controls how much of the trie is broadcast rather than joined, and
    does not affect scores.
    """

    order: int = 5
    escape: EscapeMethod = ESCAPE_METHODS["D"]
    as_words: bool = False
    head_bytes: int = 40 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.order <= MAX_ORDER:
            raise ValueError(
                f"the order must be from 0 to {MAX_ORDER}, not {self.order}"
            )


@dataclass(frozen=True)
class PpmModel:
    """Trie weights, plus the baseline log10 probabilities per text and per symbol.

    Score texts with ``score_texts``. A text's ``units`` counts its bytes and its end marker, and
    ``hits / units`` is one more than the mean context order at which they were encoded.
    """

    weights: Weights
    per_text: float
    per_symbol: float
    settings: PpmSettings

    def head_lookup(self) -> HeadLookup:
        """Return a longest-match lookup over the broadcast head; the first probe usually hits."""
        spark = self.weights.table.sparkSession
        has_tail = self.weights.tail is not None
        settings = self.settings
        build_head = partial(_TrieHead, symbols=self.settings.order + 1)
        get_head = broadcast_with_worker_cache(spark, self.weights.head, build_head)

        def look_up(texts: pa.Array) -> Iterator[Lookups]:
            for row_indices, paths in _paths(texts, settings):
                weights, match_lengths = get_head().longest_matches(paths)
                miss_indices = np.flatnonzero(
                    (match_lengths <= settings.order) & has_tail
                )
                keys = paths[miss_indices] | match_lengths[miss_indices] << _PATH_BITS
                yield Lookups(row_indices, weights, match_lengths, miss_indices, keys)

        return look_up

    def tail_keys(self, missed_key: Column) -> Column:
        """Return the suffixes of a path that are longer than its match in the head."""
        match_length = F.shiftright(missed_key, _PATH_BITS).cast("int")
        masks = F.slice(
            _mask_array(), match_length + 2, self.settings.order + 1 - match_length
        )
        return F.transform(masks, lambda mask: missed_key.bitwiseAND(mask))

    def baseline(self, units: Column) -> Column:
        """Return the score of a text whose symbols all back off to the uniform distribution."""
        return self.per_text + units * self.per_symbol


def fit_ppm_model(
    docs: DataFrame, text: str = "text", settings: PpmSettings = PpmSettings()
) -> PpmModel:
    """Fit a PPM model without truncating texts or pruning the trie.

    A null or empty text contributes only an end marker, and duplicate rows are each counted. Only
    the ``text`` column is read, and the result does not depend on row order or ties among counts.
    Empty input produces a uniform model.
    """
    leaves = count_keys(docs, text, partial(_count_paths, settings=settings), "bigint")
    nodes = _build_trie(leaves, settings.order)
    node_weights = _node_weights(nodes, settings.escape)
    weights = Weights.split(node_weights, F.lit(_NODE_BYTES), settings.head_bytes)

    # The root is a context of every symbol; runs of start markers are contexts of the first symbol.
    implicit_keys = [
        int.from_bytes([ord(_START) + 1] * size) for size in range(settings.order + 1)
    ]
    implicit_rows = (
        weights.table.filter(F.col("key").isin(implicit_keys))
        .select("key", "weight")
        .collect()
    )
    escape_weights = dict(implicit_rows)
    per_symbol = escape_weights.pop(0, 0.0) - math.log10(ALPHABET_SIZE)
    return PpmModel(weights, sum(escape_weights.values(), 0.0), per_symbol, settings)


def bits_per_symbol(score: Column) -> Column:
    """Return the mean code length from a ``score_texts`` struct. Lower means more fluent text."""
    return -score["log10"] / math.log10(2) / score["units"]


def _paths(
    texts: pa.Array, settings: PpmSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each symbol's row index and full-context key, in chunks of bounded size."""
    text_bytes = (plain_words(texts) if settings.as_words else texts).cast(pa.binary())
    delimited = pc.binary_join_element_wise(
        _START * settings.order, text_bytes, _END, b""
    )
    ends = np.cumsum(pc.binary_length(delimited).to_numpy())
    stream = np.frombuffer(delimited.buffers()[2], np.uint8, ends[-1])
    byte_windows = np.ndarray(
        len(stream), ">i8", np.pad(stream + 1, (7, 0)), strides=(1,)
    )
    for start in range(0, len(stream), SYMBOLS_PER_CHUNK):
        stop = start + SYMBOLS_PER_CHUNK
        row_indices = np.repeat(
            np.arange(len(ends)), np.diff(ends.clip(start, stop), prepend=start)
        )
        paths = byte_windows[start:stop].astype(np.int64) & _MASKS[settings.order + 1]
        is_encoded = stream[start:stop] != ord(_START)
        yield row_indices[is_encoded], paths[is_encoded]


def _count_paths(
    slices: Iterator[pa.Array], settings: PpmSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct paths and their partial counts each time the sort buffer is flushed."""

    def sort_and_count(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        paths.sort()
        run_starts = np.flatnonzero(np.append(True, paths[1:] != paths[:-1]))
        return paths[run_starts], np.diff(run_starts, append=len(paths))

    buffer = np.empty(SORT_BUFFER_SYMBOLS, np.int64)
    num_buffered = 0
    for texts in slices:
        for _, paths in _paths(texts, settings):
            if num_buffered + len(paths) > len(buffer):
                yield sort_and_count(buffer[:num_buffered])
                num_buffered = 0
            buffer[num_buffered : num_buffered + len(paths)] = paths
            num_buffered += len(paths)
    if num_buffered:
        yield sort_and_count(buffer[:num_buffered])


def _mask_array() -> Column:
    return F.array(*(F.lit(mask).cast("bigint") for mask in _MASKS))


def _suffix(key: Column) -> Column:
    """Drop the oldest symbol from a path key."""
    return F.coalesce(
        *(F.when(key > mask, key.bitwiseAND(mask)) for mask in reversed(_MASKS))
    )


def _build_trie(leaves: DataFrame, order: int) -> DataFrame:
    """Return every trie node with its ``occurrences`` and the ``count`` used for prediction.

    Under update exclusion, a shorter context is updated only after an escape from the longer one,
    which happens once per longer node. The counts can therefore be derived from the set of leaves,
    regardless of text order.
    """
    suffixes = F.array(
        *(F.col("key").bitwiseAND(mask) for mask in _MASKS[1 : order + 2])
    )
    nodes = store(
        leaves.withColumn("key", F.explode(suffixes))
        .groupBy("key")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    update_counts = nodes.groupBy(_suffix(F.col("key")).alias("key")).count()
    return nodes.join(update_counts, "key", "left").withColumn(
        "count", F.coalesce("count", "occurrences")
    )


def _node_weights(nodes: DataFrame, method: EscapeMethod) -> DataFrame:
    """Compute each node's contribution to the log10 probability per occurrence.

    As a context, a node adds the escape cost, adjusted for exclusion. As a symbol, it cancels its
    parent's escape cost and replaces its suffix's probability with its own. A node's children and
    incoming suffix links are each bounded by the alphabet size, so there are no hot keys.
    """
    context_window = Window.partitionBy("context")
    discounted_count = F.col("count") - method.discount
    escape_count = method.fixed + method.per_symbol * F.count("*").over(context_window)
    total = F.sum(discounted_count).over(context_window) + escape_count
    probs = store(
        nodes.withColumn("context", F.shiftright("key", 8))
        .withColumns(
            {"share": discounted_count / total, "escape": escape_count / total}
        )
        .drop("count")
    )

    suffix_probs = probs.select(
        F.col("key").alias("suffix"), F.col("share").alias("shorter_share")
    )
    ordered_window = context_window.orderBy("key").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    excluded_mass = F.sum("shorter_share").over(ordered_window)
    return (
        probs.withColumn("suffix", _suffix(F.col("key")))
        .join(suffix_probs, "suffix", "left")
        .fillna(1 / ALPHABET_SIZE, ["shorter_share"])
        .withColumn("charge", F.log10(F.col("escape") / (1 - excluded_mass)))
        .withColumn(
            "gain", F.log10(F.col("share") / F.col("shorter_share")) - F.col("charge")
        )
        .selectExpr(
            "occurrences",
            "stack(2, key, gain, NULL, context, NULL, charge) AS (key, gain, charge)",
        )
        .groupBy("key")
        .agg(
            (F.zeroifnull(F.max("gain")) + F.zeroifnull(F.max("charge"))).alias(
                "weight"
            ),
            F.max(F.when(F.isnull("gain"), 1).otherwise(F.col("occurrences"))).alias(
                "occurrences"
            ),
        )
    )


class _TrieHead:
    """In-memory index of the most frequent nodes, with weights summed over each node's suffixes.

    The sum includes the node itself. A suffix occurs at least as often as its node, so it is always
    in the head too.
    """

    def __init__(self, nodes: pa.Table, symbols: int) -> None:
        keys = nodes["key"].to_numpy()
        weights = nodes["weight"].to_numpy()
        self._index = KeyIndex(keys)
        self._symbols = symbols
        self._totals = np.append(weights, 0.0)
        for start, mask in product(range(0, len(keys), SYMBOLS_PER_CHUNK), _MASKS[1:]):
            longer_indices = start + np.flatnonzero(
                keys[start : start + SYMBOLS_PER_CHUNK] > mask
            )
            self._totals[longer_indices] += weights[
                self._index.places(keys[longer_indices] & mask)
            ]

        self._shortcuts = np.full((1 << _SHORTCUT_BITS, 2), -1)
        leaf_indices = np.flatnonzero(keys > _MASKS[symbols - 1])
        for start in reversed(
            range(0, min(len(leaf_indices), len(self._shortcuts)), SYMBOLS_PER_CHUNK)
        ):
            chunk = leaf_indices[start : start + SYMBOLS_PER_CHUNK]
            slots, first_indices = np.unique(
                hash_to_slots(keys[chunk], _SHORTCUT_BITS), return_index=True
            )
            entries = np.column_stack([keys[chunk], self._totals[chunk].view(np.int64)])
            self._shortcuts[slots] = entries[first_indices]

    def longest_matches(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative weight and length of each path's longest suffix in the head.

        The cache stores each path next to its cumulative weight, so most need one memory read.
        """
        keys, totals = self._shortcuts.take(
            hash_to_slots(paths, _SHORTCUT_BITS), axis=0
        ).T
        totals = totals.view(np.float64)
        lengths = np.full(len(paths), self._symbols)
        cache_misses = np.flatnonzero(keys != paths)
        totals[cache_misses], lengths[cache_misses] = self._searched(
            paths[cache_misses]
        )
        return totals, lengths

    def _searched(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = self._index.places(paths)
        lengths = np.full(len(paths), self._symbols)
        unmatched = np.flatnonzero(indices < 0)
        for length in range(self._symbols - 1, 0, -1):
            if not len(unmatched):
                break
            indices[unmatched] = matches = self._index.places(
                paths[unmatched] & _MASKS[length]
            )
            lengths[unmatched] = length
            unmatched = unmatched[matches < 0]
        lengths[unmatched] = 0
        return self._totals.take(indices), lengths
