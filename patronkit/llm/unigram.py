"""Unigram language model with additive smoothing, used as a baseline for other language models."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.llm.additive import HeadLookup, Lookups, Weights, count_keys
from patronkit.llm.batches import broadcast_with_worker_cache
from patronkit.llm.key_index import WordIndex

HEAD_BYTES = 16 << 20

# Per-word overhead in the broadcast head table: the string offset and the weight.
_ENTRY_BYTES = 12


def plain_words(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, trim each text and collapse ASCII whitespace to single spaces."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return pc.binary_join(words, pa.scalar(" ", texts.type))


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split each text into words and append an empty string as the end-of-text token."""
    clean = plain_words(texts).cast(pa.string())
    with_eos = pc.if_else(
        pc.equal(clean, ""), clean, pc.binary_join_element_wise(clean, "", " ")
    )
    return pc.split_pattern(with_eos, " ")


def _build_word_index(head: pa.Table) -> tuple[WordIndex, np.ndarray]:
    """Return the head table's word index and weights, with a trailing zero for lookup misses."""
    words = head["key"].combine_chunks().cast(pa.string())
    return WordIndex(words), np.append(head["weight"].to_numpy(), 0.0)


@dataclass(frozen=True)
class UnigramModel:
    """Gives a token with count ``c`` the probability ``(c + s) / (tokens + s * (distinct + 1))``.

    ``s`` is ``smoothing``, and all out-of-vocabulary words share one extra vocabulary entry. Score
    texts with ``score_texts``; each in-vocabulary token counts as a hit.
    """

    weights: Weights
    tokens: int
    distinct: int
    smoothing: float

    def head_lookup(self) -> HeadLookup:
        """Return a function that looks up each distinct word in the head table once per batch."""
        get_head = broadcast_with_worker_cache(
            self.weights.table.sparkSession, self.weights.head, _build_word_index
        )
        has_tail = self.weights.tail is not None

        def lookup_tokens(texts: pa.Array) -> Iterator[Lookups]:
            token_lists = _tokenize(texts)
            encoded = token_lists.flatten().dictionary_encode()
            codes = encoded.indices.to_numpy()
            index, weights = get_head()
            positions = index.places(encoded.dictionary)
            is_hit = (positions >= 0)[codes]
            miss_indices = np.flatnonzero(~is_hit & has_tail)
            missed_words = encoded.dictionary.take(codes[miss_indices])
            row_ids = pc.list_parent_indices(token_lists).to_numpy()
            yield Lookups(
                row_ids, weights[positions][codes], is_hit, miss_indices, missed_words
            )

        return lookup_tokens

    def tail_keys(self, missed: Column) -> Column:
        """Return the missed word as the only join key for the tail table."""
        return F.array(missed)

    def baseline(self, units: Column) -> Column:
        """Return the log10 probability of ``units`` out-of-vocabulary tokens."""
        smoothed_total = self.tokens + self.smoothing * (self.distinct + 1)
        return units * math.log10(self.smoothing / smoothed_total)


def fit_unigram_model(
    docs: DataFrame,
    text_col: str = "text",
    smoothing: float = 0.5,
    head_bytes: int = HEAD_BYTES,
) -> UnigramModel:
    """Fit a unigram model on each text's ``plain_words`` plus one end-of-text token.

    A null or empty text contributes only the end-of-text token. Rows are not deduplicated, and
    only ``text_col`` is read.
    """

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        return (
            pc.value_counts(_tokenize(texts).flatten()).flatten() for texts in batches
        )

    counts = count_keys(docs, text_col, count_tokens, "string")
    entries = counts.withColumn("weight", F.log10(F.col("occurrences") / smoothing + 1))
    weights = Weights.split(entries, F.octet_length("key") + _ENTRY_BYTES, head_bytes)
    n_tokens, n_vocab = weights.table.agg(
        F.zeroifnull(F.sum("occurrences")), F.count("*")
    ).first()
    return UnigramModel(weights, n_tokens, n_vocab, smoothing)
