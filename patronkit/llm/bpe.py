"""Byte-pair encoding and decoding as streaming transducers with constant memory.

Future input can change earlier tokens only through a chain of merges of increasing rank. The
longest such chain in the merge list is its *sufficient lookahead* (Berglund and van der Merwe,
2023). A token that ends at least that far before the end of the buffered input is final, so it is
emitted and dropped from the buffer, regardless of word or text length.
"""

import codecs
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.llm.batches import bounded_slices, map_texts, broadcast_with_worker_cache
from patronkit.llm.characters import compile_split_pattern
from patronkit.llm.vocabulary import (
    TokenIdCache,
    Vocabulary,
    byte_alphabet,
    pack_token_ids,
    with_word_cache,
)

CHUNK_SIZE = 1 << 14
# Merging is the bottleneck, so each worker caches about 100 MB of merge results.
PIECE_CACHE_SIZE = 690_000

# The split patterns need at most this many characters of lookahead to find the end of a piece.
_SPLIT_LOOKAHEAD = 3
_MAX_CARRY_LENGTH = 64
_LAST_WORD_GAP = regex.compile(r"(?r) (?=\S)")
# Only combining marks and trailing Hangul jamo compose with the preceding character.
_LAST_STARTER = regex.compile(r"(?r)[^\p{M}\u1160-\u11FF]")


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, replacing any column of that name.

    The ids match those of the ``tokenizers`` library without added special tokens. A null or empty
    text has no ids. Rows are encoded independently, so duplicates are kept and empty input produces
    empty output. Long texts are processed in chunks, without truncation.
    """
    get_encoder = _shared_encoder(docs.sparkSession, tokenizer_json)

    def encode_texts(texts: pa.Array) -> list[np.ndarray]:
        return list(map(get_encoder().ids_of, texts.to_pylist()))

    return docs.withColumn("token_ids", map_texts(text, encode_texts, "array<int>"))


def decode(
    df: DataFrame, tokenizer_json: str, ids: str = "token_ids", readable: bool = False
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, replacing any column of that name.

    As in the ``tokenizers`` library, a tokenizer without a decoder produces space-separated token
    strings; set ``readable`` to get words instead. Null and unknown ids are skipped, a null array
    decodes to an empty string, and invalid UTF-8 bytes become U+FFFD.
    """
    get_decoder = _shared_decoder(df.sparkSession, tokenizer_json, readable)

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for id_lists in bounded_slices(batch, batch.value_lengths()):
                non_null_ids = (row.values.drop_null().to_numpy() for row in id_lists)
                yield pa.array(map(get_decoder().text_of, non_null_ids), pa.string())

    return df.withColumn(
        "decoded", decode_ids(F.coalesce(ids, F.array().cast("array<int>")))
    )


def round_trip(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Fuse ``encode`` and ``decode``, using one Python worker per task instead of two."""
    get_encoder = _shared_encoder(docs.sparkSession, tokenizer_json)
    get_decoder = _shared_decoder(docs.sparkSession, tokenizer_json, readable=False)

    def encode_and_decode(texts: pa.Array) -> list[tuple[np.ndarray, str]]:
        return [
            (ids, get_decoder().text_of(ids))
            for ids in map(get_encoder().ids_of, texts.to_pylist())
        ]

    result = map_texts(text, encode_and_decode, "struct<ids: array<int>, text: string>")
    return docs.withColumn("token_ids", result).withColumns(
        {"token_ids": F.col("token_ids.ids"), "decoded": F.col("token_ids.text")}
    )


def _shared_encoder(spark: SparkSession, spec: str) -> Callable[[], "StreamingEncoder"]:
    return broadcast_with_worker_cache(
        spark, spec, lambda data: StreamingEncoder(Vocabulary(data))
    )


def _shared_decoder(
    spark: SparkSession, spec: str, readable: bool
) -> Callable[[], "StreamingDecoder"]:
    return broadcast_with_worker_cache(
        spark, spec, lambda data: StreamingDecoder(Vocabulary(data), readable)
    )


def _chunks(values: Sequence) -> Iterator[Sequence]:
    return (
        values[start : start + CHUNK_SIZE]
        for start in range(0, len(values), CHUNK_SIZE)
    )


def compute_lookahead_bound(
    merges: Sequence[tuple[int, int, int]], widths: dict[int, int]
) -> int:
    """Return how many trailing bytes of a prefix can be retokenized by later input.

    ``merges`` lists ``(left, right, merged)`` in rank order. ``reach[t]`` bounds the length of the
    unstable suffix when ``t`` is its first token. A merge with ``t`` on the right extends that
    suffix to include the left token.
    """
    reach = dict.fromkeys(widths, 0)
    used = set()
    for left, right, merged in merges:
        if merged in used:
            raise ValueError("a merge uses a token that a later merge makes")
        used.update((left, right))
        reach[left] = max(reach[left], widths[left] + reach[right])
        reach[merged] = max(reach[merged], reach[left])
    return max(reach.values())


class MergeTransducer:
    """Converts bytes to token ids one piece at a time, using a bounded buffer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in vocabulary.merges
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._widths = {ids[token]: len(vocabulary.raw_bytes(token)) for token in ids}
        self._inner = [ids[character] for character in byte_alphabet()]
        self._final = [
            ids[character + vocabulary.word_end] for character in byte_alphabet()
        ]
        self.lookahead = compute_lookahead_bound(merges, self._widths)
        self.pending = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the current piece and return the newly finalised ids."""
        stable_ids, step = [], self.lookahead + 1
        for start in range(0, len(data), step):
            self.pending += data[start : start + step]
            if len(self.pending) < 2 * step:
                continue
            # Exclude the last byte, which maps to a different symbol if it ends the piece.
            for token in self._merge([self._inner[byte] for byte in self.pending[:-1]]):
                if len(self.pending) - self._widths[token] < step:
                    break
                self.pending = self.pending[self._widths[token] :]
                stable_ids.append(token)
        return stable_ids

    def finish(self, data: bytes) -> list[int]:
        """Consume the rest of the piece (at least one byte) and return its remaining ids."""
        stable_ids = self.feed(data)
        symbols = [self._inner[byte] for byte in self.pending]
        symbols[-1] = self._final[self.pending[-1]]
        self.pending = b""
        return stable_ids + self._merge(symbols)

    def _merge(self, symbols: list[int]) -> list[int]:
        """Repeatedly apply the lowest-ranked merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        merged = self._merged
        no_merge_rank = len(self._merged)
        ranks = list(map(get_rank, pairwise(symbols), repeat(no_merge_rank)))
        while ranks and (rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(rank)
            symbols[pos] = token = merged[rank]
            del symbols[pos + 1], ranks[pos]
            if pos > 0:
                ranks[pos - 1] = get_rank((symbols[pos - 1], token), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((token, symbols[pos + 1]), no_merge_rank)
        return symbols


class StreamingEncoder:
    """Encodes text incrementally. The output does not depend on chunk boundaries."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._pieces = compile_split_pattern(vocabulary.pattern)
        self._longest_special = max(map(len, vocabulary.specials), default=0)
        self._transducer = MergeTransducer(vocabulary)
        self._piece_ids = TokenIdCache(
            lambda piece: pack_token_ids(self._transducer.finish(piece.encode())),
            PIECE_CACHE_SIZE,
        )
        self._settled_ids = with_word_cache(
            lambda text: b"".join(
                map(self._piece_ids.__getitem__, self._pieces.findall(text))
            )
        )

    def ids_of(self, text: str) -> np.ndarray:
        """Encode a complete in-memory text into token ids."""
        return np.frombuffer(b"".join(self.encode(_chunks(text))), "<i4")

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield packed token ids as soon as later input can no longer change them."""
        normalise = self._vocabulary.normalise
        raw, carry, self._transducer.pending = "", "", b""
        for chunk in chunks:
            segments, raw = self._vocabulary.split_at_specials(raw + chunk)
            for segment, special_id in segments:
                yield self._close(carry + normalise(segment)) + pack_token_ids(
                    [special_id]
                )
                carry = ""
            starter = _LAST_STARTER.search(
                raw, endpos=max(len(raw) - self._longest_special, 0)
            )
            if starter:
                ids, carry = self._advance(carry + normalise(raw[: starter.start()]))
                raw = raw[starter.start() :]
                yield ids
        yield self._close(carry + normalise(raw))

    def _close(self, text: str) -> bytes:
        """Encode normalised text that ends on a piece boundary."""
        if not self._transducer.pending:
            return self._settled_ids(text)
        end = self._pieces.match(text).end()
        return pack_token_ids(
            self._transducer.finish(text[:end].encode())
        ) + self._settled_ids(text[end:])

    def _advance(self, text: str) -> tuple[bytes, str]:
        """Encode partial normalised text, returning final ids and a short suffix to carry over."""
        ids = []
        gap = _LAST_WORD_GAP.search(text)
        if gap and gap.start() > 0:
            ids.append(self._close(text[: gap.start()]))
            text = text[gap.start() :]
        if len(text) <= _MAX_CARRY_LENGTH:
            return b"".join(ids), text

        for piece in self._pieces.finditer(text):
            if piece.end() > len(text) - _SPLIT_LOOKAHEAD:
                # Carry over the end of an incomplete piece so the pattern can resume matching it.
                is_long = len(piece[0]) > 2 * _SPLIT_LOOKAHEAD
                cut = piece.end() - _SPLIT_LOOKAHEAD if is_long else piece.start()
                ids.append(
                    pack_token_ids(
                        self._transducer.feed(text[piece.start() : cut].encode())
                    )
                )
                return b"".join(ids), text[cut:]
            ids.append(self._close(piece[0]))
        return b"".join(ids), ""


class StreamingDecoder:
    """Decodes token ids incrementally.

    The only state between chunks is an incomplete UTF-8 sequence (at most three bytes) and whether
    a space is pending after the end of a word.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        as_bytes = readable or vocabulary.decodes_bytes
        self._owes_spaces = bool(vocabulary.word_end) or not as_bytes
        tokens = {**vocabulary.ids, **vocabulary.specials}
        self._unknown = max(tokens.values()) + 1
        self._bytes = np.full(self._unknown + 1, b"", dtype=object)
        for token, token_id in tokens.items():
            ends_word = (
                token.endswith(vocabulary.word_end) or token in vocabulary.specials
            )
            token_bytes = vocabulary.raw_bytes(token) if as_bytes else token.encode()
            needs_space = self._owes_spaces and (ends_word or not as_bytes)
            self._bytes[token_id] = token_bytes + b" " * needs_space

    def text_of(self, ids: np.ndarray) -> str:
        """Decode a complete in-memory array of token ids."""
        return "".join(self.decode(_chunks(ids)))

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the text that can be fully decoded after each chunk."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        pending_space = b""
        for ids in chunks:
            data = pending_space + b"".join(
                self._bytes[np.clip(ids, -1, self._unknown)].tolist()
            )
            pending_space = b" " if self._owes_spaces and data.endswith(b" ") else b""
            yield utf8_decoder.decode(data.removesuffix(pending_space))
        yield utf8_decoder.decode(b"", final=True)
