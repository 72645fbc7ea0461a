"""Sequence packing for training examples under three simultaneous limits.

Each sequence is limited in tokens, segments and loss tokens (tokens that contribute to the loss).
Packing uses the dot-product heuristic for vector bin packing (Panigrahy et al., 2011): among the
pieces that fit, pick the one whose demand has the largest dot product with the remaining capacity.

Each partition is packed independently using a bounded pool, which avoids a shuffle. Token ids are
stored as little-endian unsigned 32-bit integers in a binary column, and loss masks as one byte (0
or 1) per token. A null mask means that every token contributes to the loss.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cache
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from patronkit.llm.batches import map_texts, broadcast_with_worker_cache, sanitize_text
from patronkit.llm.vocabulary import (
    BYTE_LEVEL_PATTERN,
    ID_BYTES,
    Vocabulary,
    pack_token_ids,
    with_word_cache,
)
from patronkit.operators.blocks import with_optimiser_barrier

POOL_SIZE = 1024
ROWS_PER_BATCH = 512
MAX_FAST_PATH_WORD_LENGTH = 10_000

PIECE_SCHEMA = """
    start bigint, length bigint, loss_tokens bigint, example_tokens bigint, sequence_id bigint,
    offset bigint, token_ids binary, loss_mask binary
"""


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class DeferredExamples(NamedTuple):
    """Documents whose ``text`` column is tokenized lazily, inside the packing task."""

    docs: DataFrame
    text: str
    encode: Callable[[str], bytes]


def document_examples(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    text_column: str = "text",
    deferred: bool = False,
) -> DataFrame | DeferredExamples:
    """Tokenize each full text into ``token_ids`` and append ``eos_id``, with loss on all tokens.

    Null text is treated as empty. Existing ``token_ids`` and ``loss_mask`` columns are overwritten.

    Set ``deferred`` when passing the result directly to ``pack``. The pieces are the same, but each
    task needs one Python worker instead of two, each of which would end up holding a tokenizer.
    """
    if deferred:
        get_encoder = broadcast_with_worker_cache(
            docs.sparkSession, tokenizer_json, _Encoder
        )
        return DeferredExamples(
            docs,
            text_column,
            lambda text: get_encoder().encode(text) + pack_token_ids([eos_id]),
        )
    ids = F.concat(
        _token_ids(docs.sparkSession, tokenizer_json, text_column),
        F.lit(pack_token_ids([eos_id])),
    )
    return docs.withColumns({"token_ids": ids, "loss_mask": F.lit(None).cast("binary")})


def instruction_examples(
    pairs: DataFrame, tokenizer_json: str, eos_id: int
) -> DataFrame:
    """Tokenize ``prompt`` and ``response`` like ``document_examples``, masking loss on the prompt."""
    spark = pairs.sparkSession
    prompt = _token_ids(spark, tokenizer_json, "prompt")
    response = F.concat(
        _token_ids(spark, tokenizer_json, "response"), F.lit(pack_token_ids([eos_id]))
    )
    parts = [F.col("token_ids")[0], F.col("token_ids")[1]]
    masks = [
        _repeat_byte(mask_value, F.length(ids) / ID_BYTES)
        for mask_value, ids in enumerate(parts)
    ]
    return pairs.withColumn("token_ids", F.array(prompt, response)).withColumns(
        {"token_ids": F.concat(*parts), "loss_mask": F.concat(*masks)}
    )


def pack(
    examples: DataFrame | DeferredExamples,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    fill_gaps_from: int | None = None,
) -> DataFrame:
    """Pack examples and return one row per piece, with its ``sequence_id`` and ``offset``.

    Every token belongs to exactly one piece. An example is split if it exceeds a limit on its own.
    With ``fill_gaps_from``, which suits continuous text, examples are also split to fill gaps of at
    least that many tokens when no whole piece fits.

    Examples with null or empty token ids are skipped. A mask of the wrong length is truncated or
    padded with ones. Duplicate rows and null example ids are packed normally, ties go to the lowest
    pool index, and other columns are ignored. Empty input gives empty output.
    """
    content_columns, encode = ["token_ids", "loss_mask"], None
    if isinstance(examples, DeferredExamples):
        examples, text_column, encode = examples
        content_columns = [sanitize_text(text_column), F.lit(None).cast("binary")]
    schema = StructType([examples.schema[id_column], *StructType.fromDDL(PIECE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _piece_rows(
            _Pool(limits, fill_gaps_from).sequences(_read_examples(batches, encode))
        )
        while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    inputs = examples.select(id_column, *content_columns).toDF(
        "example", "content", "mask"
    )
    # Without the barrier, Catalyst would fold the partition id to 0 for all rows of a local relation.
    with_partition_id = with_optimiser_barrier(inputs, "mask").select(
        F.spark_partition_id(), "*"
    )
    return with_partition_id.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``segment_lengths`` and padded token ids and loss mask."""
    mask = F.coalesce("loss_mask", _repeat_byte(1, F.col("length"))).alias("loss_mask")
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids", mask))
    )

    def concat_and_pad(field: str, padding: bytes) -> Column:
        concatenated = F.aggregate(
            F.col("segments")[field], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.rpad(concatenated, limits.tokens * len(padding), F.lit(padding)).alias(
            field
        )

    grouped = pieces.groupBy("sequence_id").agg(segments.alias("segments"))
    return grouped.select(
        "sequence_id",
        F.col("segments.length").alias("segment_lengths"),
        concat_and_pad("token_ids", pack_token_ids([pad_id])),
        concat_and_pad("loss_mask", b"\0"),
    )


def _repeat_byte(byte: int, length: Column) -> Column:
    return F.rpad(F.lit(b""), length.cast("int"), F.lit(bytes([byte])))


def _token_ids(spark: SparkSession, tokenizer_json: str, text_column: str) -> Column:
    get_encoder = broadcast_with_worker_cache(spark, tokenizer_json, _Encoder)
    return map_texts(
        text_column,
        lambda texts: list(map(get_encoder().encode, texts.to_pylist())),
        "binary",
    )


class _Encoder:
    """Produces the same ids as ``tokenizers`` using the much faster BPE merges of ``tiktoken``.

    ``tiktoken`` fails on extremely long words, so those fall back to ``tokenizers``. The encoder has
    no reference cycles, so a worker frees its tables as soon as it moves on to other work.
    """

    def __init__(self, tokenizer_json: str) -> None:
        vocabulary = Vocabulary(tokenizer_json)
        merged_ids = [vocabulary.ids[left + right] for left, right in vocabulary.merges]
        if (
            vocabulary.word_end
            or vocabulary.pattern != BYTE_LEVEL_PATTERN
            or merged_ids != sorted(merged_ids)
        ):
            raise ValueError(
                "packing needs a byte-level vocabulary numbered in merge order"
            )
        ranks = {
            vocabulary.raw_bytes(token): token_id
            for token, token_id in vocabulary.ids.items()
            if token not in vocabulary.specials
        }
        fast_encoding = tiktoken.Encoding(
            "packing",
            pat_str=vocabulary.pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        get_fallback_tokenizer = cache(lambda: Tokenizer.from_str(tokenizer_json))

        def encode_word(word: str) -> bytes:
            if len(word) > MAX_FAST_PATH_WORD_LENGTH:
                return pack_token_ids(
                    get_fallback_tokenizer().encode(word, add_special_tokens=False).ids
                )
            return pack_token_ids(fast_encoding.encode_ordinary(word))

        self._vocabulary = vocabulary
        self._ordinary = with_word_cache(encode_word)

    def encode(self, text: str) -> bytes:
        normalise = self._vocabulary.normalise
        chunks, remainder = self._vocabulary.split_at_specials(text)
        parts = [
            self._ordinary(normalise(chunk)) + pack_token_ids([special_id])
            for chunk, special_id in chunks
        ]
        return b"".join([*parts, self._ordinary(normalise(remainder))])


class _Piece(NamedTuple):
    partition: int
    example: Any
    example_tokens: int
    start: int
    ids: bytes | memoryview
    mask: bytes | memoryview | None

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    @property
    def loss_tokens(self) -> int:
        return (
            self.length
            if self.mask is None
            else self.length - bytes(self.mask).count(0)
        )

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["_Piece", "_Piece"]:
        """Split into a copy of the longest prefix within both limits and a view of the remainder."""
        if self.mask is None:
            length = min(self.length, max_tokens, max_loss_tokens)
            prefix_mask = remainder_mask = None
        else:
            cumulative_loss_tokens = np.cumsum(
                np.frombuffer(self.mask[:max_tokens], np.uint8) > 0
            )
            length = int(
                np.searchsorted(cumulative_loss_tokens, max_loss_tokens, side="right")
            )
            prefix_mask = bytes(self.mask[:length])
            remainder_mask = memoryview(self.mask)[length:]
        ids = memoryview(self.ids)
        metadata = (self.partition, self.example, self.example_tokens)
        return (
            _Piece(*metadata, self.start, bytes(ids[: length * ID_BYTES]), prefix_mask),
            _Piece(
                *metadata, self.start + length, ids[length * ID_BYTES :], remainder_mask
            ),
        )


class _Pool:
    """Bounded buffer of pending pieces, with their demand vectors stored as matrix columns."""

    def __init__(self, limits: SequenceLimits, fill_gaps_from: int | None) -> None:
        self._limits = limits
        self._capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], float
        )
        self._least_gap = fill_gaps_from or np.inf
        self._pieces: list[_Piece] = []
        self._demands = np.zeros((len(self._capacity), POOL_SIZE))

    def sequences(self, examples: Iterable[_Piece]) -> Iterator[list[_Piece]]:
        for remainder in examples:
            while remainder.ids:
                piece, remainder = remainder.cut(
                    self._limits.tokens, self._limits.loss_tokens
                )
                if piece.length == self._limits.tokens:
                    yield [piece]
                    continue
                self._add(piece)
                if len(self._pieces) == POOL_SIZE:
                    yield self._fill_sequence()
        while self._pieces:
            yield self._fill_sequence()

    def _fill_sequence(self) -> list[_Piece]:
        # Normalise demands and remaining space by capacity, and weight each dimension by the total
        # demand of the pending pieces.
        weights = self._demands[:, : len(self._pieces)].sum(axis=1) / self._capacity**3
        remaining, sequence = self._capacity.copy(), []
        while self._pieces and remaining[0] and remaining[1]:
            demands = self._demands[:, : len(self._pieces)]
            scores = (weights * remaining) @ demands
            fits = (demands <= remaining[:, None]).all(axis=0)
            best = (scores * fits).argmax()
            piece = (
                self._take(best)
                if fits[best]
                else self._cut_to_fit(scores.argmax(), remaining)
            )
            if piece is None:
                break
            sequence.append(piece)
            remaining -= (piece.length, 1, piece.loss_tokens)
        return sequence

    def _cut_to_fit(self, index: int, remaining: np.ndarray) -> _Piece | None:
        max_tokens, _, max_loss_tokens = map(int, remaining)
        if min(max_tokens, max_loss_tokens) < self._least_gap:
            return None
        prefix, remainder = self._take(index).cut(max_tokens, max_loss_tokens)
        self._add(remainder)
        return prefix

    def _add(self, piece: _Piece) -> None:
        self._demands[:, len(self._pieces)] = piece.length, 1, piece.loss_tokens
        self._pieces.append(piece)

    def _take(self, index: int) -> _Piece:
        pieces = self._pieces
        pieces[index], pieces[-1] = pieces[-1], pieces[index]
        self._demands[:, index] = self._demands[:, len(pieces) - 1]
        return pieces.pop()


def _read_examples(
    batches: Iterable[pa.RecordBatch], encode: Callable[[str], bytes] | None = None
) -> Iterator[_Piece]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            columns = (
                column.to_pylist()
                for column in batch.slice(start, ROWS_PER_BATCH).columns
            )
            for partition_id, example_id, content, mask in zip(*columns):
                ids = encode(content) if encode else content
                if length := len(ids or b"") // ID_BYTES:
                    resized_mask = (
                        None if mask is None else mask[:length].ljust(length, b"\1")
                    )
                    yield _Piece(
                        partition_id,
                        example_id,
                        length,
                        0,
                        ids[: length * ID_BYTES],
                        resized_mask,
                    )


def _piece_rows(sequences: Iterable[list[_Piece]]) -> Iterator[tuple]:
    for index, sequence in enumerate(sequences):
        sequence_id = sequence[0].partition << 32 | index
        offset = 0
        for piece in sequence:
            sizes = piece.length, piece.loss_tokens, piece.example_tokens
            yield piece.example, piece.start, *sizes, sequence_id, offset, *_piece_bytes(
                piece
            )
            offset += piece.length


def _piece_bytes(piece: _Piece) -> tuple[bytes, bytes | None]:
    return bytes(piece.ids), None if piece.mask is None else bytes(piece.mask)
