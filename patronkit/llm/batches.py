"""Apply Python functions to texts and groups in size-bounded Arrow batches."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

Built = TypeVar("Built")

SLICE_SIZE = 1 << 20
OUTPUT_BATCH_ROWS = 50_000
BATCH_BYTES = 4 * SLICE_SIZE
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already configured.

    Spark's default of 10,000 rows can be tens of megabytes of text. An executor holds several
    off-heap copies of a batch, and each Python worker retains the memory for its largest one.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(column: Column | str) -> Column:
    """Coerce text to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def bounded_slices(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices, each smaller than ``SLICE_SIZE`` excluding its last value."""
    sizes = sizes.fill_null(0).to_numpy()
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // SLICE_SIZE, prepend=-1))
    for start, end in pairwise([*boundaries, len(values)]):
        yield values[start:end]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], Sequence | pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF. Nulls become empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    @F.arrow_udf(data_type)
    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in bounded_slices(batch, pc.binary_length(batch)):
                yield pa.array(func(texts), arrow_type)

    # Mark the UDF nondeterministic so Catalyst won't duplicate it in later filters and expressions.
    return apply_to_texts.asNondeterministic()(sanitize_text(text))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return its output columns. Groups must be bounded in size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(
            lambda batches: to_record_batches(
                map(func, runs(batches, keys)), arrow_schema
            ),
            schema,
        )
    )


def runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows with equal ``keys``, which must be numeric and non-null."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = values[start].tolist()
            if buffer and key != current_key:
                yield _concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def to_record_batches(
    chunks: Iterable[Sequence[np.ndarray]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Coalesce many small chunks of columns into larger record batches."""
    buffer, num_rows = [], 0
    for columns in chunks:
        if len(columns[0]):
            buffer.append(columns)
            num_rows += len(columns[0])
        if num_rows >= OUTPUT_BATCH_ROWS:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*buffer)], schema=schema
            )
            buffer, num_rows = [], 0
    if buffer:
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*buffer)], schema=schema
        )


def broadcast_with_worker_cache(
    spark: SparkSession, data: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast raw ``data`` and return a getter that caches ``build(data)`` on each worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            # Objects built for an earlier job may still be kept alive by reference cycles.
            gc.collect()
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build
