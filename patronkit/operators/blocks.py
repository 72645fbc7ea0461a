"""Batched NumPy operations for linear algebra that is slow in SQL expressions.

Spark handles partitioning and shuffling; each task holds only one bounded batch as a matrix.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

Summary = TypeVar("Summary")

# Maximum number of elements in a temporary matrix (32 MB).
BLOCK_VALUES = 4_000_000
# Number of partial summaries merged by one task or by the final collect.
MERGE_FAN_IN = 16
# Maximum total elements across the partial summaries in a single merge (512 MB).
MERGED_VALUES = 64_000_000
# Maximum number of elements in the slice of a large sum that one task reduces (4 MB).
SLICE_VALUES = 500_000

# Gathered rows are used immediately, so shrink their blocks by this factor for cache locality.
_CACHE_FACTOR = 32


@dataclass(frozen=True)
class SparseRows:
    """A batch of sparse vectors with entries stored contiguously in row-major order."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows: np.ndarray | slice) -> "SparseRows":
        entries = _concat_ranges(self._starts()[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.indices[entries], self.values[entries], self.width
        )

    def __matmul__(self, table: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix. Identical rows produce identical results."""
        if table.ndim == 1:
            return np.bincount(
                self.entry_rows(), self.values * table[self.indices], len(self)
            )
        starts = self._starts()
        sums = np.zeros((len(self), table.shape[1]))
        for length in np.unique(self.lengths[self.lengths > 0]):
            row_ids = np.flatnonzero(self.lengths == length)
            for block in row_slices(
                len(row_ids), length * table.shape[1] * _CACHE_FACTOR
            ):
                idx = starts[row_ids[block], None] + np.arange(length)
                sums[row_ids[block]] = (
                    self.values[idx][:, None] @ table[self.indices[idx]]
                )[:, 0]
        return sums

    def _starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def entry_rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def dense(self) -> np.ndarray:
        """Convert to a dense matrix."""
        matrix = np.zeros((len(self), self.width))
        matrix[self.entry_rows(), self.indices] = self.values
        return matrix

    def leading_columns(self, width: int) -> "SparseRows":
        """Return the first ``width`` columns."""
        mask = self.indices < width
        lengths = np.bincount(self.entry_rows()[mask], minlength=len(self))
        return SparseRows(lengths, self.indices[mask], self.values[mask], width)

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        order = np.argsort(self.indices, kind="stable")
        lengths = np.bincount(self.indices, minlength=self.width)
        return SparseRows(
            lengths, self.entry_rows()[order], self.values[order], len(self)
        )

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return np.bincount(self.entry_rows(), self.values**2, len(self))

    def dots_with(self, other: "SparseRows") -> np.ndarray:
        """Compute all pairwise dot products with the rows of ``other``, using shared columns."""
        order = np.argsort(other.indices, kind="stable")
        columns = other.indices[order]
        other_rows = other.entry_rows()
        dots = np.empty((len(self), len(other)))
        for rows in row_slices(len(self), len(columns)):
            block = self[rows]
            starts = np.searchsorted(columns, block.indices)
            n_matches = np.searchsorted(columns, block.indices, side="right") - starts
            matches = order[_concat_ranges(starts, n_matches)]
            flat_idx = (
                np.repeat(block.entry_rows() * len(other), n_matches)
                + other_rows[matches]
            )
            products = np.repeat(block.values, n_matches) * other.values[matches]
            dots[rows].flat = np.bincount(flat_idx, products, len(block) * len(other))
        return dots

    def paired_dots(self, other: "SparseRows") -> np.ndarray:
        """Compute each row's dot product with the corresponding row of ``other``."""
        row_ids = self.entry_rows()
        flat_idx = row_ids * self.width + self.indices
        other_flat_idx = np.append(other.entry_rows() * self.width + other.indices, -1)
        pos = np.searchsorted(other_flat_idx[:-1], flat_idx)
        hits = np.flatnonzero(other_flat_idx[pos] == flat_idx)
        return np.bincount(
            row_ids[hits], self.values[hits] * other.values[pos[hits]], len(self)
        )

    def distances_to(self, other: "SparseRows") -> np.ndarray:
        """Compute each row's Euclidean distance to the corresponding row of ``other``."""
        flat_idx = [
            side.entry_rows() * self.width + side.indices for side in (self, other)
        ]
        unique_idx, inverse = np.unique(np.concatenate(flat_idx), return_inverse=True)
        differences = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return (
            np.bincount(unique_idx // max(self.width, 1), differences**2, len(self))
            ** 0.5
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def read_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray | SparseRows:
    """Read a non-empty Arrow column of dense or sparse vectors, in plain or MLlib format."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_struct(vectors.type):
        width = vectors.field("size")[0].as_py()
        if width is None:
            return read_vectors(vectors.field("values"))
        indices = vectors.field("indices")
        values = vectors.field("values")
        lengths = pc.list_value_length(indices).to_numpy()
        return SparseRows(
            lengths, indices.flatten().to_numpy(), values.flatten().to_numpy(), width
        )
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))


def read_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like ``read_vectors``, but always return a dense matrix."""
    rows = read_vectors(vectors)
    return rows.dense() if isinstance(rows, SparseRows) else rows


def to_arrow(result: pa.Array | np.ndarray | dict) -> pa.Array:
    """Convert to an Arrow array of scalars (1-D input), lists (2-D input) or structs (dict)."""
    if isinstance(result, pa.Array):
        return result
    if isinstance(result, dict):
        return pa.StructArray.from_arrays(
            list(map(to_arrow, result.values())), list(result)
        )
    if result.ndim == 1:
        return pa.array(result)
    offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
    return pa.ListArray.from_arrays(offsets, result.ravel())


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices."""
    squares = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.maximum(squares - 2 * left @ right.T, 0)


def rows_per_block(width: int) -> int:
    """Return how many rows of the given width fit in a temporary matrix (at least one)."""
    return max(BLOCK_VALUES // max(width, 1), 1)


def row_slices(rows: int, width: int) -> Iterator[slice]:
    """Yield consecutive row slices that each fit in a temporary matrix of the given width."""
    step = rows_per_block(width)
    return (slice(start, start + step) for start in range(0, rows, step))


def map_batches(
    column: Column | str, func: Callable[[pa.Array], object], data_type: str
) -> Column:
    """Apply ``func`` to each batch as an Arrow UDF; it may return anything ``to_arrow`` accepts.

    Spark 4.1 can't plan this UDF over an expression with nested lambdas, so materialise it first.
    """

    def apply(batch: pa.Array) -> pa.Array:
        return to_arrow(func(batch))

    return F.arrow_udf(apply, data_type)(column)


def with_optimiser_barrier(df: DataFrame, column: str) -> DataFrame:
    """Prevent Catalyst from inlining ``column`` into downstream expressions; rows are unchanged."""
    return df.withColumn(column, F.explode(F.array(column)))


def add_parts(left: tuple, right: tuple) -> tuple:
    """Merge two tuples of partial sums by element-wise addition."""
    return tuple(a + b for a, b in zip(left, right))


def summarise(
    df: DataFrame,
    of_batch: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = add_parts,
    values: int = 1,
) -> Summary | None:
    """Reduce a materialised DataFrame to a fixed-size summary, or ``None`` if it is empty.

    Tree aggregation bounds the number of summaries per merge regardless of the partition count.
    ``values`` is the number of elements in a summary; larger summaries use a smaller fan-in.
    """
    fan_in = min(max(MERGED_VALUES // max(values, 1), 2), MERGE_FAN_IN)

    def reduce_and_pack(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        summaries = iter(summaries)
        for first in summaries:
            yield pa.record_batch({"summary": [pack(reduce(merge, summaries, first))]})

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_and_pack(of_batch(batch) for batch in batches if batch.num_rows)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_and_pack(
            unpack(x.as_py()) for batch in batches for x in batch["summary"]
        )

    partials = df.mapInArrow(summarise_partition, "summary binary")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_partials, "summary binary"
        )
    packed = partials.collect()
    return reduce(merge, (unpack(row.summary) for row in packed)) if packed else None


def sum_batches(
    df: DataFrame,
    of_batch: Callable[[pa.RecordBatch], tuple],
    shapes: Sequence[tuple[int, ...]],
    num_tasks: int | None = None,
) -> list[np.ndarray]:
    """Like ``summarise``, for array sums of the given ``shapes`` too large to merge in one task.

    Each partition's sums are split into slices, and each slice is reduced by a separate task, so
    the driver receives each element once. If set, ``num_tasks`` caps the tasks reading the input.
    """
    df, num_tasks = (
        (df.coalesce(num_tasks), num_tasks)
        if num_tasks
        else (df, df.rdd.getNumPartitions())
    )
    ends = np.cumsum([math.prod(shape) for shape in shapes]).tolist()
    step = max(min(SLICE_VALUES, MERGED_VALUES // max(num_tasks, 1)), 1)
    starts = range(0, ends[-1], step)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(ends[-1])
        for batch in filter(len, batches):
            for total, partial in zip(np.split(sums, ends), of_batch(batch)):
                total += np.ravel(partial)
        for slice_id, start in enumerate(starts):
            yield pa.record_batch(
                {"slice": [slice_id], "sums": [pack(sums[start : start + step])]}
            )

    def reduce_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_id, total = None, 0
        for batch in filter(len, batches):
            slice_id = batch["slice"][:1]
            total = sum((unpack(item.as_py()) for item in batch["sums"]), total)
        if slice_id is not None:
            yield pa.record_batch({"slice": slice_id, "sums": [pack(total)]})

    slices = (
        df.mapInArrow(sum_partition, "slice bigint, sums binary")
        .withColumn("task", F.spark_partition_id())
        .repartitionById(len(starts), F.col("slice").cast("int"))
        .sortWithinPartitions("task")
        .mapInArrow(reduce_slice, "slice bigint, sums binary")
    )
    sums = np.zeros(ends[-1])
    collected = slices.collect()
    while collected:
        slice_id, packed = collected.pop()
        sums[starts[slice_id] : starts[slice_id] + step] = unpack(packed)
    return [total.reshape(shape) for total, shape in zip(np.split(sums, ends), shapes)]


def pack(value: object, codec: str = "lz4") -> bytes:
    """Pickle and compress a value. Arrays are often mostly zeros, so they compress well."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, codec) as stream:
        pickle.dump(value, stream, pickle.HIGHEST_PROTOCOL)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes, codec: str = "lz4") -> Any:
    """Decompress and unpickle a value serialised by ``pack``."""
    with pa.CompressedInputStream(pa.BufferReader(packed), codec) as stream:
        return pickle.load(stream)


def vector_sum(vector: Column | str, weight: Column) -> Column:
    """Aggregate the weighted sum of dense vectors, combining map-side. Weights must be >= 0."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector), weight))


def vector_mean(vector: Column | str) -> Column:
    """Aggregate the mean of dense vectors, combining map-side."""
    return vector_to_array(Summarizer.mean(array_to_vector(vector)))


def is_dense(df: DataFrame, column: str) -> bool:
    """Return whether a vector column is dense rather than sparse."""
    return isinstance(df.schema[column].dataType, ArrayType)


def vector_width(df: DataFrame, column: str) -> Column:
    """Return the dimension of a dense or sparse vector."""
    return F.size(column) if is_dense(df, column) else F.col(column)["size"]


def stored_entries(df: DataFrame, column: str) -> Column:
    """Return the number of stored entries in a dense or sparse vector."""
    return F.size(column if is_dense(df, column) else F.col(column)["values"])


def to_arrow_compatible(df: DataFrame, column: str) -> Column:
    """Convert a vector column to a format that Arrow transfers to Python efficiently.

    MLlib's dense vectors have null indices, and Arrow's writer rescans all null lists in the batch
    after every row. Empty lists avoid this overhead.
    """
    if not isinstance(df.schema[column].dataType, VectorUDT):
        return F.col(column)
    vector = F.unwrap_udt(column)
    indices = F.coalesce(vector["indices"], F.array().cast("array<int>"))
    return vector.withField("indices", indices).alias(column)


def with_ml_vectors(df: DataFrame, column: str) -> DataFrame:
    """Convert a column of dense or sparse vectors to MLlib's ``VectorUDT``."""
    if is_dense(df, column):
        return df.withColumn(column, array_to_vector(column))
    # SQL has no constructor for MLlib's sparse vectors, but Arrow represents them as this struct.
    udt_struct = F.struct(F.lit(0).cast("tinyint").alias("type"), f"{column}.*")
    schema = [
        StructField(column, VectorUDT()) if f.name == column else f for f in df.schema
    ]
    struct_df = df.withColumn(column, udt_struct)
    return struct_df.mapInArrow(lambda batches: batches, StructType(schema))
