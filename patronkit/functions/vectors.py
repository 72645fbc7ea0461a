"""Arithmetic on vector columns.

A dense vector is an ``array<double>``. A sparse vector is a ``struct(size, indices, values)``
with ascending indices. Both are plain SQL types, so they can be grouped, hashed and stored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronkit.functions.arrays import array_sum, bind
from patronkit.functions.numbers import is_finite


def dense_vector(*values: Column | str) -> Column:
    """Build a dense vector from numeric columns."""
    return F.array(*values).cast("array<double>")


def sparse_vector(size: Column | int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values."""
    return F.struct(
        F.lit(size).alias("size"), indices.alias("indices"), values.alias("values")
    )


def is_valid_nonzero_vector(vector: Column, size: int) -> Column:
    """Check whether a dense vector has exactly ``size`` elements, all finite and not all zero."""
    return (
        (F.size(vector) == size)
        & F.forall(vector, lambda x: x.isNotNull() & is_finite(x))
        & F.exists(vector, lambda x: x != 0)
    )


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of a dense vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def unit_length(vector: Column) -> Column:
    """L2-normalise a dense vector. A zero vector is returned unchanged."""

    def normalize(values: Column) -> Column:
        return bind(
            length(values),
            lambda norm: F.when(norm == 0, values).otherwise(
                F.transform(values, lambda x: x / norm)
            ),
        )

    return bind(vector, normalize)


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity of dense vectors, clamped to [-1, 1]; null if either is zero."""
    dot_product = array_sum(F.zip_with(left, right, lambda a, b: a * b))
    return bind(
        F.try_divide(dot_product, length(left) * length(right)),
        lambda value: F.when(F.abs(value) > 1, F.signum(value)).otherwise(value),
    )


def dense_between(start: Column, end: Column, share: Column) -> Column:
    """Linearly interpolate between two dense vectors by the fraction ``share``."""
    return F.zip_with(start, end, lambda a, b: a + share * (b - a))


def sparse_between(start: Column, end: Column, share: Column) -> Column:
    """Linearly interpolate between two sparse vectors by the fraction ``share``."""

    def interpolate(_index: Column, a: Column, b: Column) -> Column:
        start_value = F.coalesce(a, F.lit(0.0))
        return start_value + share * (F.coalesce(b, F.lit(0.0)) - start_value)

    interpolated = F.map_zip_with(
        F.map_from_arrays(start["indices"], start["values"]),
        F.map_from_arrays(end["indices"], end["values"]),
        interpolate,
    )
    return bind(
        F.sort_array(F.map_entries(interpolated)),
        lambda entries: sparse_vector(start["size"], entries["key"], entries["value"]),
    )
