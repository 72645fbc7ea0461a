import math

import pytest
from pyspark.sql import functions as F

from patronkit.functions import arrays, vectors
from tests.builders import SPARSE_VECTOR_TYPE, evaluate_column_function


def test_lookup_table_matches_only_known_keys(spark):
    entries = {f"word{i}": i for i in range(500)} | {"café": -1, '"': -2}
    keys = [*entries, "absent", "", None]
    actual = evaluate_column_function(
        spark, arrays.lookup_table(entries, "int"), "string", keys
    )
    assert actual == [*entries.values(), None, None, None]


def test_count_terms_returns_frequencies_per_row(spark):
    actual = evaluate_column_function(
        spark, arrays.count_terms, "array<string>", [list("baabc"), []]
    )
    assert [list(map(tuple, counts)) for counts in actual] == [
        [("a", 2), ("b", 2), ("c", 1)],
        [],
    ]


def test_left_pad_ids_pads_left_and_truncates_right(spark):
    values = [[7], [1, 2, 3, 4], []]
    actual = evaluate_column_function(
        spark, lambda ids: arrays.left_pad_ids(ids, 3), "array<int>", values
    )
    assert actual == [[0, 0, 7], [1, 2, 3], [0, 0, 0]]


def test_vector_validation_rejects_zero_and_malformed_vectors(spark):
    values = [
        [1.0, 0.0],
        [0.0, -0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        None,
    ]
    actual = evaluate_column_function(
        spark,
        lambda col: vectors.is_valid_nonzero_vector(col, 2),
        "array<double>",
        values,
    )
    assert list(map(bool, actual)) == [True] + [False] * 6


def test_cosine_ignores_magnitude(spark):
    values = [[3.0, 3.0], [-0.1, -0.1], [5.0, 0.0], [0.0, 0.0]]
    diagonal = F.lit([1.0, 1.0])
    actual = evaluate_column_function(
        spark, lambda col: vectors.cosine(col, diagonal), "array<double>", values
    )
    assert actual[:3] == pytest.approx([1, -1, math.sqrt(0.5)])
    assert max(map(abs, actual[:3])) <= 1 and actual[3] is None


def test_normalization_preserves_zero_vector(spark):
    actual = evaluate_column_function(
        spark, vectors.unit_length, "array<double>", [[3.0, 4.0], [0.0, 0.0]]
    )
    assert actual == [[0.6, 0.8], [0.0, 0.0]]


def test_interpolates_between_sparse_vectors(spark):
    def interpolate(endpoints):
        return vectors.sparse_between(endpoints[0], endpoints[1], F.lit(0.25))

    endpoints = [(5, [1, 3], [4.0, 8.0]), (5, [0, 3], [4.0, 4.0])]
    (actual,) = evaluate_column_function(
        spark, interpolate, f"array<{SPARSE_VECTOR_TYPE}>", [endpoints]
    )
    assert tuple(actual) == (5, [0, 1, 3], [1.0, 3.0, 7.0])
