import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronkit.operators import cleaning, distributions, profiling
from patronkit.operators.blocks import MERGED_VALUES, summarise
from patronkit.operators.moments import grouped_moments, moments, pool_moments
from patronkit.runtime import create_small_df
from tests.comparison import assert_same_rows


@pytest.fixture
def untidy(spark):
    """Return a DataFrame where x includes non-finite values, y is constant and z is all null."""
    values = [1.0, 2.0, 3.0, 4.0, 100.0, math.nan, math.inf, None]
    return create_small_df(
        spark, [(x, 19.99, None) for x in values], "x double, y double, z double"
    )


def test_null_counts_as_distinct_value_and_empty_string_is_not_null(spark):
    df = create_small_df(
        spark, [("a", ""), ("a", "A"), (None, "a")], "x string, y string"
    )
    assert_same_rows(
        profiling.column_profile(df), [("x", 3, 1, 2, 1), ("y", 3, 0, 3, 1)]
    )


def test_distinct_estimate_ignores_order_and_duplicates(spark):
    def estimate_distinct(df):
        return profiling.approximate_column_profile(df).first().distinct_estimate

    ids_df = spark.range(200_000)
    assert estimate_distinct(ids_df) == estimate_distinct(
        ids_df.union(ids_df).repartition(5)
    )
    assert estimate_distinct(ids_df) == pytest.approx(200_000, rel=0.03)


def test_describe_excludes_non_finite_values_per_column(untidy):
    assert_same_rows(
        distributions.describe(untidy, ["x", "z"]),
        [
            ("x", 5, 22.0, math.sqrt(1902.5), 1.0, 2.0, 3.0, 4.0, 100.0),
            ("z", 0, *[None] * 7),
        ],
    )


def test_value_on_iqr_boundary_is_not_an_outlier(spark):
    df = create_small_df(spark, [(x,) for x in (-1.5, 2.0, 3.0, 4.0, 7.0)], "x double")
    expected = [("x", 2.0, 3.0, 4.0, 2.0, 7.0, 1, 0)]
    assert_same_rows(distributions.box_statistics(df, ["x"]), expected)


def test_histograms_keep_empty_bins(untidy):
    result = distributions.histograms(untidy, ["x", "y", "z"], bins=3).toPandas()
    counts = result.sort_values("bin_no").groupby("column_name").value_count.agg(list)
    assert counts.to_dict() == {"x": [4, 0, 1], "y": [8, 0, 0]}


def test_density_skips_constant_and_null_columns_and_integrates_to_one(untidy):
    curve = (
        distributions.density_curves(untidy, ["x", "y", "z"])
        .toPandas()
        .sort_values("point_no")
    )
    assert curve.column_name.tolist() == ["x"] * 100
    assert (curve.density * curve.grid_value.diff()).sum() == pytest.approx(
        1, abs=0.005
    )


def test_undefined_trend_statistics_are_null_for_constant_columns(spark):
    df = spark.range(40, numPartitions=7).select(
        F.lit(0.1).alias("a"),
        "id",
        F.lit(0.3).alias("b"),
        F.lit(None).cast("int").alias("c"),
    )
    trends = {
        row[:2]: row[2:] for row in profiling.pairwise_trends(df, df.columns).collect()
    }
    assert trends["a", "id"] == (40, None, None, None)
    assert trends["id", "b"] == (40, None, pytest.approx(0), pytest.approx(0.3))
    assert trends["id", "c"] == (0, None, None, None)


def test_crosstab_of_empty_input_is_all_zeros(spark):
    counts_df = profiling.crosstab(
        create_small_df(spark, [], "a int, b int"), "a", "b", [0, 1]
    )
    assert [row.row_count for row in counts_df.collect()] == [0] * 9


def test_outliers_are_dropped_sequentially_by_column(spark):
    inliers = [(i, float(i % 2), float(i % 2)) for i in range(30)]
    rows = [*inliers, (30, 1000.0, 1000.0), (31, 0.0, 10.0)]
    df = create_small_df(spark, rows, "id int, x double, y double")
    assert cleaning.drop_outliers(df, ["x", "y"]).count() == 30
    assert cleaning.drop_outliers(df, ["y", "x"]).count() == 31


def test_drop_outliers_keeps_constant_values_but_drops_single_row_input(untidy):
    assert cleaning.drop_outliers(untidy, ["y"]).count() == 8
    assert cleaning.drop_outliers(untidy.limit(1), ["y"]).isEmpty()


def test_sparsity_threshold_is_exclusive_and_nulls_are_not_zeros(spark):
    rows = [(0, 0, None), (0, 0, None), (1, 0, None), (1, 1, 0)]
    df = create_small_df(spark, rows, "half int, most int, missing int")
    assert cleaning.sparse_columns(df, df.columns, Fraction(1, 2)) == ["most"]


def test_summarise_merges_many_partitions_with_tree_aggregation(spark):
    def summarise_batch(batch):
        return batch.num_rows, batch["id"].to_numpy().sum()

    df = spark.range(1000, numPartitions=20)
    assert summarise(df, summarise_batch, values=MERGED_VALUES // 3) == (1000, 499_500)
    assert summarise(spark.range(0), summarise_batch) is None


def test_moments_are_numerically_stable_with_large_offset(spark):
    matrix = np.random.default_rng(3).normal(size=(500, 2)) + [1e9, 0]
    rows = [(i % 3, x, y, 19.99) for i, (x, y) in enumerate(matrix)]
    df = create_small_df(
        spark, rows, "part int, x double, y double, same double"
    ).repartition(5)
    pooled = pool_moments(grouped_moments(df, ["x", "y", "same"], ["part"]).values())
    assert pooled.count == 500 and pooled.variance[2] == 0
    assert np.allclose(
        pooled.scatter[:2, :2] / 500, np.cov(matrix.T, bias=True), atol=1e-6
    )
    assert moments(df.limit(0), ["x"]) is None
