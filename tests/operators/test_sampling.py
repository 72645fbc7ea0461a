from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronkit.operators import sampling


def ids(df) -> set[int]:
    return {row.id for row in df.collect()}


@pytest.mark.parametrize(
    ("rows", "share", "expected"), [(10, 0.3, 3), (11, 0.3, 4), (1, 0.2, 1)]
)
def test_holdout_size_is_exact(spark, rows, share, expected):
    split_df = sampling.holdout_split(spark.range(rows), "id", share)
    assert split_df.where(sampling.in_split("test")).count() == expected


def test_holdout_depends_on_seed_not_partitioning(spark):
    def get_holdout_ids(df, seed):
        return ids(
            sampling.holdout_split(df, "id", 0.2, seed).where(sampling.in_split("test"))
        )

    df = spark.range(3000)
    assert (
        get_holdout_ids(df, 1)
        == get_holdout_ids(df.repartition(3), 1)
        != get_holdout_ids(df, 2)
    )


def test_repeated_holdouts_are_independent(spark):
    splits = sampling.repeated_holdouts(spark.range(2001), "id", 3, 0.2).toPandas()
    test_sets = [
        set(group.id) for _, group in splits[splits.is_test].groupby("split_no")
    ]
    assert len(splits) == 3 * 2001 and list(map(len, test_sets)) == [401] * 3
    assert all(
        0.1 < len(left & right) / 401 < 0.3
        for left, right in combinations(test_sets, 2)
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [(7, [1, 1, 2, 2, 3, 4, 5]), (3, [1, 2, 3]), (0, [])]
)
def test_consecutive_folds_assign_remainder_to_first_folds(spark, rows, expected):
    folds_df = sampling.consecutive_folds(spark.range(0, 10 * rows, 10), "id", 5)
    assert [row.fold_no for row in folds_df.orderBy("id").collect()] == expected


def test_stratified_folds_split_each_class_evenly(spark):
    df = spark.range(103).withColumn("label", (F.col("id") % 40 == 0).cast("int"))
    folds = sampling.stratified_folds(df, "id", 5).toPandas().sort_values("id")
    for _, group in folds.groupby("label"):
        assert group.fold_no.tolist() == [
            5 * i // len(group) + 1 for i in range(len(group))
        ]


def test_three_way_split_sizes_and_batch_numbers(spark):
    split_df = sampling.three_way_split(spark.range(203), F.col("id"))
    by_split = (
        sampling.with_batches(split_df, "split_pos", 30)
        .toPandas()
        .groupby("split_name")
    )
    assert by_split.size().to_dict() == {"train": 162, "validation": 20, "test": 21}
    assert by_split.split_pos.min().tolist() == [0, 0, 0]
    assert by_split.batch_no.max().to_dict() == {"train": 5, "validation": 0, "test": 0}


def test_class_smaller_than_sample_size_keeps_all_rows(spark):
    df = spark.range(100).withColumn("label", (F.col("id") < 5).cast("int"))
    assert sampling.class_sizes(sampling.sample_per_class(df, "id", 20)) == {
        0: 20,
        1: 5,
    }
    assert sampling.sample_per_class(df, "id", 0).isEmpty()


def test_shuffle_truncates_row_count_to_multiple(spark):
    shuffled = sampling.shuffle_rows(spark.range(1030), "id", multiple_of=50).toPandas()
    assert (
        sorted(shuffled.shuffle_pos) == list(range(1, 1001)) and shuffled.id.is_unique
    )
    assert abs(shuffled.id.corr(shuffled.shuffle_pos)) < 0.1


def test_jitter_is_bounded_centred_and_independent(spark):
    df = spark.range(4000).withColumns({"a": F.lit(0), "b": F.lit(0)})
    noise = sampling.jitter(df, "id", ["a", "b"], 0.3).toPandas()[["a", "b"]]
    assert noise.abs().max().max() <= 0.3
    assert np.allclose(noise.mean(), 0, atol=0.01) and np.allclose(
        noise.std(), 0.173, atol=0.01
    )
    assert abs(noise.a.corr(noise.b)) < 0.06


def test_wide_columns_are_evaluated_only_for_sampled_rows(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda key: udf_calls.add(1) or key, "bigint")
    df = spark.range(0, 400, numPartitions=4).withColumn("wide", counting_udf("id"))
    result = sampling.sample_wide_rows(df, "id", 10).collect()
    assert (
        udf_calls.value == 10 and result == sampling.sample_rows(df, "id", 10).collect()
    )
