"""Exact-size splits, folds and samples that are deterministic for a given seed.

In every function, ``key`` names a unique, non-null integer id column.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import flag
from patronkit.functions.randomness import DEFAULT_SEED, random_key, uniform
from patronkit.operators.ordering import MAX_GROUPS, segment_by_rank, with_position
from patronkit.runtime import collect_bounded

SPLIT_NAMES = ["train", "validation", "test"]


def _exact_fraction_of(row_count: int, fraction: float) -> Fraction:
    """Compute ``row_count * fraction`` without floating-point error, so 0.3 of 10 is exactly 3."""
    return row_count * Fraction(str(fraction))


def _holdout_cut(fraction: float) -> Callable[[int], list[int]]:
    return lambda row_count: [math.ceil(_exact_fraction_of(row_count, fraction))]


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the named split."""
    return F.col("split_name") == name


def class_sizes(df: DataFrame, label_col: str = "label") -> dict[int, int]:
    """Return the row count for each label."""
    return dict(
        sorted(collect_bounded(df.groupBy(label_col).count(), MAX_GROUPS, "the labels"))
    )


def holdout_split(
    df: DataFrame, key: str, test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``: ``test`` for ceil(test_fraction * n) random rows, otherwise ``train``."""
    segment = segment_by_rank(
        df, random_key(seed, "holdout", key), _holdout_cut(test_fraction)
    )
    return df.withColumn("split_name", F.when(segment == 0, "test").otherwise("train"))


def validation_split(
    df: DataFrame, key: str, holdout_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split like ``holdout_split``, assigning half the holdout (rounded down) to ``validation``."""

    def get_cut_ranks(row_count: int) -> list[int]:
        (holdout_count,) = _holdout_cut(holdout_fraction)(row_count)
        return [holdout_count // 2, holdout_count]

    segment = segment_by_rank(df, random_key(seed, "holdout", key), get_cut_ranks)
    return df.withColumn("split_name", F.lit(["validation", "test", "train"])[segment])


def repeated_holdouts(
    df: DataFrame,
    key: str,
    split_count: int,
    test_fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replicate rows for each one-based ``split_no``, sampling ``is_test`` independently per split."""
    replicated = df.withColumn(
        "split_no", F.explode(F.sequence(F.lit(1), F.lit(split_count)))
    )
    sort_key = random_key(seed, "holdout", "split_no", key)
    segment = segment_by_rank(
        replicated, sort_key, _holdout_cut(test_fraction), by=F.col("split_no")
    )
    return replicated.withColumn("is_test", segment == 0)


def ordered_split(df: DataFrame, key: str, train_fraction: float) -> DataFrame:
    """Add ``split_name``: ``train`` for the first floor(train_fraction * n) keys, then ``test``."""
    segment = segment_by_rank(
        df,
        F.col(key),
        lambda row_count: [math.floor(_exact_fraction_of(row_count, train_fraction))],
    )
    return df.withColumn("split_name", F.when(segment == 0, "train").otherwise("test"))


def three_way_split(
    df: DataFrame, position: Column, train_fraction: float = 0.8
) -> DataFrame:
    """Add ``split_name`` and ``split_pos`` based on a contiguous, zero-based ``position``.

    The first ``train_fraction`` of rows go to train. The rest are divided evenly between validation
    and test, with any extra row going to test.
    """
    row_count = df.count()
    validation_start = math.floor(_exact_fraction_of(row_count, train_fraction))
    test_start = validation_start + (row_count - validation_start) // 2
    segment = flag(position >= validation_start) + flag(position >= test_start)
    return df.withColumns(
        {
            "split_name": F.lit(SPLIT_NAMES)[segment],
            "split_pos": position - F.lit([0, validation_start, test_start])[segment],
        }
    )


def with_batches(df: DataFrame, position_col: str, batch_size: int) -> DataFrame:
    """Add ``batch_no``, grouping consecutive zero-based positions into batches of ``batch_size``."""
    return df.withColumn(
        "batch_no", F.call_function("div", F.col(position_col), F.lit(batch_size))
    )


def consecutive_folds(df: DataFrame, key: str, fold_count: int) -> DataFrame:
    """Add a one-based ``fold_no`` in key order. The first n % fold_count folds get an extra row."""

    def get_cut_ranks(row_count: int) -> list[int]:
        fold_size, remainder = divmod(row_count, fold_count)
        return [
            fold * fold_size + min(fold, remainder) for fold in range(1, fold_count)
        ]

    return df.withColumn("fold_no", segment_by_rank(df, F.col(key), get_cut_ranks) + 1)


def stratified_folds(
    df: DataFrame, key: str, fold_count: int, label_col: str = "label"
) -> DataFrame:
    """Add a one-based ``fold_no``, stratified by label.

    Row i (zero-based, in key order) of a label's m rows goes to fold floor(fold_count * i / m) + 1.
    """

    def get_cut_ranks(row_count: int) -> list[int]:
        return [
            math.ceil(Fraction(fold * row_count, fold_count))
            for fold in range(1, fold_count)
        ]

    return df.withColumn(
        "fold_no",
        segment_by_rank(df, F.col(key), get_cut_ranks, by=F.col(label_col)) + 1,
    )


def sample_per_class(
    df: DataFrame,
    key: str,
    max_rows: int,
    label_col: str = "label",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample ``max_rows`` rows per label, keeping all rows of smaller classes."""
    sort_key = random_key(seed, "downsample", key)
    return df.filter(
        segment_by_rank(df, sort_key, lambda _: [max_rows], by=F.col(label_col)) == 0
    )


def sample_at_most(
    df: DataFrame, key: str, max_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample ``max_rows`` rows (or all, if fewer) without shuffling them."""
    return df.filter(
        segment_by_rank(df, random_key(seed, "bound", key), lambda _: [max_rows]) == 0
    )


def sample_rows(
    df: DataFrame, key: str, max_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a small random sample of at most ``max_rows`` rows, in random order."""
    return df.orderBy(random_key(seed, "sample", key)).limit(max_rows)


def sample_wide_rows(
    df: DataFrame, key: str, max_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the same sample as ``sample_rows``, using a key-only scan to prefilter the rows.

    This avoids sending a full sample of wide rows from every partition to a single merge task.
    """
    sort_key = random_key(seed, "sample", key)
    threshold = (
        sample_rows(df.select(key), key, max_rows, seed).agg(F.max(sort_key)).first()[0]
    )
    return sample_rows(df.filter(sort_key <= threshold), key, max_rows, seed)


def shuffle_rows(
    df: DataFrame, key: str, multiple_of: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random one-based ``shuffle_pos`` and truncate to a multiple of ``multiple_of`` rows."""
    shuffled = with_position(df, [random_key(seed, "shuffle", key)], "shuffle_pos")
    shuffled = shuffled.withColumn("shuffle_pos", F.col("shuffle_pos") + 1)
    if multiple_of == 1:
        return shuffled
    return shuffled.filter(
        F.col("shuffle_pos") <= shuffled.count() // multiple_of * multiple_of
    )


def jitter(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    amplitude: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add independent uniform noise from -amplitude to amplitude to each value in ``columns``."""
    return df.withColumns(
        {
            column: F.col(column)
            + (2 * uniform(seed, f"jitter {column}", key) - 1) * amplitude
            for column in columns
        }
    )
