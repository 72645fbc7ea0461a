"""Sufficient statistics for linear models and PCA: counts, means and covariances."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronkit.operators.blocks import summarise

_Parts = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Moments:
    """Row count, mean vector and scatter matrix (summed products of deviations from the mean)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def variance(self) -> np.ndarray:
        """Population variance of each column; exactly 0 for constant columns."""
        return np.diag(self.scatter) / self.count


def pool_moments(groups: Iterable[Moments]) -> Moments | None:
    """Pool the moments of several groups, or return ``None`` if there are none.

    This makes cross-validation cheap: one scan computes the moments of every fold, which can then
    be pooled for any training set.
    """
    partials = [astuple(group) for group in groups]
    return Moments(*reduce(_combine, partials)) if partials else None


def grouped_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute moments of non-null numeric columns in one scan, grouped by low-cardinality keys."""

    def summarise_batch(batch: pa.RecordBatch) -> dict[tuple, _Parts]:
        pdf = batch.to_pandas()
        groups = pdf.groupby(list(by)) if by else [((), pdf)]
        return {
            key: _parts(group[list(columns)].to_numpy(float)) for key, group in groups
        }

    stats_by_key = (
        summarise(df.select(*by, *columns), summarise_batch, _merge_by_key) or {}
    )
    return {key: Moments(*stats) for key, stats in sorted(stats_by_key.items())}


def moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments of non-null numeric columns, or return ``None`` for an empty DataFrame."""
    return grouped_moments(df, columns, by=()).get(())


def pairwise_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], Moments]:
    """Compute moments per column pair over pairwise-complete rows, omitting pairs with none."""

    def summarise_batch(batch: pa.RecordBatch) -> dict[tuple, _Parts]:
        values = {name: batch[name].to_numpy(zero_copy_only=False) for name in columns}
        is_valid = {name: ~np.isnan(column) for name, column in values.items()}
        return {
            (x, y): _parts(np.column_stack([values[x][mask], values[y][mask]]))
            for x, y in combinations(columns, 2)
            if (mask := is_valid[x] & is_valid[y]).any()
        }

    numeric_df = df.select(*(df[name].cast("double") for name in columns))
    stats_by_pair = summarise(numeric_df, summarise_batch, _merge_by_key) or {}
    return {pair: Moments(*stats) for pair, stats in stats_by_pair.items()}


def _merge_by_key(left: dict, right: dict) -> dict:
    return (
        left
        | right
        | {key: _combine(left[key], right[key]) for key in left if key in right}
    )


def _parts(matrix: np.ndarray) -> _Parts:
    offsets = matrix - matrix[0]
    mean_offset = offsets.mean(axis=0)
    deviations = offsets - mean_offset
    return len(matrix), matrix[0] + mean_offset, deviations.T @ deviations


def _combine(left: _Parts, right: _Parts) -> _Parts:
    """Merge moments with the Chan-Golub-LeVeque update, which avoids catastrophic cancellation."""
    (m, left_mean, left_scatter), (n, right_mean, right_scatter) = left, right
    delta = right_mean - left_mean
    between_scatter = np.outer(delta, delta) * (m * n / (m + n))
    return (
        m + n,
        left_mean + delta * (n / (m + n)),
        left_scatter + right_scatter + between_scatter,
    )
