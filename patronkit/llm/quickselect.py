"""Multi-pivot quickselect (Hoare): find a DataFrame's k-th smallest key without a full sort."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from patronkit.functions.randomness import DEFAULT_SEED, random_key

NUM_PIVOTS = 63


def kth_key(
    df: DataFrame,
    key: Column,
    k: int,
    num_pivots: int = NUM_PIVOTS,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return the ``k``-th smallest (1-based) struct key of a materialized DataFrame as a constant.

    Each iteration samples random pivots from the candidate keys, and counts exactly how many keys
    are less than, equal to and greater than each. This narrows the search to one range between
    pivots, about ``2 / num_pivots`` of the candidates, until the target key is itself a pivot. Only
    pivots and counts are collected to the driver. Keys may repeat, and null fields sort first.
    """
    keys = df.select(key.alias("key"))
    value = F.col("key")
    array_type = ArrayType(keys.schema["key"].dataType)
    is_above_lower_bound = is_below_upper_bound = F.lit(True)
    for step in count():
        candidates = keys.filter(is_above_lower_bound & is_below_upper_bound)
        sample_df = candidates.orderBy(random_key(seed + step, "pivot", value)).limit(
            num_pivots
        )
        sorted_keys = F.sort_array(F.collect_set(value))
        pivots_json, pivot_count = sample_df.agg(
            F.to_json(sorted_keys), F.size(sorted_keys)
        ).first()
        pivots = F.from_json(F.lit(pivots_json), array_type)

        # Even partitions hold keys between pivots; odd partitions hold keys equal to a pivot.
        num_smaller_pivots = F.size(F.filter(pivots, lambda pivot: pivot < value))
        partition = 2 * num_smaller_pivots + F.array_contains(pivots, value).cast("int")
        kth_partition, k = _find_kth_partition(
            k, dict(candidates.groupBy(partition).count().collect())
        )
        pivot_index, is_pivot = divmod(kth_partition, 2)
        if is_pivot:
            return pivots[pivot_index]
        if pivot_index > 0:
            is_above_lower_bound = value > pivots[pivot_index - 1]
        if pivot_index < pivot_count:
            is_below_upper_bound = value < pivots[pivot_index]


def _find_kth_partition(k: int, sizes: dict[int, int]) -> tuple[int, int]:
    """Return the partition containing the ``k``-th key, and the key's rank within it."""
    for partition in sorted(sizes):
        if 1 <= k <= sizes[partition]:
            return partition, k
        k -= sizes[partition]
    raise ValueError("k must be from 1 to the number of rows")
