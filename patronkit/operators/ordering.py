"""Row positions, running totals and exact order statistics without a single-partition sort."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from patronkit.functions.arrays import constant
from patronkit.functions.numbers import flag, row_sum
from patronkit.runtime import collect_bounded, materialize

MAX_RANGES = 500_000
MAX_GROUPS = 1000
BUCKETS_PER_PASS = 1024


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based position in ``order`` within the low-cardinality groups ``by``.

    The data is range-partitioned, sorted and materialised. A row's position is its index within its
    partition plus its group's row count in earlier partitions. ``order`` must break all ties, which
    also lets Spark spread a skewed leading key across several partitions.
    """
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    partitioned = _materialise_ranges(
        ordered.withColumn("_serial", F.monotonically_increasing_id()), by
    )
    offsets = _range_offsets(
        partitioned, {"rows": F.count("*")}, own={"serial": F.min("_serial")}
    )
    position = offsets["rows"] + F.col("_serial") - offsets["serial"]
    return partitioned.select(*df.columns, position.alias(output_col))


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum, ``running_<name>``, for each column in ``value_cols``.

    Values must be non-null integers. ``order`` must break all ties within each of the
    low-cardinality groups ``by``.
    """
    partitioned = _materialise_ranges(df.repartitionByRange(*by, *order), by)
    offsets = _range_offsets(
        partitioned, {name: F.sum(name) for name in value_cols}, own={}
    )
    running_window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"running_{name}": offsets[name] + F.sum(name).over(running_window)
        for name in value_cols
    }
    return partitioned.withColumns(totals).drop("_range", "_group")


def _materialise_ranges(partitioned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add partition ids and group keys, then materialise the result.

    Spark samples to choose range boundaries, so they must be fixed before anything depends on them.
    """
    group = F.to_json(F.struct(*by)) if by else F.lit("")
    return materialize(
        partitioned.withColumns({"_range": F.spark_partition_id(), "_group": group})
    )


def _range_offsets(
    partitioned: DataFrame, cumulative: Mapping[str, Column], own: Mapping[str, Column]
) -> Column:
    """Build an expression that looks up the offsets for a row's partition and group.

    ``cumulative`` aggregates are summed over earlier partitions, while ``own`` aggregates cover
    only the current partition.
    """
    aggregates = [value.alias(name) for name, value in {**cumulative, **own}.items()]
    subtotals = partitioned.groupBy("_range", "_group").agg(*aggregates)
    offsets: list[dict] = []
    totals: dict[str, Counter] = defaultdict(Counter)
    for row in sorted(
        collect_bounded(subtotals, MAX_RANGES, "the list of sorted ranges")
    ):
        partition_id, group = row["_range"], row["_group"]
        offsets += [{} for _ in range(len(offsets), partition_id + 1)]
        prefix_sums = {name: totals[group][name] for name in cumulative}
        offsets[partition_id][group] = prefix_sums | {name: row[name] for name in own}
        totals[group].update({name: row[name] for name in cumulative})
    fields = ", ".join(f"{name}: bigint" for name in (*cumulative, *own))
    lookup = constant(offsets, f"array<map<string, struct<{fields}>>>")
    return lookup[F.col("_range")][F.col("_group")]


@dataclass(frozen=True)
class OrderStatistics:
    """A group's value count and its values at the requested zero-based ranks."""

    count: int
    value_at: dict[int, float]


@dataclass(frozen=True)
class _Bracket:
    """A group's search interval ``[low, high]``, with ``count`` values covering ``ranks``."""

    group: Hashable
    low: float
    high: float
    first_rank: int
    count: int
    ranks: list[int]

    def holds_row(self) -> Column:
        return F.col("group").eqNullSafe(self.group) & F.col("value").between(
            self.low, self.high
        )

    def bucket(self) -> Column:
        """Return a bucket key that is non-decreasing in the value and separates the endpoints."""
        value = F.col("value")
        if self.count <= BUCKETS_PER_PASS:
            return value
        if isinstance(self.low, int):
            return F.expr(f"value div {(self.high - self.low) // BUCKETS_PER_PASS + 1}")
        if math.isinf(self.high - self.low):
            return F.signum(value)
        return F.floor((value - self.low) / (self.high - self.low) * BUCKETS_PER_PASS)

    def narrowed(self, buckets: Iterable[Row]) -> list["_Bracket"]:
        """Return a narrower bracket for each bucket that contains a requested rank."""
        sub_brackets, first_rank = [], self.first_rank
        for bucket in sorted(buckets, key=lambda bucket: bucket.low):
            ranks = [
                rank
                for rank in self.ranks
                if first_rank <= rank < first_rank + bucket.rows
            ]
            if ranks:
                sub_brackets.append(
                    _Bracket(
                        self.group,
                        bucket.low,
                        bucket.high,
                        first_rank,
                        bucket.rows,
                        ranks,
                    )
                )
            first_rank += bucket.rows
        return sub_brackets


def order_statistics(
    df: DataFrame,
    value: Column,
    ranks: Callable[[int], Iterable[int]],
    by: Column | None = None,
) -> dict[Hashable, OrderStatistics]:
    """Find the exact values at ``ranks(n)`` among each group's n finite values.

    Input rows are neither sorted nor shuffled. Each pass builds a histogram around every requested
    rank and keeps the bucket containing it, reducing the candidates by roughly 1000x per pass.
    ``by`` must have low cardinality. If it is omitted, the result's only key is ``None``.
    """
    group = F.lit(None).cast("int") if by is None else by
    values = df.select(group.alias("group"), value.alias("value")).filter(
        F.isnotnull("value")
    )
    aggregates = [
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]

    stats, brackets = {}, []
    for row in collect_bounded(
        values.groupBy("group").agg(*aggregates), MAX_GROUPS, "the groups"
    ):
        stats[row.group] = OrderStatistics(row.rows, {})
        target_ranks = [rank for rank in ranks(row.rows) if 0 <= rank < row.rows]
        brackets.append(
            _Bracket(row.group, row.low, row.high, 0, row.rows, target_ranks)
        )

    while True:
        for bracket in brackets:
            if bracket.low == bracket.high:
                stats[bracket.group].value_at.update(
                    dict.fromkeys(bracket.ranks, bracket.low)
                )
        pending = list(enumerate(b for b in brackets if b.ranks and b.low != b.high))
        if not pending:
            return stats
        bracket_id = F.coalesce(*(F.when(b.holds_row(), i) for i, b in pending))
        bucket = F.coalesce(
            *(F.when(F.col("slot") == i, b.bucket()) for i, b in pending)
        )
        candidates = values.withColumn("slot", bracket_id).filter(F.isnotnull("slot"))
        histograms = defaultdict(list)
        for row in (
            candidates.groupBy("slot", bucket.alias("bucket"))
            .agg(*aggregates)
            .collect()
        ):
            histograms[row.slot].append(row)
        brackets = [
            sub_bracket for i, b in pending for sub_bracket in b.narrowed(histograms[i])
        ]


def segment_by_rank(
    df: DataFrame,
    key: Column,
    cut_ranks: Callable[[int], Sequence[int]],
    by: Column | None = None,
) -> Column:
    """Build an expression that assigns zero-based ids to consecutive segments in key order.

    A group of n rows starts a new segment at each rank in ``cut_ranks(n)``. The numeric key must
    be unique within a group. Only the boundary keys are looked up, so exact-size splits require
    no shuffle of the input rows.
    """
    segments = []
    for group, stats in order_statistics(df, key, cut_ranks, by).items():
        boundaries = [
            stats.value_at[rank]
            for rank in cut_ranks(stats.count)
            if rank < stats.count
        ]
        segment = row_sum(flag(key >= boundary) for boundary in boundaries)
        segments.append(
            segment if by is None else F.when(by.eqNullSafe(group), segment)
        )
    return F.coalesce(*segments, F.lit(0))


def ranked_top(df: DataFrame, order: Sequence[Column], count: int) -> DataFrame:
    """Return the first ``count`` rows by ascending ``order``, prepending a one-based ``rank_no``."""
    sort_keys = [key.alias(f"key_{i}") for i, key in enumerate(order)]
    entry = F.struct(*sort_keys, F.struct(*df.columns).alias("row"))
    top = (
        df.orderBy(*order)
        .limit(count)
        .agg(F.sort_array(F.collect_list(entry)).alias("top"))
    )
    return top.select(F.posexplode("top")).select(
        (F.col("pos") + 1).alias("rank_no"), "col.row.*"
    )
