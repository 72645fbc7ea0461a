"""Statistics for summaries, box plots, histograms and density curves.

Null and non-finite values are excluded per column, so they don't affect other columns' statistics.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import equal_width_bin, is_finite
from patronkit.operators.ordering import order_statistics
from patronkit.operators.profiling import (
    aggregate_per_column,
    stack_columns,
    fill_missing_cells,
)
from patronkit.runtime import create_small_df

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# Approximate quantiles have a relative rank error of at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
# Beyond this many bandwidths the normal density underflows to 0 in double precision.
KERNEL_CUTOFF = 39
MIN_DENSITY = 1e-12


def finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns to ``column_name`` and a double ``value``, keeping finite values."""
    stacked = stack_columns(df, columns, keep).withColumn(
        "value", F.col("value").cast("double")
    )
    return stacked.filter(is_finite(F.col("value")))


def _compute_column_stats(values: DataFrame, **aggs: Column) -> DataFrame:
    """Eagerly aggregate by ``column_name`` so the result can be broadcast and reused."""
    stats = values.groupBy("column_name").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return create_small_df(values.sparkSession, stats.collect(), stats.schema.toDDL())


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``q1``, ``q2`` and ``q3`` for each non-empty column, using linear interpolation."""

    def get_ranks(count: int) -> list[float]:
        return [probability * (count - 1) for probability in QUARTILES.values()]

    def get_adjacent_ranks(count: int) -> set[int]:
        return {
            round_fn(rank)
            for rank in get_ranks(count)
            for round_fn in (math.floor, math.ceil)
        }

    values = finite_values(df, columns)
    stats = order_statistics(
        values, F.col("value"), get_adjacent_ranks, by=F.col("column_name")
    )

    def interpolate(name: str, rank: float) -> float:
        lower = stats[name].value_at[math.floor(rank)]
        upper = stats[name].value_at[math.ceil(rank)]
        return lower + rank % 1 * (upper - lower)

    rows = [
        (name, *(interpolate(name, r) for r in get_ranks(stats[name].count)))
        for name in stats
    ]
    return create_small_df(
        df.sparkSession, rows, "column_name string, q1 double, q2 double, q3 double"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""

    def build_aggs(column: Column) -> dict[str, Column]:
        value = F.when(is_finite(column), column.cast("double"))
        return {
            "value_count": F.count(value),
            "mean": F.avg(value),
            "sd": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return (
        aggregate_per_column(df, columns, build_aggs)
        .join(exact_quartiles(df, columns), "column_name", "left")
        .select(
            "column_name",
            "value_count",
            "mean",
            "sd",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def describe_approximately(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Summarise each group and column in one pass; only the quartiles are approximate."""
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        stack_columns(df, columns, by)
        .filter(is_finite(F.col("value")))
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min_value"),
            *(
                quartiles[i].cast("double").alias(name)
                for i, name in enumerate(QUARTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )


def box_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (min and max within the Tukey fences) and outlier counts."""
    value = F.col("value")
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_low = value < F.col("q1") - margin - FENCE_TOLERANCE
    is_high = value > F.col("q3") + margin + FENCE_TOLERANCE
    inlier = F.when(~is_low & ~is_high, value)
    return (
        finite_values(df, columns)
        .join(F.broadcast(exact_quartiles(df, columns)), "column_name")
        .groupBy("column_name", *QUARTILES)
        .agg(
            F.min(inlier).alias("low_whisker"),
            F.max(inlier).alias("high_whisker"),
            F.count_if(is_low).alias("low_outliers"),
            F.count_if(is_high).alias("high_outliers"),
        )
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 10,
    classes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count each column's values in equal-width bins, overall and per class."""
    classes = classes or {}
    flagged = df.select(
        *columns, *(condition.alias(name) for name, condition in classes.items())
    )
    values = finite_values(flagged, columns, keep=list(classes))
    bounds = _compute_column_stats(values, low=F.min("value"), high=F.max("value"))
    low, high = F.col("low"), F.col("high")
    counts = (
        values.join(F.broadcast(bounds), "column_name")
        .groupBy(
            "column_name",
            equal_width_bin(F.col("value"), low, high, bins).alias("bin_no"),
        )
        .agg(
            F.count("*").alias("value_count"),
            *(F.count_if(name).alias(name) for name in classes),
        )
    )
    all_bins = bounds.select(
        "column_name", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin_no")
    )
    return (
        fill_missing_cells(counts, all_bins)
        .join(F.broadcast(bounds), "column_name")
        .select(
            "column_name",
            "bin_no",
            (low + F.col("bin_no") * (high - low) / bins).alias("bin_low"),
            (low + (F.col("bin_no") + 1) * (high - low) / bins).alias("bin_high"),
            "value_count",
            *classes,
        )
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], num_points: int = 100
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth for each non-constant column.

    The grid extends three bandwidths beyond the min and max. Duplicate values are pre-aggregated,
    and each kernel is evaluated only at the grid points within its cutoff.
    """
    values = finite_values(df, columns)
    scott_bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    grids = _compute_column_stats(
        values,
        total=F.count("*"),
        bandwidth=scott_bandwidth,
        start=F.min("value") - 3 * scott_bandwidth,
        step=(F.max("value") - F.min("value") + 6 * scott_bandwidth) / (num_points - 1),
        varies=F.min("value") < F.max("value"),
    ).filter("varies")

    bandwidth = F.col("bandwidth")
    start = F.col("start")
    step = F.col("step")
    grid_value = start + F.col("point_no") * step
    cutoff = KERNEL_CUTOFF * bandwidth
    first = F.greatest(F.floor((F.col("value") - cutoff - start) / step), F.lit(0))
    last = F.least(
        F.ceil((F.col("value") + cutoff - start) / step), F.lit(num_points - 1)
    )
    distance = (grid_value - F.col("value")) / bandwidth
    kernel_sums = (
        values.groupBy("column_name", "value")
        .count()
        .join(F.broadcast(grids), "column_name")
        .withColumn(
            "point_no", F.explode(F.sequence(first.cast("int"), last.cast("int")))
        )
        .groupBy("column_name", "point_no")
        .agg(F.sum(F.col("count") * F.exp(-distance * distance / 2)).alias("height"))
    )
    all_points = grids.select(
        "column_name",
        F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))).alias("point_no"),
    )
    density = F.col("height") / (F.col("total") * bandwidth * math.sqrt(2 * math.pi))
    return (
        fill_missing_cells(kernel_sums, all_points)
        .join(F.broadcast(grids), "column_name")
        .select(
            "column_name",
            "point_no",
            "bandwidth",
            grid_value.alias("grid_value"),
            F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )
