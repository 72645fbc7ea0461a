"""Column profiles, frequency tables and correlations."""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import flag, interval_index, row_sum
from patronkit.operators.moments import Moments, pairwise_moments
from patronkit.operators.ordering import with_position
from patronkit.runtime import create_small_df

# Theta sketches keep the 2^14 smallest hashes: exact below that, 0.8% standard error above.
SKETCH_BITS = 14
TOTAL_LABEL = "All"


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[Column], Mapping[str, Column]],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per column with its ``column_name`` and metrics, using a single aggregation.

    ``totals`` are table-level aggregates, repeated in every row.
    """
    totals = totals or {}

    def build_row(name: str) -> Column:
        fields = {"column_name": F.lit(name), **build_metrics(F.col(name))}
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    return df.agg(
        F.array(*map(build_row, columns)).alias("rows"),
        *(total.alias(name) for name, total in totals.items()),
    ).select(F.inline("rows"), *totals)


def stack_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, dropping null values."""
    stacked = df.unpivot(list(id_cols), list(columns), "column_name", "value")
    return stacked.filter(F.isnotnull("value"))


def _row_and_null_counts(column: Column) -> dict[str, Column]:
    return {"row_count": F.count("*"), "null_count": F.count("*") - F.count(column)}


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts per column. Null counts as one distinct value."""

    def build_metrics(column: Column) -> dict[str, Column]:
        counts = _row_and_null_counts(column)
        distinct_count = F.count_distinct(column) + flag(counts["null_count"] > 0)
        return {**counts, "distinct_values": distinct_count}

    total_nulls = row_sum(
        _row_and_null_counts(F.col(name))["null_count"] for name in df.columns
    )
    return aggregate_per_column(
        df, df.columns, build_metrics, {"total_nulls": total_nulls}
    )


def approximate_column_profile(df: DataFrame) -> DataFrame:
    """Compute row counts, null counts and a ``distinct_estimate`` per column.

    Uses a single scan without shuffling input rows. The estimate depends only on the set of values
    and is unaffected by row order or duplicates.
    """

    def build_metrics(column: Column) -> dict[str, Column]:
        # Null has its own hash, so it counts as one distinct value.
        sketch = F.theta_sketch_agg(F.xxhash64(column), SKETCH_BITS)
        return {
            **_row_and_null_counts(column),
            "distinct_estimate": F.theta_sketch_estimate(sketch),
        }

    return aggregate_per_column(df, df.columns, build_metrics)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, proportion and one-based rank of each column's non-null values.

    Values are cast to strings and returned as ``category``.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    counts = (
        stack_columns(string_df, columns)
        .groupBy("column_name", F.col("value").alias("category"))
        .agg(F.count("*").alias("value_count"))
    )
    ranked = with_position(
        counts, [F.desc("value_count"), "category"], "place", by=["column_name"]
    )
    column_totals = ranked.groupBy("column_name").agg(
        F.sum("value_count").alias("total")
    )
    return ranked.join(F.broadcast(column_totals), "column_name").select(
        *counts.columns,
        (F.col("value_count") / F.col("total")).alias("value_share"),
        (F.col("place") + 1).cast("int").alias("rank_no"),
    )


def fill_missing_cells(counts: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Add a zero-count row for each key in ``expected_keys`` that is missing from ``counts``."""
    count_cols = [name for name in counts.columns if name not in expected_keys.columns]
    return (
        counts.unionByName(expected_keys, allowMissingColumns=True)
        .groupBy(*expected_keys.columns)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
    )


def binned_counts(
    df: DataFrame, value_col: str, edges: Sequence[int], classes: Mapping[str, Column]
) -> DataFrame:
    """Count the rows of each class in every bin ``(above, through]``, including empty bins."""
    bins = create_small_df(
        df.sparkSession,
        [(index, *bounds) for index, bounds in enumerate(pairwise(edges))],
        "band int, above int, through int",
    )
    counts = df.groupBy(interval_index(F.col(value_col), edges).alias("band")).agg(
        *(F.count_if(condition).alias(name) for name, condition in classes.items())
    )
    # A null-safe join stops Spark from inferring a filter that would evaluate the value twice.
    joined = bins.join(counts, bins["band"].eqNullSafe(counts["band"]), "left")
    return joined.select("above", "through", *classes).fillna(0)


def crosstab(
    df: DataFrame, row_key: str, column_key: str, values: Sequence[object]
) -> DataFrame:
    """Count each combination of two non-null columns as ``row_count``, with totals under ``All``.

    Every combination of the expected ``values`` appears, with 0 if it doesn't occur.
    """

    def build_label(name: str) -> Column:
        string_value = F.col(name).cast("string")
        return (
            F.when(F.grouping(name) == 1, TOTAL_LABEL)
            .otherwise(string_value)
            .alias(f"_{name}")
        )

    counts = (
        df.groupBy(row_key, column_key)
        .count()
        .cube(row_key, column_key)
        .agg(build_label(row_key), build_label(column_key), F.sum("count"))
        .drop(row_key, column_key)
        .toDF(row_key, column_key, "row_count")
    )
    labels = [*map(str, values), TOTAL_LABEL]
    expected_keys = create_small_df(
        df.sparkSession, product(labels, labels), "a string, b string"
    )
    return fill_missing_cells(counts, expected_keys.toDF(row_key, column_key))


def pairwise_trends(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation and least-squares fit of y on x for each pair of columns.

    Each pair uses the rows where both values are present. Statistics that are undefined because a
    column is constant are returned as null.
    """
    moments_by_pair = pairwise_moments(df, columns)
    return create_small_df(
        df.sparkSession,
        [
            (*pair, *_fit_trend(moments_by_pair.get(pair)))
            for pair in combinations(columns, 2)
        ],
        """column_x string, column_y string, pair_count bigint, correlation double, slope double,
           intercept double""",
    )


def _fit_trend(
    moments: Moments | None,
) -> tuple[int, float | None, float | None, float | None]:
    if moments is None:
        return 0, None, None, None
    (xx, xy), (_, yy) = moments.scatter
    if xx == 0:
        return moments.count, None, None, None
    correlation = xy / (xx * yy) ** 0.5 if yy else None
    return (
        moments.count,
        correlation,
        xy / xx,
        moments.mean[1] - xy / xx * moments.mean[0],
    )
