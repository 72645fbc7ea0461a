"""Data cleaning for sparse columns, incomplete rows and outliers."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import all_of
from patronkit.operators.profiling import aggregate_per_column


def sparse_column_report(
    df: DataFrame, columns: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Count zeros and nulls per column; set ``is_dropped`` if the zero ratio > ``threshold``."""
    counts = aggregate_per_column(
        df,
        columns,
        lambda column: {
            "row_count": F.count("*"),
            "zero_count": F.count_if(column == 0),
            "null_count": F.count_if(column.isNull()),
        },
    )
    zero_count = F.col("zero_count")
    row_count = F.col("row_count")
    return counts.withColumn(
        "is_dropped",
        zero_count * threshold.denominator > row_count * threshold.numerator,
    )


def sparse_columns(
    df: DataFrame, columns: Sequence[str], threshold: Fraction
) -> list[str]:
    """Return the names of the columns that ``sparse_column_report`` flags as dropped."""
    report = sparse_column_report(df, columns, threshold)
    return [row.column_name for row in report.collect() if row.is_dropped]


def drop_null_or_zero_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or zero in any of the given columns."""
    return df.filter(all_of(F.col(column) != 0 for column in columns))


def drop_outliers(
    df: DataFrame, columns: Sequence[str], max_z_score: float = 3
) -> DataFrame:
    """Keep rows within ``max_z_score`` sample standard deviations of the mean, column by column.

    Each column's statistics are computed after filtering on the previous columns, which takes one
    aggregation per column. If a step has fewer than two rows, the standard deviation is undefined
    and the result is empty.
    """
    for name in columns:
        column = F.col(name)
        mean, stddev, is_constant = df.agg(
            F.avg(column), F.stddev_samp(column), F.min(column) == F.max(column)
        ).first()
        if stddev is None:
            return df.limit(0)
        if not is_constant:
            df = df.filter(F.abs(column - mean) <= max_z_score * stddev)
    return df
