"""Numeric conversion, recoding, binning and exact rounding."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import add, and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def row_sum(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, values, F.lit(0))


def weighted_sum(values: Sequence[Column], weights: Iterable[float]) -> Column:
    """Return the row-wise sum of the columns, each multiplied by its constant weight."""
    return row_sum(
        value * float(weight) for value, weight in zip(values, weights, strict=True)
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def binary_recode(value: Column, reference_value: Any) -> Column:
    """Encode ``reference_value`` as 0 and everything else, including null, as 1."""
    return F.when(value == reference_value, 0).otherwise(1)


def is_finite(value: Column) -> Column:
    """Check whether a number is neither NaN nor infinite; null if the input is null."""
    return (value > -math.inf) & (value < math.inf)


def zero_to_null(value: Column) -> Column:
    """Replace zero with null, for columns where zero marks a missing measurement."""
    return F.when(value != 0, value)


def whole_number(text: Column) -> Column:
    """Parse a string as an integer, allowing zero or space padding; null if not an integer."""
    number = text.try_cast("decimal(38, 18)")
    return F.when(number % 1 == 0, number.try_cast("bigint"))


def zero_pad(number: Column, width: int) -> Column:
    """Zero-pad a number to ``width``. Unlike ``lpad``, truncation keeps the rightmost digits."""
    return F.substring(
        F.concat(F.lit("0" * width), number.cast("string")), -width, width
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_quotient(total: Column, count: Column, scale: int) -> Column:
    """Divide a count or monetary amount using decimal arithmetic, rounding half to even."""
    return F.bround(
        F.try_divide(total.cast("decimal(22, 2)"), count.cast("bigint")), scale
    )


def interval_index(value: Column, edges: Sequence[float]) -> Column:
    """Return ``i`` such that the value is in ``(edges[i], edges[i + 1]]``; null if out of range."""
    return F.coalesce(
        *(
            F.when((value > low) & (value <= high), index)
            for index, (low, high) in enumerate(pairwise(edges))
        )
    )


def equal_width_bin(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based bin index. Bins include their lower edge; the last includes both."""
    index = F.coalesce(
        F.floor(F.try_divide(num_bins * (value - low), high - low)), F.lit(0)
    )
    return F.least(index, F.lit(num_bins - 1)).cast("int")


def band_label(value: Column, bands: Sequence[tuple[float, str]]) -> Column:
    """Return the label of the highest ``(start, label)`` band with ``start <= value``."""
    return F.coalesce(
        *(F.when(value >= start, label) for start, label in sorted(bands)[::-1])
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without large values overflowing or small ones rounding to 0."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
