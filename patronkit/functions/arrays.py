"""Row-level helpers for array columns."""

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTRIES_PER_BUCKET = 3


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst inlines an expression wherever it is used, so an expression referenced inside a lambda
    would otherwise be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant(value: Any, data_type: str) -> Column:
    """Build a constant-folded array, map or struct literal, sent to the JVM as one JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_table(
    entries: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string column in ``entries``, returning null if missing.

    Spark scans map literals linearly. Hashing the keys into many small buckets keeps lookups
    constant-time.
    """
    buckets: list[dict] = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = constant(buckets, f"array<map<string, {value_type}>>")
    return lambda key: F.get(hash_table, (F.crc32(key) % len(buckets)).cast("int"))[key]


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def count_terms(terms: Column) -> Column:
    """Return a ``struct(term, term_count)`` for each distinct term, in ascending term order."""

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_terms,
                lambda term, i: F.when(
                    ~term.eqNullSafe(F.get(sorted_terms, i + 1)), i + 1
                ),
            )
        )
        return bind(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, i: F.struct(
                    F.get(sorted_terms, end - 1).alias("term"),
                    (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).alias(
                        "term_count"
                    ),
                ),
            ),
        )

    return bind(F.sort_array(terms), run_length_encode)


def left_pad_ids(ids: Column, length: int) -> Column:
    """Truncate to the first ``length`` IDs, left-padding shorter sequences with zeros."""
    return bind(
        F.slice(ids, 1, length),
        lambda truncated: F.concat(
            F.array_repeat(F.lit(0), length - F.size(truncated)), truncated
        ),
    )
