"""Skew-resistant joins and per-key deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key frequencies are estimated from a sample. Any key outside the top MAX_HOT_KEYS has less than
# 1/MAX_HOT_KEYS of the rows. Sampling affects only partitioning, never the join result.
KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000
HOT_KEY_ROWS = 10_000
SALTS_PER_CORE = 4
MAX_SALTS = 2048
# Maximum number of IDs to broadcast per column.
MAX_BROADCAST_IDS = 1_000_000

_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, salting the hot keys of ``facts`` to spread them across tasks.

    Only lookup rows with hot keys are replicated, so ``lookup`` can be any size but should have
    few rows per key. The salt is a hash of the whole fact row, so it is stable across task
    retries. Exact duplicates get the same salt and should be aggregated first.

    Detecting hot keys takes one scan of the join keys. If ``facts`` is expensive to compute, pass
    a cheaper DataFrame with the same hot keys as ``keys_like``.
    """
    if how not in _SALTABLE_JOINS:
        raise ValueError(f"a salted join must be one of {_SALTABLE_JOINS}, not {how!r}")
    key_source = facts if keys_like is None else keys_like
    if _is_auto_broadcast(lookup) or not (
        hot_hashes := _hot_key_hashes(key_source, on)
    ):
        return facts.join(lookup, list(on), how)

    num_salts = min(
        SALTS_PER_CORE * facts.sparkSession.sparkContext.defaultParallelism, MAX_SALTS
    )
    is_hot = F.xxhash64(*on).isin(hot_hashes)
    fact_salt = F.coalesce(
        F.when(is_hot, F.pmod(_row_hash(facts), F.lit(num_salts))), F.lit(0)
    )
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn("_salt", fact_salt)
        .join(lookup.withColumn("_salt", lookup_salt), [*on, "_salt"], how)
        .drop("_salt")
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark can only hash maps and variants after a cast to string."""
    if any("map<" in dtype or "variant" in dtype for _, dtype in df.dtypes):
        return F.hash(F.struct("*").cast("string"))
    return F.hash("*")


def _is_auto_broadcast(lookup: DataFrame) -> bool:
    """Return whether ``lookup`` is within Spark's auto-broadcast threshold, avoiding a shuffle."""
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    hot_keys = (
        df.select(F.xxhash64(*on).alias("key_hash"))
        .sample(KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * KEY_SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.key_hash for row in hot_keys.collect()]


def narrowed(facts: DataFrame, wanted: DataFrame, *ids: str) -> DataFrame:
    """Pre-filter ``facts`` to rows that match the materialised ``wanted`` on any of ``ids``.

    This avoids aggregating rows that a later join with ``wanted`` would drop. ``facts`` is never
    shuffled, so it is returned unfiltered if there are too many IDs to broadcast.
    """
    if wanted.count() > MAX_BROADCAST_IDS:
        return facts
    match_cols = [f"_wanted_{name}" for name in ids]
    for name, match_col in zip(ids, match_cols):
        broadcast_ids = F.broadcast(
            wanted.select(F.col(name).alias(match_col)).distinct()
        )
        facts = facts.join(broadcast_ids, F.col(name) == F.col(match_col), "left")
    return facts.dropna("all", subset=match_cols).drop(*match_cols)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ascending ``order`` with nulls last.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the
    shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    sort_key = F.struct(
        *(expr for name in order for expr in (F.isnull(name), F.col(name)))
    )
    deduplicated = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), sort_key).alias("_first")
    )
    return deduplicated.select(*keys, "_first.*")


def reconcile(actual: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join ``actual`` to the expected keys and label each row with an ``outcome``.

    The outcome is ``match``, ``false_positive`` (not expected) or ``false_negative`` (missing).
    """
    joined = actual.withColumn("_found", F.lit(True)).join(
        expected.select(*keys).distinct().withColumn("_expected", F.lit(True)),
        list(keys),
        "full",
    )
    outcome = (
        F.when(F.isnull("_found"), "false_negative")
        .when(F.isnull("_expected"), "false_positive")
        .otherwise("match")
    )
    return joined.withColumn("outcome", outcome).drop("_found", "_expected")
