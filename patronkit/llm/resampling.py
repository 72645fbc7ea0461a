"""Sample documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets. Each bucket gets the log ratio of its
relative frequency in the target to that in the corpus. The ratios fit in one small array, so each
document's weight is computed in its own row by array lookup. Adding Gumbel noise and taking the top
k scores samples without replacement. Quickselect finds the cutoff, so only sampled rows are sorted.

Logarithms are stored as fixed-point integers in thousandths, so that sums and ties are exact.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import bind, constant
from patronkit.llm.batches import map_texts
from patronkit.llm.quickselect import kth_key
from patronkit.operators.ordering import with_position
from patronkit.runtime import store

UNITS_PER_NAT = 1000

_DRAW_DIGITS = 8
# Words consist of letters, digits and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class ResamplingSettings:
    """Importance resampling settings.

    The sample size is ``share`` of the documents with at least ``least_words`` words, rounded down.
    Features are all n-grams of up to ``longest_run`` words.
    """

    share: Fraction = Fraction(1, 10)
    least_words: int = 20
    longest_run: int = 1
    buckets: int = 10_000
    seed: int = 2024


def resample(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    The weight is the mean log ratio over all of a text's features, rounded down, and rank 1 has the
    highest score. A null or empty text has no features and weight 0. Ties go to the smaller id; a
    null id gets the same noise as an empty one and sorts last in ties. Duplicate rows are each
    counted, and get consecutive ranks up to the sample size. Other columns are ignored. Empty input
    gives empty output, and an empty target is treated as a uniform distribution over buckets.
    """
    corpus_features = store(
        _extract_features(docs, text, settings, F.col(id_column).alias("id"))
    )
    target_features = _extract_features(target, text, settings)
    log_ratios = constant(
        bucket_log_ratios(corpus_features, target_features, settings), "array<int>"
    )

    num_features = F.size("buckets").cast("bigint")
    total = F.aggregate(
        "buckets", F.lit(0).cast("bigint"), lambda acc, bucket: acc + log_ratios[bucket]
    )
    scored_df = store(
        corpus_features.select(
            "id",
            (F.col("n_words") >= settings.least_words).alias("is_eligible"),
            num_features.alias("n_features"),
            _floor_divide(total, F.greatest(num_features, F.lit(1))).alias("weight"),
            F.monotonically_increasing_id().alias("row_no"),
        ).withColumn(
            "score", F.col("weight") + _gumbel_noise(F.col("id"), settings.seed)
        )
    )
    ranked_df = _with_ranks(scored_df, settings)
    return ranked_df.select(
        F.col("id").alias(id_column), "n_features", "weight", "score", "rank"
    )


def bucket_log_ratios(
    corpus: DataFrame, target: DataFrame, settings: ResamplingSettings
) -> list[int]:
    """Return each bucket's target-to-corpus log probability ratio, with add-one smoothing."""

    def collect_smoothed_counts(features_df: DataFrame) -> list[int]:
        buckets_df = features_df.select(F.explode_outer("buckets").alias("bucket"))
        counts = dict(buckets_df.groupBy("bucket").count().collect())
        return [counts.get(bucket, 0) + 1 for bucket in range(settings.buckets)]

    corpus_counts = collect_smoothed_counts(corpus)
    target_counts = collect_smoothed_counts(target)
    corpus_total = float(sum(corpus_counts))
    target_total = float(sum(target_counts))
    return [
        math.floor(
            UNITS_PER_NAT
            * math.log(target_count * corpus_total / (corpus_count * target_total))
        )
        for corpus_count, target_count in zip(corpus_counts, target_counts)
    ]


def _extract_features(
    docs: DataFrame, text: str, settings: ResamplingSettings, *passthrough: Column
) -> DataFrame:
    """Compute each text's word count (``n_words``) and hashed n-gram features (``buckets``)."""

    def featurize(text_bytes: bytes) -> tuple[int, np.ndarray]:
        words = text_bytes.lower().translate(_TO_SPACES).split()
        higher_order_ngrams = (
            map(b" ".join, zip(*(words[offset:] for offset in range(length))))
            for length in range(2, settings.longest_run + 1)
        )
        hashes = np.fromiter(map(crc32, chain(words, *higher_order_ngrams)), np.uint32)
        return len(words), (hashes % settings.buckets).astype(np.int32)

    features = map_texts(
        text,
        lambda texts: list(map(featurize, texts.cast(pa.binary()).to_pylist())),
        "struct<n_words: int, buckets: array<int>>",
    )
    return (
        docs.select(*passthrough, features.alias("found"))
        .select("*", "found.*")
        .drop("found")
    )


def _floor_divide(total: Column, count: Column) -> Column:
    return bind(
        total,
        lambda dividend: F.call_function(
            "div", dividend - F.pmod(dividend, count), count
        ),
    )


def _gumbel_noise(key: Column, seed: int) -> Column:
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256
    )
    hash_value = F.conv(F.substring(digest, 1, _DRAW_DIGITS), 16, 10).cast("double")
    return F.floor(
        -UNITS_PER_NAT * F.log(-F.log((hash_value + 0.5) / 16.0**_DRAW_DIGITS))
    )


def _with_ranks(scored_df: DataFrame, settings: ResamplingSettings) -> DataFrame:
    """Add ``rank`` for the sampled rows. The other rows are neither sorted nor shuffled."""
    eligible_df = scored_df.filter("is_eligible")
    null_rank = F.lit(None).cast("bigint")
    sample_size = math.floor(settings.share * eligible_df.count())
    if sample_size == 0:
        return scored_df.withColumn("rank", null_rank)

    sort_columns = [-F.col("score"), F.isnull("id"), F.col("id"), F.col("row_no")]
    key = F.struct(
        *(column.alias(f"part_{i}") for i, column in enumerate(sort_columns))
    )
    is_sampled = F.col("is_eligible") & (
        key <= kth_key(eligible_df, key, sample_size, seed=settings.seed)
    )
    sampled_df = with_position(scored_df.filter(is_sampled), sort_columns, "rank")
    unsampled_df = scored_df.filter(~is_sampled).withColumn("rank", null_rank)
    return sampled_df.withColumn("rank", F.col("rank") + 1).unionByName(unsampled_df)
