"""Vocabularies, integer encoding and TF-IDF weights.

Each document remains a single row throughout. Its ``bag`` column, built by ``count_terms``, holds
its distinct terms and their counts, so weighting needs no shuffle by term or by document.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.arrays import bind, lookup_table
from patronkit.functions.vectors import length, sparse_vector
from patronkit.locations import Location
from patronkit.operators.blocks import with_optimiser_barrier, map_batches
from patronkit.operators.joins import salted_join
from patronkit.operators.ordering import with_position

# Number of most frequent terms that are resolved by an inline lookup instead of a join.
INLINE_TERMS = 32_768

VOCABULARY_RECORD = "vocabulary.json"


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``term``, ``term_id`` and counts. Ids start at 0, most frequent term first."""

    table: DataFrame
    size: int

    @classmethod
    def numbered(cls, terms: DataFrame, order: Sequence[Column | str]) -> "Vocabulary":
        """Assign ids to distinct terms. ``order`` must sort by descending frequency first."""
        table = with_position(terms, order, "term_id")
        return cls(
            table.withColumn("term_id", F.col("term_id").cast("int")), table.count()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabulary":
        """Load a saved vocabulary. Raise ``FileNotFoundError`` if it is missing or incomplete."""
        manifest = Location(spark, folder).read_json(VOCABULARY_RECORD)
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished vocabulary")
        return cls(spark.read.parquet(f"{folder}/{manifest['path']}"), manifest["size"])

    def save_once(self, folder: str) -> None:
        """Save the table idempotently. Raise ``ValueError`` if the folder has a different one."""
        location = Location(self.table.sparkSession, folder)
        checksum = F.sum(F.xxhash64(*self.table.columns).cast("decimal(20)"))
        fingerprint = str(self.table.agg(checksum).first()[0])
        if (manifest := location.read_json(VOCABULARY_RECORD)) is None:
            path = f"attempt-{uuid.uuid4().hex}"
            self.table.write.parquet(f"{folder}/{path}")
            new_manifest = {"path": path, "size": self.size, "fingerprint": fingerprint}
            manifest = location.write_json_once(VOCABULARY_RECORD, new_manifest)
        if manifest["fingerprint"] != fingerprint:
            raise ValueError(f"{folder} holds other terms; name a new folder")

    @property
    def is_inline(self) -> bool:
        """Whether ``look_up`` resolves all terms inline, and so scans its input only once."""
        return self.size <= INLINE_TERMS

    def look_up(
        self, docs: DataFrame, key: str, terms: Column, fields: Sequence[str]
    ) -> DataFrame:
        """Add a ``found`` array with each term's ``fields``, or null for out-of-vocabulary terms.

        Frequent terms make up most of any text and would be hot join keys, so they are resolved
        inline from a literal of bounded size. Only the rarer terms of a larger vocabulary are
        joined, in which case ``docs`` is scanned more than once.
        """
        entry = F.struct(*fields)
        entries = self.table.select("term", entry.alias("entry"))
        is_frequent = F.col("term_id") < INLINE_TERMS
        get_inline = lookup_table(
            {
                row.term: row.entry.asDict()
                for row in entries.filter(is_frequent).collect()
            },
            entries.schema["entry"].dataType.simpleString(),
        )
        if self.is_inline:
            return docs.withColumn("found", F.transform(terms, get_inline))

        unresolved = F.array_distinct(
            F.filter(terms, lambda term: get_inline(term).isNull())
        )
        unresolved_terms = docs.select(key, F.explode(unresolved).alias("term"))
        rare_entries = (
            salted_join(unresolved_terms, entries.filter(~is_frequent), ["term"])
            .groupBy(key)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("term", "entry"))).alias(
                    "_rare"
                )
            )
        )
        resolved = F.transform(
            terms, lambda term: F.coalesce(get_inline(term), F.col("_rare")[term])
        )
        return (
            docs.join(rare_entries, key, "left")
            .withColumn("found", resolved)
            .drop("_rare")
        )


def word_vocabulary(
    docs: DataFrame, key: str, least_occurrences: int = 1
) -> Vocabulary:
    """Build a vocabulary from ``words``, by descending ``occurrences``, then first appearance."""
    # Pack the document key and position into one number so min() avoids a sort-based aggregation.
    first_position = F.min(F.col(key).cast("decimal(20, 0)") * 2**32 + F.col("place"))
    counts = (
        docs.select(key, F.posexplode_outer("words").alias("place", "term"))
        .filter(F.isnotnull("term"))
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"), first_position.alias("first_place"))
        .filter(F.col("occurrences") >= least_occurrences)
    )
    return Vocabulary.numbered(counts, [F.desc("occurrences"), "first_place"])


@dataclass(frozen=True)
class TermLimits:
    """Inclusive bounds on a term's document frequency, as a count and as a share of documents."""

    least_documents: int = 1
    least_share: Fraction = Fraction(0)
    most_share: Fraction = Fraction(1)


def term_statistics(docs: DataFrame, limits: TermLimits) -> DataFrame:
    """Return ``term, doc_count, occurrences`` and smoothed ``idf`` for terms within the limits."""
    num_docs = docs.count()
    min_docs = max(limits.least_documents, math.ceil(limits.least_share * num_docs))
    return (
        docs.select(F.inline("bag"))
        .groupBy("term")
        .agg(F.count("*").alias("doc_count"), F.sum("term_count").alias("occurrences"))
        .filter(
            F.col("doc_count").between(
                min_docs, math.floor(limits.most_share * num_docs)
            )
        )
        .withColumn("idf", F.log((1 + num_docs) / (1 + F.col("doc_count"))) + 1)
    )


def fit_tfidf(docs: DataFrame, limits: TermLimits) -> Vocabulary:
    """Fit the vocabulary and its ``idf`` values on materialized documents."""
    return Vocabulary.numbered(
        term_statistics(docs, limits), [F.desc("doc_count"), "term"]
    )


def with_tfidf(docs: DataFrame, key: str, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``bag`` with ``weights``, an array of ``struct(term_id, term, term_count, weight)``.

    The array holds the document's in-vocabulary terms by ascending id, with L2-normalised weights.
    """

    def weight_term(item: Column, vocab_entry: Column) -> Column:
        entry = F.struct(
            vocab_entry["term_id"].alias("term_id"),
            item["term"].alias("term"),
            item["term_count"].alias("term_count"),
            (item["term_count"] * vocab_entry["idf"]).alias("weight"),
        )
        return F.when(vocab_entry.isNotNull(), entry)

    def normalise(entries: Column) -> Column:
        return bind(
            length(entries["weight"]),
            lambda norm: F.transform(
                entries, lambda e: e.withField("weight", e["weight"] / norm)
            ),
        )

    raw_weights = F.sort_array(F.array_compact(F.zip_with("bag", "found", weight_term)))
    resolved_docs = vocabulary.look_up(docs, key, F.col("bag.term"), ["term_id", "idf"])
    return resolved_docs.withColumn("weights", bind(raw_weights, normalise)).drop(
        "bag", "found"
    )


def explode_weights(weighted_docs: DataFrame) -> DataFrame:
    """Explode ``weights`` into one row per document and term, with its fields as columns."""
    # inline_outer stops Spark from inferring a filter that would compute the weights twice.
    exploded = weighted_docs.select("*", F.inline_outer("weights")).drop("weights")
    return exploded.filter(F.isnotnull("term"))


def tfidf_vectors(docs: DataFrame, key: str, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``bag`` with ``features``, the TF-IDF weights as a sparse vector."""
    if vocabulary.is_inline:
        bags = with_optimiser_barrier(docs, "bag")
        return bags.withColumn("features", _tfidf_in_batches(vocabulary)).drop("bag")
    vector = sparse_vector(
        vocabulary.size, F.col("weights.term_id"), F.col("weights.weight")
    )
    return (
        with_tfidf(docs, key, vocabulary).withColumn("features", vector).drop("weights")
    )


def _tfidf_in_batches(vocabulary: Vocabulary) -> Column:
    """Compute the exact ``with_tfidf`` weights in batches, with no interpreted lambda per term."""
    table = (
        vocabulary.table.select("term_id", "term", "idf").toArrow().sort_by("term_id")
    )
    terms = table["term"].combine_chunks()
    idf = table["idf"].to_numpy()
    size = vocabulary.size

    def vectorise_batch(bags: pa.Array) -> dict:
        items = bags.flatten()
        ids = pc.index_in(items.field("term"), terms).fill_null(-1).to_numpy()
        rows = np.repeat(
            np.arange(len(bags)), pc.list_value_length(bags).fill_null(0).to_numpy()
        )
        known_idx = np.flatnonzero(ids >= 0)
        known_idx = known_idx[np.argsort(rows[known_idx] * size + ids[known_idx])]
        rows, ids = rows[known_idx], ids[known_idx]
        weights = items.field("term_count").to_numpy()[known_idx] * idf[ids]
        weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
        offsets = np.searchsorted(rows, np.arange(len(bags) + 1)).astype(np.int32)
        indices, values = (
            pa.ListArray.from_arrays(offsets, flat, mask=bags.is_null())
            for flat in (ids, weights)
        )
        return {
            "size": np.full(len(bags), size, np.int32),
            "indices": indices,
            "values": values,
        }

    vector_schema = "struct<size: int, indices: array<int>, values: array<double>>"
    return map_batches("bag", vectorise_batch, vector_schema)


def matrix_shape(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the document-term matrix shape and density for a vocabulary's training documents."""
    num_docs = docs.count()
    nnz = F.coalesce(F.sum("doc_count"), F.lit(0))
    return vocabulary.table.agg(
        F.lit(num_docs).cast("bigint").alias("row_count"),
        F.count("*").alias("column_count"),
        nnz.alias("non_zero_cells"),
        F.try_divide(100 * nnz, F.lit(float(num_docs * vocabulary.size))).alias(
            "percent_filled"
        ),
    )
