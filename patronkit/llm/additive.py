"""Scoring texts with a language model that is a table of weights, however large that table is.

A text's log probability is a sum over the keys that occur in it. The most frequent keys, the
*head*, are sent to the tasks up to a fixed number of bytes and looked up where the text lies. Only
a text's other keys are shuffled, to be joined with the rest of the table, the *tail*.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.llm.batches import (
    OUTPUT_BATCH_ROWS,
    bounded_slices,
    map_texts,
    sanitize_text,
)
from patronkit.operators.joins import salted_join
from patronkit.runtime import store

BANDS_PER_DOUBLING = 8
# A task merges its tallies when they take so many bytes, and hands them on if half of that stays.
COUNT_BUFFER_BYTES = 24 << 20

# Weights are multiples of this, so a text's sum is the same in whatever order it is added up.
_WEIGHT_STEP = 2.0**-32


@dataclass(frozen=True)
class Weights:
    """The ``key`` and ``weight`` of a model's entries. There is no tail if the head holds all."""

    table: DataFrame
    head: pa.Table
    tail: DataFrame | None

    @classmethod
    def split(
        cls, entries: DataFrame, entry_bytes: Column, head_bytes: int
    ) -> "Weights":
        """Store ``entries``, and fetch those with the most ``occurrences`` that fit the bytes.

        Entries that occur equally often stay together, and the head lists the most frequent first.
        """
        rounded = F.rint(F.col("weight") / _WEIGHT_STEP) * _WEIGHT_STEP
        table = store(entries.withColumn("weight", rounded))
        band = F.floor(BANDS_PER_DOUBLING * F.log2("occurrences"))
        sizes = dict(table.groupBy(band).agg(F.sum(entry_bytes)).collect())
        bands = sorted(sizes, reverse=True)
        totals = accumulate(map(sizes.get, bands))
        last_left = next(
            (each for each, size in zip(bands, totals) if size > head_bytes), -1
        )

        frequent = (
            table.filter(band > last_left)
            .select("key", "weight", "occurrences")
            .toArrow()
        )
        head = frequent.sort_by([("occurrences", "descending")]).drop_columns(
            "occurrences"
        )
        tail = table.filter(band <= last_left).select("key", "weight")
        return cls(table, head, tail if last_left >= 0 else None)


@dataclass(frozen=True)
class Lookups:
    """What the head says about consecutive units of a slice of texts, such as their words.

    Each unit has the number of its text, its weight and its number of hits. ``missed`` lists the
    units to which the tail may add, and ``missed_keys`` has their keys.
    """

    rows: np.ndarray
    weights: np.ndarray
    hits: np.ndarray
    missed: np.ndarray
    missed_keys: pa.Array | np.ndarray


HeadLookup = Callable[[pa.Array], Iterable[Lookups]]


class AdditiveModel(Protocol):
    """A model whose log probabilities are sums of ``weights``."""

    weights: Weights

    def head_lookup(self) -> HeadLookup:
        """Broadcast the head. Tasks call the result on each slice of texts."""

    def tail_keys(self, missed: Column) -> Column:
        """An array of the keys to look for in the tail, for one missed key."""

    def baseline(self, units: Column) -> Column:
        """What a text of so many units scores before any weight is added."""


def count_keys(
    docs: DataFrame,
    text: str,
    tally: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
    key_type: str,
) -> DataFrame:
    """The ``occurrences`` of every ``key`` in all texts.

    ``tally`` turns a task's slices of texts into pairs of columns, the keys and their counts. The
    task merges these itself, so the shuffle needs no aggregation before it.
    """

    def merged(tables: list[pa.Table]) -> pa.Table:
        alike = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = alike.aggregate([("times", "sum")]).rename_columns(
            {"times_sum": "times"}
        )
        # Arrow would keep the hash table's memory for as long as the worker lives.
        pa.default_memory_pool().release_unused()
        return sums

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (batch[0] for batch in batches)
        slices = (
            some
            for each in texts
            for some in bounded_slices(each, pc.binary_length(each))
        )
        held: list[pa.Table] = []
        for columns in tally(slices):
            held.append(pa.table(list(columns), ["key", "times"]))
            if sum(table.nbytes for table in held) > COUNT_BUFFER_BYTES:
                held = [merged(held)]
                if 2 * held[0].nbytes > COUNT_BUFFER_BYTES:
                    yield from held.pop().to_batches(OUTPUT_BATCH_ROWS)
        if held:
            held = [merged(held)]
            yield from held.pop().to_batches(OUTPUT_BATCH_ROWS)
        pa.default_memory_pool().release_unused()

    tallies = docs.select(sanitize_text(text)).mapInArrow(
        of_task, f"key {key_type}, times bigint"
    )
    return (
        tallies.repartition("key")
        .groupBy("key")
        .agg(F.sum("times").alias("occurrences"))
    )


def _head_sums(text: str, models: Mapping[str, AdditiveModel]) -> Column:
    """For each model: a text's ``units``, ``hits`` and ``weight``, and its ``missed`` keys.

    One call serves all models, so a text goes to Python once, and workers keep all heads.
    """
    lookups = {name: model.head_lookup() for name, model in models.items()}

    def of_slice(texts: pa.Array) -> pa.Array:
        sums = [
            _sum_lookups(look_up(texts), len(texts)) for look_up in lookups.values()
        ]
        return pa.StructArray.from_arrays(sums, list(lookups))

    def field(name: str) -> str:
        key_type = dict(models[name].weights.table.dtypes)["key"]
        missed = f"array<struct<key: {key_type}, times: bigint>>"
        return f"`{name}`: struct<units: bigint, hits: bigint, weight: double, missed: {missed}>"

    return map_texts(text, of_slice, f"struct<{', '.join(map(field, models))}>")


def _sum_lookups(lookups: Iterable[Lookups], texts: int) -> pa.Array:
    sums, misses = np.zeros((3, texts)), []
    for found in filter(lambda some: len(some.rows), lookups):
        bounds = np.searchsorted(
            found.rows, np.arange(found.rows[0], found.rows[-1] + 2)
        )
        totals = [
            np.add.reduceat(amount, bounds[:-1])
            for amount in (found.hits, found.weights)
        ]
        sums[:, found.rows[0] : found.rows[-1] + 1] += [np.diff(bounds), *totals]
        misses.append(
            pa.table({"row": found.rows[found.missed], "key": found.missed_keys})
        )

    alike = pa.concat_tables(misses).group_by(["row", "key"], use_threads=False)
    missed = alike.aggregate([([], "count_all")]).sort_by("row")
    keys, times = (missed[name].combine_chunks() for name in ("key", "count_all"))
    starts = np.searchsorted(missed["row"].to_numpy(), np.arange(texts + 1))
    entries = pa.StructArray.from_arrays([keys, times], ["key", "times"])
    return pa.StructArray.from_arrays(
        [
            *sums[:2].astype(np.int64),
            sums[2],
            pa.ListArray.from_arrays(starts, entries),
        ],
        ["units", "hits", "weight", "missed"],
    )


def score_texts(
    docs: DataFrame, models: Mapping[str, AdditiveModel], text: str = "text"
) -> DataFrame:
    """``docs`` with a struct for each model in place of the text, from one scan for all models.

    The struct has the text's ``log10`` probability, its number of ``units`` (words or bytes, and
    the end), and the number of model entries that were ``hits``. Texts of any length are read
    whole, and a null text is an empty one. Equal texts get equal scores, so repeated rows repeat.
    Other columns are passed on with their nulls, but one named like a model is replaced. An empty
    table stays empty.
    """
    rows = docs.drop(*models).select(
        F.struct("*").withField(text, F.lit("")).alias("row"),
        F.monotonically_increasing_id().alias("row_no"),
        _head_sums(text, models).alias("heads"),
    )
    if any(model.weights.tail is not None for model in models.values()):
        rows = store(rows)

    joined, scores = rows, []
    for name, model in models.items():
        head = F.col("heads")[name]
        hits, weight = head.hits, head.weight
        if model.weights.tail is not None:
            rest = _tail_sums(rows, head.missed, model).toDF("row_no", f"tail_{name}")
            joined = joined.join(rest, "row_no", "left")
            hits += F.zeroifnull(F.col(f"tail_{name}").hits)
            weight += F.zeroifnull(F.col(f"tail_{name}").weight)
        log10 = (model.baseline(head.units) + weight).alias("log10")
        scores.append(
            F.struct(log10, head.units.alias("units"), hits.alias("hits")).alias(name)
        )
    return joined.select("row.*", *scores).drop(text)


def _tail_sums(rows: DataFrame, missed: Column, model: AdditiveModel) -> DataFrame:
    """A key that is rare in training may be common among the scored texts, hence the salt."""
    wanted = rows.select("row_no", F.inline(missed))
    wanted = wanted.withColumn("key", F.explode(model.tail_keys(F.col("key"))))
    weight = F.sum(F.col("times") * F.col("weight")).alias("weight")
    found = salted_join(wanted, model.weights.tail, ["key"])
    return found.groupBy("row_no").agg(F.struct(F.sum("times").alias("hits"), weight))
