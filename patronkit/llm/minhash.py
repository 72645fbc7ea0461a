"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one node, which is indexed under
   each ``(coordinate, value)`` of its signature.
2. A candidate pair needs ``min_collisions`` matching coordinates. With postings sorted by ascending
   frequency, such a pair must share a posting in the short *prefix* of both nodes, so the long
   posting lists produced by boilerplate are never merged.
3. Prefix posting lists with the same minimum node form a *cell*. A task merges a cell's lists,
   skips nodes that are already connected, counts collisions for the rest, and verifies candidates
   with enough collisions against their full shingle sets. It emits one edge per node, not per pair.
4. A cell too large for one task is split into blocks that share an anchor node, which connects a
   large cluster of near-duplicates in linear time. Pairs of blocks that are not yet in the same
   component are compared next, so splitting loses no matches.
5. Texts that share a template can create a hot cell without being near-duplicates. Before their
   blocks are paired, they are repartitioned into new cells by their rarest shingles, which do not
   come from the template.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from patronkit.functions.randomness import DEFAULT_SEED
from patronkit.llm.batches import map_groups, map_texts, sanitize_text
from patronkit.llm.graph import (
    broadcast_if_small,
    min_per_component,
    with_root,
    join_group_aggregate,
)
from patronkit.operators.graphs import connected_components
from patronkit.operators.joins import salted_join
from patronkit.runtime import store

SHINGLES_PER_STEP = 1 << 14
# A node's weight is its shingle count plus this overhead, which also limits small nodes per block.
NODE_WEIGHT = 1000
# A cell is repartitioned if its unlinked nodes fill more than this many blocks.
HOT_CELL_BLOCKS = 2

_SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, signature: array<bigint>>"
_MIXED, _PROBING = -1, -2


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching documents whose shingle sets have Jaccard similarity >= ``threshold``.

    ``miss_rate`` bounds the false negative probability for a pair exactly at the threshold; more
    similar pairs are missed far less often. ``block_weight`` controls task size and never affects
    the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_weight: int = 1_000_000
    seed: int = DEFAULT_SEED

    @property
    def min_collisions(self) -> int:
        """The number of matching coordinates required, set as high as ``miss_rate`` allows."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            sum(probability <= self.miss_rate for probability in binomial_cdf), 1
        )


def near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks rows with
    that id. Text is tokenised on ASCII whitespace, with only A to Z lowercased. A text shorter than
    the shingle size yields one shingle. A null or blank text has no shingles and matches nothing.

    Each row is evaluated on its own text, so duplicate rows get identical results. A null id is
    used as ``component_id`` only if the component has no other id. Other columns are ignored. Long
    texts are not truncated, the threshold is inclusive, and empty input gives empty output.
    """
    return _find_representatives(docs, settings, id_column, text).select(
        F.col("address.id").alias(id_column),
        "n_shingles",
        F.col("keeper.id").alias("component_id"),
        F.col("address.id").eqNullSafe(F.col("keeper.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per connected component, choosing the smallest id.

    Rows with the same id and text are deduplicated. Other columns pass through regardless of name.
    """
    duplicates = store(
        _find_representatives(docs, settings, id_column, text)
        .groupBy("address", (F.col("address") == F.col("keeper")).alias("is_keeper"))
        .count()
        .filter(~F.col("is_keeper") | (F.col("count") > 1))
    )
    rows = docs.select(_row_key(id_column, text), F.struct("*").alias("row"))
    deduped = rows.join(
        broadcast_if_small(duplicates.select("address")), "address", "left_anti"
    )
    tied_keys = duplicates.filter("is_keeper").select("address")
    if not tied_keys.isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_keys), "address", "left_semi")
        deduped = deduped.union(tied_rows.dropDuplicates(["address"]))
    return deduped.select("row.*")


class Sketcher:
    """Computes sets of 64-bit shingle hashes from texts, and MinHash signatures from those sets."""

    def __init__(self, settings: MinHashSettings) -> None:
        rng = np.random.default_rng(settings.seed)
        self._word_factors = (
            rng.integers(0, 1 << 64, settings.shingle_words, np.uint64) | 1
        )
        self._permutations = (
            rng.integers(0, 1 << 32, (settings.coordinates, 1), np.uint32) | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a UTF-8 text in ascending order."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        if not len(words):
            return np.empty(0, np.int64)
        hashes = np.sort(
            np.correlate(words, self._word_factors[: len(words)]).view(np.int64)
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle under each permutation, or an empty array for an empty set.

        Values are full 64-bit hashes, so unrelated documents don't collide even among billions.
        """
        min_hashes = shingles[:0]
        for start in range(0, len(shingles), SHINGLES_PER_STEP):
            hashes = np.concatenate(
                [min_hashes, shingles[start : start + SHINGLES_PER_STEP]]
            )
            min_hashes = hashes[
                (self._permutations * hashes.astype(np.uint32)).argmin(axis=1)
            ]
        return min_hashes

    def sketches(self, texts: pa.Array) -> list[tuple[int, bytes, np.ndarray]]:
        shingle_sets = map(self.shingles, texts.cast(pa.binary()).to_pylist())
        return [
            (len(s), xxh3_128_digest(s.tobytes()), self.signature(s))
            for s in shingle_sets
        ]


def _row_key(id_column: str, text: str) -> Column:
    """Build a key that identifies and orders rows, even when ids are duplicated or null."""
    id_fields = F.isnull(id_column).alias("has_no_id"), F.col(id_column).alias("id")
    return F.struct(*id_fields, F.xxhash64(text).alias("text_hash")).alias("address")


def _find_representatives(
    docs: DataFrame, settings: MinHashSettings, id_column: str, text: str
) -> DataFrame:
    """Return each row's ``address``, ``n_shingles`` and the minimum address in its component."""
    sketcher = Sketcher(settings)
    texts = docs.select(_row_key(id_column, text), F.col(text).alias("text"))
    sketch = map_texts("text", sketcher.sketches, _SKETCH_TYPE)
    sketches = store(texts.withColumn("sketch", sketch).select("address", "sketch.*"))
    nodes = store(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("address").alias("address"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    members = store(_cell_members(_prefix_postings(nodes, settings), settings))
    candidates = store(
        nodes.select("node", "address").join(members, "node", "left_semi")
    )
    # Texts are smaller than their shingle sets, so tasks recompute the sets for comparison.
    bodies = store(
        texts.join(broadcast_if_small(candidates), "address")
        .dropDuplicates(["node"])
        .select("node", sanitize_text("text").cast("binary").alias("text"))
    )

    roots = connected_components(
        _link_tiles(_anchored_blocks(members), bodies, settings)
    )
    split_members = members.filter(F.col("blocks") > 1)
    if not split_members.isEmpty():
        roots = _link_across_blocks(split_members, roots, bodies, settings)

    node_keys = nodes.select("node", "digest", F.col("address").alias("keeper"))
    representatives = min_per_component(node_keys, roots, "keeper").drop("node")
    return salted_join(
        sketches.drop("signature"), representatives, ["digest"], "left"
    ).select("address", "n_shingles", F.coalesce("keeper", "address").alias("keeper"))


def _prefix_postings(nodes: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Group each node's prefix coordinates by cell into ``(node, weight, cell, prefix)`` rows."""
    keys = ["coordinate", "value"]
    postings = nodes.select("node", F.posexplode("signature").alias(*keys))
    stats = postings.groupBy(*keys).agg(
        F.count("*").alias("length"), F.min("node").alias("cell")
    )
    shared_postings = (
        salted_join(
            postings,
            store(stats.filter(F.col("length") > 1)).hint("shuffle_hash"),
            keys,
        )
        .groupBy("node")
        .agg(F.collect_list(F.struct("length", "coordinate", "cell")).alias("lists"))
        .filter(F.size("lists") >= settings.min_collisions)
    )
    # Postings unique to a node are its rarest, so they count towards its prefix length.
    prefix = F.slice(
        F.sort_array("lists"), 1, F.size("lists") - settings.min_collisions + 1
    )
    weights = nodes.select("node", (F.col("n_shingles") + NODE_WEIGHT).alias("weight"))
    return store(
        shared_postings.join(weights, "node")
        .select("node", "weight", F.inline(prefix))
        .groupBy("node", "weight", "cell")
        .agg(F.collect_list("coordinate").alias("prefix"))
        .withColumn("is_indexed", F.lit(True))
    )


def _rare_shingle_postings(bodies: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Build postings in new cells using the exact prefix filter of Xiao et al. (2008).

    With shingles sorted by ascending frequency, two matching sets share a shingle in the probing
    prefix of the larger set and the shorter, *indexed* prefix of the other. A shingle in no indexed
    prefix therefore gets no cell, and two nodes that only probe a cell need not be compared.
    """
    sketcher = Sketcher(settings)
    t = settings.threshold

    def compute_shingles(texts: pa.Array) -> list[np.ndarray]:
        return list(map(sketcher.shingles, texts.cast(pa.binary()).to_pylist()))

    def prefix_end(min_overlap_ratio: float) -> Column:
        """Return the last prefix index in ``shared``, given that unshared shingles rank first."""
        return F.size("shared") - F.ceil(min_overlap_ratio * F.col("size") - 1e-6)

    shingle_sets = map_texts(
        F.col("text").cast("string"), compute_shingles, "array<bigint>"
    )
    postings = store(bodies.select("node", shingle_sets.alias("set"))).select(
        "node", F.size("set").alias("size"), F.explode("set").alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    probes = store(
        join_group_aggregate(postings, shingle_counts, "shingle")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
        .withColumns({"probed": prefix_end(t), "indexed": prefix_end(2 * t / (1 + t))})
        .select(
            "node",
            "size",
            "probed",
            "indexed",
            F.posexplode("shared").alias("at", "shingle"),
        )
        .filter(F.col("at") <= F.col("probed"))
        .select(
            "node",
            "size",
            "shingle",
            (F.col("at") <= F.col("indexed")).alias("is_indexed"),
        )
    )
    # Use negative cell ids to avoid collisions with the original cells.
    cells = (
        probes.filter("is_indexed")
        .groupBy("shingle")
        .agg((-1 - F.min("node")).alias("cell"))
    )
    prefix = F.sequence(F.lit(0), F.lit(settings.coordinates - settings.min_collisions))
    return store(
        join_group_aggregate(probes, cells, "shingle")
        .groupBy("node", (F.col("size") + NODE_WEIGHT).alias("weight"), "cell")
        .agg(prefix.alias("prefix"), F.max("is_indexed").alias("is_indexed"))
    )


def _block_count(settings: MinHashSettings) -> Column:
    return F.ceil(F.sum("weight") / settings.block_weight).alias("blocks")


def _block_id() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("blocks"))


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _cell_members(postings: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Keep postings of cells with multiple nodes, adding each cell's ``blocks`` and ``anchor``."""
    cells = (
        postings.groupBy("cell")
        .agg(
            _block_count(settings),
            F.min("node").alias("anchor"),
            F.count("*").alias("nodes"),
        )
        .filter(F.col("nodes") > 1)
    )
    return join_group_aggregate(postings, cells.drop("nodes"), "cell")


def _anchored_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block of each cell, replicating the cell's anchor to all of its tiles."""
    is_anchor = F.col("node") == F.col("anchor")
    tile_ids = F.when(is_anchor, _all_block_ids("blocks")).otherwise(
        F.array(_block_id())
    )
    return members.select(
        "cell",
        F.explode(tile_ids).alias("tile"),
        "node",
        F.col("node").alias("root"),
        "prefix",
    )


def _link_across_blocks(
    split_members: DataFrame,
    roots: DataFrame,
    bodies: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return ``roots`` updated with the edges between the blocks of each split cell."""

    def merge_components(current_roots: DataFrame, tiles: DataFrame) -> DataFrame:
        return connected_components(
            current_roots.union(_link_tiles(tiles, bodies, settings))
        )

    members, partitions = _partition_members(with_root(split_members, roots), settings)
    hot_cells = partitions.filter(
        (F.col("part") == _MIXED) & (F.col("blocks") > HOT_CELL_BLOCKS)
    )
    if not hot_cells.isEmpty():
        hot_members = salted_join(split_members, hot_cells, ["cell"], "left_semi")
        other_members = salted_join(split_members, hot_cells, ["cell"], "left_anti")
        hot_bodies = bodies.join(hot_members, "node", "left_semi")
        repartitioned = store(
            _cell_members(_rare_shingle_postings(hot_bodies, settings), settings)
        )
        roots = merge_components(roots, _anchored_blocks(repartitioned))
        split_members = other_members.unionByName(
            repartitioned.filter(F.col("blocks") > 1)
        )
        members, partitions = _partition_members(
            with_root(split_members, roots), settings
        )
    return merge_components(roots, store(_candidate_block_pairs(members, partitions)))


def _partition_members(
    members: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return cell members with their partition (``part``), and each partition's ``blocks`` count.

    Each high-weight component gets its own partition. The remaining nodes go to the mixed partition
    if they are indexed, and to the probing partition otherwise.
    """
    members = store(
        members.select("cell", "node", "root", "weight", "prefix", "is_indexed")
    )
    components = members.groupBy("cell", "root").agg(F.sum("weight").alias("weight"))
    large_components = components.filter(4 * F.col("weight") >= settings.block_weight)
    lookup = store(large_components.select("cell", "root", F.col("root").alias("part")))
    part = F.coalesce("part", F.when(F.col("is_indexed"), _MIXED).otherwise(_PROBING))
    members = store(
        salted_join(members, lookup, ["cell", "root"], "left").withColumn("part", part)
    )
    return members, store(members.groupBy("cell", "part").agg(_block_count(settings)))


def _candidate_block_pairs(members: DataFrame, partitions: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks that may still contain an edge between two components.

    Blocks within the same partition only need to be compared for the mixed partition.
    """
    assigned = store(
        salted_join(members, partitions, ["cell", "part"]).withColumn(
            "block", _block_id()
        )
    )
    left = F.struct("part", "block")
    right = F.struct("other_part", "other_block")
    partition_pairs = (
        partitions.join(partitions.toDF("cell", "other_part", "other_blocks"), "cell")
        .filter((F.col("part") != F.col("other_part")) | (F.col("part") == _MIXED))
        .drop("blocks")
    )
    return (
        salted_join(assigned, store(partition_pairs), ["cell", "part"])
        .withColumn("other_block", F.explode(_all_block_ids("other_blocks")))
        .withColumn(
            "tile", F.xxhash64(F.sort_array(F.array(*map(F.xxhash64, (left, right)))))
        )
        .select("cell", "tile", "node", "root", "prefix")
    )


def _link_tiles(
    tiles: DataFrame, bodies: DataFrame, settings: MinHashSettings
) -> DataFrame:
    linker = _TileLinker(settings)
    return map_groups(
        tiles.join(bodies, "node"),
        ["cell", "tile"],
        linker.links,
        "node bigint, root bigint",
    )


class _TileLinker:
    """Runs the inverted-index join within a single tile."""

    def __init__(self, settings: MinHashSettings) -> None:
        self._sketcher = Sketcher(settings)
        self._min_collisions = settings.min_collisions
        self._threshold = Fraction(str(settings.threshold)).limit_denominator(10**6)

    def links(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each merged component's old root to the smallest connected root."""
        sets = _SetTable(
            [self._sketcher.shingles(text) for text in tile["text"].to_pylist()]
        )
        signatures = np.array(
            [self._sketcher.signature(shingles) for shingles in sets.sets]
        )
        old_roots = tile["root"].to_numpy()
        roots = old_roots.copy()

        # Posting lists are bitsets of the nodes seen so far, so each merge is a single bitwise OR.
        posting_lists: dict[tuple[int, int], int] = defaultdict(int)
        for probe, prefix in enumerate(tile["prefix"].to_pylist()):
            hit_bits = 0
            for posting in zip(prefix, signatures[probe, prefix].tolist()):
                hit_bits |= posting_lists[posting]
                posting_lists[posting] |= 1 << probe
            if hit_bits:
                hits = _set_bit_indices(hit_bits)
                matches = self._matches(
                    probe, hits[roots[hits] != roots[probe]], signatures
                )
                self._connect(probe, matches, sets, roots)

        changed_roots, indices = np.unique(
            old_roots[roots != old_roots], return_index=True
        )
        return changed_roots, roots[roots != old_roots][indices]

    def _matches(
        self, probe: int, candidates: np.ndarray, signatures: np.ndarray
    ) -> np.ndarray:
        """Return candidates with enough collisions, in descending order of collision count.

        Full signatures are compared, so posting lists skipped by the prefix filter still count.
        """
        collisions = np.count_nonzero(
            signatures[candidates] == signatures[probe], axis=1
        )
        order = np.argsort(-collisions)
        return candidates[order[collisions[order] >= self._min_collisions]]

    def _connect(
        self, probe: int, matches: np.ndarray, sets: "_SetTable", roots: np.ndarray
    ) -> None:
        """Verify matches in growing batches, since one edge is enough to merge two components."""
        batch_size = 1
        while len(matches):
            batch = matches[:batch_size]
            matches = matches[batch_size:]
            batch_size = 8 * batch_size
            overlap, union = sets.overlaps(probe, batch)
            is_similar = (
                overlap * self._threshold.denominator
                >= union * self._threshold.numerator
            )
            if is_similar.any():
                merged_roots = np.append(roots[batch[is_similar]], roots[probe])
                roots[np.isin(roots, merged_roots, kind="sort")] = merged_roots.min()
                matches = matches[roots[matches] != roots[probe]]


class _SetTable:
    """Shingle sets encoded as dense ids, so intersections reduce to boolean mask lookups."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        self._sizes = np.array([len(shingles) for shingles in sets])
        distinct, dense_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._numbers = np.split(dense_ids, np.cumsum(self._sizes)[:-1])
        self._mask = np.zeros(len(distinct), bool)

    def overlaps(self, probe: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the ``probe`` set with each of ``others``."""
        sizes = self._sizes[others]
        self._mask[self._numbers[probe]] = True
        hits = self._mask[
            np.concatenate([self._numbers[other] for other in others.tolist()])
        ]
        self._mask[self._numbers[probe]] = False
        overlap = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return overlap, sizes + self._sizes[probe] - overlap


def _set_bit_indices(bits: int) -> np.ndarray:
    packed_bits = np.frombuffer(
        bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed_bits, bitorder="little"))
