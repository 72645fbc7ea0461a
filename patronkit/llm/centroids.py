"""K-means on quantised vectors, with distances from dictionaries of subvectors.

Vectors are rounded down to a grid of integers and cut into blocks of a few dimensions, which then
take few distinct values. As in a columnar file, each page of rows is encoded once and without loss:
a dictionary of every block's distinct subvectors, and a code for each row and block. A round
measures each dictionary entry against the centroids once, and a row's distances are sums of these
by its codes. A dictionary belongs to its page, so it stays small whatever the data, and no vector
is ever shuffled.

All arithmetic is in integers, so the result is that of plain Lloyd rounds on any cluster.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import is_finite
from patronkit.operators.blocks import add_parts, rows_per_block, summarise
from patronkit.runtime import materialize, store

_CODE_DTYPE = np.uint16
_COMPONENT_DTYPE = np.int32


@dataclass(frozen=True)
class CentroidSettings:
    """Vectors have ``dimensions`` components, and a component ``x`` counts as ``floor(scale * x)``.

    ``block_width`` and ``page_rows`` decide how much work the dictionaries save, not the result.
    """

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: float = 64.0
    block_width: int = 2
    page_rows: int = 32_768
    seed: int = 1

    def blocks(self, matrix: np.ndarray) -> list[np.ndarray]:
        """A matrix cut into its blocks of columns; the last may be narrower."""
        return np.hsplit(
            matrix, range(self.block_width, self.dimensions, self.block_width)
        )


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids``, with the summed squared distances of each one's vectors.

    ``assignments`` has every kept row's id, its ``cluster`` and its squared ``distance``.
    """

    assignments: DataFrame
    centroids: list[list[int]]
    inertias: list[int]


def cluster_vectors(
    vectors: DataFrame,
    settings: CentroidSettings = CentroidSettings(),
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> Clustering:
    """Run the rounds on all vectors, then assign each once more.

    The first centroids are the vectors with the least SHA-256 of ``<seed>:<id>``; there are fewer
    if rows are. A round moves each to the mean of its vectors, rounded down, and leaves one
    without vectors where it is. A vector equally near to several takes the smallest number.

    A vector that is null, of another length, or has a null or non-finite component is left out.
    A null id hashes as an empty one, equal ids start in the order of their vectors, and repeated
    rows each count. Other columns are ignored, and an empty table gives no centroids. Components
    so large that a squared distance might not fit 64 bits are an error.
    """
    values = F.col(vector)
    is_kept = (F.size(values) == settings.dimensions) & F.forall(values, is_finite)
    rows = vectors.filter(is_kept).select(
        F.col(id_column).alias("id"), values.alias("vector")
    )
    id_type = rows.schema["id"].dataType.simpleString()

    centroids = _init_centroids(rows, settings)
    layout = f"ids array<{id_type}>, dictionaries array<binary>, codes binary"
    pages = materialize(rows.mapInArrow(partial(_encode, settings=settings), layout))
    for _ in range(settings.rounds if len(centroids) else 0):
        centroids = _update_centroids(pages, centroids, settings)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in Page.read(batch, settings):
                found = page.nearest(settings.blocks(centroids))
                yield pa.record_batch([page.ids, *found], ["id", "cluster", "distance"])

    assigned = store(
        pages.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint")
    )
    inertias = dict(assigned.groupBy("cluster").sum("distance").collect())
    return Clustering(
        assigned.withColumnRenamed("id", id_column),
        centroids.tolist(),
        [inertias.get(cluster, 0) for cluster in range(len(centroids))],
    )


@dataclass(frozen=True)
class Page:
    """Encoded rows. Each block has its distinct subvectors, and each row's code among them."""

    ids: pa.Array
    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, blocks: Iterable[np.ndarray]) -> "Page":
        """Encode the blocks of some quantised vectors."""
        dictionaries, codes = [], []
        for block in blocks:
            packed = np.ascontiguousarray(block, _COMPONENT_DTYPE)
            buffers = [None, pa.py_buffer(packed)]
            subvectors = pa.Array.from_buffers(
                pa.binary(packed[0].nbytes), len(packed), buffers
            )
            coded = subvectors.dictionary_encode()
            codes.append(coded.indices.to_numpy())
            dictionaries.append(np.empty_like(packed[: len(coded.dictionary)]))
            dictionaries[-1][codes[-1]] = packed
        return cls(ids, dictionaries, np.array(codes, _CODE_DTYPE))

    @classmethod
    def read(
        cls, batch: pa.RecordBatch, settings: CentroidSettings
    ) -> Iterator["Page"]:
        """The pages in a batch of rows that ``as_row`` wrote."""
        widths = [
            block.shape[1]
            for block in settings.blocks(np.empty((0, settings.dimensions)))
        ]
        for ids, written, codes in zip(*batch.columns):
            dictionaries = [
                np.frombuffer(entries, _COMPONENT_DTYPE).reshape(-1, width)
                for entries, width in zip(written.as_py(), widths)
            ]
            by_block = np.frombuffer(codes.as_py(), _CODE_DTYPE).reshape(
                len(widths), -1
            )
            yield cls(ids.values, dictionaries, by_block)

    def as_row(self) -> pa.RecordBatch:
        """The page as one row of a table."""
        return pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays([0, len(self.ids)], self.ids),
                "dictionaries": [[entries.tobytes() for entries in self.dictionaries]],
                "codes": [self.codes.tobytes()],
            }
        )

    def nearest(
        self, centroid_blocks: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centroid and its squared distance from it."""
        distances = np.zeros((len(self.ids), len(centroid_blocks[0])), np.int64)
        for entries, codes, centroids in zip(
            self.dictionaries, self.codes, centroid_blocks
        ):
            gaps = entries[:, None] - centroids
            distances += np.einsum("ijk,ijk->ij", gaps, gaps)[codes]
        return distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)

    def totals(self, clusters: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Each cluster's summed vectors and size, as Python's integers, which can't overflow."""
        sums = []
        for entries, codes in zip(self.dictionaries, self.codes):
            uses = np.bincount(
                clusters * len(entries) + codes, minlength=count * len(entries)
            )
            sums.append(uses.reshape(count, -1) @ entries)
        return np.hstack(sums).astype(object), np.bincount(
            clusters, minlength=count
        ).astype(object)


def _quantise(vectors: pa.Array, settings: CentroidSettings) -> np.ndarray:
    components = vectors.flatten().to_numpy().astype(np.float64)
    grid = np.floor(settings.scale * components).reshape(-1, settings.dimensions)
    limit = math.isqrt(np.iinfo(np.int64).max // settings.dimensions) // 2
    if np.abs(grid).max(initial=0) > limit:
        raise ValueError(f"a scaled component exceeds {limit}; choose a smaller scale")
    return grid.astype(np.int64)


def _init_centroids(rows: DataFrame, settings: CentroidSettings) -> np.ndarray:
    name = F.concat(
        F.lit(f"{settings.seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))
    )
    drawn = rows.withColumn("draw", F.sha2(name, 256)).orderBy("draw", "vector")
    return _quantise(
        drawn.limit(settings.clusters).toArrow()["vector"].combine_chunks(), settings
    )


def _encode(
    batches: Iterator[pa.RecordBatch], settings: CentroidSettings
) -> Iterator[pa.RecordBatch]:
    """Pages whose codes fit their type, and whose distances to all centroids fit one matrix."""
    size = min(
        settings.page_rows,
        np.iinfo(_CODE_DTYPE).max + 1,
        rows_per_block(settings.clusters),
    )
    for rows in _rebatch(size, batches):
        yield Page.of(
            rows["id"], settings.blocks(_quantise(rows["vector"], settings))
        ).as_row()


def _rebatch(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        while len(held) >= size:
            yield held[:size]
            held = held[size:]
    if held:
        yield held


def _update_centroids(
    pages: DataFrame, centroids: np.ndarray, settings: CentroidSettings
) -> np.ndarray:
    """The centroids after one round."""
    blocks = settings.blocks(centroids)

    def of_page(page: Page) -> tuple[np.ndarray, np.ndarray]:
        return page.totals(page.nearest(blocks)[0], len(centroids))

    def of_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return reduce(add_parts, map(of_page, Page.read(batch, settings)))

    sums, sizes = summarise(pages, of_batch, values=centroids.size)
    means = sums // np.maximum(sizes, 1)[:, None]
    return np.where((sizes > 0)[:, None], means, centroids).astype(np.int64)
