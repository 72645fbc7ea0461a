"""Helpers for persisting intermediate data, running jobs concurrently and collecting results."""

import atexit
import math
import shutil
import tempfile
import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronkit.locations import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8
BASE_TASK_COUNT = 16
MAX_TASK_SIZE_FACTOR = 32

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch tables, accessible to every executor.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode it defaults to a temporary
    folder that is deleted when the process exits.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="patronkit-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder. Its contents are deleted when Spark exits."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/{label}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table.

    Prefer this to ``materialize`` for tokens and weights: Parquet is much smaller than checkpointed
    rows, and column pruning benefits passes that need only IDs or labels.
    """
    return _materialize_parquet(df, scratch_path(df.sparkSession, "table"))


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """A ``store`` for iterative jobs that deletes the previous table after writing the next."""

    def __init__(self) -> None:
        self._folders: deque[TemporaryFolder] = deque()

    def __call__(self, df: DataFrame) -> DataFrame:
        self._folders.append(
            TemporaryFolder(df.sparkSession, get_shared_folder(df.sparkSession))
        )
        materialized = _materialize_parquet(df, f"{self._folders[-1].path}/table")
        while len(self._folders) > 1:
            self._folders.popleft().remove()
        return materialized


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. An already cached DataFrame stays cached."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a large value for the duration of the block, then destroy the broadcast.

    If captured in a closure, the value would be copied several times per job and stay on the driver.
    """
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored input to the default parallelism before expensive per-row work.

    Inputs that already have enough partitions, as large ones do, are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{description} must have at most {limit} rows")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, without Python worker tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit the Spark jobs of each ``work(item)`` concurrently and return results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def estimate_partition_count(work: int, min_per_task: int) -> int:
    """Estimate the partition count for an iterative fit that scans ``work`` rows or values per pass.

    Each task adds fixed overhead to every pass, so beyond ``BASE_TASK_COUNT`` tasks the partitions
    grow instead, up to a size that fits comfortably on an executor. The result is independent of
    cluster size because the training algorithms sample per partition.
    """
    uncapped_tasks = math.ceil(work / min_per_task)
    return max(
        min(uncapped_tasks, BASE_TASK_COUNT),
        math.ceil(uncapped_tasks / MAX_TASK_SIZE_FACTOR),
        1,
    )
