import os
from types import SimpleNamespace

import pytest

from patronkit import runtime


class FakeSparkContext:
    """Minimal SparkContext stub that records the checkpoint directory."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_uses_configured_checkpoint_directory():
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    session = SimpleNamespace(sparkContext=FakeSparkContext("yarn"), conf=conf)
    assert runtime.get_shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_scratch_paths_are_unique_on_shared_storage_and_deleted_on_exit(spark):
    path, other_path = (runtime.scratch_path(spark, "job") for _ in range(2))
    assert path != other_path and runtime.get_shared_folder(spark) in path
    parent_dir = spark._jvm.org.apache.hadoop.fs.Path(path).getParent()
    assert parent_dir.getFileSystem(
        spark._jsc.hadoopConfiguration()
    ).cancelDeleteOnExit(parent_dir)


def test_cluster_requires_configured_checkpoint_directory():
    session = SimpleNamespace(sparkContext=FakeSparkContext("yarn"), conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session)


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "the list")) == 3
    with pytest.raises(ValueError, match="the list"):
        runtime.collect_bounded(spark.range(4), 3, "the list")


def test_spread_skips_repartition_with_enough_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert runtime.spread(partitioned_df) is partitioned_df
    assert (
        runtime.spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_materialize_and_store_avoid_recomputation(spark):
    df = spark.range(20).selectExpr(
        "id", "reflect('java.lang.System', 'nanoTime') AS moment"
    )
    for persist_fn in (runtime.materialize, runtime.store):
        persisted_df = persist_fn(df)
        assert (
            persisted_df.count() == 20
            and persisted_df.exceptAll(persisted_df.repartition(2)).isEmpty()
        )


def test_cached_unpersists_only_dataframes_it_cached(spark):
    df = spark.range(11)
    precached_df = spark.range(12).cache()
    with runtime.cached(df), runtime.cached(precached_df):
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
    assert precached_df.storageLevel.useMemory
    precached_df.unpersist()


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert runtime.run_in_parallel(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, lambda n: 1 / n, [1, 0])


def test_rolling_checkpoint_deletes_previous_files_after_next_write(spark):
    checkpoint = runtime.RollingCheckpoint()
    stored_df = runtime.store(spark.range(2))
    first_df = checkpoint(spark.range(3))
    first_files = [file.removeprefix("file://") for file in first_df.inputFiles()]
    assert all(map(os.path.exists, first_files))
    assert checkpoint(first_df.union(stored_df)).count() == 5 and stored_df.count() == 2
    assert not any(map(os.path.exists, first_files))
