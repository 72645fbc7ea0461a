"""Shared fixtures for the Spark session and sample data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from patronkit.session import build_session
from patronkit.sources.lexicon import Lexicon, read_lexicon

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def untidy_dir(data_dir: str) -> str:
    """Return the sample directory with extra nulls and duplicates, or ``data_dir`` if absent."""
    dirty_data_dir = get_sample_data_dir("odd")
    return dirty_data_dir if os.path.isdir(dirty_data_dir) else data_dir


@pytest.fixture(scope="session")
def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return read_lexicon(spark, data_dir)
