"""Disable AQE partition coalescing so operator tests use multiple partitions on small inputs."""

import pytest

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(autouse=True)
def tiny_partitions(spark):
    spark.conf.set(COALESCE_PARTITIONS_KEY, False)
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)
