"""Helpers for labelling connected components and joining large or skewed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from patronkit.operators.joins import salted_join
from patronkit.runtime import store

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20

_FIELD_BYTES = 8


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast row and byte limits.

    Non-numeric values are measured as strings, since on-disk size can greatly understate them.
    """
    non_numeric_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    concatenated = F.concat_ws(
        "", *(F.col(name).cast("string") for name in non_numeric_columns)
    )
    row_bytes = _FIELD_BYTES * len(df.columns) + F.octet_length(concatenated)
    num_rows, total_bytes = df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
    return num_rows <= BROADCAST_ROWS and total_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small, else return it unchanged."""
    return F.broadcast(df) if is_broadcastable(df) else df


def join_group_aggregate(
    rows: DataFrame, summary: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per group, handling groups of any size.

    Hot keys are salted. Materializing the aggregate first lets Spark know its size and split any
    remaining skewed partitions, which it can't do when the join reuses the aggregation's shuffle.
    """
    return salted_join(rows, store(summary), [on], how)


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node``, defaulting to the node itself."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def min_per_component(nodes: DataFrame, roots: DataFrame, value: str) -> DataFrame:
    """Replace the ``value`` column with its minimum over each node's connected component."""
    nodes_with_root = store(with_root(nodes, roots))
    component_mins = (
        nodes_with_root.groupBy("root")
        .agg(F.min(value).alias("least"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    joined = join_group_aggregate(
        nodes_with_root, component_mins.drop("members"), "root", "left"
    )
    return joined.withColumn(value, F.coalesce("least", value)).drop("least", "root")
