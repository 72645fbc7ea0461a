"""Restate the cross-reference history by current household segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.operators.joins import first_per_key, salted_join

SEGMENT_COLUMNS = ["business_line", "household_type"]
UNKNOWN_SEGMENT = "Unknown"


def is_latest_snapshot(snapshots: DataFrame) -> Column:
    """Return a predicate that matches the latest ``snapshot_date`` in ``snapshots``.

    The date is computed eagerly and embedded as a literal to enable file pruning on any table.
    """
    (latest_date,) = snapshots.agg(F.max("snapshot_date")).first()
    return F.col("snapshot_date") == F.lit(latest_date).cast("date")


def get_current_segments(snapshots: DataFrame) -> DataFrame:
    """Return one segment per household in the latest snapshot, keeping the first in sort order."""
    latest_snapshot = snapshots.filter(is_latest_snapshot(snapshots)).select(
        "household_id", *SEGMENT_COLUMNS
    )
    return first_per_key(latest_snapshot, ["household_id"], order=SEGMENT_COLUMNS)


def count_links_by_current_segment(xref: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count links, households and accounts by snapshot date and current segment."""
    dated_xref = xref.filter(F.isnotnull("snapshot_date"))
    link_counts = dated_xref.groupBy(
        "snapshot_date", "household_id", "account_key"
    ).count()
    return (
        salted_join(
            link_counts,
            get_current_segments(snapshots),
            ["household_id"],
            "left",
            keys_like=dated_xref,
        )
        .fillna(UNKNOWN_SEGMENT, SEGMENT_COLUMNS)
        .groupBy("snapshot_date", *SEGMENT_COLUMNS)
        .agg(
            F.sum("count").alias("link_rows"),
            F.count_distinct("household_id").alias("households"),
            F.count_distinct("account_key").alias("account_count"),
        )
    )
