"""Referrals enriched with the current household segments of the friend and the referrer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.operators.joins import salted_join
from patronkit.plans.warehouse.segment_history import SEGMENT_DIMENSION, SegmentHistory
from patronkit.runtime import store
from patronkit.sources.snapshots import SnapshotStore
from patronkit.sources.tables import SCHEMAS

ROLES = ("friend", "referrer")
# Report aliases for the segment dimension columns. Each is prefixed with the role.
SEGMENT_COLUMN_ALIASES = {
    "business_line": "line",
    "household_type": "type",
    "valid_from": "since",
}


def get_primary_households(xref: DataFrame) -> DataFrame:
    """Return the lowest household ID where each customer is primary, given a single snapshot."""
    primary_xref = xref.filter(
        (F.col("primary_code") == "P") & F.isnotnull("customer_id")
    )
    return primary_xref.groupBy("customer_id").agg(
        F.min("household_id").alias("household_id")
    )


def with_segments(
    pairs: DataFrame, households: DataFrame, segment_versions: DataFrame
) -> DataFrame:
    """Add each role's household and current segment to every referral, where available.

    All joins are salted to handle skew: a single referrer or the null household can account for a
    large share of the referrals.
    """
    report, columns = pairs, list(pairs.columns)
    for role in ROLES:
        customer_key = f"{role}_id"
        household_key = f"{role}_household_id"
        aliases = {
            column: f"{role}_{suffix}"
            for column, suffix in SEGMENT_COLUMN_ALIASES.items()
        }
        role_households = households.toDF(customer_key, household_key)
        with_household = salted_join(
            report, role_households, [customer_key], "left", keys_like=pairs
        )
        report = SEGMENT_DIMENSION.join_current(
            store(with_household), segment_versions, household_key, aliases
        )
        columns += [household_key, *aliases.values()]
    return report.select(*columns)


def run_segment_report(
    pairs: DataFrame, xref: DataFrame, snapshots: DataFrame, base_dir: str
) -> DataFrame:
    """Update the xref snapshots and segment dimension in ``base_dir``, then build the report.

    Later runs load new months incrementally, and the report reads only the latest xref snapshot.
    """
    spark = pairs.sparkSession
    xref_store = SnapshotStore.at(spark, f"{base_dir}/links", SCHEMAS["account_xref"])
    segment_history = SegmentHistory.at(spark, f"{base_dir}/segments")
    xref_store.catch_up(xref)
    segment_history.update(snapshots)
    referrals = store(pairs.select("account_id", "referrer_id", "friend_id"))
    return with_segments(
        referrals,
        store(get_primary_households(xref_store.newest())),
        segment_history.read(),
    )
