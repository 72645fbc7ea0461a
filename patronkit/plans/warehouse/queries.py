"""Cross-reference load and profiling queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from patronkit.operators.profiling import approximate_column_profile
from patronkit.plans.warehouse.segment_history import (
    SegmentHistory,
    compute_segment_drift,
    count_monthly_transitions,
)
from patronkit.plans.warehouse.segments import count_links_by_current_segment
from patronkit.plans.warehouse.workbook_load import XrefHistory, load_workbooks
from patronkit.runtime import scratch_path
from patronkit.sources.tables import read_table


def xref_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``xref_workbooks`` into a new history table in a scratch folder and return its rows."""
    history = XrefHistory.at(spark, scratch_path(spark, "xref-history"))
    load_workbooks(
        read_table(spark, data_dir, "xref_workbooks"),
        read_table(spark, data_dir, "bank_customers"),
        read_table(spark, data_dir, "household_snapshots"),
        history,
    )
    return history.read()


def xref_current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full cross-reference history by each household's current segment."""
    xref = read_table(spark, data_dir, "account_xref")
    return count_links_by_current_segment(
        xref, read_table(spark, data_dir, "household_snapshots")
    )


def household_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the household segment dimension in a scratch folder and return all versions."""
    history = SegmentHistory.at(spark, scratch_path(spark, "segment-history"))
    history.update(read_table(spark, data_dir, "household_snapshots"))
    return history.read()


def household_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households that joined, left, returned or changed segment, by month and business line."""
    return count_monthly_transitions(household_segment_history(spark, data_dir))


def xref_segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cross-reference history by each household's as-of and current business line."""
    versions = household_segment_history(spark, data_dir)
    return compute_segment_drift(read_table(spark, data_dir, "account_xref"), versions)


def xref_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every cross-reference column."""
    return approximate_column_profile(read_table(spark, data_dir, "account_xref"))
