"""Coverage checks, filters and lapse detection for the monthly household snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.dates import month_start, snapshot_day, weekday_name
from patronkit.plans.cross_sell.settings import (
    CONSUMER_HOUSEHOLD_TYPES,
    RETAIL_LINE,
    CrossSellSettings,
)
from patronkit.runtime import create_small_df

# Number of months before a cohort month that the exclusion rules check.
LOOKBACK_MONTHS = 2


def compute_snapshot_coverage(
    snapshots: DataFrame, settings: CrossSellSettings
) -> DataFrame:
    """For each month a run reads, count households on the snapshot date and rows on other dates."""
    month_numbers = range(1, settings.cohort_count + LOOKBACK_MONTHS + 1)
    months = [settings.month(month_no) for month_no in month_numbers]
    calendar = create_small_df(
        snapshots.sparkSession,
        [
            (
                month_no,
                month.first_day,
                month.last_day,
                month.snapshot_date,
                month.folder_label,
            )
            for month_no, month in zip(month_numbers, months)
        ],
        "month_no int, first_day date, last_day date, snapshot_date date, folder_label string",
    )
    snapshot_date = F.col("snapshot_date")
    is_snapshot_day = snapshot_date == snapshot_day(snapshot_date)
    counts = (
        snapshots.filter(
            snapshot_date.between(months[-1].first_day, months[0].last_day)
        )
        .groupBy(month_start(snapshot_date).alias("first_day"))
        .agg(
            F.count_distinct(F.when(is_snapshot_day, F.col("household_id"))).alias(
                "households"
            ),
            F.count_if(~is_snapshot_day).alias("stray_rows"),
        )
    )
    return calendar.join(counts, "first_day", "left").select(
        "month_no",
        "first_day",
        "last_day",
        "snapshot_date",
        weekday_name(snapshot_date).alias("weekday_name"),
        "folder_label",
        F.coalesce("households", F.lit(0)).alias("households"),
        F.coalesce("stray_rows", F.lit(0)).alias("stray_rows"),
    )


def filter_retail_snapshots(snapshots: DataFrame) -> DataFrame:
    """Filter to retail rows dated on a scheduled snapshot day and add a ``month`` column."""
    snapshot_date = F.col("snapshot_date")
    retail = snapshots.filter(
        (F.col("business_line") == RETAIL_LINE)
        & (snapshot_date == snapshot_day(snapshot_date))
    )
    return retail.withColumn("month", month_start(snapshot_date))


def has_checking() -> Column:
    """Return a predicate that matches snapshot rows with a checking account."""
    return F.col("has_checking") == 1


def filter_consumer_checking(
    snapshots: DataFrame, settings: CrossSellSettings
) -> DataFrame:
    """Filter to retail consumer households with checking and add their ``cohort_month``."""
    return (
        filter_retail_snapshots(snapshots)
        .filter(F.col("snapshot_date").isin(settings.snapshot_dates()))
        .filter(
            has_checking() & F.col("household_type").isin(*CONSUMER_HOUSEHOLD_TYPES)
        )
        .withColumnRenamed("month", "cohort_month")
    )


def find_lapsed_households(snapshots: DataFrame) -> DataFrame:
    """Find retail households that have no checking in ``lapse_month`` but had it the month before.

    A missing row or null flag is not a lapse. Rows with checking are shifted forward one month,
    so a single aggregation can compare consecutive months without a self-join.
    """
    lapse_month = F.when(has_checking(), F.add_months("month", 1)).otherwise(
        F.col("month")
    )
    return (
        filter_retail_snapshots(snapshots)
        .filter(F.col("has_checking").isin(0, 1))
        .groupBy("household_id", lapse_month.alias("lapse_month"))
        .agg((F.min("has_checking") < F.max("has_checking")).alias("has_both"))
        .filter("has_both")
        .drop("has_both")
    )


def find_recent_checking_households(
    snapshots: DataFrame, settings: CrossSellSettings
) -> DataFrame:
    """Find households that had checking or lapsed in the month before each ``cohort_month``."""
    recent_snapshots = snapshots.filter(
        F.col("snapshot_date").isin(settings.snapshot_dates(LOOKBACK_MONTHS))
    )
    active = (
        filter_retail_snapshots(recent_snapshots)
        .filter(has_checking())
        .select("household_id", "month")
    )
    lapsed = find_lapsed_households(recent_snapshots).withColumnRenamed(
        "lapse_month", "month"
    )
    return (
        active.unionByName(lapsed)
        .select(F.add_months("month", 1).alias("cohort_month"), "household_id")
        .distinct()
    )
