"""Household segment history, stored as a Type 2 slowly changing dimension (SCD)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronkit.functions.dates import snapshot_day
from patronkit.operators.versions import VersionedDimension
from patronkit.plans.warehouse.segments import SEGMENT_COLUMNS
from patronkit.runtime import store
from patronkit.sources.history import History

SEGMENT_DIMENSION = VersionedDimension(
    "household_id",
    SEGMENT_COLUMNS,
    next_day=lambda day: snapshot_day(F.add_months(day, 1)),
)
SEGMENT_DIMENSION_SCHEMA = """
    household_id bigint, version_no int, business_line string, household_type string,
    valid_from date, valid_to date, is_current boolean, up_to string
"""


@dataclass(frozen=True)
class SegmentHistory:
    """The segment dimension, stored as full copies (``editions``) keyed by latest snapshot date.

    Each update writes a new partition, so readers never see a partial update. A restatement also
    writes a new partition, with a revision number appended to its name.
    """

    editions: History

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "SegmentHistory":
        """Open the dimension stored in ``folder``. A new dimension is empty."""
        return cls(History(spark, folder, "up_to", SEGMENT_DIMENSION_SCHEMA))

    def read(self) -> DataFrame:
        """Return all segment versions from the latest partition."""
        return self.editions.read(self.editions.runs()[-1:]).drop("up_to")

    def newest_date(self) -> date | None:
        """Return the latest loaded snapshot date, or None if nothing has been loaded."""
        date_strings = (
            partition_name.partition(".")[0] for partition_name in self.editions.runs()
        )
        return max(map(date.fromisoformat, date_strings), default=None)

    def update(self, snapshots: DataFrame) -> None:
        """Load the monthly snapshots after the latest loaded date. Earlier months are not read.

        Rows whose date is not their month's snapshot day are ignored.
        """
        date_col = F.col("snapshot_date")
        high_water_mark = self.newest_date()
        new_rows = (
            snapshots.filter(date_col > high_water_mark)
            if high_water_mark
            else snapshots
        )
        new_rows = new_rows.filter(date_col == snapshot_day(date_col))
        (max_date,) = new_rows.agg(F.max(date_col)).first()
        if max_date and high_water_mark:
            self.editions.write(
                SEGMENT_DIMENSION.extended(
                    self.read(), high_water_mark, new_rows, max_date
                ),
                max_date,
            )
        elif max_date:
            self.editions.write(
                SEGMENT_DIMENSION.versions(new_rows, max_date), max_date
            )

    def restate(self, snapshots: DataFrame, snapshot_date: date) -> None:
        """Replace one loaded month with the full corrected snapshot for ``snapshot_date``.

        This also backfills a late-arriving month. No other month is read. A date with no rows
        raises ``ValueError``, since it would close every household's version.
        """
        high_water_mark = self.newest_date()
        date_col = F.col("snapshot_date")
        if high_water_mark is None or snapshot_date > high_water_mark:
            raise ValueError(
                f"the dimension doesn't reach {snapshot_date} yet; update it instead"
            )
        corrected = snapshots.filter(
            (date_col == snapshot_date) & (date_col == snapshot_day(date_col))
        )
        if corrected.isEmpty():
            raise ValueError(f"there is no monthly snapshot dated {snapshot_date}")
        versions = SEGMENT_DIMENSION.restated(
            self.read(), high_water_mark, corrected, snapshot_date
        )
        self.editions.write(
            versions, f"{high_water_mark}.{self._corrections_of_newest() + 1:06d}"
        )

    def _corrections_of_newest(self) -> int:
        return int(self.editions.runs()[-1].partition(".")[2] or 0)


def count_monthly_transitions(versions: DataFrame) -> DataFrame:
    """Count households by snapshot date, transition type and business line before and after.

    The transition type (``move``) is ``first_seen``, ``changed_line``, ``changed_type`` (same
    business line), ``left`` (dated to the first snapshot without the household) or ``returned``
    (``line_before`` is the business line it left).
    """
    window = Window.partitionBy("household_id").orderBy("version_no")
    business_line = F.col("business_line")
    prev_valid_to = F.lag("valid_to").over(window)
    prev_line = F.lag(business_line).over(window)
    start_transition = (
        F.when(F.col("version_no") == 1, "first_seen")
        .when(prev_valid_to < F.col("valid_from"), "returned")
        .when(prev_line.eqNullSafe(business_line), "changed_type")
        .otherwise("changed_line")
    )
    exit_date = F.nullif(F.col("valid_to"), F.lead("valid_from").over(window))
    boundaries = versions.withColumns(
        {"opening": start_transition, "last_line": prev_line, "left_on": exit_date}
    )
    transitions = boundaries.selectExpr("""
        stack(2, valid_from, opening, last_line, business_line,
                 left_on, 'left', business_line, NULL)
        AS (snapshot_date, move, line_before, line_after)
    """)
    dated_transitions = transitions.filter(F.isnotnull("snapshot_date"))
    return dated_transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("households")
    )


def compute_segment_drift(xref: DataFrame, versions: DataFrame) -> DataFrame:
    """Count links and households by snapshot date, as-of business line and current business line.

    This shows how much history is reassigned to another line when reporting by current segment.
    """
    dated_xref = xref.filter(F.isnotnull("snapshot_date"))
    link_counts = store(dated_xref.groupBy("snapshot_date", "household_id").count())
    with_current = SEGMENT_DIMENSION.join_current(
        link_counts, versions, "household_id", {"business_line": "line_now"}
    )
    enriched = SEGMENT_DIMENSION.join_as_of(
        with_current,
        versions,
        "household_id",
        "snapshot_date",
        {"business_line": "line_then"},
    )
    return enriched.groupBy("snapshot_date", "line_then", "line_now").agg(
        F.sum("count").alias("link_rows"), F.count("household_id").alias("households")
    )
