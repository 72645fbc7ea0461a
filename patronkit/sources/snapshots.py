"""Snapshot tables partitioned by date, so jobs scan only the dates they need."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.locations import Location
from patronkit.sources.history import History

SNAPSHOT_DATE_COLUMN = "snapshot_date"

# The partition value Spark uses for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class SnapshotStore:
    """A table partitioned by load number, then by ``snapshot_date``.

    Only committed loads are visible, so readers never see a partially written snapshot. Filtering
    on the date or joining to a small set of dates prunes partitions before any file is opened.
    """

    loads: History

    @classmethod
    def at(cls, spark: SparkSession, folder: str, schema: str) -> "SnapshotStore":
        """Open the table stored in ``folder``. A new table is empty."""
        return cls(History(spark, folder, "load_no", f"{schema}, load_no int"))

    def append(self, df: DataFrame) -> None:
        """Append rows for any dates as one load. Large date partitions are split across tasks."""
        load_no = max(map(int, self.loads.runs()), default=0) + 1
        self.loads.write(
            df.hint("rebalance", SNAPSHOT_DATE_COLUMN),
            load_no,
            partition_by=[SNAPSHOT_DATE_COLUMN],
        )

    def catch_up(self, source: DataFrame) -> None:
        """Append snapshots newer than the latest stored date. The initial load copies all rows."""
        if self.loads.runs():
            latest_date = self.newest_date()
            source = source.filter(
                F.col(SNAPSHOT_DATE_COLUMN) > latest_date
                if latest_date
                else F.isnotnull(SNAPSHOT_DATE_COLUMN)
            )
        if not source.isEmpty():
            self.append(source)

    def dates(self) -> list[date]:
        """Return the stored dates in ascending order, using only the partition paths."""
        folder = Location(self.loads.spark, self.loads.path)
        paths = (
            p
            for run in self.loads.runs()
            for p in folder.find(f"load_no={run}/{SNAPSHOT_DATE_COLUMN}=*")
        )
        partition_values = {path.rpartition("=")[2] for path in paths}
        return sorted(map(date.fromisoformat, partition_values - {_NULL_PARTITION}))

    def newest_date(self) -> date | None:
        """Return the latest stored date, or None if there is none."""
        return max(self.dates(), default=None)

    def read(self) -> DataFrame:
        """Return all rows, including those with a null date."""
        return self.loads.read().drop("load_no")

    def between(self, start_date: date | None, end_date: date | None) -> DataFrame:
        """Return the snapshots from ``start_date`` to ``end_date``, inclusive."""
        return self.read().filter(
            F.col(SNAPSHOT_DATE_COLUMN).between(F.lit(start_date), F.lit(end_date))
        )

    def newest(self) -> DataFrame:
        """Return the latest snapshot, with no fallback to rows with older or null dates."""
        latest_date = self.newest_date()
        return self.between(latest_date, latest_date)
