"""Type 2 slowly changing dimensions (SCD2), derived from periodic snapshots."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronkit.functions.numbers import all_of, flag
from patronkit.operators.joins import first_per_key, salted_join


@dataclass(frozen=True)
class VersionedDimension:
    """An SCD2 dimension that tracks changes to ``attributes`` for each ``key`` across snapshots.

    A version is a maximal run of consecutive snapshots with the same attributes, using null-safe
    equality. ``next_day`` maps a date to the next snapshot date; if a key is missing from that
    snapshot, its version is closed. ``version_no`` starts at 1. A version is valid from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null when ``is_current``.
    """

    key: str
    attributes: Sequence[str]
    next_day: Callable[[Column], Column]
    day: str = "snapshot_date"

    def versions(self, snapshots: DataFrame, latest_date: date | None) -> DataFrame:
        """Build the version history from all snapshots, the last of which is at ``latest_date``.

        Conflicting rows for a key and date are deduplicated by ascending attributes, nulls last.
        """
        return self._merged(self._periods(snapshots), latest_date)

    def extended(
        self,
        versions: DataFrame,
        as_of_date: date,
        new_snapshots: DataFrame,
        latest_date: date,
    ) -> DataFrame:
        """Incrementally apply ``new_snapshots`` to versions built through ``as_of_date``."""
        existing_periods = self._closed(versions, as_of_date)
        return self._merged(
            existing_periods.unionByName(self._periods(new_snapshots)), latest_date
        )

    def restated(
        self, versions: DataFrame, latest_date: date, corrected: DataFrame, day: date
    ) -> DataFrame:
        """Restate the versions, replacing the snapshot for ``day`` with the one in ``corrected``.

        That date is removed from every version and then rebuilt, so no other snapshot is needed.
        """
        start = F.col("valid_from")
        end = F.col("valid_to")
        periods = self._closed(versions, latest_date)
        next_date = self.next_day(F.lit(day))
        before = periods.withColumn("valid_to", F.least(end, F.lit(day)))
        after = periods.withColumn("valid_from", F.greatest(start, next_date))
        rebuilt = self._periods(corrected.filter(F.col(self.day) == day))
        return self._merged(
            before.union(after).filter(start < end).unionByName(rebuilt), latest_date
        )

    def join_current(
        self, facts: DataFrame, versions: DataFrame, on: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """Left join the current version on the key column ``on``, adding aliased ``columns``.

        Each fact row appears exactly once, with nulls if its key has no current version, so the
        same fact table can be joined repeatedly to a role-playing dimension.
        """
        current = versions.filter("is_current").select(self.key, *columns)
        return salted_join(facts, current.toDF(on, *columns.values()), [on], "left")

    def join_as_of(
        self,
        facts: DataFrame,
        versions: DataFrame,
        on: str,
        date_col: str,
        columns: Mapping[str, str],
    ) -> DataFrame:
        """Like ``join_current``, but join the version that was valid on each fact's ``date_col``.

        A key has at most one version per snapshot, so its versions are collected into one small
        array, which avoids fanning out the fact rows in the join.
        """

        def is_valid(version: Column) -> Column:
            has_not_ended = version.valid_to.isNull() | (
                F.col(date_col) < version.valid_to
            )
            return (version.valid_from <= F.col(date_col)) & has_not_ended

        entry = F.struct("valid_from", "valid_to", F.struct(*columns).alias("wanted"))
        histories = (
            versions.groupBy(self.key).agg(F.collect_list(entry)).toDF(on, "_versions")
        )
        as_of_values = F.get(F.filter("_versions", is_valid), 0)["wanted"]
        dim_cols = [
            as_of_values[name].alias(new_name) for name, new_name in columns.items()
        ]
        return salted_join(facts, histories, [on], "left").select(
            *facts.columns, *dim_cols
        )

    def _closed(self, versions: DataFrame, latest_date: date) -> DataFrame:
        """Convert versions to periods, closing the current ones at the next snapshot date."""
        end = F.coalesce("valid_to", self.next_day(F.lit(latest_date)))
        return versions.withColumn("valid_to", end).drop("version_no", "is_current")

    def _periods(self, snapshots: DataFrame) -> DataFrame:
        """Deduplicate to one period per key and date, which bounds the window partition sizes."""
        rows = snapshots.select(
            self.key, F.col(self.day).alias("valid_from"), *self.attributes
        )
        deduplicated = first_per_key(
            rows, [self.key, "valid_from"], order=self.attributes
        )
        return deduplicated.withColumn("valid_to", self.next_day(F.col("valid_from")))

    def _merged(self, periods: DataFrame, latest_date: date | None) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy("valid_from")
        is_unchanged = all_of(
            F.lag(a).over(window).eqNullSafe(F.col(a)) for a in self.attributes
        )
        is_same_version = is_unchanged & (
            F.lag("valid_to").over(window) == F.col("valid_from")
        )
        is_current = F.max("valid_to") > F.lit(latest_date).cast("date")
        return (
            periods.withColumn("_opens", 1 - flag(is_same_version))
            .withColumn("version_no", F.sum("_opens").over(window).cast("int"))
            .groupBy(self.key, "version_no", *self.attributes)
            .agg(
                F.min("valid_from").alias("valid_from"),
                F.when(~is_current, F.max("valid_to")).alias("valid_to"),
                is_current.alias("is_current"),
            )
        )
