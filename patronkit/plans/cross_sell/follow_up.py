"""Track cohorts across monthly runs, loading new workbooks before each report."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.dates import month_name
from patronkit.plans.cross_sell.cohorts import COHORT_KEY, BankTables
from patronkit.plans.cross_sell.report import cohorts_and_matrix, publish_report
from patronkit.plans.cross_sell.settings import CrossSellSettings
from patronkit.plans.warehouse.workbook_load import XrefHistory, load_workbooks
from patronkit.runtime import materialize
from patronkit.sources.history import History


@dataclass(frozen=True)
class FollowUp:
    """A folder of monthly reports, with the ``xref`` links loaded so far and each run's matrix."""

    folder: str
    xref: XrefHistory
    matrices: History

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "FollowUp":
        """Open the history tables in a folder. They are initially empty."""
        matrices = History(spark, f"{folder}/history/labelled_matrix", "run_date")
        return cls(folder, XrefHistory.at(spark, f"{folder}/xref"), matrices)

    def run(
        self, tables: BankTables, workbooks: DataFrame, settings: CrossSellSettings
    ) -> None:
        """Load new workbooks, then publish and record the run date's report using all known links.

        Rerunning a date skips files that are already loaded and overwrites only that date's rows.
        """
        load_workbooks(workbooks, tables.customers, tables.snapshots, self.xref)
        self.report(tables, settings)

    def report(self, tables: BankTables, settings: CrossSellSettings) -> None:
        """Publish and record the run date's report using the links loaded so far."""
        links = tables.xref.unionByName(self.xref.read().select(*tables.xref.columns))
        cohorts, matrix = cohorts_and_matrix(replace(tables, xref=links), settings)
        matrix = materialize(matrix)
        publish_report(cohorts, matrix, settings, self.folder)
        self.matrices.write(labelled_matrix(cohorts, matrix), settings.run_date)


def labelled_matrix(cohorts: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add each household's account and a ``report_month`` like "October Month 3" to the matrix."""
    accounts = cohorts.select(
        *COHORT_KEY, "account_id", "avg_balance", "account_status"
    )
    label = F.concat_ws(
        " ", month_name(F.col("cohort_month")), F.lit("Month"), "cohort_age"
    )
    return matrix.join(accounts, COHORT_KEY).withColumn("report_month", label)
