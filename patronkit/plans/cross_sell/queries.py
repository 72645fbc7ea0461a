"""Queries that run the 21 January 2020 cross-sell report and its steps on a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronkit.plans.cross_sell import cohorts, holdings, report, snapshots
from patronkit.plans.cross_sell.cohorts import BankTables
from patronkit.plans.cross_sell.follow_up import FollowUp
from patronkit.plans.cross_sell.settings import CrossSellSettings
from patronkit.runtime import materialize, scratch_path
from patronkit.sources.tables import read_table

log = logging.getLogger(__name__)

SETTINGS = CrossSellSettings(run_date=date(2020, 1, 21))
RUN_DATES = (date(2019, 12, 21), date(2020, 1, 21), date(2020, 2, 21))


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return household snapshot coverage for the five months that the run reads."""
    return snapshots.compute_snapshot_coverage(
        read_table(spark, data_dir, "household_snapshots"), SETTINGS
    )


def qualifying_checking_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checking accounts opened in a cohort month, with owner, mean balance and status."""
    return cohorts.qualifying_accounts(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "account_xref"),
        read_table(spark, data_dir, "bank_customers"),
        SETTINGS,
    ).drop("account_number")


def prior_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return households and customers that had consumer checking before each cohort month."""
    accounts = read_table(spark, data_dir, "accounts")
    xref = read_table(spark, data_dir, "account_xref")
    return cohorts.prior_relationships(accounts, xref, SETTINGS)


def mixed_role_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that one household holds both personally and through a trust."""
    return cohorts.mixed_role_accounts(read_table(spark, data_dir, "account_xref"))


def lapsed_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail households that closed their last checking account, by month."""
    return snapshots.find_lapsed_households(
        read_table(spark, data_dir, "household_snapshots")
    )


def new_household_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's new checking households after applying all exclusions."""
    return cohorts.new_households(BankTables.read(spark, data_dir), SETTINGS).drop(
        "account_number"
    )


def customer_product_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits, loans and cash cards acquired per customer since each cohort month."""
    accounts = read_table(spark, data_dir, "accounts")
    xref = read_table(spark, data_dir, "account_xref")
    return holdings.customer_holdings(accounts, xref, SETTINGS)


def household_service_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services, digital products and credit cards acquired per household."""
    xref = read_table(spark, data_dir, "account_xref")
    customers = read_table(spark, data_dir, "bank_customers")
    return holdings.household_holdings(xref, customers, SETTINGS)


def household_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sixteen product flags for each new household that has not churned."""
    _, matrix = report.cohorts_and_matrix(BankTables.read(spark, data_dir), SETTINGS)
    return matrix


def associate_product_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the third-month households holding each product, by associate."""
    return report.product_penetration(
        household_product_matrix(spark, data_dir), SETTINGS
    )


def _build_legacy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = BankTables.read(spark, data_dir)
    households = cohorts.new_households(tables, SETTINGS)
    return cohorts.compare_with_legacy(households, tables.snapshots, SETTINGS)


def cohort_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cohorts against the legacy system's new households and log mismatch counts."""
    comparison = materialize(_build_legacy_comparison(spark, data_dir))
    for row in sorted(cohorts.reconciliation_counts(comparison).collect()):
        log.info(
            "cohort %s: %d false negatives, %d false positives",
            row.cohort_month,
            row.false_negatives,
            row.false_positives,
        )
    return comparison


def cohort_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's mismatch rate against the legacy system."""
    return cohorts.reconciliation_counts(_build_legacy_comparison(spark, data_dir))


def cross_sell_monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to a scratch directory and return services per household by store and associate."""
    tables = BankTables.read(spark, data_dir)
    return report.run_monthly_report(
        tables, SETTINGS, scratch_path(spark, "cross-sell")
    )


def cross_sell_history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled history from three consecutive monthly runs; the last loads new workbooks."""
    tables = BankTables.read(spark, data_dir)
    workbooks = read_table(spark, data_dir, "xref_workbooks")
    follow_up = FollowUp.at(spark, scratch_path(spark, "cross-sell-history"))
    for run_date in RUN_DATES:
        new_workbooks = workbooks if run_date == RUN_DATES[-1] else workbooks.limit(0)
        follow_up.run(tables, new_workbooks, CrossSellSettings(run_date))
    return follow_up.matrices.read().select(
        "run_date",
        "cohort_month",
        "household_id",
        "cohort_age",
        "report_month",
        "account_id",
        "store",
        "associate_id",
        "avg_balance",
        "account_status",
        "total_services",
    )
