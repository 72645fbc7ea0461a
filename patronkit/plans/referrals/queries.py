"""Query entry points for each step of the autumn 2019 referral campaign."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronkit.plans.referrals import eligibility
from patronkit.plans.referrals.campaign import Campaign, ReferralTables
from patronkit.plans.referrals.payouts import Ledgers, run_payouts
from patronkit.plans.referrals.segments import run_segment_report
from patronkit.plans.referrals.status import run_status_report
from patronkit.runtime import scratch_path
from patronkit.sources.tables import read_table

CAMPAIGN = Campaign()
PAYOUT_DATES = (
    date(2020, 1, 31),
    date(2020, 2, 29),
    date(2020, 3, 31),
    date(2020, 4, 30),
    date(2020, 5, 31),
)
STATUS_DATE = date(2020, 2, 29)


def qualifying_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a single deposit of at least 500 within 90 days of opening."""
    accounts = read_table(spark, data_dir, "accounts").select("account_id", "open_date")
    transactions = read_table(spark, data_dir, "account_transactions")
    return eligibility.find_qualifying_deposits(accounts, transactions, CAMPAIGN)


def referral_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referred account with its friend, referrer and referrer's checking account."""
    accounts = read_table(spark, data_dir, "accounts")
    customers = read_table(spark, data_dir, "bank_customers")
    return eligibility.build_referral_pairs(accounts, customers, CAMPAIGN).select(
        "account_id",
        "referrer_id",
        "friend_id",
        "referral_code",
        "open_date",
        "store",
        "referrer_account_id",
        "referrer_store",
    )


def referral_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first account per friend that meets the deposit, age and tenure rules."""
    return eligibility.find_referral_candidates(
        ReferralTables.read(spark, data_dir), CAMPAIGN
    ).select(
        "friend_id",
        "account_id",
        "open_date",
        "due_date",
        "referrer_id",
        "referrer_account_id",
    )


def _run_scratch_payouts(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date]
) -> DataFrame:
    ledgers = Ledgers.at(spark, scratch_path(spark, "ledgers"))
    run_payouts(ReferralTables.read(spark, data_dir), CAMPAIGN, run_dates, ledgers)
    return ledgers.payments()


def referral_first_payout_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the January payout against new scratch ledgers and return its payments."""
    return _run_scratch_payouts(spark, data_dir, PAYOUT_DATES[:1])


def referral_monthly_payout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five monthly payouts against new scratch ledgers and return every payment."""
    return _run_scratch_payouts(spark, data_dir, PAYOUT_DATES)


def referral_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referred account's eligibility flags as of the end of February 2020."""
    tables = ReferralTables.read(spark, data_dir)
    return run_status_report(
        tables, CAMPAIGN, STATUS_DATE, scratch_path(spark, "referral-status")
    )


def referral_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral with the friend's and referrer's current household segments."""
    return run_segment_report(
        referral_pairs(spark, data_dir),
        read_table(spark, data_dir, "account_xref"),
        read_table(spark, data_dir, "household_snapshots"),
        scratch_path(spark, "referral-segments"),
    )
