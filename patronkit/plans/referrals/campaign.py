"""Referral campaign terms and the source tables used to evaluate eligibility."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from patronkit.sources.tables import read_table


@dataclass(frozen=True)
class Campaign:
    """Eligibility and payout terms of a referral campaign.

    A referred friend must open one of ``products`` between ``first_day`` and ``last_day`` with a
    referrer's code, make a single deposit of at least ``least_deposit`` after ``deposits_after``
    and within ``tenure_days``, and keep the account open for that period. Both parties must be at
    least ``adult_days`` old by then. Opening another checking account in the ``look_back_days``
    before a payout blocks it. ``referrer_cap`` is the lifetime limit on paid referrals per referrer.
    """

    promotion_id: int = 1
    products: tuple[int, ...] = (1102, 1103, 1104, 1105)
    first_day: date = date(2019, 10, 7)
    last_day: date = date(2019, 12, 31)
    deposits_after: date = date(2019, 10, 1)
    least_deposit: Decimal = Decimal(500)
    tenure_days: int = 90
    adult_days: int = 6570
    look_back_days: int = 182
    friend_reward: Decimal = Decimal(100)
    referrer_reward: Decimal = Decimal(50)
    referrer_cap: int = 20


@dataclass(frozen=True)
class ReferralTables:
    """Warehouse source tables for the referral campaign."""

    accounts: DataFrame
    customers: DataFrame
    transactions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ReferralTables":
        """Read the account, customer and transaction tables from ``data_dir``."""
        return cls(
            accounts=read_table(spark, data_dir, "accounts"),
            customers=read_table(spark, data_dir, "bank_customers"),
            transactions=read_table(spark, data_dir, "account_transactions"),
        )
