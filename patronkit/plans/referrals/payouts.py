"""Monthly payouts, recorded in a friend ledger and a referrer ledger."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.numbers import rounded_quotient
from patronkit.plans.accounts import balance_total_and_count, monthly_entries
from patronkit.plans.referrals.campaign import Campaign, ReferralTables
from patronkit.plans.referrals.eligibility import (
    find_referral_candidates,
    with_other_checking,
)
from patronkit.runtime import materialize
from patronkit.sources.history import History

MONEY_TYPE = "decimal(18, 2)"

_REFERRER_FIELDS = {
    "referrer_id": "bigint",
    "referral_code": "string",
    "referrer_name": "string",
    "referrer_account_id": "bigint",
    "referrer_account_number": "string",
    "referrer_store": "string",
}
_REFERRER_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _REFERRER_FIELDS.items()
)

FRIEND_LEDGER_SCHEMA = f"""
    friend_id bigint, friend_name string, since_date date, account_id bigint,
    account_number string, product_name string, store string, open_date date,
    avg_balance {MONEY_TYPE}, amount_due {MONEY_TYPE}, {_REFERRER_SCHEMA}, as_of date
"""
REFERRER_LEDGER_SCHEMA = f"""
    {_REFERRER_SCHEMA}, friends_this_run bigint, friends_to_date bigint, amount_due {MONEY_TYPE},
    as_of date
"""


@dataclass(frozen=True)
class Ledgers:
    """Payment history tables, the only state persisted between runs."""

    friends: History
    referrers: History

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> "Ledgers":
        """Open the ledgers under ``base_dir``. New ledgers are empty."""
        return cls(
            friends=History(
                spark, f"{base_dir}/friends", "as_of", FRIEND_LEDGER_SCHEMA
            ),
            referrers=History(
                spark, f"{base_dir}/referrers", "as_of", REFERRER_LEDGER_SCHEMA
            ),
        )

    def payments(self) -> DataFrame:
        """Return the union of referrer and friend payments."""
        referrers = self.referrers.read().select(
            "as_of",
            F.lit("referrer").alias("payee_kind"),
            F.col("referrer_id").alias("customer_id"),
            F.col("referrer_account_id").alias("account_id"),
            "friends_this_run",
            "friends_to_date",
            "amount_due",
        )
        friends = self.friends.read().select(
            "as_of",
            F.lit("friend").alias("payee_kind"),
            F.col("friend_id").alias("customer_id"),
            "account_id",
            "amount_due",
        )
        return referrers.unionByName(friends, allowMissingColumns=True)


def compute_friend_payouts(
    candidates: DataFrame,
    accounts: DataFrame,
    prior_payouts: DataFrame,
    as_of: date,
    campaign: Campaign,
) -> DataFrame:
    """Return ledger rows for due, unpaid friends not disqualified by ``has_other_checking``."""
    due_candidates = candidates.filter(F.col("due_date") <= as_of)
    mean_balance = rounded_quotient(
        *balance_total_and_count(monthly_entries(through=as_of)), 2
    )
    return (
        with_other_checking(due_candidates, accounts, as_of, campaign)
        .filter(~F.col("has_other_checking"))
        .join(prior_payouts.select("friend_id"), "friend_id", "left_anti")
        .select(
            "friend_id",
            "friend_name",
            "since_date",
            "account_id",
            "account_number",
            "product_name",
            "store",
            "open_date",
            mean_balance.cast(MONEY_TYPE).alias("avg_balance"),
            F.lit(campaign.friend_reward).cast(MONEY_TYPE).alias("amount_due"),
            *_REFERRER_FIELDS,
        )
    )


def compute_referrer_payouts(
    friend_payouts: DataFrame, prior_payouts: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return referrer ledger rows for one run's friend payouts, applying the lifetime cap."""
    run_counts = friend_payouts.groupBy(*_REFERRER_FIELDS).agg(
        F.count("*").alias("friends_this_run")
    )
    prior_counts = prior_payouts.groupBy("referrer_id").agg(
        F.max("friends_to_date").alias("tally")
    )
    prior_total = F.coalesce("tally", F.lit(0))
    new_total = F.least(
        prior_total + F.col("friends_this_run"), F.lit(campaign.referrer_cap)
    )
    return (
        run_counts.join(prior_counts, "referrer_id", "left")
        .filter(prior_total < campaign.referrer_cap)
        .select(
            *run_counts.columns,
            new_total.alias("friends_to_date"),
            ((new_total - prior_total) * campaign.referrer_reward)
            .cast(MONEY_TYPE)
            .alias("amount_due"),
        )
    )


def run_payouts(
    tables: ReferralTables,
    campaign: Campaign,
    run_dates: Iterable[date],
    ledgers: Ledgers,
) -> None:
    """Run payouts for one date, or backfill several in chronological order.

    Ledgers are append-only because existing rows may already have been paid. Reruns are idempotent,
    and a run interrupted between the two writes fills the referrer ledger from the friend ledger.
    """
    candidates = materialize(find_referral_candidates(tables, campaign))
    for as_of in sorted(run_dates):
        paid_dates = ledgers.friends.runs()
        if as_of.isoformat() not in paid_dates:
            if paid_dates and paid_dates[-1] > as_of.isoformat():
                raise ValueError(
                    f"can't pay for {as_of}: the ledgers reach {paid_dates[-1]}"
                )
            prior_payouts = ledgers.friends.read(paid_dates)
            friend_payouts = compute_friend_payouts(
                candidates, tables.accounts, prior_payouts, as_of, campaign
            )
            ledgers.friends.write(friend_payouts, as_of)
        _backfill_referrer_ledger(ledgers, campaign)


def _backfill_referrer_ledger(ledgers: Ledgers, campaign: Campaign) -> None:
    """Write referrer payouts for run dates found only in the friend ledger, oldest first."""
    processed_dates = ledgers.referrers.runs()
    for as_of in ledgers.friends.runs():
        if as_of not in processed_dates:
            prior_payouts = ledgers.referrers.read(
                [day for day in processed_dates if day < as_of]
            )
            referrer_payouts = compute_referrer_payouts(
                ledgers.friends.read([as_of]), prior_payouts, campaign
            )
            ledgers.referrers.write(referrer_payouts, as_of)
            processed_dates.append(as_of)
