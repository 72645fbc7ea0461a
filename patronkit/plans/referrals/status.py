"""Status report showing store staff which requirements each referred account has yet to meet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import flag, rounded_quotient
from patronkit.operators.joins import first_per_key, salted_join
from patronkit.plans.accounts import balance_total_and_count, monthly_entries
from patronkit.plans.referrals.campaign import Campaign, ReferralTables
from patronkit.plans.referrals.eligibility import (
    select_candidates,
    build_pruned_pairs,
    is_adult_on,
    find_qualifying_deposits,
    with_other_checking,
)
from patronkit.runtime import materialize
from patronkit.sources.history import History

STATUS_SCHEMA = """
    account_id bigint, friend_id bigint, referrer_id bigint, open_date date, store string,
    avg_balance decimal(18, 0), eligible int, deposit_made int, is_adult int, has_preexisting int,
    open_90_days int, as_of date
"""


def referral_status(
    tables: ReferralTables, campaign: Campaign, as_of: date
) -> DataFrame:
    """Return every referred account with a 0/1 flag for each condition, evaluated on ``as_of``.

    ``eligible`` is set per friend, regardless of which of their accounts qualifies. An account
    closed on the last day of its tenure period satisfies ``open_90_days`` but is not eligible.
    """
    pairs = materialize(build_pruned_pairs(tables, campaign))
    funded_pairs = materialize(
        find_qualifying_deposits(pairs, tables.transactions, campaign)
    )
    deposit_dates = funded_pairs.select("account_id", "first_deposit_date").distinct()
    due_dates = select_candidates(funded_pairs, campaign).select(
        "friend_id", "due_date"
    )

    enriched_pairs = with_other_checking(pairs, tables.accounts, as_of, campaign)
    enriched_pairs = salted_join(
        enriched_pairs, due_dates, ["friend_id"], "left", keys_like=pairs
    )
    referred_accounts = first_per_key(
        enriched_pairs, ["account_id"], order=["referrer_id"]
    )

    report_date = F.lit(as_of)
    mean_balance = rounded_quotient(
        *balance_total_and_count(monthly_entries(through=as_of)), 0
    )
    days_open = F.datediff(F.least(report_date, "closed_date"), "open_date")
    return referred_accounts.join(deposit_dates, "account_id", "left").select(
        "account_id",
        "friend_id",
        "referrer_id",
        "open_date",
        "store",
        mean_balance.cast("decimal(18, 0)").alias("avg_balance"),
        flag(F.col("due_date") <= report_date).alias("eligible"),
        flag(F.col("first_deposit_date") <= report_date).alias("deposit_made"),
        is_adult_on(report_date, "friend_birth_date", campaign)
        .cast("int")
        .alias("is_adult"),
        flag(F.col("has_other_checking")).alias("has_preexisting"),
        flag(days_open >= campaign.tenure_days).alias("open_90_days"),
        report_date.alias("as_of"),
    )


def run_status_report(
    tables: ReferralTables, campaign: Campaign, as_of: date, history_path: str
) -> DataFrame:
    """Write or overwrite the report for ``as_of`` in the history table and return it."""
    history = History(
        tables.accounts.sparkSession, history_path, "as_of", STATUS_SCHEMA
    )
    history.write(referral_status(tables, campaign, as_of), as_of)
    return history.read([as_of])
