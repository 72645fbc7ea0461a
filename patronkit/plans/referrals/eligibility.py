"""Eligibility rules for referred accounts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.dates import is_open_on
from patronkit.operators.joins import first_per_key, salted_join
from patronkit.plans.accounts import is_checking
from patronkit.plans.referrals.campaign import Campaign, ReferralTables


def find_qualifying_deposits(
    accounts: DataFrame, transactions: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return accounts with a qualifying deposit by the deadline, adding ``first_deposit_date``.

    Only the earliest qualifying deposit needs checking against the deadline, so transactions are
    aggregated to one row per account before the join, regardless of transaction volume.
    """
    first_deposits = (
        transactions.filter(
            (F.col("deposit_amount") >= campaign.least_deposit)
            & (F.col("posting_date") > campaign.deposits_after)
        )
        .groupBy("account_id")
        .agg(F.min("posting_date").alias("first_deposit_date"))
    )
    meets_deadline = (
        F.datediff("first_deposit_date", "open_date") <= campaign.tenure_days
    )
    return accounts.join(first_deposits, "account_id").filter(meets_deadline)


def _get_eligible_referrers(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return code holders who have a checking account, using the lowest account ID for payouts."""
    checking_accounts = accounts.filter(is_checking()).select(
        F.col("primary_customer_id").alias("referrer_id"),
        F.col("account_id").alias("referrer_account_id"),
        F.col("account_number").alias("referrer_account_number"),
        F.col("store").alias("referrer_store"),
    )
    code_holders = customers.filter(F.isnotnull("referral_code")).select(
        "referral_code",
        F.col("customer_id").alias("referrer_id"),
        F.col("customer_name").alias("referrer_name"),
        F.col("birth_date").alias("referrer_birth_date"),
    )
    payout_accounts = first_per_key(
        checking_accounts, ["referrer_id"], order=["referrer_account_id"]
    )
    return code_holders.join(payout_accounts, "referrer_id")


def build_referral_pairs(
    accounts: DataFrame, customers: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return one row per referred account and matching referrer, with both customers' details."""
    return _join_referral_pairs(
        accounts, customers, _get_eligible_referrers(accounts, customers), campaign
    )


def build_pruned_pairs(tables: ReferralTables, campaign: Campaign) -> DataFrame:
    """Build only the referral pairs that can rank first for an account, overall or among adults.

    Referrers who share a code and are adults on the same due dates are ranked by ID alone, so only
    the lowest ID is needed. This leaves at most one per due date, however many share the code.
    """
    first_due_date, last_due_date = (
        day + timedelta(days=campaign.tenure_days)
        for day in (campaign.first_day, campaign.last_day)
    )
    adult_date = F.date_add("referrer_birth_date", campaign.adult_days)
    eligible_from = F.when(
        adult_date <= last_due_date, F.greatest(adult_date, F.lit(first_due_date))
    )
    referrers = _get_eligible_referrers(tables.accounts, tables.customers).withColumn(
        "counts_from", eligible_from
    )
    deduplicated = first_per_key(
        referrers, ["referral_code", "counts_from"], order=["referrer_id"]
    )
    return _join_referral_pairs(
        tables.accounts, tables.customers, deduplicated.drop("counts_from"), campaign
    )


def _join_referral_pairs(
    accounts: DataFrame, customers: DataFrame, referrers: DataFrame, campaign: Campaign
) -> DataFrame:
    referred_accounts = accounts.filter(
        F.col("product_id").isin(*campaign.products)
        & (F.col("promotion_id") == campaign.promotion_id)
        & F.col("open_date").between(campaign.first_day, campaign.last_day)
        & (F.size("monthly") > 0)
    ).select(
        "account_id",
        "account_number",
        "product_name",
        "store",
        "open_date",
        "closed_date",
        "monthly",
        F.col("primary_customer_id").alias("friend_id"),
        F.col("promotion_code").alias("referral_code"),
    )
    friends = customers.select(
        F.col("customer_id").alias("friend_id"),
        F.col("customer_name").alias("friend_name"),
        F.col("birth_date").alias("friend_birth_date"),
        "since_date",
    )
    with_friends = salted_join(referred_accounts, friends, ["friend_id"])
    return salted_join(
        with_friends, referrers, ["referral_code"], keys_like=referred_accounts
    )


def is_adult_on(day: Column, birth_date_col: str, campaign: Campaign) -> Column:
    """Return whether a customer meets the minimum age on ``day``; null without a birth date."""
    return F.datediff(day, birth_date_col) >= campaign.adult_days


def select_candidates(funded_pairs: DataFrame, campaign: Campaign) -> DataFrame:
    """Return each friend's first funded referral meeting age and tenure rules, with its due date."""
    due_date = F.col("due_date")
    eligible_pairs = funded_pairs.withColumn(
        "due_date", F.date_add("open_date", campaign.tenure_days)
    ).filter(
        is_open_on(F.col("closed_date"), due_date)
        & is_adult_on(due_date, "friend_birth_date", campaign)
        & is_adult_on(due_date, "referrer_birth_date", campaign)
    )
    return first_per_key(
        eligible_pairs, ["friend_id"], order=["open_date", "account_id", "referrer_id"]
    )


def find_referral_candidates(tables: ReferralTables, campaign: Campaign) -> DataFrame:
    """Return one eligible referral per friend, payable on or after its ``due_date``."""
    funded_pairs = find_qualifying_deposits(
        build_pruned_pairs(tables, campaign), tables.transactions, campaign
    )
    return select_candidates(funded_pairs, campaign)


def with_other_checking(
    referrals: DataFrame, accounts: DataFrame, as_of: date, campaign: Campaign
) -> DataFrame:
    """Add ``has_other_checking``: the friend recently opened a checking account on another date.

    Comparing the earliest and latest open dates in the lookback window with the referral's own
    open date is sufficient, so accounts are aggregated to one row per customer before the join.
    """
    open_date = F.col("open_date")
    is_recent = open_date.between(
        as_of - timedelta(days=campaign.look_back_days), as_of
    )
    recent_openings = (
        accounts.filter(is_checking() & is_recent)
        .groupBy(F.col("primary_customer_id").alias("friend_id"))
        .agg(
            F.min(open_date).alias("first_opening"),
            F.max(open_date).alias("last_opening"),
        )
    )
    has_other_opening = (F.col("first_opening") != open_date) | (
        F.col("last_opening") != open_date
    )
    return (
        salted_join(referrals, recent_openings, ["friend_id"], "left")
        .withColumn("has_other_checking", F.coalesce(has_other_opening, F.lit(False)))
        .drop("first_opening", "last_opening")
    )
