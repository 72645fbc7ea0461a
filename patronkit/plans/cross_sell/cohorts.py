"""Identify the households that are new to checking in each cohort month.

Every step is keyed by ``cohort_month``, so all cohorts are computed in a single query plan.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.dates import is_open_on, month_start
from patronkit.functions.numbers import flag, row_sum
from patronkit.operators.joins import first_per_key, narrowed, reconcile, salted_join
from patronkit.plans.accounts import (
    balance_total_and_count,
    is_checking,
    monthly_entries,
    warehouse_account_number,
)
from patronkit.plans.cross_sell.settings import (
    MIXABLE_ROLES,
    OPEN,
    PERSONAL_ROLES,
    PRIMARY_OWNER,
    STATEMENTS_DESCRIPTION,
    CrossSellSettings,
    Month,
)
from patronkit.plans.cross_sell.snapshots import (
    filter_consumer_checking,
    find_recent_checking_households,
)
from patronkit.runtime import materialize
from patronkit.sources.tables import read_table

COHORT_KEY = ["cohort_month", "household_id"]
# The ``days_open`` value reported for an account that is still open at the horizon.
DAYS_OPEN_WHEN_OPEN = 90

_PARTY_KINDS = ("household", "customer")
_PARTY_KEY = ["cohort_month", "party_kind", "party_id"]


@dataclass(frozen=True)
class BankTables:
    """The warehouse tables that the cross-sell report reads."""

    accounts: DataFrame
    xref: DataFrame
    customers: DataFrame
    snapshots: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "BankTables":
        """Read the four source tables from a data folder."""
        return cls(
            accounts=read_table(spark, folder, "accounts"),
            xref=read_table(spark, folder, "account_xref"),
            customers=read_table(spark, folder, "bank_customers"),
            snapshots=read_table(spark, folder, "household_snapshots"),
        )


def _opened_checking_accounts(
    accounts: DataFrame, settings: CrossSellSettings
) -> DataFrame:
    open_date = F.col("open_date")
    closed_date = F.col("closed_date")
    entries = monthly_entries(since=month_start(open_date), through=settings.horizon)
    total, count = balance_total_and_count(entries)
    is_open = is_open_on(closed_date, settings.horizon)
    days_open = F.when(is_open, DAYS_OPEN_WHEN_OPEN).otherwise(
        F.datediff(closed_date, open_date)
    )
    return accounts.filter(
        (F.col("source_id") == settings.core_source_id)
        & F.col("product_id").isin(*settings.checking_products)
        & open_date.between(settings.period_start, settings.horizon)
        & is_open_on(closed_date, F.last_day(open_date))
        & (F.size(entries) > 0)
    ).select(
        month_start(open_date).alias("cohort_month"),
        "account_number",
        "account_id",
        "open_date",
        "store",
        "associate_id",
        F.try_divide(total.cast("double"), count).alias("avg_balance"),
        F.when(is_open, "Open").otherwise("Closed").alias("account_status"),
        days_open.alias("days_open"),
    )


def qualifying_accounts(
    accounts: DataFrame,
    xref: DataFrame,
    customers: DataFrame,
    settings: CrossSellSettings,
) -> DataFrame:
    """Return checking accounts opened in a cohort month and still open at month end.

    There is one row per account and primary owner. The owner must be a known customer who holds
    the account in a personal role in that month's snapshot.
    """
    owners = xref.filter(
        F.col("snapshot_date").isin(settings.snapshot_dates())
        & (F.col("primary_code") == PRIMARY_OWNER)
        & F.col("relationship").isin(*PERSONAL_ROLES)
        & (F.col("product_desc") != STATEMENTS_DESCRIPTION)
        & F.isnotnull("household_id")
    ).select(
        month_start(F.col("snapshot_date")).alias("cohort_month"),
        warehouse_account_number(),
        "household_id",
        "customer_id",
    )
    new_accounts = _opened_checking_accounts(accounts, settings)
    with_owners = salted_join(
        owners.distinct(),
        new_accounts,
        ["cohort_month", "account_number"],
        keys_like=owners,
    )
    matched = salted_join(
        with_owners, customers.select("customer_id"), ["customer_id"], keys_like=owners
    )
    keys = ["cohort_month", "account_id", "household_id", "customer_id"]
    return matched.select(*keys, *new_accounts.drop(*keys).columns)


def _explode_parties() -> Column:
    """Explode a row into a household row and a customer row, with ``party_kind, party_id``."""
    parties = [
        F.struct(F.lit(kind).alias("party_kind"), F.col(f"{kind}_id").alias("party_id"))
        for kind in _PARTY_KINDS
    ]
    return F.inline(F.array(*parties))


def prior_relationships(
    accounts: DataFrame, xref: DataFrame, settings: CrossSellSettings
) -> DataFrame:
    """Find households and customers that had a consumer checking account before a cohort month.

    ``listed_before``: the previous snapshot links them to an account that never closed, or closed
    in that month or the cohort month. ``older_open``: the cohort month's snapshot links them to an
    open account that was opened before that month.
    """
    closed_date = F.col("closed_date")
    snapshot_date = F.col("snapshot_date")

    def build_cohort_mask(name: str, predicate: Callable[[Month], Column]) -> Column:
        """Aggregate to a bitmask with one bit per cohort, so all cohorts share one row per key."""
        bits = (
            flag(predicate(month)) * 2**i for i, month in enumerate(settings.cohorts)
        )
        return F.bit_or(row_sum(bits)).alias(name)

    def was_open(month: Month) -> Column:
        return closed_date.isNull() | closed_date.between(
            month.shifted(-1).first_day, month.last_day
        )

    is_core_consumer = (F.col("source_id") == settings.core_source_id) & (
        F.col("is_consumer") == 1
    )
    account_masks = (
        accounts.filter(is_core_consumer & is_checking())
        .groupBy("account_number")
        .agg(
            build_cohort_mask("was_open", was_open),
            build_cohort_mask(
                "is_older", lambda month: F.col("open_date") < month.first_day
            ),
        )
    )
    recent_xref = xref.filter(snapshot_date.isin(settings.snapshot_dates(1)))
    recent_xref = recent_xref.withColumn("account_number", warehouse_account_number())
    is_marked_open = F.col("open_code") == OPEN
    link_masks = recent_xref.groupBy(
        "account_number", "household_id", "customer_id"
    ).agg(
        build_cohort_mask(
            "was_listed", lambda month: snapshot_date == month.shifted(-1).snapshot_date
        ),
        build_cohort_mask(
            "is_open",
            lambda month: is_marked_open & (snapshot_date == month.snapshot_date),
        ),
    )
    flag_masks = {
        "listed_before": F.col("was_listed").bitwiseAND(F.col("was_open")),
        "older_open": F.col("is_open").bitwiseAND(F.col("is_older")),
    }
    return (
        salted_join(
            link_masks, account_masks, ["account_number"], keys_like=recent_xref
        )
        .select("*", _explode_parties())
        .filter(F.isnotnull("party_id"))
        .groupBy("party_kind", "party_id")
        .agg(*(F.bit_or(mask).alias(name) for name, mask in flag_masks.items()))
        .select(
            "*", F.posexplode(settings.cohort_months()).alias("place", "cohort_month")
        )
        .select(
            *_PARTY_KEY,
            *((F.getbit(name, "place") == 1).alias(name) for name in flag_masks),
        )
        .filter(F.col("listed_before") | F.col("older_open"))
    )


def mixed_role_accounts(xref: DataFrame) -> DataFrame:
    """Find accounts that a household holds in two or more of the personal and trust ``roles``."""
    key = ["snapshot_date", "household_id", "account_number"]
    role = F.col("relationship")
    held_roles = F.array(
        *(F.when(F.bool_or(role == name), name) for name in sorted(MIXABLE_ROLES))
    )
    return (
        xref.filter(role.isin(*MIXABLE_ROLES))
        .dropna(subset=key)
        .groupBy(*key)
        .agg(F.array_compact(held_roles).alias("held"))
        .filter(F.size("held") >= 2)
        .select(*key, F.array_join("held", ", ").alias("roles"))
    )


def _without_prior_relationship(accounts: DataFrame, prior: DataFrame) -> DataFrame:
    """Keep the accounts whose household and customer are both absent from ``prior``."""
    parties = accounts.select("*", _explode_parties())
    new_parties = salted_join(
        parties, prior.select(*_PARTY_KEY), _PARTY_KEY, "left_anti"
    )
    party_counts = new_parties.groupBy(*accounts.columns).count()
    return party_counts.filter(F.col("count") == len(_PARTY_KINDS)).drop("count")


def new_households(tables: BankTables, settings: CrossSellSettings) -> DataFrame:
    """Return each month's new-to-checking households, each with its first account.

    Households are excluded if they already had checking, closed it only recently, or merely
    retitled an account into a trust.
    """
    accounts = materialize(
        qualifying_accounts(tables.accounts, tables.xref, tables.customers, settings)
    )
    links = narrowed(tables.xref, accounts, "household_id", "customer_id")
    prior = prior_relationships(tables.accounts, links, settings)
    first_accounts = first_per_key(
        _without_prior_relationship(accounts, prior),
        COHORT_KEY,
        order=["open_date", "account_id", "customer_id"],
    )

    consumers = (
        filter_consumer_checking(tables.snapshots, settings)
        .select(*COHORT_KEY)
        .distinct()
    )
    cohort_links = links.filter(F.col("snapshot_date").isin(settings.snapshot_dates()))
    retitled_accounts = mixed_role_accounts(cohort_links).select(
        month_start(F.col("snapshot_date")).alias("cohort_month"),
        "household_id",
        warehouse_account_number(),
    )
    return (
        first_accounts.join(consumers, COHORT_KEY)
        .join(
            find_recent_checking_households(tables.snapshots, settings),
            COHORT_KEY,
            "left_anti",
        )
        .join(retitled_accounts, [*COHORT_KEY, "account_number"], "left_anti")
    )


def compare_with_legacy(
    cohorts: DataFrame, snapshots: DataFrame, settings: CrossSellSettings
) -> DataFrame:
    """Reconcile the cohorts with the legacy system, giving each new household an ``outcome``."""
    legacy = filter_consumer_checking(snapshots, settings).filter(F.col("is_new") == 1)
    reconciled = reconcile(
        cohorts.select(*COHORT_KEY, "account_id"), legacy, COHORT_KEY
    )
    return reconciled.select(*COHORT_KEY, "outcome", "account_id")


def reconciliation_counts(reconciled: DataFrame) -> DataFrame:
    """Count matches, false negatives and false positives per month, and compute the error rate."""
    outcome = F.col("outcome")
    return reconciled.groupBy("cohort_month").agg(
        F.count_if(outcome == "match").alias("matches"),
        F.count_if(outcome == "false_negative").alias("false_negatives"),
        F.count_if(outcome == "false_positive").alias("false_positives"),
        (F.count_if(outcome != "match") / F.count("*")).alias("error_rate"),
    )
