"""Products and services acquired since the start of each cohort month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.dates import (
    day_of_timestamp_text,
    is_open_on,
    month_start,
    snapshot_day,
)
from patronkit.functions.numbers import flag, row_sum
from patronkit.operators.joins import salted_join
from patronkit.plans.accounts import monthly_entries
from patronkit.plans.cross_sell.settings import OPEN, PERSONAL_ROLES, CrossSellSettings

# The sixteen product families, in report column order.
FAMILIES = (
    "checking",
    "certificate",
    "savings",
    "money_market",
    "loan",
    "mortgage",
    "online_banking",
    "banking_app",
    "online_statements",
    "debit_card",
    "credit_card",
    "cash_card",
    "direct_deposit",
    "bill_pay",
    "mobile",
    "safe_box",
)
# Deposits and loans. These and checking are the core products; a household with none has churned.
ACCOUNT_FAMILIES = ("certificate", "savings", "money_market", "loan", "mortgage")
# Families tracked at the customer level; the rest are tracked at the household level.
CUSTOMER_FAMILIES = (*ACCOUNT_FAMILIES, "cash_card")
SERVICE_FAMILIES = (
    "bill_pay",
    "debit_card",
    "direct_deposit",
    "mobile",
    "safe_box",
    "online_statements",
)
HOUSEHOLD_FAMILIES = (*SERVICE_FAMILIES, "online_banking", "banking_app", "credit_card")
# Families that count as cross-sold only if acquired on or after the checking account's open date.
FOLLOW_UP_FAMILIES = (*ACCOUNT_FAMILIES, "credit_card")


def _acquisition(
    holder: Column, family: Column, acquired_date: Column, counts_until: Column
) -> list[Column]:
    """Build the columns of an acquisition that applies to cohorts starting by ``counts_until``."""
    return [
        holder,
        family.alias("family"),
        acquired_date.alias("day"),
        counts_until.alias("counts_until"),
    ]


def _latest_per_cohort(
    acquisitions: DataFrame, holder_key: str, settings: CrossSellSettings
) -> DataFrame:
    return (
        acquisitions.filter(F.isnotnull(holder_key))
        .withColumn("cohort_month", F.explode(settings.cohort_months()))
        .filter(F.col("cohort_month") <= F.col("counts_until"))
        .groupBy("cohort_month", holder_key, "family")
        .agg(F.max("day").alias("last_date"))
    )


def customer_holdings(
    accounts: DataFrame, xref: DataFrame, settings: CrossSellSettings
) -> DataFrame:
    """Return each customer's deposits, loans and cash cards acquired from cohort start to horizon.

    Deposits and loans must be open at the horizon. They are attributed to both the primary and
    joint owner, provided the latest snapshot lists them as personal customers. A loan also needs
    a monthly entry in one of ``settings.loan_groups``.
    """
    open_date = F.col("open_date")
    received_date = F.col("last_received_date")
    family = F.col("product_family")

    eligible_entries = F.filter(
        monthly_entries(through=settings.horizon),
        lambda entry: entry["reporting_group"].isin(*settings.loan_groups),
    )
    last_eligible_month = F.array_max(eligible_entries["month_date"])
    counts_until = F.when(
        (family != "loan") | (open_date < last_eligible_month), open_date
    ).otherwise(last_eligible_month)
    owner = F.explode(F.array("primary_customer_id", "joint_customer_id")).alias(
        "customer_id"
    )
    deposits_and_loans = accounts.filter(
        family.isin(*ACCOUNT_FAMILIES)
        & open_date.between(settings.period_start, settings.horizon)
        & is_open_on(F.col("closed_date"), settings.horizon)
    ).select(*_acquisition(owner, family, open_date, counts_until))
    personal_customers = xref.filter(
        (F.col("snapshot_date") == settings.month(1).snapshot_date)
        & F.col("relationship").isin(*PERSONAL_ROLES)
    ).select("customer_id")

    card_holder = F.col("primary_customer_id").alias("customer_id")
    cash_cards = accounts.filter(
        (family == "cash_card")
        & received_date.between(settings.period_start, settings.horizon)
    ).select(*_acquisition(card_holder, family, received_date, received_date))

    # An inner join is not pushed below the aggregation, so it sees only a few rows per customer.
    return (
        _latest_per_cohort(deposits_and_loans, "customer_id", settings)
        .join(personal_customers.distinct(), "customer_id")
        .unionByName(_latest_per_cohort(cash_cards, "customer_id", settings))
        .select("cohort_month", "customer_id", "family", "last_date")
    )


def _latest_snapshot_month(as_of_date: Column) -> Column:
    """Return the latest month whose snapshot date is on or before ``as_of_date``."""
    return F.add_months(
        month_start(as_of_date), -flag(as_of_date < snapshot_day(as_of_date))
    )


def _latest_enrolments(customers: DataFrame, settings: CrossSellSettings) -> DataFrame:
    """Return the latest parseable enrolment ``day`` per customer and service since period start."""
    return (
        customers.select("customer_id", F.inline("services"))
        .withColumn("day", day_of_timestamp_text(F.col("created_at")))
        .filter(F.col("service_name").isin(*SERVICE_FAMILIES))
        .filter(F.col("day") >= settings.period_start)
        .groupBy("customer_id", "service_name")
        .agg(F.max("day").alias("day"))
    )


def household_holdings(
    xref: DataFrame, customers: DataFrame, settings: CrossSellSettings
) -> DataFrame:
    """Return each household's services, digital products and credit cards added since cohort start.

    Services and digital products need an xref row in the cohort month's snapshot or a later one.
    Services have no cutoff date; the other products must have been opened by the horizon.
    """
    household_id = F.col("household_id")
    open_date = F.col("open_date")
    product_code = F.col("product_code")
    opened_in_period = open_date.between(settings.period_start, settings.horizon)
    snapshot_month = _latest_snapshot_month(F.col("snapshot_date"))
    recent_xref = xref.filter(
        F.col("snapshot_date") >= settings.cohorts[0].snapshot_date
    )

    members = recent_xref.groupBy("customer_id", "household_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    enrolment_date = F.col("day")
    services = salted_join(
        members,
        _latest_enrolments(customers, settings),
        ["customer_id"],
        keys_like=recent_xref,
    ).select(
        *_acquisition(
            household_id,
            F.col("service_name"),
            enrolment_date,
            F.least(enrolment_date, snapshot_month),
        )
    )

    is_online = product_code.isin(*settings.online_banking_codes)
    digital_family = F.when(is_online, "online_banking").otherwise("banking_app")
    digital_products = recent_xref.filter(
        (is_online | product_code.isin(*settings.banking_app_codes))
        & (F.col("open_code") == OPEN)
        & opened_in_period
    ).select(
        *_acquisition(
            household_id, digital_family, open_date, F.least(open_date, snapshot_month)
        )
    )

    credit_cards = xref.filter(
        product_code.isin(*settings.credit_card_codes) & opened_in_period
    ).select(*_acquisition(household_id, F.lit("credit_card"), open_date, open_date))
    acquisitions = services.unionByName(digital_products).unionByName(credit_cards)
    return _latest_per_cohort(acquisitions, "household_id", settings)


def _pivot_latest_dates(
    holdings: DataFrame, group_keys: Sequence[str], families: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with a column per family holding its latest acquisition date."""
    family = F.col("family")
    last_date = F.col("last_date")
    return holdings.groupBy(*group_keys).agg(
        *(F.max(F.when(family == name, last_date)).alias(name) for name in families)
    )


def _holds_family(family: str) -> Column:
    if family == "checking":
        return F.col("account_status") == "Open"
    if family in FOLLOW_UP_FAMILIES:
        return F.col(family) >= F.col("open_date")
    return F.isnotnull(family)


def product_matrix(
    cohorts: DataFrame,
    customer_products: DataFrame,
    household_products: DataFrame,
    settings: CrossSellSettings,
) -> DataFrame:
    """Build a 0/1 flag per product family for each cohort household that still has a core product.

    ``cohorts`` is read twice and should be materialised.
    """
    customer_keys = ["cohort_month", "customer_id"]
    household_keys = ["cohort_month", "household_id"]
    joined = salted_join(
        cohorts,
        _pivot_latest_dates(customer_products, customer_keys, CUSTOMER_FAMILIES),
        customer_keys,
        "left",
    ).join(
        _pivot_latest_dates(household_products, household_keys, HOUSEHOLD_FAMILIES),
        household_keys,
        "left",
    )

    cohort_age = F.months_between(
        F.lit(settings.run_date.replace(day=1)), "cohort_month"
    )
    flags = joined.select(
        *household_keys,
        cohort_age.cast("int").alias("cohort_age"),
        "store",
        "associate_id",
        *(flag(_holds_family(family)).alias(family) for family in FAMILIES),
    )
    core_product_count = row_sum(
        F.col(family) for family in ("checking", *ACCOUNT_FAMILIES)
    )
    return flags.filter(core_product_count > 0).withColumn(
        "total_services", row_sum(F.col(family) for family in FAMILIES)
    )
