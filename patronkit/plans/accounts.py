"""Account conventions shared by the bank's reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronkit.functions.numbers import zero_pad

ACCOUNT_NUMBER_WIDTH = 11
CHECKING = "checking"

_BALANCE_TOTAL = "decimal(22, 2)"


def is_checking() -> Column:
    """Return whether a row of the accounts table is a checking account."""
    return F.col("product_family") == CHECKING


def warehouse_account_number() -> Column:
    """Zero-pad a cross-reference row's numeric account number to match the accounts table."""
    return zero_pad(F.col("account_number"), ACCOUNT_NUMBER_WIDTH).alias(
        "account_number"
    )


def monthly_entries(through: date, since: Column | None = None) -> Column:
    """Filter an account's monthly entries to an inclusive date range."""

    def is_in_period(entry: Column) -> Column:
        entry_date = entry["month_date"]
        return (
            entry_date <= through
            if since is None
            else entry_date.between(since, through)
        )

    return F.filter("monthly", is_in_period)


def balance_total_and_count(entries: Column) -> tuple[Column, Column]:
    """Return the exact sum and the count of the non-null balances in monthly entries."""
    balances = F.array_compact(entries["avg_balance"])
    total = F.aggregate(
        balances,
        F.lit(0).cast(_BALANCE_TOTAL),
        lambda acc, balance: (acc + balance).cast(_BALANCE_TOTAL),
    )
    return total, F.array_size(balances)
