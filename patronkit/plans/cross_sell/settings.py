"""Configuration for a cross-sell run: reporting months, products and stores."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot and cross-reference column values used by the business rules.
RETAIL_LINE = "Retail Banking"
CONSUMER_HOUSEHOLD_TYPES = ("Consumer", "Mixed")
PERSONAL_ROLES = ("INDIVIDUAL", "JOINT (OR)")
MIXABLE_ROLES = ("INDIVIDUAL", "TRUST", "TRUSTEE")
PRIMARY_OWNER = "P"
OPEN = "O"
STATEMENTS_DESCRIPTION = "ONLINE STATEMENTS"

# Hardcoded so directory names are in English regardless of the system locale.
_MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_FRIDAY = 4


@dataclass(frozen=True)
class Month:
    """A calendar month."""

    first_day: date

    def shifted(self, months: int) -> "Month":
        """Return this month offset by ``months``; negative values give earlier months."""
        year, month = divmod(
            self.first_day.year * 12 + self.first_day.month - 1 + months, 12
        )
        return Month(date(year, month + 1, 1))

    @property
    def last_day(self) -> date:
        """The month's last calendar day."""
        return self.shifted(1).first_day - timedelta(days=1)

    @property
    def snapshot_date(self) -> date:
        """The month's last weekday (Monday to Friday), not adjusted for holidays."""
        return self.last_day - timedelta(days=max(self.last_day.weekday() - _FRIDAY, 0))

    @property
    def folder_label(self) -> str:
        """The subdirectory for the month's report files, such as ``2019/10 Oct``."""
        return f"{self.first_day:%Y/%m} {_MONTH_NAMES[self.first_day.month - 1]}"


@dataclass(frozen=True)
class CrossSellSettings:
    """The run date and the code lists that define products and reported stores.

    A store is reported if it is in ``stores`` or starts with one of ``store_prefixes``.
    """

    run_date: date
    cohort_count: int = 3
    core_source_id: int = 1
    checking_products: tuple[int, ...] = (1101, 1102, 1103, 1104)
    loan_groups: tuple[int, ...] = (31, 32, 33, 34, 35)
    credit_card_codes: tuple[str, ...] = ("CC1", "CC2")
    online_banking_codes: tuple[str, ...] = ("OLB",)
    banking_app_codes: tuple[str, ...] = ("APP",)
    stores: tuple[str, ...] = ()
    store_prefixes: tuple[str, ...] = ("7",)

    def month(self, months_ago: int) -> Month:
        """Return the month ``months_ago`` months before the run; 1 is the latest complete month."""
        return Month(self.run_date.replace(day=1)).shifted(-months_ago)

    @property
    def cohorts(self) -> list[Month]:
        """The cohort months, oldest first."""
        return [
            self.month(months_ago) for months_ago in range(self.cohort_count, 0, -1)
        ]

    @property
    def published_cohort(self) -> Month:
        """The oldest cohort, whose cross-sell observation window is complete."""
        return self.cohorts[0]

    @property
    def period_start(self) -> date:
        """The first day of the oldest cohort."""
        return self.cohorts[0].first_day

    @property
    def horizon(self) -> date:
        """The cutoff date at which all cohorts are measured."""
        return self.month(1).last_day

    def snapshot_dates(self, lookback_months: int = 0) -> list[date]:
        """Return snapshot dates for the cohorts and ``lookback_months`` months before the oldest."""
        month_count = self.cohort_count + lookback_months
        return [
            self.month(months_ago).snapshot_date
            for months_ago in range(1, month_count + 1)
        ]

    def cohort_months(self) -> Column:
        """Return the cohort start dates as an array literal."""
        return F.lit([cohort.first_day for cohort in self.cohorts])
