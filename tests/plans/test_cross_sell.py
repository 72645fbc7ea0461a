"""Test the cross-sell rules on a few households, each of which meets or violates one rule."""

from dataclasses import replace
from decimal import Decimal

import pytest

from patronkit.plans.cross_sell import cohorts, report, snapshots
from patronkit.plans.cross_sell.holdings import FAMILIES
from patronkit.plans.cross_sell.settings import CrossSellSettings
from patronkit.sources.history import History
from tests.builders import day, table

SETTINGS = CrossSellSettings(run_date=day("2020-01-21"))
AUGUST, SEPTEMBER, OCTOBER, NOVEMBER, DECEMBER = map(
    day, ["2019-08-30", "2019-09-30", "2019-10-31", "2019-11-29", "2019-12-31"]
)
OPEN_DATE = day("2019-10-10")
PLAIN, KEEN, LEFT, RETURNING, RETITLED, ESTABLISHED, BRIEF = range(1, 8)


def make_account(number, owner_id, **overrides):
    return {
        "account_id": number,
        "account_number": f"{number:011d}",
        "primary_customer_id": owner_id,
        "source_id": 1,
        "product_id": 1101,
        "product_family": "checking",
        "is_consumer": 1,
        "store": "701",
        "associate_id": "A1",
        "open_date": OPEN_DATE,
        "monthly": [(OCTOBER, Decimal(10), None)],
    } | overrides


def make_product_account(number, owner_id, family, opened, **overrides):
    return make_account(
        number,
        owner_id,
        product_id=9,
        product_family=family,
        open_date=opened,
        **overrides,
    )


def make_account_link(number, owner_id, **overrides):
    return {
        "account_number": number,
        "customer_id": owner_id,
        "household_id": owner_id,
        "snapshot_date": OCTOBER,
        "relationship": "INDIVIDUAL",
        "primary_code": "P",
        "open_code": "O",
        "product_desc": "CHECKING",
    } | overrides


def make_snapshot(household_id, snapshot_date, has_checking):
    return {
        "household_id": household_id,
        "snapshot_date": snapshot_date,
        "has_checking": has_checking,
        "business_line": "Retail Banking",
        "household_type": "Consumer",
    }


@pytest.fixture(scope="module")
def tables(spark):
    owner_ids = range(PLAIN, BRIEF + 1)
    accounts = [
        *(
            make_account(owner_id, owner_id)
            for owner_id in (KEEN, RETURNING, RETITLED, ESTABLISHED)
        ),
        make_account(PLAIN, PLAIN, associate_id=None, store="901"),
        make_account(LEFT, LEFT, closed_date=DECEMBER),
        make_account(BRIEF, BRIEF, closed_date=OCTOBER),
        make_account(20, ESTABLISHED, open_date=day("2018-01-01")),
        make_account(21, KEEN, open_date=day("2019-10-11")),
        make_product_account(22, KEEN, "savings", OPEN_DATE),
        make_product_account(23, KEEN, "certificate", day("2019-10-09")),
        make_product_account(
            24, KEEN, "loan", OPEN_DATE, monthly=[(OCTOBER, None, 36)]
        ),
        make_product_account(25, 99, "mortgage", OPEN_DATE, joint_customer_id=KEEN),
    ]
    links = [
        *(
            make_account_link(owner_id, owner_id)
            for owner_id in owner_ids
            if owner_id != PLAIN
        ),
        *[make_account_link(10**11 + PLAIN, PLAIN)] * 2,
        make_account_link(RETITLED, RETITLED, relationship="TRUST"),
        make_account_link(20, ESTABLISHED, snapshot_date=SEPTEMBER, household_id=None),
        make_account_link(21, KEEN),
        make_account_link(22, KEEN, snapshot_date=DECEMBER),
        make_account_link(30, KEEN, product_code="OLB", open_date=day("2019-10-02")),
        make_account_link(
            31, KEEN, product_code="CC1", open_date=OPEN_DATE, snapshot_date=None
        ),
    ]
    services = [("bill_pay", "2020-03-01 09:00:00"), ("mobile", "soon")]
    customers = [
        {"customer_id": owner_id, "services": services if owner_id == KEEN else None}
        for owner_id in owner_ids
    ]
    snapshot_rows = [make_snapshot(owner_id, OCTOBER, 1) for owner_id in owner_ids]
    snapshot_rows += [
        make_snapshot(RETURNING, AUGUST, 1),
        make_snapshot(RETURNING, SEPTEMBER, 0),
    ]
    return cohorts.BankTables(
        table(spark, "accounts", accounts),
        table(spark, "account_xref", links),
        table(spark, "bank_customers", customers),
        table(spark, "household_snapshots", snapshot_rows),
    )


@pytest.fixture(scope="module")
def published(spark, tables, tmp_path_factory):
    """Run the report once in December and twice in January, and return the output directory."""
    output_dir = tmp_path_factory.mktemp("cross-sell")
    for run_date in ("2019-12-20", "2020-01-21", "2020-01-22"):
        report.run_monthly_report(
            tables, replace(SETTINGS, run_date=day(run_date)), str(output_dir)
        )
    return output_dir


def get_history_table(spark, output_dir, name):
    return History(spark, f"{output_dir}/history/{name}", "report_date")


def test_reporting_months_are_derived_from_run_date():
    assert SETTINGS.snapshot_dates(2) == [
        DECEMBER,
        NOVEMBER,
        OCTOBER,
        SEPTEMBER,
        AUGUST,
    ]
    assert (
        SETTINGS.horizon == DECEMBER
        and SETTINGS.published_cohort.folder_label == "2019/10 Oct"
    )


def test_cohort_includes_only_first_account_of_new_households(spark, published):
    rows = (
        get_history_table(spark, published, "checking_accounts")
        .read([OCTOBER])
        .collect()
    )
    actual = sorted((row.account_id, row.account_status, row.days_open) for row in rows)
    assert actual == [(PLAIN, "Open", 90), (KEEN, "Open", 90), (LEFT, "Closed", 82)]


def test_product_matrix_flags_sold_products_and_excludes_churned_households(
    spark, published
):
    rows = (
        get_history_table(spark, published, "product_matrix").read([OCTOBER]).collect()
    )
    assert {
        row.household_id: {name for name in FAMILIES if row[name]} for row in rows
    } == {
        PLAIN: {"checking"},
        KEEN: {
            "checking",
            "savings",
            "mortgage",
            "online_banking",
            "credit_card",
            "bill_pay",
        },
    }


def test_rerun_overwrites_only_its_own_month(spark, published):
    for name in ("product_matrix", "associate_cross_sell", "associate_penetration"):
        history = get_history_table(spark, published, name)
        assert history.runs() == [str(SEPTEMBER), str(OCTOBER)]
        assert history.read([OCTOBER]).count() == 2


def test_report_files_include_all_associates_but_only_listed_stores(published):
    def read_report_lines(name):
        files = (published / "reports" / "2019" / "10 Oct" / name).glob("*.csv")
        return {line for file in files for line in file.read_text().splitlines()}

    assert read_report_lines("store_cross_sell") == {
        "report_date\tstore\thouseholds\tservices\tcross_sell",
        "2019-10-31\t701\t1\t6\t6.00",
    }
    assert "2019-10-31\tNA\t1\t1\t1.00" in read_report_lines("associate_cross_sell")


def test_lapse_requires_consecutive_snapshot_dates(spark):
    rows = [
        *(make_snapshot(household_id, AUGUST, 1) for household_id in (1, 2, 3, 4)),
        make_snapshot(1, SEPTEMBER, 0),
        make_snapshot(1, SEPTEMBER, 1),
        make_snapshot(2, OCTOBER, 0),
        make_snapshot(3, SEPTEMBER, None),
        make_snapshot(4, day("2019-09-29"), 0),
    ]
    lapsed = snapshots.find_lapsed_households(table(spark, "household_snapshots", rows))
    assert lapsed.collect() == [(1, day("2019-09-01"))]
