"""Test referral campaign rule boundaries and ledger consistency across reruns and restarts."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from patronkit.plans.referrals.campaign import Campaign, ReferralTables
from patronkit.plans.referrals.eligibility import (
    build_pruned_pairs,
    find_referral_candidates,
)
from patronkit.plans.referrals.payouts import Ledgers, run_payouts
from patronkit.plans.referrals.status import run_status_report
from tests.builders import FailingHistory, day, table
from tests.comparison import assert_same_rows

CAMPAIGN = Campaign(referrer_cap=3)
EARLY, LATE = day("2019-10-10"), day("2019-11-20")
DAY_90 = EARLY + timedelta(days=90)
JANUARY, FEBRUARY, MARCH = map(day, ["2020-01-31", "2020-02-29", "2020-03-31"])

REFERRER_ID = 100
PROMPT, JUST_ADULT, LATER, ALSO_LATER, BLOCKED, TARDY, PIECEMEAL, MINOR, QUITTER = (
    range(1, 10)
)


def make_account(number, owner_id, opened, **changes):
    return {
        "account_id": number,
        "account_number": f"{number:011d}",
        "primary_customer_id": owner_id,
        "product_family": "checking",
        "open_date": opened,
    } | changes


def referred(friend, opened=EARLY, **changes):
    balances = [
        (day("2019-11-30"), Decimal(2), None),
        (day("2019-12-31"), Decimal(3), None),
    ]
    fields = {
        "product_id": 1102,
        "promotion_id": 1,
        "promotion_code": "CODE",
        "monthly": balances,
    }
    return make_account(friend, friend, opened, **fields, **changes)


def make_deposit(friend, posting_date, amount=500):
    return {
        "account_id": friend,
        "posting_date": posting_date,
        "deposit_amount": Decimal(amount),
    }


@pytest.fixture(scope="module")
def tables(spark):
    accounts = [
        make_account(REFERRER_ID, REFERRER_ID, day("2010-01-01")),
        make_account(50, BLOCKED, day("2019-09-15")),
        *map(referred, (PROMPT, JUST_ADULT, BLOCKED, TARDY, PIECEMEAL, MINOR)),
        *(referred(friend, LATE) for friend in (LATER, ALSO_LATER)),
        referred(QUITTER, closed_date=DAY_90),
    ]
    birth_dates = {
        JUST_ADULT: DAY_90 - timedelta(days=6570),
        MINOR: DAY_90 - timedelta(days=6569),
    }
    customers = [
        {
            "customer_id": customer_id,
            "birth_date": birth_dates.get(customer_id, day("1980-01-01")),
            "referral_code": "CODE" if customer_id == REFERRER_ID else None,
        }
        for customer_id in (*range(PROMPT, QUITTER + 1), REFERRER_ID)
    ]
    on_time_depositors = (
        PROMPT,
        JUST_ADULT,
        LATER,
        ALSO_LATER,
        BLOCKED,
        MINOR,
        QUITTER,
    )
    deposits = [make_deposit(friend, DAY_90) for friend in on_time_depositors]
    deposits += [
        make_deposit(TARDY, DAY_90 + timedelta(days=1)),
        *[make_deposit(PIECEMEAL, EARLY, 300)] * 2,
    ]
    return ReferralTables(
        table(spark, "accounts", accounts),
        table(spark, "bank_customers", customers),
        table(spark, "account_transactions", deposits),
    )


def make_friend_payment(as_of, friend):
    return as_of, "friend", friend, friend, None, None, Decimal("100.00")


def make_referrer_payment(as_of, friend_count, running_total, amount):
    return (
        as_of,
        "referrer",
        REFERRER_ID,
        REFERRER_ID,
        friend_count,
        running_total,
        Decimal(amount),
    )


# The second run reaches the referrer cap. By the third, the pre-existing account exclusion has
# expired for BLOCKED, so that friend is paid but the referrer is not.
PAYMENTS = [
    *(make_friend_payment(JANUARY, friend) for friend in (PROMPT, JUST_ADULT)),
    make_referrer_payment(JANUARY, 2, 2, "100.00"),
    *(make_friend_payment(FEBRUARY, friend) for friend in (LATER, ALSO_LATER)),
    make_referrer_payment(FEBRUARY, 2, 3, "50.00"),
    make_friend_payment(MARCH, BLOCKED),
]


def test_deposit_age_and_tenure_rule_boundaries(tables):
    friend_ids = {
        row.friend_id for row in find_referral_candidates(tables, CAMPAIGN).collect()
    }
    assert friend_ids == {PROMPT, JUST_ADULT, LATER, ALSO_LATER, BLOCKED}


def test_shared_referral_code_resolves_to_first_adult_holder(spark, tables):
    birth_dates = {60: None, 61: DAY_90 - timedelta(days=6569)}
    holders = [
        {
            "customer_id": i,
            "birth_date": birth_dates.get(i, day("1990-01-01")),
            "referral_code": "CODE",
        }
        for i in range(60, 90)
    ]
    accounts = [make_account(i, i, day("2010-01-01")) for i in range(60, 90)]
    inputs = replace(
        tables,
        accounts=tables.accounts.union(table(spark, "accounts", accounts)),
        customers=tables.customers.union(table(spark, "bank_customers", holders)),
    )
    referrers = dict(
        find_referral_candidates(inputs, CAMPAIGN)
        .select("friend_id", "referrer_id")
        .collect()
    )
    assert (referrers[PROMPT], referrers[LATER]) == (62, 61)
    assert (
        build_pruned_pairs(inputs, CAMPAIGN).select("referrer_id").distinct().count()
        == 3
    )


def test_payouts_are_idempotent_across_reruns_and_partial_failure(
    spark, tables, tmp_path
):
    ledgers = Ledgers.at(spark, str(tmp_path))
    failing_ledgers = replace(
        ledgers, referrers=FailingHistory(**vars(ledgers.referrers))
    )
    with pytest.raises(OSError, match="stopped here"):
        run_payouts(tables, CAMPAIGN, [JANUARY], failing_ledgers)
    assert (ledgers.friends.runs(), ledgers.referrers.runs()) == ([str(JANUARY)], [])

    run_payouts(tables, CAMPAIGN, [JANUARY, FEBRUARY, MARCH], ledgers)
    run_payouts(tables, CAMPAIGN, [FEBRUARY, MARCH], ledgers)
    assert_same_rows(ledgers.payments(), PAYMENTS)

    with pytest.raises(ValueError, match="the ledgers reach 2020-03-31"):
        run_payouts(tables, CAMPAIGN, [day("2020-02-15")], ledgers)


def test_status_report_flags_each_condition_separately(tables, tmp_path):
    rows = run_status_report(tables, CAMPAIGN, JANUARY, f"{tmp_path}/status").collect()
    flags = ["eligible", "deposit_made", "is_adult", "has_preexisting", "open_90_days"]
    flags_by_friend = {row.friend_id: [row[name] for name in flags] for row in rows}
    assert flags_by_friend[PROMPT] == [1, 1, 1, 0, 1]
    assert flags_by_friend[BLOCKED] == [1, 1, 1, 1, 1]
    assert flags_by_friend[LATER] == [0, 1, 1, 0, 0]
    assert flags_by_friend[TARDY] == [0, 0, 1, 0, 1]
    assert flags_by_friend[QUITTER] == flags_by_friend[MINOR] == [0, 1, 1, 0, 1]
    assert {row.avg_balance for row in rows} == {Decimal(2)}
