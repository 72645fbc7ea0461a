"""DuckDB reference SQL for the referral queries, written rule by rule without optimization."""

from patronkit.plans.warehouse.sql import HOUSEHOLD_SEGMENT_VERSIONS

QUALIFYING_DEPOSITS = """
    SELECT account_id, open_date, min(posting_date) AS first_deposit_date
    FROM accounts JOIN account_transactions USING (account_id)
    WHERE deposit_amount >= 500
      AND posting_date > DATE '2019-10-01' AND posting_date <= open_date + 90
    GROUP BY account_id, open_date
"""

REFERRAL_PAIRS = """
    SELECT a.account_id, r.customer_id AS referrer_id, f.customer_id AS friend_id, r.referral_code,
           a.open_date, a.store, own.account_id AS referrer_account_id, own.store AS referrer_store
    FROM accounts a
    JOIN bank_customers f ON f.customer_id = a.primary_customer_id
    JOIN bank_customers r ON r.referral_code = a.promotion_code
    JOIN accounts own ON own.primary_customer_id = r.customer_id AND own.product_family = 'checking'
    WHERE a.product_id BETWEEN 1102 AND 1105 AND a.promotion_id = 1
      AND a.open_date BETWEEN DATE '2019-10-07' AND DATE '2019-12-31' AND len(a.monthly) > 0
    QUALIFY row_number() OVER (PARTITION BY a.account_id, r.customer_id ORDER BY own.account_id) = 1
"""

REFERRAL_CANDIDATES = f"""
    SELECT p.friend_id, p.account_id, p.open_date, p.open_date + 90 AS due_date, p.referrer_id,
           p.referrer_account_id
    FROM ({REFERRAL_PAIRS}) p
    JOIN ({QUALIFYING_DEPOSITS}) d ON d.account_id = p.account_id
    JOIN accounts a ON a.account_id = p.account_id
    JOIN bank_customers f ON f.customer_id = p.friend_id
    JOIN bank_customers r ON r.customer_id = p.referrer_id
    WHERE (a.closed_date IS NULL OR a.closed_date > p.open_date + 90)
      AND f.birth_date + 6570 <= p.open_date + 90 AND r.birth_date + 6570 <= p.open_date + 90
    QUALIFY row_number() OVER (PARTITION BY p.friend_id
                               ORDER BY p.open_date, p.account_id, p.referrer_id) = 1
"""

# Each friend is paid on the first eligible run date. Referrer totals are capped running counts.
MONTHLY_PAYOUTS = f"""
    WITH runs AS (
        SELECT last_day(make_date(2020, month_no, 1)) AS as_of FROM range(1, 6) t(month_no)
    ), paid AS (
        SELECT c.*, runs.as_of
        FROM ({REFERRAL_CANDIDATES}) c JOIN runs ON c.due_date <= runs.as_of
        WHERE NOT EXISTS (
            FROM accounts other
            WHERE other.primary_customer_id = c.friend_id AND other.product_family = 'checking'
              AND other.open_date BETWEEN runs.as_of - 182 AND runs.as_of
              AND other.open_date <> c.open_date)
        QUALIFY row_number() OVER (PARTITION BY c.friend_id ORDER BY runs.as_of) = 1
    ), tallies AS (
        SELECT as_of, referrer_id, referrer_account_id, count(*) AS friends,
               sum(count(*)) OVER (PARTITION BY referrer_id ORDER BY as_of)::BIGINT AS so_far
        FROM paid GROUP BY as_of, referrer_id, referrer_account_id
    )
    SELECT as_of, 'referrer' AS payee_kind, referrer_id AS customer_id,
           referrer_account_id AS account_id, friends AS friends_this_run,
           least(so_far, 20) AS friends_to_date,
           (50 * (least(so_far, 20) - (so_far - friends)))::DECIMAL(18, 2) AS amount_due
    FROM tallies WHERE so_far - friends < 20
    UNION ALL
    SELECT as_of, 'friend', friend_id, account_id, NULL, NULL, 100::DECIMAL(18, 2) FROM paid
"""

FIRST_PAYOUT = f"SELECT * FROM ({MONTHLY_PAYOUTS}) WHERE as_of = DATE '2020-01-31'"

REFERRAL_STATUS = f"""
    WITH referred AS (
        SELECT account_id, friend_id, min(referrer_id) AS referrer_id, DATE '2020-02-29' AS as_of
        FROM ({REFERRAL_PAIRS}) GROUP BY account_id, friend_id
    ), balances AS (
        SELECT account_id, (100 * sum(entry.avg_balance))::HUGEINT AS cents,
               100 * count(entry.avg_balance) AS divisor
        FROM (SELECT account_id, unnest(monthly) AS entry FROM accounts)
        WHERE entry.month_date <= DATE '2020-02-29' AND entry.avg_balance IS NOT NULL
        GROUP BY account_id
    ), means AS (
        SELECT account_id, abs(cents) // divisor AS units,
               sign(cents) * (units + (2 * (abs(cents) % divisor) + units % 2 > divisor)::INT)
                   AS mean
        FROM balances
    )
    SELECT p.account_id, p.friend_id, p.referrer_id, a.open_date, a.store,
           m.mean::DECIMAL(18, 0) AS avg_balance,
           EXISTS (FROM ({REFERRAL_CANDIDATES}) c
                   WHERE c.friend_id = p.friend_id AND c.due_date <= p.as_of)::INT AS eligible,
           EXISTS (FROM ({QUALIFYING_DEPOSITS}) d WHERE d.account_id = p.account_id
                   AND d.first_deposit_date <= p.as_of)::INT AS deposit_made,
           (f.birth_date + 6570 <= p.as_of)::INT AS is_adult,
           EXISTS (FROM accounts other
                   WHERE other.primary_customer_id = p.friend_id
                     AND other.product_family = 'checking'
                     AND other.open_date BETWEEN p.as_of - 182 AND p.as_of
                     AND other.open_date <> a.open_date)::INT AS has_preexisting,
           (p.as_of >= a.open_date + 90
            AND (a.closed_date IS NULL OR a.closed_date >= a.open_date + 90))::INT AS open_90_days,
           p.as_of
    FROM referred p
    JOIN accounts a ON a.account_id = p.account_id
    JOIN bank_customers f ON f.customer_id = p.friend_id
    LEFT JOIN means m ON m.account_id = p.account_id
"""

REFERRAL_SEGMENTS = f"""
    WITH homes AS (
        SELECT customer_id, min(household_id) AS household_id
        FROM account_xref
        WHERE primary_code = 'P' AND snapshot_date = (SELECT max(snapshot_date) FROM account_xref)
        GROUP BY customer_id
    ), segments AS (
        FROM homes
        LEFT JOIN (FROM ({HOUSEHOLD_SEGMENT_VERSIONS}) WHERE is_current) USING (household_id)
    )
    SELECT account_id, referrer_id, friend_id,
           f.household_id AS friend_household_id, f.business_line AS friend_line,
           f.household_type AS friend_type, f.valid_from AS friend_since,
           r.household_id AS referrer_household_id, r.business_line AS referrer_line,
           r.household_type AS referrer_type, r.valid_from AS referrer_since
    FROM ({REFERRAL_PAIRS})
    LEFT JOIN segments f ON f.customer_id = friend_id
    LEFT JOIN segments r ON r.customer_id = referrer_id
"""
