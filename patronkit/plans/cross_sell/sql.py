"""Unoptimised DuckDB SQL reference queries that implement each cross-sell rule directly."""

_COHORT_MONTHS = """
    SELECT *, last_day(cohort_month) AS month_end,
           (cohort_month - INTERVAL 1 MONTH)::DATE AS previous_month
    FROM (VALUES (DATE '2019-10-01', DATE '2019-10-31', DATE '2019-09-30'),
                 (DATE '2019-11-01', DATE '2019-11-29', DATE '2019-10-31'),
                 (DATE '2019-12-01', DATE '2019-12-31', DATE '2019-11-29'))
         AS months(cohort_month, snapshot_date, previous_snapshot)
"""
_CUTOFF_DATE = "DATE '2019-12-31'"
_PADDED_ACCOUNT_NUMBER = "right('00000000000' || x.account_number::VARCHAR, 11)"
_FLAGS = (
    "checking certificate savings money_market loan mortgage online_banking banking_app "
    "online_statements debit_card credit_card cash_card direct_deposit bill_pay mobile safe_box"
).split()

SNAPSHOT_CALENDAR = """
    WITH days AS (
        SELECT unnest(generate_series(DATE '2019-08-01', DATE '2019-12-31', INTERVAL 1 DAY))::DATE
               AS day
    ), months AS (
        SELECT min(day) AS first_day, max(day) AS last_day,
               max(day) FILTER (isodow(day) <= 5) AS snapshot_date
        FROM days GROUP BY month(day)
    )
    SELECT (13 - month(first_day))::INT AS month_no, first_day, last_day, m.snapshot_date,
           dayname(m.snapshot_date) AS weekday_name,
           strftime(first_day, '%Y/%m %b') AS folder_label,
           count(DISTINCT household_id) FILTER (s.snapshot_date = m.snapshot_date) AS households,
           count(*) FILTER (s.snapshot_date <> m.snapshot_date) AS stray_rows
    FROM months m LEFT JOIN household_snapshots s ON s.snapshot_date BETWEEN first_day AND last_day
    GROUP BY first_day, last_day, m.snapshot_date
"""

QUALIFYING_CHECKING_ACCOUNTS = f"""
    WITH balances AS (
        SELECT account_id, sum(entry.avg_balance)::DOUBLE / count(entry.avg_balance) AS avg_balance
        FROM (SELECT account_id, open_date, unnest(monthly) AS entry FROM accounts)
        WHERE entry.month_date BETWEEN date_trunc('month', open_date) AND {_CUTOFF_DATE}
        GROUP BY account_id
    )
    SELECT DISTINCT m.cohort_month, a.account_id, x.household_id, x.customer_id, a.open_date,
           a.store, a.associate_id, b.avg_balance,
           CASE WHEN a.closed_date <= {_CUTOFF_DATE} THEN 'Closed' ELSE 'Open' END AS account_status,
           (CASE WHEN a.closed_date <= {_CUTOFF_DATE} THEN a.closed_date - a.open_date ELSE 90 END)::INT
               AS days_open
    FROM ({_COHORT_MONTHS}) m
    JOIN accounts a ON a.open_date BETWEEN m.cohort_month AND m.month_end
    JOIN balances b ON b.account_id = a.account_id
    JOIN account_xref x ON x.snapshot_date = m.snapshot_date AND {_PADDED_ACCOUNT_NUMBER} = a.account_number
    JOIN bank_customers c ON c.customer_id = x.customer_id
    WHERE a.source_id = 1 AND a.product_id BETWEEN 1101 AND 1104
      AND (a.closed_date IS NULL OR a.closed_date > m.month_end)
      AND x.primary_code = 'P' AND x.relationship IN ('INDIVIDUAL', 'JOINT (OR)')
      AND x.product_desc <> 'ONLINE STATEMENTS' AND x.household_id IS NOT NULL
"""

PRIOR_RELATIONSHIPS = f"""
    WITH matches AS (
        SELECT m.cohort_month, x.household_id, x.customer_id,
               x.snapshot_date = m.previous_snapshot
                   AND (a.closed_date IS NULL
                        OR a.closed_date BETWEEN m.previous_month AND m.month_end) AS listed_before,
               coalesce(x.snapshot_date = m.snapshot_date AND x.open_code = 'O'
                        AND a.open_date < m.cohort_month, false) AS older_open
        FROM accounts a
        JOIN account_xref x ON {_PADDED_ACCOUNT_NUMBER} = a.account_number
        JOIN ({_COHORT_MONTHS}) m ON x.snapshot_date IN (m.snapshot_date, m.previous_snapshot)
        WHERE a.source_id = 1 AND a.is_consumer = 1 AND a.product_family = 'checking'
    ), parties AS (
        SELECT 'household' AS party_kind, household_id AS party_id, * FROM matches
        UNION ALL
        SELECT 'customer', customer_id, * FROM matches
    )
    SELECT cohort_month, party_kind, party_id,
           bool_or(listed_before) AS listed_before, bool_or(older_open) AS older_open
    FROM parties p
    WHERE party_id IS NOT NULL AND (p.listed_before OR p.older_open)
    GROUP BY cohort_month, party_kind, party_id
"""

MIXED_ROLE_ACCOUNTS = """
    SELECT snapshot_date, household_id, account_number,
           string_agg(DISTINCT relationship, ', ' ORDER BY relationship) AS roles
    FROM account_xref
    WHERE relationship IN ('INDIVIDUAL', 'TRUST', 'TRUSTEE')
      AND snapshot_date IS NOT NULL AND household_id IS NOT NULL AND account_number IS NOT NULL
    GROUP BY snapshot_date, household_id, account_number
    HAVING count(DISTINCT relationship) >= 2
"""

LAPSED_HOUSEHOLDS = """
    WITH retail AS (
        SELECT household_id, has_checking, date_trunc('month', snapshot_date)::DATE AS first_day
        FROM household_snapshots
        WHERE business_line = 'Retail Banking'
          AND snapshot_date = last_day(snapshot_date)
              - CASE isodow(last_day(snapshot_date)) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END
    )
    SELECT DISTINCT later.household_id, later.first_day AS lapse_month
    FROM retail later
    JOIN retail earlier ON earlier.household_id = later.household_id
                       AND earlier.first_day + INTERVAL 1 MONTH = later.first_day
    WHERE later.has_checking = 0 AND earlier.has_checking = 1
"""

NEW_HOUSEHOLD_COHORTS = f"""
    WITH earlier AS ({PRIOR_RELATIONSHIPS}), kept AS (
        SELECT * FROM ({QUALIFYING_CHECKING_ACCOUNTS}) q
        WHERE NOT EXISTS (FROM earlier p WHERE p.cohort_month = q.cohort_month
                          AND p.party_kind = 'household' AND p.party_id = q.household_id)
          AND NOT EXISTS (FROM earlier p WHERE p.cohort_month = q.cohort_month
                          AND p.party_kind = 'customer' AND p.party_id = q.customer_id)
        QUALIFY row_number() OVER (PARTITION BY cohort_month, household_id
                                   ORDER BY open_date, account_id, customer_id) = 1
    ), with_checking AS (
        FROM household_snapshots WHERE business_line = 'Retail Banking' AND has_checking = 1
    )
    SELECT k.cohort_month, k.household_id, k.* EXCLUDE (cohort_month, household_id)
    FROM kept k
    JOIN ({_COHORT_MONTHS}) m ON m.cohort_month = k.cohort_month
    JOIN accounts a ON a.account_id = k.account_id
    WHERE EXISTS (FROM with_checking s WHERE s.household_id = k.household_id
                  AND s.snapshot_date = m.snapshot_date
                  AND s.household_type IN ('Consumer', 'Mixed'))
      AND NOT EXISTS (FROM with_checking s WHERE s.household_id = k.household_id
                      AND s.snapshot_date = m.previous_snapshot)
      AND NOT EXISTS (FROM ({LAPSED_HOUSEHOLDS}) l WHERE l.household_id = k.household_id
                      AND l.lapse_month = m.previous_month)
      AND NOT EXISTS (FROM ({MIXED_ROLE_ACCOUNTS}) x WHERE x.household_id = k.household_id
                      AND x.snapshot_date = m.snapshot_date AND {_PADDED_ACCOUNT_NUMBER} = a.account_number)
"""

CUSTOMER_PRODUCT_HOLDINGS = f"""
    WITH counting AS (
        SELECT m.cohort_month, a.product_family AS family, a.open_date,
               unnest([a.primary_customer_id, a.joint_customer_id]) AS customer_id
        FROM ({_COHORT_MONTHS}) m JOIN accounts a ON a.open_date >= m.cohort_month
        WHERE a.open_date <= {_CUTOFF_DATE} AND (a.closed_date IS NULL OR a.closed_date > {_CUTOFF_DATE})
          AND (a.product_family IN ('certificate', 'savings', 'money_market', 'mortgage')
               OR a.product_family = 'loan' AND len(list_filter(
                   a.monthly, lambda e: e.month_date BETWEEN m.cohort_month AND {_CUTOFF_DATE}
                                        AND e.reporting_group BETWEEN 31 AND 35)) > 0)
    )
    SELECT cohort_month, customer_id, family, max(open_date) AS last_date
    FROM counting
    WHERE customer_id IN (SELECT customer_id FROM account_xref WHERE snapshot_date = {_CUTOFF_DATE}
                          AND relationship IN ('INDIVIDUAL', 'JOINT (OR)'))
    GROUP BY ALL
    UNION ALL
    SELECT m.cohort_month, a.primary_customer_id, a.product_family, max(a.last_received_date)
    FROM ({_COHORT_MONTHS}) m JOIN accounts a ON a.last_received_date >= m.cohort_month
    WHERE a.last_received_date <= {_CUTOFF_DATE}
      AND a.product_family = 'cash_card' AND a.primary_customer_id IS NOT NULL
    GROUP BY ALL
"""

HOUSEHOLD_SERVICE_HOLDINGS = f"""
    WITH recent AS (
        SELECT m.cohort_month, x.*
        FROM ({_COHORT_MONTHS}) m JOIN account_xref x ON x.snapshot_date >= m.snapshot_date
    ), enrolments AS (
        SELECT customer_id, s.service_name, s.created_at,
               try_strptime(s.created_at, '%Y-%m-%d %H:%M:%S') AS created
        FROM (SELECT customer_id, unnest(services) AS s FROM bank_customers)
    ), taken AS (
        SELECT cohort_month, household_id, service_name AS family, created::DATE AS day
        FROM recent JOIN enrolments USING (customer_id)
        WHERE created >= cohort_month AND strftime(created, '%Y-%m-%d %H:%M:%S') = created_at
          AND service_name IN ('bill_pay', 'debit_card', 'direct_deposit', 'mobile', 'safe_box',
                               'online_statements')
        UNION ALL
        SELECT cohort_month, household_id,
               CASE product_code WHEN 'OLB' THEN 'online_banking' ELSE 'banking_app' END, open_date
        FROM recent
        WHERE product_code IN ('OLB', 'APP') AND open_code = 'O'
          AND open_date BETWEEN cohort_month AND {_CUTOFF_DATE}
        UNION ALL
        SELECT cohort_month, household_id, 'credit_card', open_date
        FROM ({_COHORT_MONTHS}) m JOIN account_xref x ON open_date >= cohort_month
        WHERE product_code IN ('CC1', 'CC2') AND open_date <= {_CUTOFF_DATE}
    )
    SELECT cohort_month, household_id, family, max(day) AS last_date
    FROM taken WHERE household_id IS NOT NULL GROUP BY ALL
"""

HOUSEHOLD_PRODUCT_MATRIX = f"""
    WITH cohorts AS ({NEW_HOUSEHOLD_COHORTS}), held AS (
        SELECT cohort_month, household_id, family, last_date, open_date
        FROM cohorts JOIN ({CUSTOMER_PRODUCT_HOLDINGS}) USING (cohort_month, customer_id)
        UNION ALL
        SELECT cohort_month, household_id, family, last_date, open_date
        FROM cohorts JOIN ({HOUSEHOLD_SERVICE_HOLDINGS}) USING (cohort_month, household_id)
        UNION ALL
        SELECT cohort_month, household_id, 'checking', open_date, open_date
        FROM cohorts WHERE account_status = 'Open'
    ), sold AS (
        SELECT cohort_month, household_id, list(family) AS families
        FROM held
        WHERE last_date >= open_date OR family NOT IN
              ('certificate', 'savings', 'money_market', 'loan', 'mortgage', 'credit_card')
        GROUP BY ALL
    )
    SELECT cohort_month, household_id, (13 - month(cohort_month))::INT AS cohort_age, store,
           associate_id,
           {", ".join(f"list_contains(families, '{name}')::INT AS {name}" for name in _FLAGS)},
           len(families)::INT AS total_services
    FROM cohorts JOIN sold USING (cohort_month, household_id)
    WHERE list_has_any(families,
                       ['checking', 'certificate', 'savings', 'money_market', 'loan', 'mortgage'])
"""

ASSOCIATE_PRODUCT_PENETRATION = f"""
    SELECT coalesce(associate_id, 'NA') AS associate_id, DATE '2019-10-31' AS report_date,
           count(*) AS households,
           {", ".join(f"sum({name})::BIGINT AS {name}" for name in _FLAGS)}
    FROM ({HOUSEHOLD_PRODUCT_MATRIX}) WHERE cohort_age = 3 GROUP BY 1
"""

CROSS_SELL_SUMMARY = f"""
    WITH october AS (FROM ({HOUSEHOLD_PRODUCT_MATRIX}) WHERE cohort_age = 3), units AS (
        SELECT unit_kind, unit_id, count(*) AS households, sum(total_services)::BIGINT AS services
        FROM (SELECT 'associate' AS unit_kind, coalesce(associate_id, 'NA') AS unit_id, *
              FROM october
              UNION ALL
              SELECT 'store', store, * FROM october WHERE store LIKE '7%')
        GROUP BY ALL
    ), divided AS (
        SELECT *, 100 * services // households AS hundredths,
               2 * (100 * services % households) AS twice_rest
        FROM units
    )
    SELECT DATE '2019-10-31' AS report_date, unit_kind, unit_id, households, services,
           ((hundredths + (twice_rest + hundredths % 2 > households)::INT) * 0.01)::DECIMAL(9, 2)
               AS cross_sell
    FROM divided
"""

COHORT_RECONCILIATION = f"""
    WITH legacy AS (
        SELECT DISTINCT cohort_month, household_id, true AS is_legacy
        FROM ({_COHORT_MONTHS}) JOIN household_snapshots USING (snapshot_date)
        WHERE is_new = 1 AND has_checking = 1 AND business_line = 'Retail Banking'
          AND household_type IN ('Consumer', 'Mixed')
    )
    SELECT cohort_month, household_id,
           CASE WHEN account_id IS NULL THEN 'false_negative'
                WHEN is_legacy THEN 'match' ELSE 'false_positive' END AS outcome,
           account_id
    FROM ({NEW_HOUSEHOLD_COHORTS}) FULL JOIN legacy USING (cohort_month, household_id)
"""

COHORT_ERROR_RATES = f"""
    SELECT cohort_month, count(*) FILTER (outcome = 'match') AS matches,
           count(*) FILTER (outcome = 'false_negative') AS false_negatives,
           count(*) FILTER (outcome = 'false_positive') AS false_positives,
           avg((outcome <> 'match')::INT) AS error_rate
    FROM ({COHORT_RECONCILIATION}) GROUP BY cohort_month
"""
