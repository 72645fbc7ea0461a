"""The warehouse queries in DuckDB SQL."""

XREF_CURRENT_SEGMENTS = """
    WITH latest AS (
        FROM household_snapshots
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM household_snapshots)
        QUALIFY row_number() OVER (
            PARTITION BY household_id
            ORDER BY business_line NULLS LAST, household_type NULLS LAST) = 1
    )
    SELECT x.snapshot_date, coalesce(business_line, 'Unknown') AS business_line,
           coalesce(household_type, 'Unknown') AS household_type, count(*) AS link_rows,
           count(DISTINCT x.household_id) AS households,
           count(DISTINCT account_key) AS account_count
    FROM account_xref x LEFT JOIN latest ON latest.household_id = x.household_id
    WHERE x.snapshot_date IS NOT NULL
    GROUP BY 1, 2, 3
"""

_SNAPSHOT_DAY = "(last_day({day}) - greatest(isodow(last_day({day})) - 5, 0)::INT)"

_MONTHLY_SEGMENTS = f"""
    FROM household_snapshots
    WHERE snapshot_date = {_SNAPSHOT_DAY.format(day="snapshot_date")}
    QUALIFY row_number() OVER (
        PARTITION BY household_id, snapshot_date
        ORDER BY business_line NULLS LAST, household_type NULLS LAST) = 1
"""

# Compare each month directly with the previous one, without building SCD versions.
HOUSEHOLD_SEGMENT_MOVES = f"""
    WITH monthly AS ({_MONTHLY_SEGMENTS}), seen AS (
        SELECT *, {_SNAPSHOT_DAY.format(day="last_day(snapshot_date) + 1")} AS next_day FROM monthly
    ), moves AS (
        SELECT snapshot_date,
               CASE WHEN row_number() OVER in_time = 1 THEN 'first_seen'
                    WHEN lag(next_day) OVER in_time < snapshot_date THEN 'returned'
                    WHEN lag(business_line) OVER in_time IS DISTINCT FROM business_line
                        THEN 'changed_line'
                    WHEN lag(household_type) OVER in_time IS DISTINCT FROM household_type
                        THEN 'changed_type' END AS move,
               lag(business_line) OVER in_time AS line_before, business_line AS line_after
        FROM seen WINDOW in_time AS (PARTITION BY household_id ORDER BY snapshot_date)
        UNION ALL
        SELECT next_day, 'left', business_line, NULL
        FROM seen ANTI JOIN monthly later
            ON later.household_id = seen.household_id AND later.snapshot_date = seen.next_day
        WHERE next_day <= (SELECT max(snapshot_date) FROM monthly)
    )
    SELECT *, count(*) AS households FROM moves WHERE move IS NOT NULL GROUP BY ALL
"""

# Gaps and islands: month index minus row number is constant over consecutive months in a segment.
HOUSEHOLD_SEGMENT_VERSIONS = f"""
    WITH monthly AS ({_MONTHLY_SEGMENTS}), marked AS (
        SELECT *, 12 * year(snapshot_date) + month(snapshot_date) - row_number() OVER (
            PARTITION BY household_id, business_line, household_type ORDER BY snapshot_date) AS run
        FROM monthly
    ), runs AS (
        SELECT household_id, business_line, household_type, min(snapshot_date) AS valid_from,
               last_day(max(snapshot_date)) + 1 AS next_month,
               max(snapshot_date) = (SELECT max(snapshot_date) FROM monthly) AS is_current
        FROM marked GROUP BY household_id, business_line, household_type, run
    )
    SELECT household_id,
           row_number() OVER (PARTITION BY household_id ORDER BY valid_from)::INT AS version_no,
           business_line, household_type, valid_from,
           CASE WHEN NOT is_current THEN {_SNAPSHOT_DAY.format(day="next_month")} END AS valid_to,
           is_current
    FROM runs
"""

XREF_SEGMENT_DRIFT = f"""
    WITH versions AS ({HOUSEHOLD_SEGMENT_VERSIONS})
    SELECT x.snapshot_date, was.business_line AS line_then, now.business_line AS line_now,
           count(*) AS link_rows, count(DISTINCT x.household_id) AS households
    FROM account_xref x
    LEFT JOIN versions now ON now.household_id = x.household_id AND now.is_current
    LEFT JOIN versions was ON was.household_id = x.household_id
        AND was.valid_from <= x.snapshot_date
        AND x.snapshot_date < coalesce(was.valid_to, DATE 'infinity')
    WHERE x.snapshot_date IS NOT NULL
    GROUP BY 1, 2, 3
"""
