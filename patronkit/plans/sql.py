"""DuckDB SQL templates and helpers shared across subject areas."""

COLUMN_PROFILE_TEMPLATE = """
    SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
           count(DISTINCT cell) + (count(*) > count(cell))::INT AS distinct_values,
           sum(count(*) - count(cell)) OVER ()::BIGINT AS total_nulls
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
"""

WORD_COUNT_TEMPLATE = r"len(regexp_extract_all({text}, '[^\pZ\t-\r\x85]+'))::INT"

# ``cells`` is a query returning the unpivoted input as id, place, column_name and value.
PAIRWISE_TRENDS_TEMPLATE = """
    WITH cells AS ({cells}), names AS (SELECT DISTINCT place, column_name FROM cells), pairs AS (
        SELECT a.column_name AS column_x, b.column_name AS column_y
        FROM names a JOIN names b ON a.place < b.place
    ), points AS (
        SELECT a.column_name AS column_x, b.column_name AS column_y, a.value AS x, b.value AS y
        FROM cells a JOIN cells b ON a.id = b.id AND a.place < b.place
    )
    SELECT column_x, column_y, count(x) AS pair_count,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
    FROM pairs LEFT JOIN points USING (column_x, column_y)
    GROUP BY column_x, column_y
"""

# ``counts`` holds additional aggregate expressions to compute for each bin.
HISTOGRAMS_TEMPLATE = """
    WITH cells AS (
        SELECT *, min(value) OVER w AS lo, max(value) OVER w AS hi
        FROM ({cells}) WINDOW w AS (PARTITION BY column_name)
    ), bins AS (
        SELECT *, unnest(range(10))::INT AS bin_no
        FROM (SELECT DISTINCT column_name, lo, hi FROM cells)
    ), binned AS (
        SELECT id, column_name, value,
               CASE WHEN hi = lo THEN 0 ELSE least(floor(10 * (value - lo) / (hi - lo)), 9) END::INT
                   AS bin_no
        FROM cells
    )
    SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low,
           lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high, count(value) AS value_count, {counts}
    FROM bins LEFT JOIN binned USING (column_name, bin_no)
    GROUP BY column_name, bin_no, lo, hi
"""


def build_unpivot_sql(source: str, id_col: str, columns: list[str]) -> str:
    """Build SQL to unpivot ``columns`` into ``id, place, column_name, value``, excluding nulls."""
    return " UNION ALL ".join(
        f"""SELECT {id_col} AS id, {position} AS place, '{name}' AS column_name, {name}::DOUBLE AS value
            FROM {source} WHERE {name} IS NOT NULL"""
        for position, name in enumerate(columns)
    )
