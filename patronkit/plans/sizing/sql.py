"""DuckDB SQL for the sizing queries that have exact results and need no linear algebra."""

from patronkit.plans.sizing.bodies import ALL_COLUMNS, FEMALE_SIZES, MALE_SIZES
from patronkit.plans.sql import PAIRWISE_TRENDS_TEMPLATE, build_unpivot_sql

_UNPIVOTED_MEASUREMENTS = f"""
    SELECT row_id, unnest({list(ALL_COLUMNS)}) AS column_name,
           unnest([{", ".join(ALL_COLUMNS)}]) AS value
    FROM measurements
"""
_SIZE_CHART = ", ".join(
    f"({gender_code}, {min_chest}, '{label}')"
    for gender_code, sizes in enumerate([MALE_SIZES, FEMALE_SIZES])
    for min_chest, label in sizes
)

MEASUREMENT_SPARSE_COLUMNS = f"""
    SELECT column_name, count(*) AS row_count, count(*) FILTER (value = 0) AS zero_count,
           count(*) - count(value) AS null_count, 3900 * zero_count > 2000 * row_count AS is_dropped
    FROM ({_UNPIVOTED_MEASUREMENTS}) GROUP BY column_name
"""

MEASUREMENT_CORRELATIONS = PAIRWISE_TRENDS_TEMPLATE.format(
    cells=f"FROM ({build_unpivot_sql('measurements', 'row_id', list(ALL_COLUMNS[1:]))}) WHERE value <> 0"
)

GARMENT_SIZE_LABELS = f"""
    WITH incomplete AS (
        SELECT row_id FROM ({_UNPIVOTED_MEASUREMENTS}) JOIN ({MEASUREMENT_SPARSE_COLUMNS}) USING (column_name)
        WHERE NOT is_dropped AND coalesce(value, 0) = 0
    )
    SELECT row_id, gender_code, chest_circumference, arg_max(label, start) AS shirt_size
    FROM measurements
    JOIN (VALUES {_SIZE_CHART}) chart(gender_code, start, label)
      ON gender_code = (sex IS DISTINCT FROM 1)::INT AND start <= chest_circumference
    WHERE row_id NOT IN (FROM incomplete)
    GROUP BY row_id, gender_code, chest_circumference
"""

GARMENT_SIZE_PROFILE = f"""
    SELECT gender_code, shirt_size, count(*) AS people, avg(age_months) AS mean_age_months,
           avg(weight) AS mean_weight, avg(stature) AS mean_stature,
           avg(m.chest_circumference) AS mean_chest_circumference
    FROM ({GARMENT_SIZE_LABELS}) JOIN measurements m USING (row_id)
    GROUP BY gender_code, shirt_size
"""
