"""DuckDB reference SQL for the loyalty queries with exactly defined results."""

from patronkit.plans.sql import (
    HISTOGRAMS_TEMPLATE,
    PAIRWISE_TRENDS_TEMPLATE,
    build_unpivot_sql,
)

_NUMERIC_COLUMNS = ["purch_amt", "age", "days_since_last_purch"]
_FEATURES = [*_NUMERIC_COLUMNS, "gender_code", "card_code"]

# Raw numeric columns, unpivoted and filtered to finite values. ``id`` holds the loyalty flag.
_FINITE_VALUES = f"FROM ({build_unpivot_sql('loyalty_customers', 'loyalty', _NUMERIC_COLUMNS)}) WHERE isfinite(value)"

LOYALTY_SUMMARY_STATS = f"""
    SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS sd,
           min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
           max(value) AS max_value
    FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS column_name) LEFT JOIN ({_FINITE_VALUES}) USING (column_name)
    GROUP BY column_name
"""

LOYALTY_BOX_STATS = f"""
    SELECT column_name, q1, q2, q3, min(value) FILTER (NOT is_low) AS low_whisker,
           max(value) FILTER (NOT is_high) AS high_whisker,
           count(*) FILTER (is_low) AS low_outliers, count(*) FILTER (is_high) AS high_outliers
    FROM (SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 AS is_low,
                 value > q3 + 1.5 * (q3 - q1) + 1e-9 AS is_high
          FROM ({_FINITE_VALUES}) JOIN ({LOYALTY_SUMMARY_STATS}) USING (column_name))
    GROUP BY column_name, q1, q2, q3
"""

LOYALTY_HISTOGRAMS = HISTOGRAMS_TEMPLATE.format(
    cells=_FINITE_VALUES,
    counts="count(*) FILTER (id) AS members, count(*) FILTER (NOT id) AS non_members",
)

LOYALTY_DENSITY_CURVES = f"""
    WITH points AS (
        SELECT *, sd * value_count ** (-0.2) AS bandwidth, unnest(range(100))::INT AS point_no
        FROM ({LOYALTY_SUMMARY_STATS}) WHERE min_value < max_value
    ), grid AS (
        SELECT column_name, point_no, bandwidth,
               min_value - 3 * bandwidth + point_no * (max_value - min_value + 6 * bandwidth) / 99
                   AS grid_value
        FROM points
    ), curves AS (
        SELECT column_name, point_no, bandwidth, grid_value,
               avg(exp(-0.5 * ((grid_value - value) / bandwidth) ** 2)) / bandwidth / sqrt(2 * pi())
                   AS height
        FROM grid JOIN ({_FINITE_VALUES}) USING (column_name)
        GROUP BY column_name, point_no, bandwidth, grid_value
    )
    SELECT * EXCLUDE (height), CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density
    FROM curves
"""

LOYALTY_THRESHOLD_CURVES = """
    SELECT DISTINCT purch_amt AS threshold,
           count(*) FILTER (loyalty) OVER (ORDER BY purch_amt DESC) AS true_pos,
           count(*) FILTER (NOT loyalty) OVER (ORDER BY purch_amt DESC) AS false_pos,
           true_pos / (true_pos + false_pos) AS precision_score,
           true_pos / nullif(count(*) FILTER (loyalty) OVER (), 0) AS recall_score,
           false_pos / nullif(count(*) FILTER (NOT loyalty) OVER (), 0) AS false_pos_rate
    FROM loyalty_customers WHERE loyalty IS NOT NULL AND isfinite(purch_amt)
"""

# Compute ROC AUC with the rank-sum formula, assigning tied values their average rank.
LOYALTY_FEATURE_AUC = f"""
    SELECT column_name, count(*) FILTER (id) AS positives, count(*) FILTER (NOT id) AS negatives,
           (sum(mean_rank) FILTER (id) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY column_name ORDER BY value)
                    + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mean_rank
          FROM ({_FINITE_VALUES}) WHERE id IS NOT NULL)
    GROUP BY column_name
"""

LOYALTY_CLEAN = """
    WITH possible AS (
        FROM loyalty_customers
        WHERE gender IS NOT NULL AND card_on_file IS NOT NULL AND loyalty IS NOT NULL
          AND isfinite(purch_amt) AND isfinite(age) AND isfinite(days_since_last_purch)
          AND purch_amt > 0 AND age > 13 AND days_since_last_purch > 0
    ), by_amount AS (
        FROM possible
        QUALIFY abs(purch_amt - avg(purch_amt) OVER ()) <= 3 * stddev_samp(purch_amt) OVER ()
    ), by_age AS (
        FROM by_amount QUALIFY abs(age - avg(age) OVER ()) <= 3 * stddev_samp(age) OVER ()
    )
    SELECT row_id, purch_amt, age, days_since_last_purch, (gender <> 'female')::INT AS gender_code,
           (card_on_file <> 'no')::INT AS card_code, loyalty::INT AS label
    FROM by_age
    QUALIFY abs(days_since_last_purch - avg(days_since_last_purch) OVER ())
            <= 3 * stddev_samp(days_since_last_purch) OVER ()
"""

LOYALTY_CORRELATIONS = PAIRWISE_TRENDS_TEMPLATE.format(
    cells=build_unpivot_sql(f"({LOYALTY_CLEAN})", "row_id", [*_FEATURES, "label"])
)

_UNPIVOTED_FEATURES = f"""
    SELECT row_id, label, fold_no, unnest({_FEATURES}) AS feature,
           unnest([{", ".join(_FEATURES)}]) AS value
    FROM (SELECT *, (5 * (row_number() OVER (PARTITION BY label ORDER BY row_id) - 1)
                     // count(*) OVER (PARTITION BY label) + 1)::INT AS fold_no
          FROM ({LOYALTY_CLEAN}))
"""

LOYALTY_SCALED_FEATURES = f"""
    SELECT row_id, feature, var_pop(value) OVER w AS feature_variance,
           (value - avg(value) OVER w) / stddev_pop(value) OVER w AS z_score
    FROM ({_UNPIVOTED_FEATURES}) WINDOW w AS (PARTITION BY feature) QUALIFY feature_variance > 0.16
"""

# One model per held-out fold. Fold 0 is empty, so its model is trained on all shoppers.
_NAIVE_BAYES_MODELS = f"""
    WITH training AS (
        FROM (SELECT *, unnest(range(6)) AS left_out FROM ({_UNPIVOTED_FEATURES}))
        WHERE fold_no <> left_out
    ), overall AS (
        SELECT left_out, max(row_count) AS row_count, 1e-9 * max(variance) AS smoothing
        FROM (SELECT left_out, count(*) AS row_count, var_pop(value) AS variance
              FROM training GROUP BY left_out, feature)
        GROUP BY left_out
    )
    SELECT left_out, label, feature, count(*) / row_count AS class_prior,
           avg(value) AS feature_mean, var_pop(value) + smoothing AS feature_variance
    FROM training JOIN overall USING (left_out)
    GROUP BY left_out, label, feature, row_count, smoothing
"""

LOYALTY_NAIVE_BAYES = (
    f"SELECT * EXCLUDE (left_out) FROM ({_NAIVE_BAYES_MODELS}) WHERE left_out = 0"
)

LOYALTY_OUT_OF_FOLD_SCORES = f"""
    WITH joint AS (
        SELECT c.row_id, c.label, c.fold_no, m.label AS candidate,
               ln(max(class_prior)) - sum(ln(2 * pi() * feature_variance)
                   + (value - feature_mean) ** 2 / feature_variance) / 2 AS log_joint
        FROM ({_UNPIVOTED_FEATURES}) c
        JOIN ({_NAIVE_BAYES_MODELS}) m ON m.left_out = c.fold_no AND m.feature = c.feature
        GROUP BY c.row_id, c.label, c.fold_no, m.label
    ), gaps AS (
        SELECT *, log_joint - max(log_joint) OVER (PARTITION BY row_id) AS gap FROM joint
    )
    SELECT row_id, label, fold_no, sum(exp(gap)) FILTER (candidate = 1) / sum(exp(gap)) AS score,
           (score > 0.5)::INT AS prediction,
           least(ln(sum(exp(gap))) - sum(gap) FILTER (candidate = label), 100) AS log_loss
    FROM gaps GROUP BY row_id, label, fold_no
"""
