"""Compare successive cross-sell runs on the sample tables with the single-run reference SQL."""

from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from patronkit import cli
from patronkit.plans.cross_sell import queries, sql
from patronkit.plans.cross_sell.follow_up import FollowUp
from patronkit.plans.cross_sell.holdings import FAMILIES
from patronkit.sources.tables import read_table, table_path
from tests.builders import get_latest_scratch_dir, read_pandas_table
from tests.comparison import assert_same_rows, run_sql

JANUARY_RUN_SQL = f"""
    SELECT cohort_month, household_id, datediff('month', cohort_month, DATE '2020-01-21') AS age,
           monthname(cohort_month) || ' Month ' || age, account_id, m.store, m.associate_id,
           avg_balance, account_status, total_services
    FROM ({sql.HOUSEHOLD_PRODUCT_MATRIX}) m
    JOIN ({sql.NEW_HOUSEHOLD_COHORTS}) USING (cohort_month, household_id)
"""


def shift_january_sql(months: int) -> str:
    """Shift all dates in the January query, keeping snapshots on each month's last weekday."""
    shifted_sql, *parts = JANUARY_RUN_SQL.split("DATE '")
    for part in parts:
        original_date = pd.Timestamp(part[:10])
        shifted_date = original_date + pd.DateOffset(months=months)
        if original_date.day > 21:
            shifted_date += pd.offsets.MonthEnd(0)
            if shifted_sql.endswith(("', ", "snapshot_date = ")):
                shifted_date = pd.offsets.BDay().rollback(shifted_date)
        shifted_sql += f"DATE '{shifted_date:%Y-%m-%d}{part[10:]}"
    return shifted_sql


def test_each_run_matches_reference_sql_and_rerun_is_idempotent(
    spark, untidy_dir, tmp_path
):
    history = queries.cross_sell_history_runs(spark, untidy_dir)
    output_dir = get_latest_scratch_dir(spark, "cross-sell-history")
    follow_up = FollowUp.at(spark, str(output_dir))
    assert set(FAMILIES) <= set(follow_up.matrices.read().columns)
    assert len(list(output_dir.glob("reports/2019/*/store_cross_sell"))) == 3

    for name in ("accounts", "bank_customers", "household_snapshots"):
        Path(table_path(tmp_path, name)).symlink_to(table_path(untidy_dir, name))
    links = read_table(spark, untidy_dir, "account_xref")
    links = links.union(follow_up.xref.read().select(*links.columns))
    links.write.parquet(table_path(tmp_path, "account_xref"))
    for months, run_date in enumerate(queries.RUN_DATES, start=-1):
        _, expected = run_sql(
            shift_january_sql(months), str(tmp_path) if months == 1 else untidy_dir
        )
        assert {age for _, _, age, *_ in expected} == {1, 2, 3}
        assert_same_rows(
            history.where(F.col("run_date") == run_date).drop("run_date"), expected
        )

    rows_before = follow_up.matrices.read().collect()
    xref_count = follow_up.xref.read().count()
    name = follow_up.xref.loaded_files().first().file_path
    files = (
        read_pandas_table(untidy_dir, "xref_workbooks")
        .set_index("file_path")
        .file_bytes
    )
    (tmp_path / name).write_bytes(files[name])
    path_args = f"--input {tmp_path} --data {untidy_dir} --output {output_dir}"
    cli.main(
        f"cross-sell-follow-up {path_args} --run-date {queries.RUN_DATES[-1]}".split()
    )
    assert follow_up.xref.read().count() == xref_count
    assert_same_rows(follow_up.matrices.read(), rows_before)
