import pytest
from pyspark.sql import functions as F

from patronkit import cli
from patronkit.plans.referrals.segments import run_segment_report
from patronkit.plans.warehouse import queries
from patronkit.plans.warehouse.segment_history import (
    SEGMENT_DIMENSION,
    SegmentHistory,
    count_monthly_transitions,
)
from patronkit.runtime import create_small_df
from patronkit.sources.snapshots import SnapshotStore
from patronkit.sources.tables import SCHEMAS, read_table
from tests.builders import day, table
from tests.comparison import assert_same_rows

# The last weekdays of five months; August and November end on a weekend.
AUG, SEP, OCT, NOV, DEC = (
    day(f"2019-{d}") for d in "08-30 09-30 10-31 11-29 12-31".split()
)
SNAPSHOTS = [
    *[(1, month, "Retail", None) for month in (AUG, SEP, SEP, NOV, DEC)],
    *[
        (2, AUG, None, "Mixed"),
        (2, AUG, "retail", "Mixed"),
        (2, AUG, "Retail", "Mixed"),
    ],
    *[(2, SEP, "retail", "Mixed"), (2, OCT, "Retail", "Mixed")],
    *[
        (3, day("2019-11-30"), "Retail", "Mixed"),
        (3, day("2020-01-02"), "Retail", "Mixed"),
    ],
]


@pytest.fixture
def snapshots(spark):
    columns = "household_id", "snapshot_date", "business_line", "household_type"
    return table(
        spark, "household_snapshots", [dict(zip(columns, row)) for row in SNAPSHOTS]
    )


def links(spark, rows):
    columns = "customer_id", "household_id", "primary_code", "snapshot_date"
    return table(spark, "account_xref", [dict(zip(columns, row)) for row in rows])


def corrupt_partitions_except(table_dir, *dates):
    """Corrupt the Parquet files in all other date partitions so that reading them fails."""
    for file in table_dir.glob("load_no=*/*/*.parquet"):
        if file.parent.name.partition("=")[2] not in map(str, dates):
            file.write_text("not Parquet")


def test_scd2_versions_track_gaps_changes_and_returning_households(
    spark, snapshots, tmp_path
):
    history = SegmentHistory.at(spark, str(tmp_path))
    history.update(snapshots.limit(0))
    assert history.read().collect() == []

    history.update(snapshots)
    assert sorted(history.read().collect()) == [
        (1, 1, "Retail", None, AUG, OCT, False),
        (1, 2, "Retail", None, NOV, None, True),
        (2, 1, "Retail", "Mixed", AUG, SEP, False),
        (2, 2, "retail", "Mixed", SEP, OCT, False),
        (2, 3, "Retail", "Mixed", OCT, NOV, False),
    ]

    assert sorted(count_monthly_transitions(history.read()).collect()) == [
        (AUG, "first_seen", None, "Retail", 2),
        (SEP, "changed_line", "Retail", "retail", 1),
        (OCT, "changed_line", "retail", "Retail", 1),
        (OCT, "left", "Retail", None, 1),
        (NOV, "left", "Retail", None, 1),
        (NOV, "returned", "Retail", "Retail", 1),
    ]

    expected = {
        (1, day("2019-08-29")): None,
        (1, AUG): 1,
        (1, day("2019-10-30")): 1,
        (1, OCT): None,
    }
    expected |= {
        (1, day("2030-01-01")): 2,
        (2, SEP): 2,
        (1, None): None,
        (None, AUG): None,
    }
    facts = create_small_df(spark, expected, "home bigint, asked_on date")
    joined = SEGMENT_DIMENSION.join_as_of(
        facts, history.read(), "home", "asked_on", {"version_no": "held"}
    )
    assert_same_rows(joined, [(*fact, version) for fact, version in expected.items()])


def test_incremental_updates_match_full_rebuild(spark, untidy_dir, tmp_path):
    snapshots = read_table(spark, untidy_dir, "household_snapshots")
    history = SegmentHistory.at(spark, str(tmp_path))
    history.update(snapshots.filter(F.col("snapshot_date") <= SEP))
    history.update(snapshots.filter(F.col("snapshot_date") == OCT))
    for _ in range(2):
        cli.main(["update-segments", "--data", untidy_dir, "--output", str(tmp_path)])
    assert len(history.editions.runs()) == 3
    assert_same_rows(
        history.read(), queries.household_segment_history(spark, untidy_dir).collect()
    )


def test_restating_corrected_and_late_snapshots_matches_full_rebuild(
    spark, untidy_dir, tmp_path
):
    snapshots = read_table(spark, untidy_dir, "household_snapshots")
    date_col = F.col("snapshot_date")
    # Inject errors: omit September and give some households the wrong business line in two months.
    is_corrupted = date_col.isin(NOV, day("2020-01-31")) & (
        F.col("household_id") % 3 == 0
    )
    business_line = F.when(is_corrupted, "Wrong").otherwise(F.col("business_line"))
    history = SegmentHistory.at(spark, str(tmp_path))
    history.update(
        snapshots.withColumn("business_line", business_line).filter(date_col != SEP)
    )

    history.restate(snapshots.filter(date_col == NOV), NOV)
    history.restate(snapshots, SEP)
    cli.main(
        f"restate-segments --data {untidy_dir} --output {tmp_path} --day 2020-01-31".split()
    )
    history.update(snapshots)
    assert len(history.editions.runs()) == 4
    assert_same_rows(
        history.read(), queries.household_segment_history(spark, untidy_dir).collect()
    )

    for invalid_date, message in (
        ("2020-02-28", "doesn't reach"),
        ("2019-11-30", "no monthly snapshot"),
    ):
        with pytest.raises(ValueError, match=message):
            history.restate(snapshots, day(invalid_date))


def test_snapshot_reads_prune_date_partitions(spark, tmp_path):
    store = SnapshotStore.at(spark, str(tmp_path), SCHEMAS["account_xref"])
    assert store.newest().collect() == []
    rows = [(i, 1, "P", month) for i, month in enumerate([None, AUG, SEP, OCT, NOV])]
    for source_rows in (rows[:3], rows, rows):
        store.catch_up(links(spark, source_rows))
    store.append(links(spark, [(5, 1, "P", NOV)]))
    (tmp_path / f"load_no=4/snapshot_date={DEC}").mkdir(parents=True)
    assert store.dates() == [AUG, SEP, OCT, NOV] and store.read().count() == 6

    corrupt_partitions_except(tmp_path, OCT, NOV)
    assert sorted(row.customer_id for row in store.between(OCT, DEC).collect()) == [
        3,
        4,
        5,
    ]
    corrupt_partitions_except(tmp_path, NOV)
    assert sorted(row.customer_id for row in store.newest().collect()) == [4, 5]
    plan = store.newest()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan

    # These dates are only known at runtime, so the join needs dynamic partition pruning.
    calendar = spark.range(30).selectExpr(
        f"date_add('{NOV}', int(id)) AS snapshot_date", "id"
    )
    joined = store.read().join(F.broadcast(calendar.filter("id < 9")), "snapshot_date")
    assert len(joined.collect()) == 2
    assert "dynamicpruning" in joined._jdf.queryExecution().executedPlan().toString()


def test_report_resolves_current_segment_or_null_for_each_role(
    spark, snapshots, tmp_path
):
    xref = [
        (10, 1, "P", DEC),
        (10, 1, "P", DEC),
        (10, 2, "P", DEC),
        (10, None, "P", DEC),
    ]
    xref += [
        (20, 2, "P", DEC),
        (20, 1, "S", DEC),
        (30, 1, "P", NOV),
        (30, 1, "P", None),
    ]
    referrals = [(1, 10, 20), (2, 30, 10), (3, 10, 10)]
    pairs = create_small_df(
        spark, referrals, "account_id bigint, referrer_id bigint, friend_id bigint"
    )
    current = (1, "Retail", None, NOV)
    expired = (2, None, None, None)
    unmatched = (None,) * 4
    expected = [(1, 10, 20, *expired, *current), (2, 30, 10, *current, *unmatched)]
    expected.append((3, 10, 10, *current, *current))

    for _ in range(2):
        report = run_segment_report(pairs, links(spark, xref), snapshots, str(tmp_path))
        assert_same_rows(report, expected)
        corrupt_partitions_except(tmp_path / "links", DEC)


def test_cli_writes_report_for_run_date(spark, small_dir, tmp_path):
    cli.main(
        f"referral-segments --data {small_dir} --output {tmp_path} --run-date {DEC}".split()
    )
    assert spark.read.parquet(f"{tmp_path}/reports").first().run_date == DEC
