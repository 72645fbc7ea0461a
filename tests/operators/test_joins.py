import pytest
from pyspark.sql import functions as F

from patronkit.operators import joins
from patronkit.operators.joins import first_per_key, reconcile, salted_join
from patronkit.runtime import create_small_df
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return rows with skewed join keys: one third 0, one third null, the rest evenly spread."""
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 1000 + 1
    )
    return spark.range(60_000).withColumn("key", join_key)


@pytest.fixture
def lookup(spark):
    """Yield a lookup table with automatic broadcast joins disabled to simulate a large table."""
    rows = [
        (0, "first"),
        (0, "second"),
        (None, "no key"),
        *((key, "x") for key in range(1, 500)),
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield create_small_df(spark, rows, "key bigint, name string")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    def fingerprint(df):
        return df.columns, df.agg(F.count("*"), F.sum(F.hash(*df.columns))).first()

    salted_df = salted_join(skewed, lookup, ["key"], how)
    assert fingerprint(salted_df) == fingerprint(skewed.join(lookup, "key", how))


@pytest.mark.parametrize("payload", ["id", "map('id', id)"])
def test_salted_join_spreads_hot_key_across_partitions(skewed, lookup, payload):
    joined_df = salted_join(
        skewed.selectExpr("key", f"{payload} AS `a.b`"), lookup, ["key"]
    )
    per_partition_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == 0)
    )
    hot_key_counts = [count for _, count in per_partition_df.collect()]
    assert max(hot_key_counts) <= sum(hot_key_counts) / 2


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError):
        salted_join(skewed, lookup, ["key"], "full")


def test_first_per_key_sorts_nulls_last(spark):
    rows = [(1, None, "a"), (1, "z", None), (1, "z", "y"), (2, None, None)]
    df = create_small_df(spark, rows, "key int, a string, b string")
    assert_same_rows(
        first_per_key(df, ["key"], ["a", "b"]), [(1, "z", "y"), (2, None, None)]
    )


def test_reconcile_reports_false_positives_and_false_negatives(spark):
    actual_df = create_small_df(spark, [(1, "a"), (2, "b")], "key int, detail string")
    expected_df = create_small_df(spark, [(2,), (3,), (3,)], "key int")
    assert_same_rows(
        reconcile(actual_df, expected_df, ["key"]),
        [(1, "a", "false_positive"), (2, "b", "match"), (3, None, "false_negative")],
    )


def test_prefilter_keeps_all_rows_matching_any_id(spark, monkeypatch):
    schema = "household int, customer int"
    matched = [(1, 7), (1, 7), (1, None), (None, 20), (3, 20)]
    unmatched = [(3, 7), (None, None)]
    facts_df = spark.createDataFrame(matched + unmatched, schema)
    ids_df = spark.createDataFrame([(1, None), (1, 20), (None, 20)], schema)
    result_df = joins.narrowed(facts_df, ids_df, "household", "customer")
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(matched, key=str)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 2)
    assert joins.narrowed(facts_df, ids_df, "household") is facts_df
