import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronkit.operators import ordering
from patronkit.runtime import create_small_df


@pytest.fixture(scope="module")
def rows():
    """Return skewed data in which about a third of the rows have the same score."""
    rng = np.random.default_rng(1)
    scores = np.where(rng.random(3000) < 1 / 3, 7, rng.integers(0, 50, 3000))
    teams = rng.choice(["a", "b"], 3000)
    return pd.DataFrame({"id": rng.permutation(3000), "team": teams, "score": scores})


def test_positions_follow_sort_order_across_range_partitions(spark, rows):
    ranked_df = ordering.with_position(
        spark.createDataFrame(rows), [F.desc("score"), "id"], "place", by=["team"]
    )
    assert ranked_df.rdd.getNumPartitions() > 2
    result = ranked_df.toPandas().sort_values(["score", "id"], ascending=[False, True])
    assert result.place.tolist() == result.groupby("team").cumcount().tolist()


def test_running_totals_accumulate_across_range_partitions(spark, rows):
    totals = ordering.with_running_totals(
        spark.createDataFrame(rows), ["id"], ["score"], ["team"]
    )
    result = totals.toPandas().sort_values("id")
    assert (
        result.running_score.tolist() == result.groupby("team").score.cumsum().tolist()
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("double", np.random.default_rng(2).lognormal(0, 8, 5000).tolist()),
        (
            "double",
            [19.99] * 3000
            + [-1.7e308, 1.7e308, 0.0, -0.0]
            + list(map(float, range(1500))),
        ),
        ("bigint", [-(2**63), 2**63 - 1] + [2**62 + offset for offset in range(3000)]),
        ("double", [4.0]),
    ],
    ids=[
        "heavy tail",
        "hot value and extremes",
        "neighbours beyond double precision",
        "one value",
    ],
)
def test_order_statistics_are_exact(spark, kind, values):
    def get_ranks(count):
        return [0, count // 4, count // 2, count - 1]

    df = create_small_df(spark, [(value,) for value in [*values, None]], f"x {kind}")
    result = ordering.order_statistics(df, F.col("x"), get_ranks)[None]
    assert result.count == len(values)
    assert result.value_at == {
        rank: sorted(values)[rank] for rank in get_ranks(len(values))
    }


def test_empty_input_has_no_statistics_or_positions(spark):
    assert ordering.order_statistics(spark.range(0), F.col("id"), lambda _: [0]) == {}
    assert ordering.with_position(spark.range(0), ["id"], "place").isEmpty()


def test_top_n_rows_are_ranked_in_order(spark, rows):
    top_df = ordering.ranked_top(
        spark.createDataFrame(rows), [-F.col("score"), F.col("id")], 5
    )
    expected = rows.sort_values(["score", "id"], ascending=[False, True]).id.head(5)
    assert [(row.rank_no, row.id) for row in top_df.collect()] == list(
        enumerate(expected, start=1)
    )
