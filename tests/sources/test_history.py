import pytest

from patronkit.sources.history import History
from tests.builders import day
from tests.comparison import assert_same_rows

JANUARY = day("2020-01-31")
FEBRUARY = day("2020-02-29")


@pytest.fixture
def history(spark, tmp_path):
    return History(spark, f"{tmp_path}/table", "as_of", "id bigint, as_of date")


def test_new_table_is_empty(history):
    assert history.runs() == [] and history.read().collect() == []


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        History(spark, f"{tmp_path}/ledger[2020]", "as_of").runs()


def test_rerun_overwrites_only_its_partition_even_when_empty(spark, history):
    history.write(spark.range(1), JANUARY)
    history.write(spark.range(5), FEBRUARY)
    history.write(spark.range(0), FEBRUARY)
    assert history.runs() == ["2020-01-31", "2020-02-29"]
    assert_same_rows(history.read(), [(0, JANUARY)])


def test_read_skips_partition_without_success_marker(spark, history):
    history.write(spark.range(1), JANUARY)
    writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{history.path}/as_of={FEBRUARY}")
    assert_same_rows(history.read(), [(0, JANUARY)])
