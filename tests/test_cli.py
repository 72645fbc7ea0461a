from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from patronkit import cli
from patronkit.plans.messages.corpus import read_corpus
from patronkit.plans.messages.queries import labelled_corpus_build
from patronkit.plans.referrals.campaign import Campaign
from patronkit.sources.delimited import write_csv
from patronkit.sources.tables import read_table
from tests.builders import read_report
from tests.comparison import assert_same_rows


def run(command: str) -> None:
    cli.main(command.split())


def test_parses_options_into_settings():
    args = cli.parse_arguments(
        "referral-payout --data d --output o --run-date 2020-01-31 "
        "--products 7 8 --friend-reward 75.50 --first-day 2019-11-01".split()
    )
    assert args.run_date == date(2020, 1, 31)
    assert args.settings == Campaign(
        products=(7, 8), friend_reward=Decimal("75.50"), first_day=date(2019, 11, 1)
    )


def test_uses_job_specific_defaults():
    args = cli.parse_arguments(
        "predict-size --input i --output o --no-use-bootstrap".split()
    )
    assert (args.settings.tree_count, args.settings.use_bootstrap) == (200, False)


def test_setting_without_default_is_required():
    with pytest.raises(SystemExit):
        cli.parse_arguments("cross-sell --data d --output o".split())


def test_writes_named_report_and_rejects_unknown_name(spark, small_dir, tmp_path):
    run(f"report --name review_age_bands --data {small_dir} --output {tmp_path}/bands")
    assert spark.read.parquet(f"{tmp_path}/bands").count() == 9
    with pytest.raises(SystemExit, match="review_age_bands"):
        run(f"report --name unheard_of --data {small_dir} --output {tmp_path}/other")


def test_readme_lists_every_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.reports() if f"`{name}`" not in readme] == []


def test_corpus_from_export_matches_corpus_from_table(spark, small_dir, tmp_path):
    run(f"export-messages --data {small_dir} --output {tmp_path}/export")
    run(
        f"build-corpus --input {tmp_path}/export --data {small_dir} --output {tmp_path}/corpus"
    )
    expected = labelled_corpus_build(spark, small_dir).collect()
    assert expected
    assert_same_rows(read_corpus(spark, f"{tmp_path}/corpus"), expected)


def test_predicts_sizes_from_csv(spark, small_dir, tmp_path):
    write_csv(read_table(spark, small_dir, "measurements"), f"{tmp_path}/raw")
    run(f"predict-size --input {tmp_path}/raw --output {tmp_path}/run")
    assert len(read_report(tmp_path / "run" / "r_squared")) == 8
    predictions_df = spark.read.parquet(f"{tmp_path}/run/predictions")
    assert predictions_df.count() > 100

    input_path = f"{small_dir}/measurements.parquet"
    model_path = f"{tmp_path}/run/model"
    run(
        f"estimate-chests --input {input_path} --model {model_path} --output {tmp_path}/later"
    )
    estimates = spark.read.parquet(f"{tmp_path}/later").toPandas().set_index("row_id")
    assert estimates.predicted_chest.notna().equals(
        (estimates.weight > 0) & (estimates.stature > 0)
    )
    assert all(
        estimates.predicted_chest[p.row_id] == p.predicted_chest
        for p in predictions_df.collect()
    )


def test_scores_shoppers_with_saved_model(spark, small_dir, tmp_path):
    shoppers_df = read_table(spark, small_dir, "loyalty_customers")
    write_csv(shoppers_df, f"{tmp_path}/raw")
    common_args = f"--input {tmp_path}/raw --model {tmp_path}/model"
    run(f"train-loyalty {common_args} --tree-count 3 --max-depth 3 --min-split-rows 20")
    run(f"score-shoppers {common_args} --output {tmp_path}/scored")
    scored_df = spark.read.parquet(f"{tmp_path}/scored")
    assert (
        scored_df.count()
        == shoppers_df.count()
        > scored_df.where("score IS NULL").count()
        > 0
    )


def test_training_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "earlier.txt").touch()
    with pytest.raises(SystemExit, match="not empty"):
        run(f"predict-loyalty --input {tmp_path}/absent.csv --output {tmp_path}")


def test_bank_jobs_write_output_tables(spark, small_dir, tmp_path):
    common_args = f"--data {small_dir} --run-date 2020-01-31"
    run(f"cross-sell {common_args} --output {tmp_path}/sales --store-prefixes")
    run(f"referral-payout {common_args} --output {tmp_path}/ledgers --friend-reward 75")
    run(f"referral-status {common_args} --output {tmp_path}/status")

    store_files = (tmp_path / "sales" / "reports").glob(
        "2019/10 Oct/store_cross_sell/*.csv"
    )
    assert [len(file.read_text().splitlines()) for file in store_files] == [1]
    assert spark.read.parquet(f"{tmp_path}/ledgers/friends").first().amount_due == 75
    assert spark.read.parquet(f"{tmp_path}/status").first().as_of == date(2020, 1, 31)


def test_feed_is_stored_counted_and_scored(spark, small_dir, tmp_path):
    data_arg = f"--data {small_dir}"
    model_arg = f"--model {tmp_path}/trained/model"
    feed_args = f"--input {small_dir}/raw_messages.parquet --keywords zorvane"
    run(f"train-sentiment {data_arg} --output {tmp_path}/trained --max-iterations 3")
    run(f"store-feed {feed_args} --output {tmp_path}/stored")
    run(f"count-feed {feed_args} {data_arg} --output {tmp_path}/counted")
    run(f"score-feed {feed_args} {data_arg} {model_arg} --output {tmp_path}/live")
    run(
        f"score-texts --input {tmp_path}/stored/table {model_arg} --output {tmp_path}/batch"
    )

    stream_scores_df, batch_scores_df = (
        spark.read.parquet(f"{tmp_path}/{name}").select("arrival_id", "score")
        for name in ("live/table", "batch")
    )
    assert_same_rows(stream_scores_df, batch_scores_df.collect())
    daily_counts = spark.read.parquet(f"{tmp_path}/counted/table").collect()
    assert (
        sum(row.negative + row.neutral + row.positive for row in daily_counts)
        == stream_scores_df.count()
        > 0
    )
