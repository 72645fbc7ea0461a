from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from patronkit.models.sentiment import SentimentModel
from patronkit.operators.sampling import in_split
from patronkit.plans.messages import queries
from patronkit.plans.messages.rounds import ROUND_NETWORK, train_and_save_best
from patronkit.runtime import create_small_df
from tests.builders import get_latest_scratch_dir
from tests.comparison import assert_same_rows


def test_training_loss_decreases_and_best_round_generalises(spark, data_dir):
    result = queries.sentiment_training_rounds(spark, data_dir).toPandas()
    result["loss"] = -np.log(
        np.where(result.label == 1, result.score, 1 - result.score)
    )
    splits = result.groupby(["split_name", "round_no"])
    assert np.allclose(result.split_loss, splits.loss.transform("mean"))
    assert (
        result.groupby("shuffle_pos")
        .round_no.agg(sorted)
        .map([1, 2, 3, 4].__eq__)
        .all()
    )

    losses = splits.loss.mean()
    assert losses["train", 4] < losses["train", 1]
    assert result.is_best.equals(result.round_no == losses["validation"].idxmin())
    test = result[result.is_best & (result.split_name == "test")]
    assert ((test.score > 0.5) == test.label).mean() >= 0.85

    saved_losses = spark.read.parquet(
        f"{get_latest_scratch_dir(spark, 'sentiment-rounds')}/losses"
    ).toPandas()
    assert np.allclose(
        saved_losses.set_index(["split_name", "round_no"]).log_loss.sort_index(), losses
    )


def test_saves_early_round_when_validation_loss_increases(spark, tmp_path):
    # Synthetic messages whose validation labels are inverted relative to the training labels.
    rows = [
        (
            n,
            n,
            split,
            int(n % 2 == (split == "train")),
            f"{('awful', 'great')[n % 2]} thing",
        )
        for n, split in enumerate(["train"] * 40 + ["validation"] * 4 + ["test"] * 4)
    ]
    schema = "shuffle_pos bigint, message_id bigint, split_name string, label int, clean string"
    corpus_df = create_small_df(spark, rows, schema)
    settings = replace(ROUND_NETWORK, max_iterations=2)
    result_df = train_and_save_best(corpus_df, f"{tmp_path}/first", 3, settings)
    best_df = result_df.where("is_best")
    assert best_df.select("round_no").distinct().collect() == [(1,)]
    rescored_df = SentimentModel.load(f"{tmp_path}/first/model").score(
        corpus_df, "clean"
    )
    score_cols = "message_id", "score"
    assert_same_rows(
        rescored_df.select(*score_cols), best_df.select(*score_cols).collect()
    )

    consistent_label = F.when(in_split("train"), F.col("label")).otherwise(
        1 - F.col("label")
    )
    rerun_df = train_and_save_best(
        corpus_df.withColumn("label", consistent_label), f"{tmp_path}/new", 3, settings
    )
    assert_same_rows(
        rerun_df.select("round_no", *score_cols),
        result_df.select("round_no", *score_cols).collect(),
    )
    assert rerun_df.where("is_best").first().round_no == 3
