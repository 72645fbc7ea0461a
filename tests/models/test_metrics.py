import math

import pytest
from pyspark.sql import functions as F

from patronkit.models import metrics
from patronkit.runtime import create_small_df
from tests.comparison import assert_same_rows


def scored(spark, *rows):
    return create_small_df(spark, rows, "label int, score double")


def test_roc_auc_counts_ties_as_half(spark):
    def compute_auc(*rows):
        return (
            metrics.roc_area(metrics.threshold_counts(scored(spark, *rows))).first().auc
        )

    assert compute_auc((0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)) == 0.75
    assert compute_auc((0, 0.5), (1, 0.5)) == 0.5
    assert compute_auc((1, 0.5)) is None


def test_tied_scores_share_threshold_including_negative_zero(spark):
    thresholds_df = metrics.threshold_counts(
        scored(spark, (1, 2.0), (1, 0.0), (0, -0.0))
    )
    assert_same_rows(
        metrics.threshold_curves(thresholds_df),
        [(2.0, 1, 0, 1.0, 0.5, 0.0), (0.0, 2, 1, 2 / 3, 1.0, 1.0)],
    )


def test_class_with_no_predictions_scores_zero(spark):
    predictions_df = create_small_df(
        spark, [(1, 1)] * 3 + [(0, 1)], "label int, prediction int"
    )
    assert_same_rows(
        metrics.class_report(metrics.confusion_counts(predictions_df)),
        [
            ("0", 1, 0.0, 0.0, 0.0, 0.75),
            ("1", 3, 0.75, 1.0, 6 / 7, 0.75),
            ("macro", 4, 0.375, 0.5, 3 / 7, 0.75),
            ("weighted", 4, 0.5625, 0.75, 9 / 14, 0.75),
        ],
    )


def test_log_loss_is_capped(spark):
    loss = metrics.log_loss(F.col("label"), F.col("score"))
    result = scored(spark, (1, 0.5), (0, 1.0), (1, 1.0)).select(loss).collect()
    assert [row[0] for row in result] == pytest.approx([math.log(2), 100, 0])
