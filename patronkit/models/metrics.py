"""Exact evaluation metrics. Classification metrics expect a 0/1 ``label``, with 1 as positive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import ratio_or_zero
from patronkit.operators.ordering import with_running_totals
from patronkit.operators.profiling import crosstab

CONFUSION_CELLS = {
    "true_neg": (0, 0),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_pos": (1, 1),
}
OUTCOME_CODES = {(0, 0): "TN", (0, 1): "FP", (1, 0): "FN", (1, 1): "TP"}
MAX_LOG_LOSS = 100.0

_CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix of ``label`` and ``prediction`` as four count columns."""
    return predictions.groupBy(*by).agg(
        *(
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(cell)
            for cell, (label, prediction) in CONFUSION_CELLS.items()
        )
    )


def outcome_code(label: Column, prediction: Column) -> Column:
    """Return ``TP``, ``FP``, ``TN`` or ``FN``, or null if either input is not 0 or 1."""
    return F.coalesce(
        *(
            F.when((label == actual) & (prediction == predicted), code)
            for (actual, predicted), code in OUTCOME_CODES.items()
        )
    )


def support(label: int) -> Column:
    """Compute the number of rows with the given true label from confusion counts."""
    return F.expr("true_pos + false_neg" if label else "true_neg + false_pos")


def total_rows() -> Column:
    """Compute the total row count from confusion counts."""
    return support(0) + support(1)


def class_scores(label: int) -> dict[str, Column]:
    """Compute one class's precision, recall and F1 from confusion counts, treating 0/0 as 0."""
    correct = F.col("true_pos" if label else "true_neg")
    predicted = correct + F.col("false_pos" if label else "false_neg")
    return {
        "precision_score": ratio_or_zero(correct, predicted),
        "recall_score": ratio_or_zero(correct, support(label)),
        "f1_score": ratio_or_zero(2 * correct, predicted + support(label)),
    }


def accuracy() -> Column:
    """Compute the fraction of correct predictions from confusion counts."""
    return ratio_or_zero(F.col("true_pos") + F.col("true_neg"), total_rows())


def macro_average(metric: str) -> Column:
    """Compute the unweighted mean of a per-class metric from confusion counts."""
    return (class_scores(0)[metric] + class_scores(1)[metric]) / 2


def weighted_average(metric: str) -> Column:
    """Compute the support-weighted mean of a per-class metric from confusion counts."""
    weighted = class_scores(0)[metric] * support(0) + class_scores(1)[metric] * support(
        1
    )
    return ratio_or_zero(weighted, total_rows())


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each row of confusion counts into per-class, macro and weighted metric rows."""

    def build_row(name: str, row_count: Column, scores: Sequence[Column]) -> Column:
        score_cols = [score.alias(field) for field, score in zip(_CLASS_SCORES, scores)]
        return F.struct(
            F.lit(name).alias("class_label"), row_count.alias("support"), *score_cols
        )

    rows = F.array(
        *(
            build_row(str(label), support(label), list(class_scores(label).values()))
            for label in (0, 1)
        ),
        build_row(
            "macro", total_rows(), [macro_average(metric) for metric in _CLASS_SCORES]
        ),
        build_row(
            "weighted",
            total_rows(),
            [weighted_average(metric) for metric in _CLASS_SCORES],
        ),
    )
    return counts.select(*by, F.inline(rows), accuracy().alias("accuracy"))


def threshold_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct ``score``, with totals at or above it."""
    per_score = scored.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    totals = with_running_totals(
        per_score, [F.desc("threshold")], ["positives", "negatives"], by
    )
    return totals.withColumnsRenamed(
        {"running_positives": "true_pos", "running_negatives": "false_pos"}
    )


def threshold_curves(thresholds: DataFrame) -> DataFrame:
    """Compute the full precision-recall and ROC curves from ungrouped ``threshold_counts``."""
    positives, negatives = thresholds.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    true_pos = F.col("true_pos")
    false_pos = F.col("false_pos")
    return thresholds.select(
        "threshold",
        true_pos,
        false_pos,
        (true_pos / (true_pos + false_pos)).alias("precision_score"),
        F.try_divide(true_pos, F.lit(positives or 0)).alias("recall_score"),
        F.try_divide(false_pos, F.lit(negatives or 0)).alias("false_pos_rate"),
    )


def f1_curve_and_best_threshold(scored: DataFrame) -> tuple[DataFrame, float]:
    """Return precision, recall and F1 at every threshold, and the threshold that maximises F1.

    Ties are broken by the highest threshold. For empty input the threshold defaults to 0.5.
    """
    positives = scored.filter(F.col("label") == 1).count()
    # Unlike doubles, decimals at this scale always distinguish different ratios of counts.
    numerator = (2 * F.col("true_pos")).cast("decimal(38, 24)")
    f1 = numerator / (F.col("true_pos") + F.col("false_pos") + positives).cast(
        "decimal(14, 0)"
    )
    curve = threshold_curves(threshold_counts(scored))
    best_row = curve.orderBy(f1.desc(), F.desc("threshold")).first()
    columns = (
        "threshold",
        "precision_score",
        "recall_score",
        f1.cast("double").alias("f1_score"),
    )
    return curve.select(*columns), best_row.threshold if best_row else 0.5


def roc_area(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the area under the ROC curve (``auc``) from ``threshold_counts``."""
    concordant_pairs = F.col("negatives") * (F.col("true_pos") - F.col("positives") / 2)
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return thresholds.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(
            F.sum(concordant_pairs), positives.cast("double") * negatives
        ).alias("auc"),
    )


def log_loss(label: Column, score: Column) -> Column:
    """Return the negative log probability of the true label, capped at ``MAX_LOG_LOSS``."""
    probability = F.when(label == 1, score).otherwise(1 - score)
    return F.least(-F.log(probability), F.lit(MAX_LOG_LOSS))


def r_squared(label: Column, estimate: Column) -> Column:
    """Return an aggregate expression for R-squared: ``1 - MSE / variance(label)``."""
    return 1 - F.try_divide(F.avg(F.pow(label - estimate, 2)), F.var_pop(label))


def prediction_reports(predictions: DataFrame) -> dict[str, DataFrame]:
    """Return the confusion matrix with totals, and the classification report."""
    return {
        "confusion_matrix": crosstab(predictions, "label", "prediction", [0, 1]),
        "class_report": class_report(confusion_counts(predictions)),
    }


def score_reports(predictions: DataFrame) -> dict[str, DataFrame]:
    """Return ``prediction_reports`` plus the precision-recall and ROC curves and the ROC AUC."""
    thresholds = threshold_counts(predictions)
    return {
        **prediction_reports(predictions),
        "curves": threshold_curves(thresholds),
        "roc_area": roc_area(thresholds),
    }
