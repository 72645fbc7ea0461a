"""Loading, cleaning and feature preparation for shopper data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.numbers import all_of, binary_recode, flag, is_finite
from patronkit.functions.vectors import dense_vector
from patronkit.models.components import select_by_variance, z_scores
from patronkit.operators.cleaning import drop_outliers
from patronkit.operators.moments import moments
from patronkit.runtime import store
from patronkit.sources.delimited import read_csv
from patronkit.sources.tables import SCHEMAS

# Exclusive lower bound of the valid range for each numeric column.
LOWER_BOUNDS = {"purch_amt": 0, "age": 13, "days_since_last_purch": 0}
NUMERIC_COLUMNS = tuple(LOWER_BOUNDS)
FEATURES = (*NUMERIC_COLUMNS, "gender_code", "card_code")
# Variance of a binary feature that has the same value in 80% of rows.
VARIANCE_THRESHOLD = 0.16


def read_shopper_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and materialize the raw shopper CSV to avoid reparsing it on each cleaning pass."""
    return store(read_csv(spark, path, SCHEMAS["loyalty_customers"]))


def is_complete() -> Column:
    """Check that all five attributes are non-null and the numeric ones are finite."""
    all_non_null = all_of(
        map(F.isnotnull, (*NUMERIC_COLUMNS, "gender", "card_on_file"))
    )
    return all_non_null & all_of(is_finite(F.col(name)) for name in NUMERIC_COLUMNS)


def is_in_valid_range() -> Column:
    """Check that every numeric column exceeds its lower bound."""
    return all_of(F.col(name) > bound for name, bound in LOWER_BOUNDS.items())


def encode_features() -> dict[str, Column]:
    """Map each feature name to its expression over the raw shopper columns."""
    return {name: F.col(name) for name in NUMERIC_COLUMNS} | {
        "gender_code": binary_recode(F.col("gender"), "female"),
        "card_code": binary_recode(F.col("card_on_file"), "no"),
    }


def clean_shoppers(raw_df: DataFrame) -> DataFrame:
    """Return ``row_id``, features and a 0/1 ``label`` for complete, in-range, non-outlier rows."""
    return drop_outliers(
        raw_df.dropna().filter(is_complete() & is_in_valid_range()), NUMERIC_COLUMNS
    ).select(
        "row_id",
        *(feature.alias(name) for name, feature in encode_features().items()),
        flag(F.col("loyalty")).alias("label"),
    )


def scale_features(clean_df: DataFrame) -> DataFrame:
    """Return each shopper's ``z_score`` per ``feature`` whose raw variance passes the threshold."""
    feature_structs = []
    if stats := moments(clean_df, FEATURES):
        scaled_cols = z_scores([F.col(name) for name in FEATURES], stats)
        feature_structs = [
            F.struct(
                F.lit(FEATURES[i]), F.lit(float(stats.variance[i])), scaled_cols[i]
            )
            for i in select_by_variance(stats, VARIANCE_THRESHOLD)
        ]
    element_type = "struct<feature: string, feature_variance: double, z_score: double>"
    return clean_df.select(
        "row_id", F.inline(F.array(*feature_structs).cast(f"array<{element_type}>"))
    )


def assemble_features(clean_df: DataFrame) -> DataFrame:
    """Assemble the feature columns into a single ``features`` vector."""
    return clean_df.withColumn("features", dense_vector(*FEATURES)).drop(*FEATURES)


def extract_feature_columns() -> list[Column]:
    """Return one named column per element of the ``features`` vector."""
    return [F.col("features")[index].alias(name) for index, name in enumerate(FEATURES)]
