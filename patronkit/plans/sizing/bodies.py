"""Load and clean body measurements and assign shirt sizes. A zero means "not measured"."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.numbers import band_label, binary_recode
from patronkit.operators.cleaning import drop_null_or_zero_rows, sparse_columns
from patronkit.runtime import store
from patronkit.sources.delimited import read_csv
from patronkit.sources.tables import SCHEMAS

CHEST = "chest_circumference"
# Core columns are collected for everyone; ALL_COLUMNS adds those collected for only some people.
CORE_COLUMNS = (
    "sex",
    "age_months",
    "weight",
    "stature",
    CHEST,
    "waist_circumference",
    "hip_circumference",
    "head_circumference",
    "shoulder_breadth",
    "sitting_height",
    "arm_length",
    "foot_length",
    "knee_height",
)
ALL_COLUMNS = (
    *CORE_COLUMNS,
    "neck_circumference",
    "wrist_circumference",
    "hand_length",
)
NUMERIC_COLUMNS = tuple(name for name in ALL_COLUMNS if name != "sex")
FEATURES = tuple(name for name in CORE_COLUMNS if name != CHEST)

MALE = 1
MAX_ZERO_FRACTION = Fraction(2000, 3900)
MIN_CHEST_CIRCUMFERENCE = 640

# Size chart: the minimum chest circumference in millimetres for each youth and adult size.
MALE_SIZES = (
    (640, "YM X Small"),
    (660, "YM Small"),
    (690, "YM Medium"),
    (750, "YM Large"),
    (820, "YM Extra Large"),
    (890, "AM Small"),
    (960, "AM Medium"),
    (1040, "AM Large"),
    (1120, "AM Extra Large"),
    (1240, "AM XX Large"),
    (1360, "AM XXX Large"),
    (1480, "AM XXXX Large"),
    (1600, "Other"),
)
FEMALE_SIZES = (
    (640, "YW X Small"),
    (660, "YW Small"),
    (690, "YW Medium"),
    (750, "YW Large"),
    (780, "AW Extra Small"),
    (830, "AW Small"),
    (900, "AW Medium"),
    (970, "AW Large"),
    (1040, "AW X Large"),
    (1140, "AW XX Large"),
    (1240, "Other"),
)


def read_measurement_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw measurement CSV and store it to avoid reparsing on each pass."""
    return store(read_csv(spark, path, SCHEMAS["measurements"]))


def gender_code() -> Column:
    """Encode ``sex`` as 0 for male and 1 otherwise."""
    return binary_recode(F.col("sex"), MALE)


def shirt_size(gender: Column, chest: Column) -> Column:
    """Look up the size for a gender code and chest circumference; null below the chart minimum."""
    return F.when(gender == 0, band_label(chest, MALE_SIZES)).otherwise(
        band_label(chest, FEMALE_SIZES)
    )


def _assign_shirt_sizes(measurements: DataFrame) -> DataFrame:
    return (
        measurements.filter(F.col(CHEST) >= MIN_CHEST_CIRCUMFERENCE)
        .withColumn("gender_code", gender_code())
        .withColumn("shirt_size", shirt_size(F.col("gender_code"), F.col(CHEST)))
    )


def build_size_labels(measurements: DataFrame) -> DataFrame:
    """Add ``gender_code`` and ``shirt_size``.

    Rows below the chart minimum, or with a null or zero in any non-sparse column, are dropped.
    """
    sparse_cols = sparse_columns(measurements, ALL_COLUMNS, MAX_ZERO_FRACTION)
    required_cols = [name for name in ALL_COLUMNS if name not in sparse_cols]
    return _assign_shirt_sizes(drop_null_or_zero_rows(measurements, required_cols))


def prepare_model_data(measurements: DataFrame) -> DataFrame:
    """Add size labels and recode ``sex`` as a 0/1 feature.

    Like ``build_size_labels``, but checks the fixed ``CORE_COLUMNS`` for missing values.
    """
    labelled_df = _assign_shirt_sizes(
        drop_null_or_zero_rows(measurements, CORE_COLUMNS)
    )
    return labelled_df.withColumn("sex", F.col("gender_code"))
