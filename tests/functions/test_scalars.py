import math
from decimal import Decimal

from pyspark.sql import functions as F

from patronkit.functions import dates, numbers
from tests.builders import day, evaluate_column_function


def test_snapshot_day_is_last_weekday_of_month(spark):
    input_dates = map(day, ["2019-08-01", "2019-11-30", "2019-12-15", "2020-05-31"])
    expected = map(day, ["2019-08-30", "2019-11-29", "2019-12-31", "2020-05-29"])
    assert evaluate_column_function(
        spark, dates.snapshot_day, "date", list(input_dates)
    ) == list(expected)


def test_parses_excel_serial_dates(spark):
    values = ["43831", "43831.99", " 43831 ", "pending", "1e12", "NaN", None]
    actual = evaluate_column_function(spark, dates.serial_to_date, "string", values)
    assert actual == [day("2020-01-01")] * 3 + [None] * 4


def test_date_extraction_requires_full_valid_timestamp(spark):
    invalid = [
        "2019-02-30 10:00:00",
        "2019-10-01",
        "2019-10-01 24:00:00",
        "2019-1-1 10:00:00",
    ]
    values = ["2019-03-10 02:30:00", "2019-10-01 10:00:00\n", *invalid, "", None]
    actual = evaluate_column_function(
        spark, dates.day_of_timestamp_text, "string", values
    )
    assert actual == [day("2019-03-10")] + [None] * 7


def test_whole_number_parses_integers_or_returns_null(spark):
    values = [
        "007",
        " 12 ",
        "8.0E9",
        "9007199254740993",
        "1.5",
        "N/A",
        "",
        "1e30",
        None,
    ]
    expected = [7, 12, 8_000_000_000, 9007199254740993] + [None] * 5
    assert (
        evaluate_column_function(spark, numbers.whole_number, "string", values)
        == expected
    )


def test_zero_pad_keeps_trailing_digits_of_long_keys(spark):
    values = [123, 123456789012, None]
    actual = evaluate_column_function(
        spark, lambda col: numbers.zero_pad(col, 11), "bigint", values
    )
    assert actual == ["00000000123", "23456789012", None]


def test_rounded_quotient_rounds_half_to_even(spark):
    def divide_by_eight(numerator):
        return numbers.rounded_quotient(numerator, F.lit(8), 2)

    actual = evaluate_column_function(spark, divide_by_eight, "bigint", [17, 19, -17])
    assert actual == [Decimal("2.12"), Decimal("2.38"), Decimal("-2.12")]


def test_intervals_are_right_closed(spark):
    def bucket_age(age):
        return numbers.interval_index(age, range(0, 91, 10))

    actual = evaluate_column_function(
        spark, bucket_age, "int", [0, 10, 11, 90, 91, None]
    )
    assert actual == [None, 0, 1, 8, None, None]


def test_last_equal_width_bin_includes_maximum(spark):
    def make_binner(upper_bound):
        return lambda value: numbers.equal_width_bin(
            value, F.lit(0.0), F.lit(upper_bound), 10
        )

    assert evaluate_column_function(
        spark, make_binner(5.0), "double", [0.0, 0.5, 4.99, 5.0]
    ) == [0, 1, 9, 9]
    assert evaluate_column_function(spark, make_binner(0.0), "double", [0.0]) == [0]


def test_is_finite_rejects_nan_and_infinity(spark):
    actual = evaluate_column_function(
        spark, numbers.is_finite, "double", [1.0, math.nan, math.inf, -math.inf, None]
    )
    assert actual == [True, False, False, False, None]


def test_softplus_is_numerically_stable(spark):
    small_result, large_result = evaluate_column_function(
        spark, numbers.softplus, "double", [-50.0, 1000.0]
    )
    assert math.isclose(small_result, math.exp(-50)) and large_result == 1000.0
