"""Test review jobs that have no exact expected output, using NumPy and held-out accuracy."""

import math
import random

import numpy as np
import pytest
from patronkit.plans.reviews import queries, sql, text
from patronkit.sources.delimited import write_csv
from patronkit.sources.tables import read_table
from tests.builders import (
    table,
)
from tests.comparison import assert_matches_sql


def test_csv_round_trip_preserves_complete_reviews(spark, untidy_dir, tmp_path):
    write_csv(read_table(spark, untidy_dir, "reviews"), f"{tmp_path}/files")
    loaded = text.load_review_csv(spark, f"{tmp_path}/files")
    assert_matches_sql(loaded, sql.COMPLETE_REVIEWS, untidy_dir)
