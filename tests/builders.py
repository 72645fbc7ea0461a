"""Shared test DataFrame builders and Python reference implementations."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from patronkit.models.forests import ForestSettings
from patronkit.runtime import get_shared_folder, create_small_df
from patronkit.sources.history import History
from patronkit.sources.tables import SCHEMAS, table_path

day = date.fromisoformat

SMALL_FOREST_SETTINGS = ForestSettings(tree_count=10, max_depth=4)
SPARSE_VECTOR_TYPE = "struct<size: int, indices: array<int>, values: array<double>>"


class FailingHistory(History):
    """A history table that raises on write to simulate a job crash."""

    def write(self, df: DataFrame, run: object) -> None:
        raise OSError("the job stopped here")


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build an input table from partial rows, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_small_df(
        spark, [[row.get(key) for key in columns] for row in rows], SCHEMAS[name]
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    values: Sequence,
) -> list:
    """Apply a column function to each value and collect the results."""
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def vector_frame(
    spark: SparkSession, matrix: np.ndarray, column: str = "vector"
) -> DataFrame:
    """Convert a matrix to a DataFrame of dense vectors, with the row index as ``id``."""
    return create_small_df(
        spark, enumerate(matrix.tolist()), f"id bigint, {column} array<double>"
    )


def sparse_frame(
    spark: SparkSession, matrix: np.ndarray, column: str = "features"
) -> DataFrame:
    """Convert a matrix to a DataFrame of sparse vectors, with the row index as ``id``."""
    vectors = [
        (len(row), np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for row in matrix
    ]
    return create_small_df(
        spark, enumerate(vectors), f"id bigint, {column} {SPARSE_VECTOR_TYPE}"
    )


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a sample table into pandas without using Spark."""
    return pd.read_parquet(table_path(data_dir, name))


def get_latest_scratch_dir(spark: SparkSession, label: str) -> Path:
    """Return the most recent scratch directory holding a report's side outputs."""
    scratch_dirs = Path(get_shared_folder(spark).removeprefix("file:")).glob(
        f"*/{label}"
    )
    return max(scratch_dirs, key=lambda path: path.stat().st_mtime)


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read a report's CSV part files into one pandas DataFrame."""
    parts = [pd.read_csv(file) for file in sorted(report_dir.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def tokenize(tweet: str | None) -> list[str]:
    """Return lowercase words of three or more letters, ignoring retweet markers and URLs."""
    cleaned = re.sub(
        r"https?://[A-Za-z0-9./]+", "", re.sub(r"RT @\w*", "", tweet or "")
    )
    return [word.lower() for word in re.findall("[A-Za-z]{3,}", cleaned)]


def tfidf_matrix(
    documents: Sequence[Sequence[str]], min_doc_freq: int, max_doc_freq: float
) -> np.ndarray:
    """Compute L2-normalized TF-IDF rows for terms within the inclusive document count bounds."""
    doc_freq = Counter(term for document in documents for term in set(document))
    vocabulary = sorted(
        term
        for term, count in doc_freq.items()
        if min_doc_freq <= count <= max_doc_freq
    )
    counts = np.array(
        [
            [term_freq[term] for term in vocabulary]
            for term_freq in map(Counter, documents)
        ]
    )
    weights = counts * [
        math.log((1 + len(documents)) / (1 + doc_freq[term])) + 1 for term in vocabulary
    ]
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    return weights / np.where(norms > 0, norms, 1)


def distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between the rows of two matrices."""
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def compute_roc_auc(scored_df: pd.DataFrame) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs that ``score`` ranks correctly."""
    positive_scores, negative_scores = (
        scored_df.score[scored_df.label == label].to_numpy() for label in (1, 0)
    )
    return float((np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2)


def nearest_centroid_agreement(vectors: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of vectors assigned to their nearest centroid, allowing ties."""
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    distances = distance_matrix(vectors, centroids)
    assigned_distances = distances[np.arange(len(vectors)), labels]
    return float(np.mean(assigned_distances <= distances.min(axis=1) + 1e-12))
