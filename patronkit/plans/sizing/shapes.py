"""Principal component analysis (PCA) and clustering of body measurements."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.vectors import dense_vector
from patronkit.models.components import PrincipalComponents
from patronkit.models.mean_shift import mean_shift_clusters
from patronkit.operators.moments import moments
from patronkit.plans.sizing.bodies import FEATURES
from patronkit.runtime import materialize, create_small_df


def component_names(count: int) -> list[str]:
    """Return the first ``count`` component column names: ``pc1``, ``pc2`` and so on."""
    return [f"pc{number}" for number in range(1, count + 1)]


def with_components(df: DataFrame, count: int) -> DataFrame:
    """Add the first ``count`` principal component scores of the standardised features."""
    scores = [F.lit(0.0)] * count
    if stats := moments(df, FEATURES):
        scores = PrincipalComponents.of(stats).scores(
            [F.col(name) for name in FEATURES], count
        )
    return df.withColumns(dict(zip(component_names(count), scores)))


def compute_explained_variance(df: DataFrame, count: int) -> DataFrame:
    """Compute the percentage of variance explained by each of the first ``count`` components."""
    rows = []
    if stats := moments(df, FEATURES):
        percentages = 100 * PrincipalComponents.of(stats).variance_shares()[:count]
        rows = zip(
            range(1, count + 1), percentages, np.minimum(percentages.cumsum(), 100)
        )
    schema = "component_no int, variance_percent double, cumulative_percent double"
    return create_small_df(df.sparkSession, rows, schema)


def cluster_body_shapes(df: DataFrame) -> DataFrame:
    """Cluster rows with mean shift on the first two principal components."""
    pca_vector = dense_vector("pc1", "pc2").alias("vector")
    points_df = materialize(with_components(df, 2).select("row_id", pca_vector))
    return mean_shift_clusters(points_df, "row_id").select(
        "row_id",
        "bandwidth",
        "cluster_no",
        F.col("centre")[0].alias("centre_x"),
        F.col("centre")[1].alias("centre_y"),
    )
