"""Test loyalty jobs that have no exact expected output, using NumPy and held-out accuracy."""

import math

import numpy as np
import pytest
from patronkit.plans.loyalty import queries
from patronkit.plans.loyalty.shoppers import FEATURES
from patronkit.sources.tables import read_table
from tests.builders import distance_matrix

COLUMNS = list(FEATURES)


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return (
        queries.loyalty_clean(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )


def test_jitter_adds_bounded_noise_to_every_feature(spark, data_dir, clean):
    noise = (
        queries.loyalty_jitter(spark, data_dir).toPandas().set_index("row_id")
        - clean[COLUMNS]
    )
    assert noise.abs().le(0.3).all().all() and noise.std().between(0.16, 0.19).all()


def test_oversampling_interpolates_between_neighbouring_members(spark, data_dir, clean):
    synthetic = queries.loyalty_oversampling(spark, data_dir).toPandas()
    members = clean.loc[clean.label == 1, COLUMNS]
    assert len(synthetic) == len(clean) - 2 * len(members)
    start, end = (
        members.loc[synthetic[name]].to_numpy() for name in ("base_id", "neighbour_id")
    )
    assert np.allclose(
        synthetic[COLUMNS], start + synthetic[["gap"]].to_numpy() * (end - start)
    )
    kth_distance = np.sort(distance_matrix(start, members.to_numpy()), axis=1)[:, 5]
    assert np.mean(np.linalg.norm(end - start, axis=1) <= kth_distance + 1e-9) >= 0.9


def logistic_loss(margins):
    """Return the logistic loss and its first and second derivatives for each margin."""
    error_prob = 1 / (1 + np.exp(margins))
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(margins):
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


@pytest.mark.parametrize(
    ("query", "loss"),
    [
        (queries.loyalty_logistic, logistic_loss),
        (queries.loyalty_linear_svm, squared_hinge_loss),
    ],
    ids=["logistic", "svm"],
)
def test_linear_classifiers_converge_to_optimum(spark, data_dir, clean, query, loss):
    signed_features = (
        clean[COLUMNS].assign(intercept=1.0).mul(2 * clean.label - 1, axis=0)
    )
    x = signed_features.to_numpy()
    penalty = np.diag([1.0] * len(COLUMNS) + [0.0])

    def objective(weights):
        return loss(x @ weights)[0].sum() + weights @ penalty @ weights / 2

    optimum = np.zeros(len(penalty))
    for _ in range(30):
        _, grad, hess = loss(x @ optimum)
        optimum -= np.linalg.solve(
            x.T * hess @ x + penalty, x.T @ grad + penalty @ optimum
        )

    result = query(spark, data_dir).toPandas().set_index("term")
    fitted_objective = objective(result.coefficient[signed_features.columns].to_numpy())
    assert np.allclose(result.objective, fitted_objective, rtol=1e-12)
    assert fitted_objective == pytest.approx(objective(optimum), rel=1e-6)
