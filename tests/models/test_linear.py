import numpy as np
import pytest
from pyspark.sql import functions as F

from patronkit.models import regression, svm
from patronkit.models.components import PrincipalComponents
from patronkit.models.training import TrainingSet
from patronkit.operators.moments import Moments
from tests.builders import sparse_frame, vector_frame


def compute_moments(*columns: np.ndarray) -> Moments:
    matrix = np.column_stack(columns)
    deviations = matrix - matrix.mean(axis=0)
    return Moments(len(matrix), matrix.mean(axis=0), deviations.T @ deviations)


@pytest.fixture(scope="module")
def correlated():
    rng = np.random.default_rng(10)
    features = 30 * rng.normal(size=(400, 1)) + rng.normal(size=(400, 6))
    return features, features @ [3, -2, 0, 0, 0.05, 1] + rng.normal(size=400) + 7


def test_ridge_satisfies_normal_equations(correlated):
    features, target = correlated
    model = regression.ridge(compute_moments(features, target), alpha=60)
    errors = target - features @ model.coefficients - model.intercept
    assert (
        np.allclose(features.T @ errors, 60 * model.coefficients)
        and abs(errors.sum()) < 1e-8
    )


def test_least_squares_weights_duplicate_features_equally_and_ignores_constants():
    x = np.arange(10.0)
    model = regression.least_squares(compute_moments(x, x, np.ones(10), 4 * x + 1))
    assert np.allclose([*model.coefficients, model.intercept], [2, 2, 0, 1])


@pytest.mark.parametrize("alpha", [0.01, 0.35, 5.0, 1e5])
@pytest.mark.parametrize("is_degenerate", [False, True])
def test_lasso_satisfies_kkt_conditions(correlated, alpha, is_degenerate):
    features, target = correlated
    if is_degenerate:
        features = np.column_stack([features, features[:, 0], np.ones(400)])
    model = regression.lasso(compute_moments(features, target), alpha)
    neg_grad = (
        features.T @ (target - features @ model.coefficients - model.intercept) / 400
    )
    active = model.coefficients != 0
    assert np.allclose(
        neg_grad[active], alpha * np.sign(model.coefficients[active]), atol=1e-6
    )
    assert (np.abs(neg_grad[~active]) <= alpha + 1e-6).all()


def test_holdout_r_squared_is_computed_from_moments(correlated):
    features, target = correlated
    model = regression.ridge(compute_moments(features[:300], target[:300]), alpha=500)
    errors = target[300:] - features[300:] @ model.coefficients - model.intercept
    expected = 1 - (errors**2).mean() / target[300:].var()
    assert model.r_squared(
        compute_moments(features[300:], target[300:])
    ) == pytest.approx(expected)


def test_pca_ignores_constant_column():
    x = np.arange(10.0)
    components = PrincipalComponents.of(compute_moments(x, -2 * x, np.full(10, 5.0)))
    assert (
        np.allclose(components.variance_shares(), [1, 0, 0])
        and components.axes[0, 2] == 0
    )


@pytest.mark.parametrize(
    ("frame", "newton_width"),
    [(vector_frame, 512), (sparse_frame, 0)],
    ids=["Newton", "L-BFGS"],
)
def test_linear_svm_converges_to_minimum(spark, monkeypatch, frame, newton_width):
    monkeypatch.setattr(svm, "MAX_NEWTON_WIDTH", newton_width)
    signs = np.where(np.arange(400) < 100, 1, -1)
    features = np.maximum(
        np.random.default_rng(11).normal(size=(400, 3)) + signs[:, None], 0
    )
    train_df = frame(spark, features, "features").withColumn(
        "label", F.expr("int(id < 100)")
    )
    model = svm.fit_linear_svm(TrainingSet.of(train_df, "id"))

    design = np.column_stack([features, np.ones(400)])
    penalty = np.array([1, 1, 1, 0])

    def hinge_loss(weights):
        return np.maximum(1 - signs * (design @ weights), 0)

    def objective(weights):
        return (hinge_loss(weights) ** 2).sum() + (penalty * weights**2).sum() / 2

    reference = np.zeros(4)
    for _ in range(50_000):
        reference -= 2e-4 * (
            penalty * reference - 2 * design.T @ (signs * hinge_loss(reference))
        )
    actual = objective(np.append(model.coefficients, model.intercept))
    assert actual == pytest.approx(objective(reference), rel=1e-5)
