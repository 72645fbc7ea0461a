"""Tests for the sizing jobs that use linear algebra, checked against NumPy on the full table."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronkit.models.forests import ForestSettings
from patronkit.plans.sizing import bodies, queries
from patronkit.plans.sizing.bodies import CHEST, FEATURES
from patronkit.plans.sizing.chest import compute_feature_importance, compute_residuals
from patronkit.plans.sizing.prediction import search_forest_grid
from patronkit.plans.sizing.selection import evaluate_feature_selection
from patronkit.sources.tables import read_table
from tests.builders import (
    distance_matrix,
    evaluate_column_function,
    get_latest_scratch_dir,
    read_pandas_table,
    read_report,
)

TERMS = [*FEATURES, "intercept"]


@pytest.fixture(scope="module")
def people(untidy_dir):
    pdf = read_pandas_table(untidy_dir, "measurements").set_index("row_id").sort_index()
    pdf = pdf[list(bodies.CORE_COLUMNS)].replace(0, np.nan).dropna()
    return pdf[pdf[CHEST] >= 640].assign(
        sex=lambda valid_pdf: (valid_pdf.sex != 1).astype(float)
    )


@pytest.fixture(scope="module")
def features(people):
    return people[list(FEATURES)].to_numpy()


@pytest.fixture(scope="module")
def chest(people):
    return people[CHEST].to_numpy()


@pytest.fixture(scope="module")
def components(features):
    standardised = (features - features.mean(axis=0)) / features.std(axis=0)
    axes = np.linalg.svd(standardised, full_matrices=False)[2]
    return (
        standardised @ np.array([axis * np.sign(max(axis, key=abs)) for axis in axes]).T
    )


def ridge(x, y, alpha=0.0):
    """Fit ridge by augmented least squares and return the coefficients, intercept last."""
    penalty = math.sqrt(alpha) * np.eye(x.shape[1], x.shape[1] + 1)
    design = np.vstack([np.column_stack([x, np.ones(len(x))]), penalty])
    return np.linalg.lstsq(design, np.append(y, np.zeros(x.shape[1])), rcond=None)[0]


def lasso(x, y, alpha):
    """Fit lasso by coordinate descent and return the coefficients, intercept last."""
    centred = x - x.mean(axis=0)
    coefs = np.zeros(x.shape[1])
    gram = centred.T @ centred / len(x)
    xy_cov = centred.T @ y / len(x)
    for j in np.tile(range(len(coefs)), 2000):
        rho = xy_cov[j] - gram[j] @ coefs + gram[j, j] * coefs[j]
        coefs[j] = math.copysign(max(abs(rho) - alpha, 0), rho) / gram[j, j]
    return np.append(coefs, y.mean() - x.mean(axis=0) @ coefs)


def errors(coefs, x, y):
    return y - x @ coefs[:-1] - coefs[-1]


def r_squared(coefs, x, y):
    return 1 - np.mean(errors(coefs, x, y) ** 2) / y.var()


def fold_scores(x, y, num_folds, alpha=0.0, fit=ridge):
    return [
        r_squared(
            fit(np.delete(x, fold, 0), np.delete(y, fold), alpha), x[fold], y[fold]
        )
        for fold in np.array_split(np.arange(len(x)), num_folds)
    ]


def collect_by_row_id(query, spark, data_dir):
    return query(spark, data_dir).toPandas().set_index("row_id").sort_index()


def test_youth_sizes_end_at_smallest_adult_size(spark):
    def get_sizes(gender_code, girths):
        return evaluate_column_function(
            spark,
            lambda col: bodies.shirt_size(F.lit(gender_code), col),
            "double",
            girths,
        )

    assert get_sizes(0, [639.9, 889.9, 890.0, 1600.0]) == [
        None,
        "YM Extra Large",
        "AM Small",
        "Other",
    ]
    assert get_sizes(1, [779.0, 780.0]) == ["YW Large", "AW Extra Small"]


def test_approximate_quartiles_are_within_rank_tolerance(spark, untidy_dir):
    measurements = (
        read_pandas_table(untidy_dir, "measurements")
        .replace(0, np.nan)
        .dropna(subset="sex")
    )
    result = queries.measurement_quartiles_approx(spark, untidy_dir).collect()
    assert len(result) == 30
    for row in result:
        values = measurements.loc[
            (measurements.sex != 1) == row.gender_code, row.column_name
        ].dropna()
        assert (row.value_count, row.mean) == (
            len(values),
            pytest.approx(values.mean()),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_pca_scores_projection_and_explained_variance_match_numpy(
    spark, untidy_dir, components
):
    scores = collect_by_row_id(queries.measurement_components, spark, untidy_dir)
    assert np.allclose(scores, components[:, :10], rtol=1e-9, atol=1e-9)
    projection = collect_by_row_id(queries.measurement_map_2d, spark, untidy_dir)
    assert np.allclose(projection[["map_x", "map_y"]], components[:, :2])
    variance = queries.measurement_component_variance(spark, untidy_dir).toPandas()
    assert np.allclose(
        variance.cumulative_percent, 100 * components.var(axis=0).cumsum()[:10] / 12
    )


def test_ridge_fits_match_numpy(spark, untidy_dir, features, chest):
    for alpha, rows in (
        queries.chest_linear_fits(spark, untidy_dir).toPandas().groupby("alpha")
    ):
        expected = ridge(features, chest, float(alpha))
        assert np.allclose(
            rows.set_index("term").coefficient[TERMS], expected, rtol=1e-8
        )
        assert np.allclose(rows.r2, r_squared(expected, features, chest), rtol=1e-10)


def test_lasso_fits_satisfy_optimality_conditions(spark, untidy_dir, features, chest):
    for alpha, rows in (
        queries.chest_lasso_fits(spark, untidy_dir).toPandas().groupby("alpha")
    ):
        coefs = rows.set_index("term").coefficient[TERMS].to_numpy()
        residuals = errors(coefs, features, chest)
        signs = np.sign(coefs[:-1])
        subgradient = features.T @ residuals / len(residuals) / float(alpha)
        assert (
            np.allclose(subgradient[signs != 0], signs[signs != 0])
            and np.abs(subgradient).max() < 1 + 1e-5
        )
        objective = np.mean(residuals**2) / 2 + float(alpha) * np.abs(coefs[:-1]).sum()
        assert np.allclose(rows.objective, objective, rtol=1e-10)


def test_regularisation_path_matches_numpy(spark, untidy_dir, features, chest):
    rows = queries.chest_penalty_path(spark, untidy_dir).collect()
    scores = {(row.penalty, float(row.alpha)): row.mean_r2 for row in rows}
    assert len(scores) == 50 and scores["lasso", 0] == scores["ridge", 0]
    for alpha in (0, 390):
        expected = np.mean(fold_scores(features, chest, 10, alpha))
        assert scores["ridge", alpha] == pytest.approx(expected, rel=1e-10)
    expected = np.mean(fold_scores(features, chest, 10, 0.9, lasso))
    assert (
        scores["lasso", 0.9] == pytest.approx(expected, rel=1e-8) != scores["lasso", 0]
    )


def test_principal_component_regression_matches_numpy(
    spark, untidy_dir, components, chest
):
    result = (
        queries.chest_component_regression(spark, untidy_dir)
        .toPandas()
        .sort_values("fold_no")
    )
    expected = fold_scores(components[:, :2], chest, 5)
    assert np.allclose(result.test_r2, expected) and np.allclose(
        result.spread, 2 * np.std(expected)
    )
    assert result.test_rows.tolist() == list(map(len, np.array_split(chest, 5)))


def test_random_holdout_scores_are_close_to_cross_validation(
    spark, untidy_dir, features, chest
):
    result = queries.chest_holdout_scores(spark, untidy_dir).toPandas()
    assert len(result) == 3 and result.spread.between(1e-6, 0.05).all()
    assert np.allclose(
        result.mean_r2, np.mean(fold_scores(features, chest, 5)), atol=0.015
    )


def test_residuals_and_histogram_bins_match_numpy(spark, untidy_dir, features, chest):
    result = collect_by_row_id(queries.chest_residuals, spark, untidy_dir)
    expected = errors(ridge(features, chest), features, chest)
    assert np.allclose(result.residual, expected, atol=1e-7)
    assert np.bincount(result.bin_no).tolist() == np.histogram(expected, 10)[0].tolist()


def test_perfect_fit_has_all_residuals_in_one_bin(spark, untidy_dir):
    measurements_df = bodies.prepare_model_data(
        read_table(spark, untidy_dir, "measurements")
    )
    residuals_df = compute_residuals(
        measurements_df.withColumn(CHEST, F.col("weight") + 3 * F.col("stature"))
    )
    assert residuals_df.select("bin_no").distinct().collect() == [(0,)]


def test_mean_shift_matches_sequential_reference(spark, untidy_dir, components):
    points = components[:, :2]
    result = collect_by_row_id(queries.measurement_mean_shift, spark, untidy_dir)
    (bandwidth,) = set(result.bandwidth)
    exact_bandwidth = np.sort(distance_matrix(points, points), axis=1)[
        :, len(points) // 5 - 1
    ].mean()
    assert bandwidth == pytest.approx(exact_bandwidth, rel=0.1)

    def get_neighbours(position):
        return points[np.linalg.norm(points - position, axis=1) <= bandwidth]

    def find_mode(position):
        for _ in range(300):
            previous = position
            position = get_neighbours(position).mean(axis=0)
            if np.linalg.norm(position - previous) < 0.001 * bandwidth:
                break
        return position

    modes = map(find_mode, np.unique(np.rint(points / bandwidth), axis=0) * bandwidth)
    centres = []
    for mode in sorted(modes, key=lambda position: -len(get_neighbours(position))):
        if all(np.linalg.norm(mode - centre) > bandwidth for centre in centres):
            centres.append(mode)
    labels = distance_matrix(points, np.array(centres)).argmin(axis=1)
    assert result.cluster_no.tolist() == labels.tolist()
    assert np.allclose(result[["centre_x", "centre_y"]], np.array(centres)[labels])


def test_weight_has_highest_feature_importance(spark, untidy_dir):
    result = (
        queries.chest_forest_importance(spark, untidy_dir)
        .toPandas()
        .sort_values("rank_no")
    )
    assert result.feature.iloc[0] == "weight" and sorted(result.feature) == sorted(
        FEATURES
    )
    assert result.importance.sum() == pytest.approx(1) and (result.tree_sd > 0).all()


def test_size_model_error_is_comparable_to_least_squares(spark, untidy_dir, people):
    result = collect_by_row_id(queries.garment_size_run, spark, untidy_dir)
    is_test = (result.split_name == "test").to_numpy()
    assert result.index.equals(people.index) and is_test.sum() == math.ceil(
        len(people) / 5
    )

    x = people[["weight", "stature"]].to_numpy()
    y = people[CHEST].to_numpy()
    linear_residuals = errors(ridge(x[~is_test], y[~is_test]), x[is_test], y[is_test])
    forest_residuals = (result[CHEST] - result.predicted_chest)[is_test]
    assert forest_residuals.abs().median() <= 1.2 * np.median(np.abs(linear_residuals))


def test_size_prediction_accuracy_exceeds_threshold(spark, large_dir):
    predictions = (
        queries.garment_size_run(spark, large_dir)
        .where("split_name = 'test'")
        .toPandas()
    )
    assert (predictions.predicted_size == predictions.shirt_size).mean() > 0.6


def test_selected_features_are_fitted_on_each_training_set(
    spark, untidy_dir, people, tmp_path
):
    feature_sets = (
        queries.chest_selected_regression(spark, untidy_dir).toPandas().kept_features
    )
    assert list(map(tuple, feature_sets)) == [FEATURES] * 5 * math.ceil(len(people) / 5)

    # With only 10% of rows marked female, sex is a low-variance feature.
    measurements_df = bodies.prepare_model_data(
        read_table(spark, untidy_dir, "measurements")
    )
    imbalanced_df = measurements_df.withColumn("sex", F.expr("int(row_id % 10 = 0)"))
    result = evaluate_feature_selection(imbalanced_df, 5, 0.2, str(tmp_path)).toPandas()
    reported_coefs = (
        read_report(tmp_path / "coefficients")
        .set_index(["split_no", "term"])
        .coefficient
    )
    selected = [name for name in FEATURES if name != "sex"]
    for split_no, rows in result.groupby("split_no"):
        train, test = people.drop(rows.row_id), people.loc[rows.row_id]
        train_xy, test_xy = (
            (pdf[selected].to_numpy(), pdf[CHEST].to_numpy()) for pdf in (train, test)
        )
        coefs = ridge(*train_xy)
        assert set(map(tuple, rows.kept_features)) == {tuple(selected)}
        assert np.allclose(
            rows[CHEST] - rows.predicted_chest, errors(coefs, *test_xy), atol=1e-7
        )
        assert np.allclose(rows.train_r2, r_squared(coefs, *train_xy))
        assert np.allclose(rows.test_r2, r_squared(coefs, *test_xy))
        assert np.allclose(
            reported_coefs[split_no][selected], coefs[:-1] * train[selected].std(ddof=0)
        )
    assert result.test_r2.nunique() == 5
    assert read_report(tmp_path / "r_squared").mean_r2[0] == pytest.approx(
        result.test_r2.mean()
    )
    assert read_report(tmp_path / "test_residuals").value_count.sum() == len(result)


def test_size_forest_is_cross_validated_over_consecutive_folds(spark, small_dir):
    result = collect_by_row_id(queries.garment_size_cross_validation, spark, small_dir)
    assert result.index.equals(
        collect_by_row_id(queries.garment_size_labels, spark, small_dir).index
    )
    fold_sizes = list(map(len, np.array_split(result.index, 10)))
    assert result.fold_no.tolist() == np.repeat(range(1, 11), fold_sizes).tolist()
    for _, fold in result.groupby("fold_no"):
        unexplained_ratio = np.mean((fold[CHEST] - fold.predicted_chest) ** 2) / fold[
            CHEST
        ].var(ddof=0)
        assert np.allclose(fold.fold_r2, 1 - unexplained_ratio)
    scores = result.groupby("fold_no").fold_r2.first()
    report = read_report(
        get_latest_scratch_dir(spark, "garment-size-validation") / "r_squared"
    )
    assert (
        np.allclose(report, [scores.mean(), 2 * scores.std(ddof=0)])
        and scores.mean() > 0.7
    )


def test_default_grid_includes_baseline_hyperparameters(spark, small_dir):
    result = queries.chest_forest_grid_search(spark, small_dir).collect()
    assert (
        len({row[:5] for row in result}) == 256
        and sum(row.is_best for row in result) == 1
    )
    assert (True, 30, 5, 200, 2) in [row[:5] for row in result]


def test_feature_importance_uses_rows_beyond_per_tree_limit(spark):
    # Each feature is nonzero in one row, so it has importance only if that row is used in training.
    indicator_exprs = [f"double(id = {n}) AS {name}" for n, name in enumerate(FEATURES)]
    chest_expr = f"double(700 + 100 * int(id < {len(indicator_exprs)})) AS {CHEST}"
    people = spark.range(60).selectExpr("id AS row_id", chest_expr, *indicator_exprs)
    settings = ForestSettings(tree_count=3, use_bootstrap=False, max_training_rows=20)
    assert all(
        row.importance > 0
        for row in compute_feature_importance(people, settings).collect()
    )
