"""Tests that the fitted logistic regressions reach the same loss as a reference Newton solver."""

import math
import re

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from nextpick.plans import ingest_sql, regression
from nextpick.sources.tables import table_path
from tests.support import (
    pairwise_auc,
    read_report,
    rows_of,
    run_sql,
    write_rows,
    write_text,
)


@pytest.fixture(scope="module")
def points(medium_dir):
    """Map each line ID to its label and dense features, with a leading 1 for the intercept."""
    dense_points = {}
    for line_id, label, n_features, indices, values in run_sql(
        medium_dir, ingest_sql.SPARSE_POINTS_INGEST
    )[1]:
        features = np.zeros(n_features)
        features[indices] = values
        dense_points[line_id] = label, np.r_[1, features]
    return dense_points


def min_log_loss(features, labels):
    x = np.array(features)
    one_hot = np.eye(max(labels) + 1)[labels]
    weights = np.zeros((one_hot.shape[1], x.shape[1]))
    for _ in range(15):
        p = np.exp(x @ weights.T)
        p /= p.sum(axis=1, keepdims=True)
        classes = range(one_hot.shape[1])
        hessian = np.block(
            [
                [(x.T * p[:, a] * ((a == b) - p[:, b])) @ x for b in classes]
                for a in classes
            ]
        )
        weights -= np.linalg.solve(
            hessian + 1e-6 * np.eye(weights.size), ((p - one_hot).T @ x).ravel()
        ).reshape(weights.shape)
    return -np.log(p[one_hot == 1]).mean()


def write_points(spark, data_dir, lines):
    write_rows(
        spark,
        data_dir,
        "file_lines",
        [(line_id, "points", line) for line_id, line in enumerate(lines)],
    )
    return str(data_dir)


def test_coefficients_and_objective_converge_to_minimum_loss(spark, medium_dir, points):
    labels = [int(label > 0) for label, _ in points.values()]
    x = np.array([features for _, features in points.values()])
    min_loss = min_log_loss(x, labels)
    indices, counts, weights = zip(
        *sorted(rows_of(regression.lr_coefficients(spark, medium_dir)))
    )
    assert (
        list(indices) == list(range(x.shape[1]))
        and counts[0] == len(x)
        and (counts >= (x != 0).sum(axis=0)).all()
    )
    assert np.logaddexp(
        0, x @ weights * (1 - 2 * np.array(labels))
    ).mean() == pytest.approx(min_loss, abs=1e-5)

    iterations, _, objectives = zip(
        *rows_of(regression.lr_objective_history(spark, medium_dir))
    )
    assert (
        list(iterations) == list(range(len(iterations)))
        and (np.diff(objectives) <= 0).all()
    )
    assert objectives[0] <= math.log(2) and objectives[-1] == pytest.approx(
        min_loss, abs=1e-5
    )


def test_binary_training_job(spark, medium_dir, points, tmp_path):
    rows = regression.train_binary_regression(
        spark, table_path(medium_dir, "file_lines"), str(tmp_path)
    ).collect()
    assert {row.line_id: row.label for row in rows} == {
        line: int(label > 0) for line, (label, _) in points.items()
    }
    assert all(row.prediction == (row.probability > row.threshold) for row in rows)
    lines, labels, _, scores, _, predictions = map(
        np.array, zip(*(row for row in rows if row.split == "train"))
    )
    loss = -np.log(np.where(labels == 1, scores, 1 - scores)).mean()
    assert loss == pytest.approx(
        min_log_loss([points[line][1] for line in lines], labels), abs=1e-5
    )

    def f1(predicted):
        return 2 * (predicted & labels).sum() / (predicted.sum() + labels.sum())

    assert f1(predictions) == max(f1(scores >= score) for score in scores)
    (run_dir,) = tmp_path.iterdir()
    report = read_report(run_dir)
    assert (
        re.fullmatch(r"\d{14}", run_dir.name)
        and len(report["first_coefficients"]) == 10
    )
    assert report["counts"]["train"] == len(lines) and report["counts"]["skipped"] > 0
    assert report["auc"]["train"] == pytest.approx(pairwise_auc(labels, scores))
    assert (
        LogisticRegressionModel.load(f"{run_dir}/model").getThreshold()
        == rows[0].threshold
    )


def test_multinomial_training_job(spark, medium_dir, points):
    rows = regression.lr_multinomial_train(spark, medium_dir).collect()
    assert len(rows) == len(points) and all(
        row.prediction == np.argmax(row.probabilities) for row in rows
    )
    train_rows = [row for row in rows if row.split == "train"]
    min_loss = min_log_loss(
        [points[row.line_id][1] for row in train_rows],
        [row.label for row in train_rows],
    )
    assert -np.log(
        [row.probabilities[row.label] for row in train_rows]
    ).mean() == pytest.approx(min_loss, abs=1e-4)


def test_sparse_labels_and_feature_indices_from_text_files(spark, tmp_path):
    path = write_text(
        tmp_path / "points.txt", ["7 999999999:1", "900000000 5:1", "3"] * 10
    )
    rows = regression.train_multinomial_regression(
        spark, path, f"{tmp_path}/models", input_format="text"
    ).collect()
    assert len(rows) == 30 and all(
        row.prediction == row.label and len(row.probabilities) == 3 for row in rows
    )
    assert np.shape(
        read_report(next((tmp_path / "models").iterdir()))["coefficients"]
    ) == (3, 2)


@pytest.mark.parametrize("label", [0, 2])
def test_single_class_input(spark, tmp_path, label):
    data_dir = write_points(
        spark, tmp_path, [f"{label} 2:{value} 800000000:1" for value in range(9)]
    )
    weights = sorted(rows_of(regression.lr_coefficients(spark, data_dir)))
    assert [row[:2] for row in weights] == [
        (0, 9),
        (2, 9),
        (800_000_000, 9),
    ] and np.isfinite(weights).all()
    assert {
        row.prediction for row in regression.lr_binary_train(spark, data_dir).collect()
    } == {int(label > 0)}
    assert {
        (*row.probabilities, row.prediction)
        for row in regression.lr_multinomial_train(spark, data_dir).collect()
    } == {(1, label)}


@pytest.mark.parametrize(
    "query",
    [
        regression.lr_coefficients,
        regression.lr_objective_history,
        regression.lr_binary_train,
        regression.lr_multinomial_train,
        regression.lr_score_new_points,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_outlier_feature_index_does_not_change_reported_coefficients(spark, tmp_path):
    def fit_coefficients(name, *extra_lines):
        lines = [
            f"{int(n % 7 + n % 3 > 3 or n % 11 == 0)} 3:{n % 7} 8:{n % 3}"
            for n in range(300)
        ]
        path = write_text(tmp_path / f"{name}.txt", [*lines, *extra_lines])
        regression.train_binary_regression(
            spark, path, f"{tmp_path}/{name}", input_format="text", train_share=1.0
        )
        return read_report(next((tmp_path / name).iterdir()))["first_coefficients"]

    baseline = fit_coefficients("usual")
    assert np.flatnonzero(baseline).tolist() == [2, 7]
    assert fit_coefficients("stray", "0 999999999:1") == pytest.approx(
        baseline, abs=0.01
    )


def test_saved_model_scores_new_points_in_separate_job(spark, tmp_path):
    labelled = [
        f"{int(n % 7 > 3 or n % 11 == 0) * 2} 3:{n % 7} 70000:{n % 2}"
        for n in range(200)
    ]
    data_dir = write_points(
        spark,
        tmp_path,
        [*labelled, "? 3:5 70000:1", "? 2:9 3:5 70000:1 80000:1", "?", "?? 3:1"],
    )
    rows = {
        row.line_id: row
        for row in regression.lr_score_new_points(spark, data_dir).collect()
    }
    assert sorted(rows) == list(range(203)) and [
        rows[n].label for n in (1, 5, 200)
    ] == [0, 1, None]
    assert (
        rows[5].probability
        == rows[200].probability
        == rows[201].probability
        > rows[202].probability
    )
    assert all(
        row.prediction == (row.probability > row.threshold) for row in rows.values()
    )
    with pytest.raises(FileNotFoundError, match="No trained model"):
        regression.score_points(
            spark,
            f"{tmp_path}/none",
            table_path(data_dir, "file_lines"),
            f"{tmp_path}/out",
        )
