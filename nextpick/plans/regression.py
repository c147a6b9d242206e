"""Binary and multinomial logistic regression on sparse labelled points."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, get, lit, when

from nextpick.functions.draws import random_split
from nextpick.models.errors import empty_if_no_usable_rows
from nextpick.models.logistic import (
    POSITIONS_SCHEMA,
    WEIGHTS_SCHEMA,
    SparsePoints,
    find_best_threshold,
    clip_intercept,
    fit_regression,
    predict,
    to_ml_vectors,
    with_features,
)
from nextpick.operators.blocks import collect_model_part
from nextpick.operators.metrics import auc, roc_points
from nextpick.plans.ingest import ingest_points
from nextpick.sources.parsers import valid_rows
from nextpick.sources.sinks import (
    find_latest_run,
    new_run_dir,
    write_report,
    write_table,
)
from nextpick.sources.tables import create_local_df, table_path
from nextpick.sources.workspace import frees_scratch, new_scratch_dir

TRAIN_FRACTION = 0.8
SEED = 1234
MAX_ITERATIONS = 500
_BINARY_LABEL = "int(label > 0)"
_HISTORY_SCHEMA = "iteration int, n_points bigint, objective double"


@frees_scratch
def train_binary_regression(
    spark: SparkSession,
    points_path: str,
    model_dir: str,
    max_iterations: int = MAX_ITERATIONS,
    penalty: float = 0.0,
    l1_share: float = 0.0,
    seed: int = SEED,
    input_format: str = "parquet",
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Train a binary logistic regression and return predictions from the saved model.

    Labels above 0 are the positive class, and the decision threshold maximizes F1 on the training set.
    Each run writes a timestamped directory under ``model_dir`` containing the ``model``, its
    ``feature_positions``, the parsed ``points``, the ``predictions``, the ``training_roc`` and a report.
    """
    run_dir = new_run_dir(spark, model_dir)
    points, counts = _split_points(
        spark, points_path, run_dir, train_share, seed, input_format
    )
    labelled_df = points.rows.withColumn("label", expr(_BINARY_LABEL))
    train_df = labelled_df.filter("split = 'train'")
    fitted = fit_regression(train_df, "binomial", max_iterations, penalty, l1_share)
    fitted.setThreshold(
        find_best_threshold(
            predict(fitted, train_df).selectExpr("label", "probabilities[1] AS score")
        )
    )
    fitted.save(f"{run_dir}/model")

    model = LogisticRegressionModel.load(f"{run_dir}/model")
    predictions = write_table(
        _predict_binary(model, labelled_df, "line_id", "label", "split"),
        run_dir,
        "predictions",
    )
    scored = predictions.withColumnRenamed("probability", "score")
    write_table(
        roc_points(scored.filter("split = 'train'"), []), run_dir, "training_roc"
    )
    write_report(
        spark,
        run_dir,
        counts=counts,
        first_coefficients=points.first_weights(model, 10),
        intercept=clip_intercept(model.intercept),
        objective_history=list(fitted.summary.objectiveHistory),
        auc={row.split: row.auc for row in auc(scored, ["split"]).collect()},
        threshold=model.getThreshold(),
    )
    return predictions


@frees_scratch
def score_points(
    spark: SparkSession,
    model_dir: str,
    points_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Score points with a saved binary model and its threshold, and write ``scored_points``.

    ``model_dir`` is either a run directory or its parent, in which case the latest run is used.
    Unlabelled points (label '?') are accepted. Features not seen in training are treated as 0.
    """
    run_dir = find_latest_run(spark, model_dir)
    model = LogisticRegressionModel.load(f"{run_dir}/model")
    if model.getFamily() != "binomial":
        raise ValueError(
            f"{run_dir} holds a multinomial model; scoring needs a binary one"
        )
    feature_positions = spark.read.schema(POSITIONS_SCHEMA).parquet(
        f"{run_dir}/feature_positions"
    )
    lines = ingest_points(
        spark, points_path, output_dir, input_format, allow_unlabelled=True
    )
    points = valid_rows(lines).withColumn("label", expr(_BINARY_LABEL))
    features_df = to_ml_vectors(
        with_features(points, feature_positions, model.numFeatures)
    )
    scored = write_table(
        _predict_binary(model, features_df, "line_id", "label"),
        output_dir,
        "scored_points",
    )
    counts = lines.selectExpr(
        "count_if(status = 'ok') AS scored", "count_if(status != 'ok') AS skipped"
    ).first()
    write_report(spark, output_dir, model=run_dir, counts=counts.asDict())
    return scored


def train_multinomial_regression(
    spark: SparkSession,
    points_path: str,
    model_dir: str,
    max_iterations: int = MAX_ITERATIONS,
    penalty: float = 0.0,
    l1_share: float = 0.0,
    seed: int = SEED,
    input_format: str = "parquet",
) -> DataFrame:
    """Train a multinomial logistic regression and return class probabilities, in ascending training label order.

    Each run writes a timestamped directory under ``model_dir`` containing the ``model`` and a report
    of its classes, intercepts and coefficient matrix, whose columns follow ``feature_indices``.
    """
    run_dir = new_run_dir(spark, model_dir)
    points, counts = _split_points(
        spark, points_path, run_dir, TRAIN_FRACTION, seed, input_format
    )
    train_df = points.rows.filter("split = 'train'")
    labels = collect_model_part(
        train_df.select("label").distinct(), points.bytes_per_class, "classes"
    )
    classes = sorted(labels["label"].to_pylist())
    indexed_df = train_df.withColumn(
        "label", array_position(lit(classes), col("label")) - 1
    )
    model = fit_regression(indexed_df, "multinomial", max_iterations, penalty, l1_share)
    model.save(f"{run_dir}/model")
    write_report(
        spark,
        run_dir,
        counts=counts,
        classes=classes,
        feature_indices=sorted(
            feature + 1 for feature in points.positions.toArrow()["feature"].to_pylist()
        ),
        coefficients=model.coefficientMatrix.toArray().tolist(),
        intercepts=[
            clip_intercept(intercept)
            for intercept in model.interceptVector.toArray().tolist()
        ],
    )
    predicted_label = get(lit(classes), col("prediction")).alias("prediction")
    return predict(model, points.rows).select(
        "line_id", "label", "split", "probabilities", predicted_label
    )


@empty_if_no_usable_rows(
    "line_id bigint, label int, split string, probability double, threshold double, prediction int"
)
def lr_binary_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a binary model and return each point's click probability and prediction at the F1-optimal threshold."""
    return train_binary_regression(
        spark,
        table_path(data_dir, "file_lines"),
        new_scratch_dir(spark, "binary-regression"),
    )


@empty_if_no_usable_rows(
    "line_id bigint, label int, split string, probabilities array<double>, prediction int"
)
def lr_multinomial_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multinomial model and return each point's class probabilities and predicted label."""
    return train_multinomial_regression(
        spark,
        table_path(data_dir, "file_lines"),
        new_scratch_dir(spark, "multinomial-regression"),
    )


@empty_if_no_usable_rows(
    "line_id bigint, label int, probability double, threshold double, prediction int"
)
def lr_score_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all labelled points, then score every point, labelled or not, in a separate job."""
    points_path = table_path(data_dir, "file_lines")
    model_dir = new_scratch_dir(spark, "saved-regression")
    train_binary_regression(spark, points_path, model_dir, train_share=1.0)
    return score_points(
        spark, model_dir, points_path, new_scratch_dir(spark, "scored-points")
    )


@empty_if_no_usable_rows(WEIGHTS_SCHEMA)
def lr_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a binary model fitted on all points; feature 0 is the intercept."""
    points, model = _fit_on_all_points(spark, data_dir)
    return points.weights(model)


@empty_if_no_usable_rows(_HISTORY_SCHEMA)
def lr_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean loss per iteration of a binary model fitted on all points."""
    points, model = _fit_on_all_points(spark, data_dir)
    objectives = model.summary.objectiveHistory
    rows = [
        (iteration, points.n_points, objective)
        for iteration, objective in enumerate(objectives)
    ]
    return create_local_df(spark, rows, _HISTORY_SCHEMA)


def _predict_binary(
    model: LogisticRegressionModel, df: DataFrame, *columns: str
) -> DataFrame:
    threshold_expr = f"{model.getThreshold()!r}D AS threshold"
    return predict(model, df).selectExpr(
        *columns, "probabilities[1] AS probability", threshold_expr, "prediction"
    )


def _split_points(
    spark: SparkSession,
    path: str,
    folder: str,
    train_share: float,
    seed: int,
    input_format: str,
) -> tuple[SparsePoints, dict]:
    """Ingest points and return them with a ``split`` column, along with the train, test and skipped line counts."""
    split = when(
        col("status") == "ok", random_split(train_share, seed, "line_id")
    ).otherwise("skipped")
    lines = ingest_points(spark, path, folder, input_format).withColumn("split", split)
    counts = lines.selectExpr(
        *(
            f"count_if(split = '{name}') AS {name}"
            for name in ("train", "test", "skipped")
        )
    ).first()
    if counts.test and not counts.train:
        raise ValueError(f"Too few points in {path}: none was drawn for training")
    points = SparsePoints.of(valid_rows(lines))
    write_table(points.positions, folder, "feature_positions")
    return points, counts.asDict()


def _fit_on_all_points(
    spark: SparkSession, data_dir: str
) -> tuple[SparsePoints, LogisticRegressionModel]:
    lines = ingest_points(
        spark, table_path(data_dir, "file_lines"), new_scratch_dir(spark, "points")
    )
    points = SparsePoints.of(valid_rows(lines).withColumn("label", expr(_BINARY_LABEL)))
    return points, fit_regression(points.rows, "binomial", MAX_ITERATIONS)
