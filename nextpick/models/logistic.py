"""Logistic regression on sparse feature vectors."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, sort_array, struct

from nextpick.models.errors import NoUsableRowsError
from nextpick.operators.blocks import repartition_for_fitting
from nextpick.operators.joins import salted_lookup_join, shuffle_join
from nextpick.operators.metrics import best_f1
from nextpick.operators.ordering import dense_index
from nextpick.session import run_concurrently
from nextpick.settings import Limit
from nextpick.sources.tables import create_local_df
from nextpick.sources.workspace import materialize

REGRESSION_ROWS_PER_TASK = 80_000
WEIGHTS_SCHEMA = "feature_index int, n_points bigint, weight double"
POSITIONS_SCHEMA = "feature int, position bigint"
# With a single class the optimal intercept is infinite; this finite cap gives the same probabilities.
_MAX_INTERCEPT = 40.0


@dataclass(frozen=True)
class SparsePoints:
    """Materialized points with a vector column ``features``.

    ``positions`` maps each ``feature`` (its input index minus one) to a dense ``position`` in the vector, so a
    very large index cannot inflate the model. The mapping is saved with the model, and results use input indices.
    """

    rows: DataFrame
    n_points: int
    width: int
    positions: DataFrame

    @classmethod
    def of(cls, points: DataFrame) -> "SparsePoints":
        """Build from materialized rows with ``line_id``, ``feature_indices`` and ``feature_values``."""
        distinct_features = points.select(
            explode("feature_indices").alias("feature")
        ).distinct()
        build_index = partial(dense_index, distinct_features, "feature", "position")
        n_points, positions = run_concurrently(
            points.sparkSession, points.count, build_index
        )
        if n_points == 0:
            raise NoUsableRowsError("There are no valid points to train on")
        width = max(1, positions.count())
        rows = repartition_for_fitting(
            with_features(points, positions, width), n_points, REGRESSION_ROWS_PER_TASK
        )
        return cls(to_ml_vectors(rows), n_points, width, positions)

    def __post_init__(self) -> None:
        if self.bytes_per_class > Limit.MODEL_BYTES.of(self.rows.sparkSession):
            raise ValueError(
                f"{self.width} coefficients are too many to broadcast; raise {Limit.MODEL_BYTES.key}"
            )

    @property
    def bytes_per_class(self) -> int:
        return 8 * self.width

    def weights(self, model: LogisticRegressionModel) -> DataFrame:
        """Return each 1-based ``feature_index`` (0 is the intercept), the ``n_points`` using it and its ``weight``."""
        spark = self.rows.sparkSession
        counts = (
            self.rows.select(explode("feature_indices").alias("feature"))
            .groupBy("feature")
            .count()
        )
        indexed = counts.join(self.positions, "feature")
        coefs = pa.table(
            {"position": np.arange(self.width), "weight": model.coefficients.toArray()}
        )
        features = indexed.join(spark.createDataFrame(coefs), "position").selectExpr(
            "feature + 1", "count", "weight"
        )
        intercept = [(0, self.n_points, clip_intercept(model.intercept))]
        return create_local_df(spark, intercept, WEIGHTS_SCHEMA).union(features)

    def first_weights(self, model: LogisticRegressionModel, count: int) -> list[float]:
        """Return the weights for input indices 1 to ``count``, with 0 for features absent from the data."""
        positions = dict(self.positions.filter(col("feature") < count).collect())
        weights = model.coefficients
        return [
            float(weights[positions[feature]]) if feature in positions else 0.0
            for feature in range(count)
        ]


def with_features(points: DataFrame, positions: DataFrame, width: int) -> DataFrame:
    """Replace ``feature_values`` with ``features``, a sparse vector struct. Features without a position count as 0."""
    exploded = points.selectExpr(
        "line_id",
        "inline(arrays_zip(feature_indices, feature_values)) AS (feature, value)",
    )
    entries = sort_array(collect_list(struct("position", "value"))).alias("entries")
    entries_by_point = (
        salted_lookup_join(exploded, positions, "feature")
        .groupBy("line_id")
        .agg(entries)
    )
    vector = expr(
        f"struct(0Y AS type, {width} AS size, CAST(coalesce(entries.position, array()) AS array<int>) AS indices, "
        "coalesce(entries.value, array()) AS values)"
    )
    joined = shuffle_join(points, entries_by_point, "line_id", "left")
    return joined.withColumn("features", vector).drop("entries", "feature_values")


def to_ml_vectors(df: DataFrame) -> DataFrame:
    """Materialize the ``features`` struct and read it back as a Spark ML vector, which SQL cannot construct."""
    return materialize(
        df, "points", read_as=df.drop("features").schema.add("features", VectorUDT())
    )


def clip_intercept(intercept: float) -> float:
    return min(max(intercept, -_MAX_INTERCEPT), _MAX_INTERCEPT)


def fit_regression(
    df: DataFrame,
    family: str,
    max_iterations: int = 500,
    reg_param: float = 0.0,
    l1_ratio: float = 0.0,
) -> LogisticRegressionModel:
    """Fit on ``features`` and ``label``, with a tolerance tight enough for the loss to converge to several decimals."""
    estimator = LogisticRegression(
        family=family,
        maxIter=max_iterations,
        regParam=reg_param,
        elasticNetParam=l1_ratio,
        tol=1e-8,
    )
    return estimator.fit(df.select("features", "label"))


def predict(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``probabilities``, an array with one value per class, and ``prediction``, the predicted class index."""
    probabilities = vector_to_array("probability").alias("probabilities")
    return model.transform(df).select(
        *df.columns, probabilities, expr("int(prediction) AS prediction")
    )


def find_best_threshold(scored: DataFrame) -> float:
    """Return the threshold that maximises F1 on these rows. A ``score`` must exceed it to count as positive."""
    min_positive_score = best_f1(scored, []).first().threshold
    # Spark compares log-odds, so the margin must be large enough to survive that conversion.
    return min_positive_score * (1 - 1e-12)
