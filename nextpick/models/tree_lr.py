"""Spark ML estimator that uses gradient-boosted tree leaves as features for logistic regression (GBDT + LR).

Based on He et al., "Practical Lessons from Predicting Clicks on Ads at Facebook" (2014).
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    LogisticRegressionSummary,
    LogisticRegressionTrainingSummary,
)
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, Vector
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from nextpick.models.forest import Forest
from nextpick.models.logistic import REGRESSION_ROWS_PER_TASK
from nextpick.operators.blocks import repartition_for_fitting
from nextpick.session import parallel_map, run_concurrently
from nextpick.sources.workspace import materialize

# Defaults for the params forwarded to the GBT and logistic regression stages.
TREE_DEFAULTS = {
    "numTrees": 20,
    "stepSize": 0.1,
    "maxDepth": 5,
    "maxBins": 32,
    "minInstancesPerNode": 1,
    "minInfoGain": 0.0,
    "subsamplingRate": 1.0,
    "lossType": "logistic",
    "checkpointInterval": 10,
    "cacheNodeIds": False,
    "maxMemoryInMB": 256,
    "seed": 1234,
}
REGRESSION_DEFAULTS = {
    "maxIter": 100,
    "regParam": 0.0,
    "elasticNetParam": 0.0,
    "tol": 1e-6,
    "fitIntercept": True,
    "standardization": True,
    "family": "auto",
    "aggregationDepth": 2,
}
_OUTPUT_COLUMNS = ("predictionCol", "probabilityCol", "rawPredictionCol")
# Both stages have an iteration limit, so each limit also gets a stage-prefixed alias.
_ITERATION_PARAM_ALIASES = {"GBTMaxIter": "numTrees", "LRMaxIter": "maxIter"}
_THRESHOLD_TOLERANCE = 1e-5


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


def _with_accessors(owner: type[Params]) -> type[Params]:
    """Add a Spark ML-style getter and chainable setter, such as ``setMaxDepth``, for every param of the class."""

    def make_accessors(name: str) -> dict[str, Callable]:
        return {
            "get": lambda self: self.getOrDefault(name),
            "set": lambda self, value: self._set(**{name: value}),
        }

    param_names = [
        name for name in dir(owner) if isinstance(getattr(owner, name), Param)
    ]
    for suffix, name in (
        {name[0].upper() + name[1:]: name for name in param_names}
        | _ITERATION_PARAM_ALIASES
    ).items():
        for prefix, accessor in make_accessors(name).items():
            if not hasattr(owner, prefix + suffix):
                setattr(owner, prefix + suffix, accessor)
    return owner


@_with_accessors
class _TreeLogisticParams(
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasWeightCol,
    shared.HasPredictionCol,
    shared.HasProbabilityCol,
    shared.HasRawPredictionCol,
    shared.HasStepSize,
    shared.HasCheckpointInterval,
    shared.HasSeed,
    shared.HasMaxIter,
    shared.HasRegParam,
    shared.HasElasticNetParam,
    shared.HasTol,
    shared.HasFitIntercept,
    shared.HasStandardization,
    shared.HasAggregationDepth,
    shared.HasThreshold,
    shared.HasThresholds,
):
    numTrees = _make_param("numTrees", "number of boosted trees", TypeConverters.toInt)
    maxDepth = _make_param(
        "maxDepth", "most tests from a tree's root to a leaf", TypeConverters.toInt
    )
    maxBins = _make_param(
        "maxBins",
        "bins per number; at least the categories of any feature",
        TypeConverters.toInt,
    )
    minInstancesPerNode = _make_param(
        "minInstancesPerNode",
        "fewest rows on each side of a split",
        TypeConverters.toInt,
    )
    minInfoGain = _make_param(
        "minInfoGain", "least gain that justifies a split", TypeConverters.toFloat
    )
    subsamplingRate = _make_param(
        "subsamplingRate",
        "share of the rows that each tree learns from",
        TypeConverters.toFloat,
    )
    lossType = _make_param(
        "lossType", "boosting loss; only 'logistic'", TypeConverters.toString
    )
    cacheNodeIds = _make_param(
        "cacheNodeIds",
        "whether to cache each row's node while a tree grows",
        TypeConverters.toBoolean,
    )
    maxMemoryInMB = _make_param(
        "maxMemoryInMB", "memory for the trees' histograms", TypeConverters.toInt
    )
    family = _make_param(
        "family",
        "regression family: 'auto', 'binomial' or 'multinomial'",
        TypeConverters.toString,
    )
    combinedFeaturesCol = _make_param(
        "combinedFeaturesCol",
        "output column: the features, then one indicator per leaf",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            **TREE_DEFAULTS,
            **REGRESSION_DEFAULTS,
            combinedFeaturesCol="gbt_generated_features",
        )

    def setParams(self, **params: Any):
        """Set params by name, raising ``TypeError`` for unknown names."""
        unknown = [name for name in params if not self.hasParam(name)]
        if unknown:
            raise TypeError(f"Unknown parameter {', '.join(unknown)}")
        return self._set(**params)

    def setThreshold(self, value: float):
        """Set ``threshold`` and clear ``thresholds``."""
        self.clear(self.thresholds)
        return self._set(threshold=value)

    def setThresholds(self, value: list[float]):
        """Set ``thresholds`` and clear ``threshold``."""
        self.clear(self.threshold)
        return self._set(thresholds=value)

    def getThreshold(self) -> float:
        """Return the probability above which a row is classified as positive.

        If ``thresholds`` is set, the value is derived from it and must match any explicitly set ``threshold``.
        """
        threshold = self.getOrDefault(self.threshold)
        if not 0 <= threshold <= 1:
            raise ValueError(f"threshold must lie from 0 to 1, got {threshold}")
        if not self.isSet(self.thresholds):
            return threshold
        thresholds = self.getOrDefault(self.thresholds)
        if len(thresholds) != 2 or min(thresholds) < 0 or max(thresholds) == 0:
            raise ValueError(
                f"thresholds must be two non-negative numbers, not both 0, got {thresholds}"
            )
        implied = thresholds[1] / sum(thresholds)
        if (
            self.isSet(self.threshold)
            and abs(threshold - implied) >= _THRESHOLD_TOLERANCE
        ):
            raise ValueError(
                f"threshold {threshold} contradicts thresholds {thresholds}, which imply {implied}"
            )
        return implied

    def getThresholds(self) -> list[float]:
        threshold = self.getThreshold()
        return (
            self.getOrDefault(self.thresholds)
            if self.isSet(self.thresholds)
            else [1 - threshold, threshold]
        )

    def _settings(self, param_names) -> dict[str, Any]:
        return {name: self.getOrDefault(name) for name in param_names}


@dataclass(frozen=True)
class TreeLogisticSummary:
    """Training summary. ``regression.predictions`` contains the training rows with their combined features."""

    trees: list[DecisionTreeRegressionModel]
    treeWeights: list[float]
    regression: LogisticRegressionTrainingSummary

    @property
    def objectiveHistory(self) -> list[float]:
        return list(self.regression.objectiveHistory)


class TreeLogisticClassifier(
    Estimator, _TreeLogisticParams, DefaultParamsReadable, DefaultParamsWritable
):
    """GBDT + LR binary classifier. ``maxIter``, regularization and ``weightCol`` apply only to the regression."""

    def __init__(self, **params: Any):
        super().__init__()
        self.setParams(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, "TreeLogisticModel"]]:
        """Fit one model per param map in parallel, reusing trees across maps that differ only in regression params."""
        spark = dataset.sparkSession
        estimators = [self.copy(params) for params in paramMaps]
        for estimator in estimators:
            estimator._validate()
        tree_estimators = {
            repr(estimator._tree_settings()): estimator for estimator in estimators
        }
        fitted_trees = dict(
            zip(
                tree_estimators,
                parallel_map(
                    spark,
                    lambda est: est._grow_trees(dataset),
                    tree_estimators.values(),
                ),
            )
        )

        def fit_regression(estimator: TreeLogisticClassifier) -> TreeLogisticModel:
            return estimator._fit_regression(
                dataset, *fitted_trees[repr(estimator._tree_settings())]
            )

        return enumerate(parallel_map(spark, fit_regression, estimators))

    def _fit(self, dataset: DataFrame) -> "TreeLogisticModel":
        self._validate()
        return self._fit_regression(dataset, *self._grow_trees(dataset))

    def _tree_settings(self) -> dict[str, Any]:
        settings = self._settings([*TREE_DEFAULTS, "featuresCol", "labelCol"])
        return {
            "maxIter" if name == "numTrees" else name: value
            for name, value in settings.items()
        }

    def _regression(self) -> LogisticRegression:
        weight_params = (
            ["weightCol"] if self.isSet(self.weightCol) and self.getWeightCol() else []
        )
        settings = self._settings(
            [*REGRESSION_DEFAULTS, *_OUTPUT_COLUMNS, "labelCol", *weight_params]
        )
        return LogisticRegression(
            **settings,
            featuresCol=self.getOrDefault(self.combinedFeaturesCol),
            threshold=self.getThreshold(),
        )

    def _validate(self) -> None:
        """Fail fast on invalid params. Copying an estimator triggers Spark ML's own param validation."""
        if self.getOrDefault(self.numTrees) < 1:
            raise ValueError("numTrees must be at least 1")
        GBTClassifier(**self._tree_settings()).copy()
        self._regression().copy()

    def _grow_trees(self, dataset: DataFrame) -> tuple[GBTClassificationModel, int]:
        """Fit the GBT stage and return the model and the training row count."""
        n_rows, n_binary = dataset.agg(
            count("*"), count_if(col(self.getLabelCol()).isin(0, 1))
        ).first()
        if n_rows == 0 or n_binary < n_rows:
            raise ValueError(
                f"Training needs rows whose labels are all 0 or 1; {n_binary} of {n_rows} are"
            )
        return GBTClassifier(**self._tree_settings()).fit(dataset), n_rows

    def _fit_regression(
        self, dataset: DataFrame, trees: GBTClassificationModel, n_rows: int
    ) -> "TreeLogisticModel":
        model = self._copyValues(TreeLogisticModel(trees))
        combined = repartition_for_fitting(
            model.combineFeatures(dataset), n_rows, REGRESSION_ROWS_PER_TASK
        )
        # Spark ML scans its input several times, so materialize it to avoid recomputing the leaf features.
        model.regression = self._regression().fit(materialize(combined, "combined"))
        return model


class TreeLogisticModel(Model, _TreeLogisticParams, MLReadable, MLWritable):
    """Fitted model. ``transform`` adds the combined features, raw prediction, probability and prediction columns."""

    def __init__(
        self,
        trees: GBTClassificationModel | None = None,
        regression: LogisticRegressionModel | None = None,
    ):
        super().__init__()
        self.trees, self.regression = trees, regression
        self.leafCounts = (
            [(tree.numNodes + 1) // 2 for tree in trees.trees] if trees else []
        )

    @property
    def hasSummary(self) -> bool:
        return self.regression.hasSummary

    @property
    def summary(self) -> TreeLogisticSummary:
        """Return the training summary. Not available on a model loaded from storage."""
        return TreeLogisticSummary(
            self.trees.trees, list(self.trees.treeWeights), self.regression.summary
        )

    def withLeaves(self, dataset: DataFrame, leaf_col: str) -> DataFrame:
        """Add an array column with the row's leaf index in each tree (zero-based, left to right)."""
        trees = (
            self.trees.copy().setFeaturesCol(self.getFeaturesCol()).setLeafCol(leaf_col)
        )
        with_leaves = (
            trees.setPredictionCol("")
            .setProbabilityCol("")
            .setRawPredictionCol("_margin")
            .transform(dataset)
        )
        return with_leaves.drop("_margin").withColumn(
            leaf_col, vector_to_array(leaf_col).cast("array<int>")
        )

    def combineFeatures(self, dataset: DataFrame) -> DataFrame:
        """Add a sparse vector of the input features followed by each tree's one-hot encoded leaf index."""
        # Treat leaves as CountVectorizer terms so that each row builds a single vector instead of one per tree.
        leaf_ids_sql = ", ".join(
            f"string(_leaves[{i}] + {offset})"
            for i, offset in enumerate(self._offsets())
        )
        with_leaves = self.withLeaves(dataset, "_leaves").withColumn(
            "_slots", expr(f"array({leaf_ids_sql})")
        )
        vocabulary = [str(leaf_id) for leaf_id in range(sum(self.leafCounts))]
        encoded = CountVectorizerModel.from_vocabulary(
            vocabulary, "_slots", "_indicators"
        ).transform(with_leaves)
        assembler = VectorAssembler(
            inputCols=[self.getFeaturesCol(), "_indicators"],
            outputCol=self.getOrDefault(self.combinedFeaturesCol),
        )
        return assembler.transform(encoded).drop("_leaves", "_slots", "_indicators")

    def combinedVector(self, features: Vector) -> SparseVector:
        """Apply the ``combineFeatures`` encoding to a single feature vector."""
        leaves = self.trees.predictLeaf(features)
        indicator_indices = [
            len(features) + offset + int(leaf)
            for offset, leaf in zip(self._offsets(), leaves)
        ]
        entries = dict(enumerate(features.toArray())) | dict.fromkeys(
            indicator_indices, 1.0
        )
        return SparseVector(len(features) + sum(self.leafCounts), entries)

    def predict(self, features: Vector) -> float:
        return self._tuned_regression().predict(self.combinedVector(features))

    def evaluate(self, dataset: DataFrame) -> LogisticRegressionSummary:
        return self._tuned_regression().evaluate(self.combineFeatures(dataset))

    def forest(
        self,
        feature_names: Sequence[str] | None = None,
        category_labels: Mapping[str, Sequence[str]] | None = None,
    ) -> Forest:
        names = feature_names or [f"feature_{i}" for i in range(self.trees.numFeatures)]
        return Forest.from_model(self.trees, names, category_labels or {})

    def rules(
        self,
        feature_names: Sequence[str] | None = None,
        category_labels: Mapping[str, Sequence[str]] | None = None,
    ) -> list[tuple[float, str]]:
        """Return the regression coefficient and SQL predicate of each leaf.

        ``feature_names`` is in vector order, and ``category_labels`` lists the values of each categorical feature.
        """
        coefficients = self.regression.coefficientMatrix.toArray()
        weights = (
            coefficients[0]
            if len(coefficients) == 1
            else coefficients[1] - coefficients[0]
        )[self.trees.numFeatures :]
        return [
            (float(weight), leaf.sql())
            for weight, leaf in zip(
                weights, self.forest(feature_names, category_labels).leaves
            )
        ]

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._tuned_regression().transform(self.combineFeatures(dataset))

    def _tuned_regression(self) -> LogisticRegressionModel:
        """Return a copy of the regression model with this model's current threshold and column names."""
        settings = self._settings(_OUTPUT_COLUMNS)
        settings |= {
            "threshold": self.getThreshold(),
            "featuresCol": self.getOrDefault(self.combinedFeaturesCol),
        }
        return self.regression.copy(
            {self.regression.getParam(name): value for name, value in settings.items()}
        )

    def _offsets(self) -> list[int]:
        return [sum(self.leafCounts[:i]) for i in range(len(self.leafCounts))]


class _ModelWriter(MLWriter):
    def __init__(self, model: TreeLogisticModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        run_concurrently(
            self.sparkSession,
            lambda: self.model.trees.save(f"{path}/trees"),
            lambda: self.model.regression.save(f"{path}/regression"),
        )
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)


class _ModelReader(MLReader):
    def load(self, path: str) -> TreeLogisticModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees, regression = run_concurrently(
            self.sparkSession,
            lambda: GBTClassificationModel.load(f"{path}/trees"),
            lambda: LogisticRegressionModel.load(f"{path}/regression"),
        )
        model = TreeLogisticModel(trees, regression)
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
