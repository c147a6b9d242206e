"""Train and apply a sales call conversion model: gradient-boosted trees followed by logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, expr, lit, when

from nextpick.functions.draws import random_split
from nextpick.models.errors import NoUsableRowsError, empty_if_no_usable_rows
from nextpick.models.tree_lr import (
    TREE_DEFAULTS,
    TreeLogisticClassifier,
    TreeLogisticModel,
)
from nextpick.operators.blocks import repartition_for_fitting
from nextpick.operators.categories import fit_indexer
from nextpick.operators.metrics import overall_auc
from nextpick.plans.campaign import (
    FEATURES,
    CATEGORICAL_FEATURES,
    build_leaf_report,
    filter_valid_calls,
    validate_calls,
)
from nextpick.session import parallel_map, run_concurrently
from nextpick.sources.sinks import (
    find_latest_run,
    log,
    new_run_dir,
    write_report,
    write_table,
)
from nextpick.sources.tables import read_input, read_table, table_path
from nextpick.sources.workspace import frees_scratch, new_scratch_dir, materialize

TRAIN_FRACTION = 0.8
SEED = 1234
ELASTIC_NET_PARAMS = {"regParam": 0.01, "elasticNetParam": 0.5}
CLASS_THRESHOLDS = [0.4, 0.6]
_TREE_ROWS_PER_TASK = 15_000


@dataclass(frozen=True)
class CallEncoder:
    """Encodes raw calls as feature vectors; categories unseen during fitting share one extra index."""

    labels: dict[str, list[str]]
    stages: list

    @classmethod
    def fit(cls, calls: DataFrame) -> "CallEncoder":
        index_cols = {name: f"{name}_index" for name in CATEGORICAL_FEATURES}
        indexer = fit_indexer(calls, index_cols)
        labels = dict(zip(CATEGORICAL_FEATURES, map(list, indexer.labelsArray)))
        if not all(labels.values()):
            raise NoUsableRowsError("There are no usable calls to train on")
        assembler = VectorAssembler(
            inputCols=[index_cols.get(name, name) for name in FEATURES],
            outputCol="features",
        )
        return cls(labels, [indexer, assembler])

    def transform(self, calls: DataFrame) -> DataFrame:
        return PipelineModel(self.stages).transform(calls)

    def classifier(
        self, max_bins: int | None = None, **params
    ) -> TreeLogisticClassifier:
        """Build a classifier for these features. ``max_bins`` defaults to 32, or more if the categories require it."""
        required_bins = max(len(values) + 1 for values in self.labels.values())
        if (
            max_bins is None
            and (max_bins := max(TREE_DEFAULTS["maxBins"], required_bins))
            > TREE_DEFAULTS["maxBins"]
        ):
            log.warning(
                "A text feature has so many values that all features get %d bins",
                max_bins,
            )
        if max_bins < required_bins:
            raise ValueError(
                f"max_bins must be at least {required_bins} for these categories, got {max_bins}"
            )
        return TreeLogisticClassifier(maxBins=max_bins, **params)

    def followed_by(self, model: TreeLogisticModel) -> PipelineModel:
        """Combine the encoding stages and the fitted model into one pipeline."""
        return PipelineModel([*self.stages, model])


def predict_calls(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Score the calls, replacing their feature columns with ``probability`` and ``prediction``."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(calls).select(
        *calls.drop(*FEATURES).columns,
        probability,
        expr("int(prediction) AS prediction"),
    )


@frees_scratch
def train_call_model(
    spark: SparkSession,
    calls_path: str,
    model_dir: str,
    n_trees: int = 10,
    max_depth: int = 5,
    step_size: float = 0.1,
    max_iterations: int = 100,
    penalty: float = ELASTIC_NET_PARAMS["regParam"],
    l1_share: float = ELASTIC_NET_PARAMS["elasticNetParam"],
    seed: int = SEED,
    input_format: str = "parquet",
    max_bins: int | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Fit a model on the training split, save it, and score all valid calls with the reloaded model.

    Each run writes the ``model``, ``predictions``, ``unusable_calls`` and a training report to a
    timestamped directory under ``model_dir``.
    """
    calls = read_input(spark, calls_path, "campaign_calls", input_format)
    run_dir = new_run_dir(spark, model_dir)
    valid_calls = _split_calls(calls, seed, train_share)
    train_calls = valid_calls.filter("split = 'train'")
    encoder = CallEncoder.fit(train_calls)
    classifier = encoder.classifier(
        max_bins,
        numTrees=n_trees,
        maxDepth=max_depth,
        stepSize=step_size,
        maxIter=max_iterations,
        regParam=penalty,
        elasticNetParam=l1_share,
        seed=seed,
    )
    model, invalid_counts = run_concurrently(
        spark,
        lambda: classifier.fit(encoder.transform(train_calls)),
        lambda: _count_by_status(
            write_table(
                validate_calls(calls).filter("status != 'ok'"),
                run_dir,
                "unusable_calls",
            )
        ),
    )
    encoder.followed_by(model).save(f"{run_dir}/model")

    predictions = write_table(
        predict_calls(PipelineModel.load(f"{run_dir}/model"), valid_calls),
        run_dir,
        "predictions",
    )
    test_auc = _compute_test_auc(predictions)
    summary = model.summary
    write_report(
        spark,
        run_dir,
        test_auc=test_auc,
        unusable_calls=invalid_counts,
        max_bins=model.getMaxBins(),
        leaves_per_tree=model.leafCounts,
        tree_weights=summary.treeWeights,
        loss_history=summary.objectiveHistory,
    )
    return predictions.withColumn("test_auc", lit(test_auc).cast("double"))


def score_new_calls(
    spark: SparkSession,
    model_dir: str,
    calls_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Score calls with a saved model and write ``scored_calls``; labels are optional.

    ``model_dir`` is either a run directory or its parent, in which case the latest run is used. Calls with
    a null feature or a category unseen during training are not scored, and ``status`` records the reason.
    """
    run_dir = find_latest_run(spark, model_dir)
    pipeline = PipelineModel.load(f"{run_dir}/model")
    indexer, _, model = pipeline.stages
    known_categories = zip(CATEGORICAL_FEATURES, indexer.labelsArray)
    is_known = reduce(
        and_,
        (
            array_contains(lit(list(values)), col(name))
            for name, values in known_categories
        ),
    )
    status = (
        when(col("n_missing") > 0, "missing_feature")
        .when(is_known, "ok")
        .otherwise("unknown_category")
    )
    calls = validate_calls(
        read_input(spark, calls_path, "campaign_calls", input_format)
    ).withColumn("status", status)

    predictions = model.withLeaves(
        pipeline.transform(calls.filter("status = 'ok'")), "leaves"
    ).select(
        "call_id",
        "label",
        "status",
        "leaves",
        vector_to_array("probability")[1].alias("probability"),
        expr("int(prediction) AS prediction"),
    )
    invalid_calls = calls.filter("status != 'ok'").select("call_id", "label", "status")
    scored = write_table(
        predictions.unionByName(invalid_calls, allowMissingColumns=True),
        output_dir,
        "scored_calls",
    )
    labelled = scored.filter("status = 'ok' AND label IS NOT NULL").withColumnRenamed(
        "probability", "score"
    )
    write_report(
        spark,
        output_dir,
        model=run_dir,
        calls=_count_by_status(scored),
        auc=overall_auc(labelled),
    )
    return scored


def select_call_model(
    spark: SparkSession,
    calls_path: str,
    model_dir: str,
    tree_counts: Sequence[int] = (10, 20),
    seed: int = SEED,
    input_format: str = "parquet",
) -> DataFrame:
    """Grid search tree counts with and without regularisation on one split, and save the model with the best test AUC.

    Returns the predicted probability for every configuration and valid call.
    """
    valid_calls = _split_calls(
        read_input(spark, calls_path, "campaign_calls", input_format), seed
    )
    train_calls = valid_calls.filter("split = 'train'")
    encoder = CallEncoder.fit(train_calls)
    classifier = encoder.classifier(seed=seed)
    configs = [
        {"numTrees": n_trees, **penalty}
        for n_trees, penalty in product(tree_counts, (ELASTIC_NET_PARAMS, {}))
    ]
    param_grid = [
        {classifier.getParam(name): value for name, value in config.items()}
        for config in configs
    ]
    models = [
        encoder.followed_by(model)
        for model in classifier.fit(encoder.transform(train_calls), param_grid)
    ]

    predictions = parallel_map(
        spark,
        lambda model: materialize(predict_calls(model, valid_calls), "predictions"),
        models,
    )
    aucs = parallel_map(spark, _compute_test_auc, predictions)
    best_idx = max(range(len(configs)), key=lambda i: aucs[i] or 0)
    run_dir = new_run_dir(spark, model_dir)
    models[best_idx].save(f"{run_dir}/model")
    trials = [{**config, "test_auc": auc} for config, auc in zip(configs, aucs)]
    write_report(
        spark,
        run_dir,
        best=configs[best_idx],
        max_bins=classifier.getMaxBins(),
        trials=trials,
    )

    def build_trial_results(trial_idx: int) -> DataFrame:
        return predictions[trial_idx].select(
            lit(configs[trial_idx]["numTrees"]).alias("n_trees"),
            lit("regParam" in configs[trial_idx]).alias("penalised"),
            "call_id",
            "label",
            "split",
            "probability",
            lit(aucs[trial_idx]).cast("double").alias("test_auc"),
            lit(trial_idx == best_idx).alias("is_best"),
        )

    return reduce(DataFrame.union, map(build_trial_results, range(len(configs))))


@empty_if_no_usable_rows(
    "call_id bigint, label int, split string, probability double, prediction int, test_auc double"
)
def tree_lr_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid call's predicted conversion probability, along with the model's test AUC."""
    return train_call_model(
        spark,
        table_path(data_dir, "campaign_calls"),
        new_scratch_dir(spark, "call-model"),
    )


def tree_lr_score_new_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all valid calls, then run the scoring job on every call, labelled or not."""
    calls_path = table_path(data_dir, "campaign_calls")
    model_dir = new_scratch_dir(spark, "saved-call-model")
    try:
        train_call_model(spark, calls_path, model_dir, train_share=1.0)
    except NoUsableRowsError:
        return validate_calls(read_table(spark, data_dir, "campaign_calls")).selectExpr(
            "call_id",
            "label",
            "if(n_missing > 0, 'missing_feature', 'unknown_category') AS status",
            "CAST(NULL AS array<int>) AS leaves",
            "double(NULL) AS probability",
            "int(NULL) AS prediction",
        )
    return score_new_calls(
        spark, model_dir, calls_path, new_scratch_dir(spark, "scored-calls")
    )


@empty_if_no_usable_rows(
    "n_trees int, penalised boolean, call_id bigint, label int, split string, probability double, "
    "test_auc double, is_best boolean"
)
def tree_lr_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for four hyperparameter configurations, flagging the best one."""
    return select_call_model(
        spark,
        table_path(data_dir, "campaign_calls"),
        new_scratch_dir(spark, "call-models"),
    )


@empty_if_no_usable_rows(
    "tree_no int, leaf_no int, rule string, weight double, n_calls bigint, n_yes bigint"
)
def tree_lr_trained_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with default parameters and return each leaf's SQL rule, weight and call counts."""
    calls = _stage_valid_calls(read_table(spark, data_dir, "campaign_calls"))
    encoder = CallEncoder.fit(calls)
    model = encoder.classifier().fit(encoder.transform(calls))
    forest = model.forest(FEATURES, encoder.labels)
    rules = model.rules(FEATURES, encoder.labels)
    return build_leaf_report(forest, calls, col("label") == 1, rules).drop("slot")


@empty_if_no_usable_rows(
    "call_id bigint, label int, weight double, probability double, prediction int"
)
def tree_lr_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a model whose logistic regression uses balanced class weights."""
    calls = _stage_valid_calls(read_table(spark, data_dir, "campaign_calls"))
    n_calls, n_positive = calls.selectExpr("count(*)", "count_if(label = 1)").first()
    weighted = calls.withColumn(
        "weight",
        expr(f"{n_calls} / (2D * if(label = 1, {n_positive}, {n_calls - n_positive}))"),
    )
    encoder = CallEncoder.fit(calls)
    classifier = encoder.classifier(
        numTrees=10,
        weightCol="weight",
        thresholds=CLASS_THRESHOLDS,
        **ELASTIC_NET_PARAMS,
    )
    return predict_calls(
        encoder.followed_by(classifier.fit(encoder.transform(weighted))), weighted
    )


def _stage_valid_calls(calls: DataFrame) -> DataFrame:
    return materialize(
        repartition_for_fitting(
            filter_valid_calls(calls), calls.count(), _TREE_ROWS_PER_TASK
        ),
        "calls",
    )


def _count_by_status(calls: DataFrame) -> dict[str, int]:
    return dict(calls.groupBy("status").count().collect())


def _split_calls(
    calls: DataFrame, seed: int, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    return _stage_valid_calls(calls).withColumn(
        "split", random_split(train_share, seed, "call_id")
    )


def _compute_test_auc(predictions: DataFrame) -> float | None:
    return overall_auc(
        predictions.filter("split = 'test'").withColumnRenamed("probability", "score")
    )
