from collections import Counter

import numpy as np
import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import expr, spark_partition_id

from nextpick.models.forest import Forest, Split
from nextpick.models.tree_lr import TreeLogisticClassifier, TreeLogisticModel
from nextpick.operators.blocks import repartition_for_fitting
from nextpick.plans import campaign_training
from nextpick.plans.campaign import FEATURES, filter_valid_calls
from nextpick.settings import Limit, get_parallelism
from nextpick.sources.sinks import write_csv
from nextpick.sources.tables import read_table, table_path
from nextpick.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    read_report,
    rows_of,
    run_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def bands(spark):
    """Return points whose label flips three times along the first feature, so they are not linearly separable."""
    rows = [(float(x // 30 % 2), Vectors.dense(x, x % 7, 1)) for x in range(120)]
    return spark.createDataFrame(rows, ["label", "features"]).coalesce(1).cache()


@pytest.fixture(scope="module")
def model(bands):
    return TreeLogisticClassifier(numTrees=4, maxBins=128).fit(bands)


def read_valid_labels(data_dir):
    calls = read_table_rows(data_dir, "campaign_calls")
    return [
        (row["call_id"], int(row["y"] == "yes"))
        for row in calls
        if row["y"] in ("yes", "no") and None not in row.values()
    ]


def test_parameters_have_defaults_and_can_be_set(spark):
    classifier = TreeLogisticClassifier()
    names = [
        "numTrees",
        "maxDepth",
        "maxBins",
        "stepSize",
        "maxIter",
        "regParam",
        "threshold",
        "combinedFeaturesCol",
    ]
    assert list(map(classifier.getOrDefault, names)) == [
        20,
        5,
        32,
        0.1,
        100,
        0.0,
        0.5,
        "gbt_generated_features",
    ]
    assert classifier.setParams(maxDepth=2, regParam=0.3).copy().getRegParam() == 0.3
    with pytest.raises(TypeError, match="Unknown parameter"):
        classifier.setParams(depth=2)


def test_threshold_and_thresholds_are_consistent(spark):
    assert TreeLogisticClassifier(
        thresholds=[0.4, 0.6], threshold=0.6
    ).getThreshold() == pytest.approx(0.6)
    assert TreeLogisticClassifier(threshold=0.25).getThresholds() == [0.75, 0.25]


@pytest.mark.parametrize(
    "params",
    [
        {"thresholds": [0.4, 0.6], "threshold": 0.5},
        {"thresholds": [0.2, 0.3, 0.5]},
        {"threshold": 2.0},
        {"numTrees": 0},
        {"stepSize": 0.0},
        {"maxDepth": -1},
        {"lossType": "hinge"},
        {"regParam": -1.0},
        {"elasticNetParam": 2.0},
    ],
    ids=str,
)
def test_invalid_parameters_are_rejected(bands, params):
    with pytest.raises(
        (ValueError, IllegalArgumentException), match=next(iter(params))
    ):
        TreeLogisticClassifier(**params).fit(bands)


def test_labels_must_be_binary(bands):
    with pytest.raises(ValueError, match="0 or 1"):
        TreeLogisticClassifier().fit(bands.selectExpr("2 * label AS label", "features"))


def test_transform_adds_output_columns_and_predicts_nonlinear_labels(bands, model):
    predictions = model.transform(bands)
    assert predictions.columns[2:] == [
        "gbt_generated_features",
        "rawPrediction",
        "probability",
        "prediction",
    ]
    assert predictions.filter("label != prediction").isEmpty()
    assert model.evaluate(bands).areaUnderROC == pytest.approx(1)
    assert (
        model.transform(bands, {model.threshold: 1.0})
        .filter("prediction = 1")
        .isEmpty()
    )
    assert model.predict(Vectors.dense(45, 3, 1)) == 1


def test_grid_search_with_custom_column_names(bands):
    classifier = TreeLogisticClassifier(
        featuresCol="x", labelCol="y", rawPredictionCol="margin", numTrees=1
    )
    tuner = TrainValidationSplit(
        estimator=classifier,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(classifier.maxDepth, [0, 4])
        .build(),
        evaluator=BinaryClassificationEvaluator(
            labelCol="y", rawPredictionCol="margin"
        ),
        seed=1,
    )
    assert tuner.fit(bands.toDF("y", "x")).bestModel.getOrDefault("maxDepth") == 4


def test_rules_match_leaf_indicator_features(bands, model):
    rules = model.rules(["a", "b", "c"])
    assert len(rules) == sum(model.leafCounts)
    assert [weight for weight, _ in rules] == list(
        model.regression.coefficients.toArray()[3:]
    )
    rows = model.transform(bands).collect()
    features_df = bands.sparkSession.createDataFrame(
        [row.features.tolist() for row in rows], ["a", "b", "c"]
    )
    for row, indicators in zip(
        rows,
        rows_of(
            features_df.selectExpr(
                *(f"double({rule}) AS r{n}" for n, (_, rule) in enumerate(rules))
            )
        ),
    ):
        assert row.gbt_generated_features.toArray().tolist() == [
            *row.features,
            *indicators,
        ]
        assert sum(indicators) == 4
    assert model.combinedVector(rows[50].features) == rows[50].gbt_generated_features


def test_summary_and_save_load_round_trip(bands, model, tmp_path):
    assert len(model.summary.trees) == 4 and model.summary.treeWeights == [
        1.0,
        0.1,
        0.1,
        0.1,
    ]
    assert model.summary.objectiveHistory[-1] < model.summary.objectiveHistory[0]
    model.save(f"{tmp_path}/model")
    loaded = TreeLogisticModel.load(f"{tmp_path}/model")
    assert (
        not loaded.hasSummary
        and loaded.getOrDefault("maxBins") == 128
        and loaded.rules() == model.rules()
    )
    assert loaded.transform(bands).collect() == model.transform(bands).collect()
    TreeLogisticClassifier(numTrees=7).save(f"{tmp_path}/estimator")
    assert (
        TreeLogisticClassifier.load(f"{tmp_path}/estimator").getOrDefault("numTrees")
        == 7
    )


def test_leaf_assignment_handles_special_characters_nulls_and_single_leaf_tree(spark):
    jobs = ["it's", "back\\slash", "${x}", ""]
    forest = Forest(
        {
            0: {
                1: Split("job", values=jobs),
                2: Split("age", 30.0),
                3: 0.1,
                4: 0.2,
                5: 0.3,
            },
            1: {1: 0.4},
        }
    )
    df = spark.createDataFrame(
        [(job, 30) for job in jobs] + [("", None), (None, 1), ("its", 1)],
        "job string, age int",
    )
    assert rows_of(df.select(forest.slots())) == [([0, 3],)] * 4 + [
        ([1, 3],),
        ([2, 3],),
        ([2, 3],),
    ]
    assert (forest.leaves[3].sql(), forest.leaves[3].words()) == ("true", "")


def test_categorical_features_are_indexed_independently(spark, small_dir, tmp_path):
    calls = filter_valid_calls(read_table(spark, small_dir, "campaign_calls"))
    campaign_training.CallEncoder.fit(calls).transform(calls).write.parquet(
        f"{tmp_path}/encoded"
    )
    encoded_df = spark.read.parquet(f"{tmp_path}/encoded")
    rows = calls.collect()
    for feature in encoded_df.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]:
        counts = Counter(row[feature["name"].removesuffix("_index")] for row in rows)
        assert feature["vals"][:-1] == sorted(
            counts, key=lambda value: (-counts[value], value)
        )


def test_high_cardinality_features_are_rejected(spark, small_dir, set_limits):
    set_limits({Limit.BROADCAST_BYTES: 10 << 10})
    with pytest.raises(ValueError, match="too many distinct values"):
        campaign_training.CallEncoder.fit(
            filter_valid_calls(read_table(spark, small_dir, "campaign_calls"))
        )


def test_only_small_or_poorly_partitioned_input_is_repartitioned_for_fitting(spark):
    n_cores = get_parallelism(spark)
    one_file_df, many_files_df = (
        materialize(spark.range(0, 1000, 1, n_files), "rows")
        for n_files in (1, n_cores)
    )
    assert repartition_for_fitting(many_files_df, 1000, 1) is many_files_df
    for df, min_rows_per_task, n_tasks in (
        (one_file_df, 1, n_cores),
        (many_files_df, 2000, 1),
    ):
        repartitioned_df = repartition_for_fitting(df, 1000, min_rows_per_task)
        assert (
            repartitioned_df.select(spark_partition_id()).distinct().count() == n_tasks
        )


def test_training_job_from_csv(spark, medium_dir, tmp_path):
    calls = read_table(spark, medium_dir, "campaign_calls")
    write_csv(calls, str(tmp_path), "csv", ";")
    predictions = campaign_training.train_call_model(
        spark, f"{tmp_path}/csv", f"{tmp_path}/models", input_format="csv"
    )
    assert_same_rows(
        predictions.select("call_id", "label"), read_valid_labels(medium_dir)
    )
    assert predictions.filter("prediction != int(probability > 0.5)").isEmpty()
    labels, scores, aucs = zip(
        *rows_of(
            predictions.filter("split = 'test'").select(
                "label", "probability", "test_auc"
            )
        )
    )
    assert aucs[0] == pytest.approx(pairwise_auc(labels, scores)) and aucs[0] >= 0.75

    (run_dir,) = (tmp_path / "models").iterdir()
    assert (
        sum(read_report(run_dir)["unusable_calls"].values())
        == calls.count() - predictions.count()
    )
    unseen_job_df = (
        filter_valid_calls(calls)
        .limit(1)
        .selectExpr("* EXCEPT (job)", "'astronaut' AS job")
    )
    assert (
        0
        < campaign_training.predict_calls(
            PipelineModel.load(f"{run_dir}/model"), unseen_job_df
        )
        .first()
        .probability
        < 1
    )


def test_trained_rules_are_sql_predicates_that_partition_the_calls(spark, odd_dir):
    leaves = campaign_training.tree_lr_trained_rules(spark, odd_dir).collect()
    count_exprs = ", ".join(
        f"[count(*) FILTER ({leaf.rule}), count(*) FILTER (y = 'yes' AND {leaf.rule})]"
        for leaf in leaves
    )
    valid_filter = " AND ".join(
        ["y IN ('yes', 'no')", *(f"{name} IS NOT NULL" for name in FEATURES)]
    )
    _, (expected,) = run_sql(
        odd_dir, f"SELECT {count_exprs} FROM campaign_calls WHERE {valid_filter}"
    )
    assert [[leaf.n_calls, leaf.n_yes] for leaf in leaves] == list(expected)
    assert np.isfinite([leaf.weight for leaf in leaves]).all()
    for tree_no in range(20):
        tree_leaves = [leaf for leaf in leaves if leaf.tree_no == tree_no]
        assert sorted(leaf.leaf_no for leaf in tree_leaves) == list(
            range(len(tree_leaves))
        )
        assert sum(leaf.n_calls for leaf in tree_leaves) == len(
            read_valid_labels(odd_dir)
        )


def test_sample_weights_balance_classes(spark, medium_dir):
    _, labels, weights, scores, predictions = map(
        np.array, zip(*rows_of(campaign_training.tree_lr_weighted(spark, medium_dir)))
    )
    assert (
        weights[labels == 1].sum()
        == pytest.approx(len(labels) / 2)
        == weights[labels == 0].sum()
    )
    assert np.average(scores, weights=weights) == pytest.approx(0.5, abs=0.02)
    assert (predictions == (scores > 0.6)).all() and pairwise_auc(labels, scores) > 0.8


def test_model_selection_saves_best_model(spark, odd_dir, tmp_path):
    rows = campaign_training.select_call_model(
        spark, table_path(odd_dir, "campaign_calls"), str(tmp_path), [1, 3]
    ).collect()
    trials = Counter(
        (row.n_trees, row.penalised, row.test_auc, row.is_best) for row in rows
    )
    assert list(trials.values()) == [len(read_valid_labels(odd_dir))] * 4
    assert len({(row.call_id, row.split) for row in rows}) == len(rows) / 4
    for n_trees, penalised, auc, _ in trials:
        test_rows = [
            (row.label, row.probability)
            for row in rows
            if (*row[:2], row.split) == (n_trees, penalised, "test")
        ]
        assert auc == pytest.approx(pairwise_auc(*zip(*test_rows)))
    ((n_trees, penalised, auc, _),) = (trial for trial in trials if trial[3])
    assert auc == max(trial[2] for trial in trials)
    saved_model = PipelineModel.load(f"{next(tmp_path.iterdir())}/model").stages[-1]
    assert (len(saved_model.leafCounts), saved_model.getRegParam() > 0) == (
        n_trees,
        penalised,
    )


def test_single_class_input(spark, small_dir, tmp_path):
    negatives_df = read_table(spark, small_dir, "campaign_calls").filter("y = 'no'")
    negatives_df.write.parquet(table_path(tmp_path, "campaign_calls"))
    predictions = campaign_training.tree_lr_campaign(spark, str(tmp_path))
    assert set(
        rows_of(predictions.select("probability", "prediction", "test_auc"))
    ) == {(0.0, 0, None)}
    leaves = campaign_training.tree_lr_trained_rules(spark, str(tmp_path))
    assert set(rows_of(leaves.select("weight", "n_yes"))) == {(0.0, 0)}
    assert leaves.filter("tree_no = 0").first().rule == "true"


@pytest.mark.parametrize(
    "query",
    [
        campaign_training.tree_lr_campaign,
        campaign_training.tree_lr_model_selection,
        campaign_training.tree_lr_trained_rules,
        campaign_training.tree_lr_weighted,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_parameters_have_getters_and_chainable_setters(spark):
    classifier = (
        TreeLogisticClassifier()
        .setGBTMaxIter(7)
        .setLRMaxIter(30)
        .setMaxDepth(3)
        .setFeaturesCol("x")
    )
    assert (
        classifier.getNumTrees(),
        classifier.getMaxIter(),
        classifier.getMaxDepth(),
    ) == (7, 30, 3)
    assert classifier.setThresholds([0.1, 0.9]).setThreshold(0.3).getThresholds() == [
        0.7,
        0.3,
    ]
    for param, value in classifier.extractParamMap().items():
        accessor_suffix = param.name[0].upper() + param.name[1:]
        configured = getattr(TreeLogisticClassifier(), f"set{accessor_suffix}")(value)
        assert (
            configured.isSet(param.name)
            and getattr(configured, f"get{accessor_suffix}")() == value
        )


def test_saved_model_scores_new_calls_in_separate_job(spark, small_dir, tmp_path):
    model_dir = f"{tmp_path}/models"
    calls = read_table(spark, small_dir, "campaign_calls")
    with pytest.raises(FileNotFoundError, match="No trained model"):
        campaign_training.score_new_calls(
            spark, model_dir, table_path(small_dir, "campaign_calls"), f"{tmp_path}/out"
        )
    options = {"n_trees": 2, "max_depth": 3, "max_bins": 40}
    predictions = campaign_training.train_call_model(
        spark, table_path(small_dir, "campaign_calls"), model_dir, **options
    )
    (run_dir,) = (tmp_path / "models").iterdir()
    assert (
        PipelineModel.load(f"{run_dir}/model").stages[-1].getMaxBins()
        == read_report(run_dir)["max_bins"]
        == 40
    )

    train_scores = dict(
        rows_of(predictions.filter("split = 'train'").select("call_id", "probability"))
    )
    unseen_job_id, null_age_id, *unchanged_ids = sorted(train_scores)
    job = expr(f"if(call_id = {unseen_job_id}, 'new', job)")
    age = expr(f"if(call_id = {null_age_id}, NULL, age)")
    calls.drop("y").withColumns({"job": job, "age": age}).write.parquet(
        f"{tmp_path}/new"
    )
    scored_df = campaign_training.score_new_calls(
        spark, model_dir, f"{tmp_path}/new", f"{tmp_path}/out"
    )
    rows = {row.call_id: row for row in scored_df.collect()}
    assert len(rows) == calls.count()
    assert rows[unseen_job_id][1:] == (None, "unknown_category", None, None, None)
    assert rows[null_age_id][1:] == (None, "missing_feature", None, None, None)
    assert all(
        rows[call].probability == train_scores[call] and len(rows[call].leaves) == 2
        for call in unchanged_ids
    )


def test_no_calls_are_scored_without_training_labels(spark, small_dir, tmp_path):
    calls = read_table(spark, small_dir, "campaign_calls")
    calls.drop("y").write.parquet(table_path(tmp_path, "campaign_calls"))
    scored_df = campaign_training.tree_lr_score_new_calls(spark, str(tmp_path))
    assert (
        scored_df.filter("status != 'ok' AND probability IS NULL").count()
        == calls.count()
    )
