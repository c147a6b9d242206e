import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import udf

from nextpick.models.tree_lr import TreeLogisticClassifier, TreeLogisticModel


@pytest.fixture(scope="module")
def points(spark):
    rows = [(float(x // 10 % 2), Vectors.dense(x, x % 7)) for x in range(40)]
    return spark.createDataFrame(rows, ["label", "features"]).coalesce(1).cache()


def test_regression_fit_computes_leaf_features_once_per_row(spark, points):
    classifier = TreeLogisticClassifier(numTrees=2, maxDepth=2, maxIter=2)
    n_reads = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(label):
        n_reads.add(1)
        return label

    classifier._fit_regression(
        points.withColumn("label", count_reads("label")),
        *classifier._grow_trees(points)
    )
    assert n_reads.value == 40


def test_vector_udf_count_is_independent_of_tree_count(points, capsys):
    def count_udf_calls(n_trees):
        trees, _ = TreeLogisticClassifier(numTrees=n_trees, maxDepth=1)._grow_trees(
            points
        )
        model = TreeLogisticModel(trees)
        combined_df = model.combineFeatures(points)
        for features, vector in combined_df.select(
            "features", model.getCombinedFeaturesCol()
        ).collect():
            assert (
                vector.toArray().tolist()
                == model.combinedVector(features).toArray().tolist()
            )
        combined_df.explain()
        return capsys.readouterr().out.count("UDF(")

    assert count_udf_calls(2) == count_udf_calls(4)
