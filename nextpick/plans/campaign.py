"""Sales call ingestion, feature encoding, and scoring with the saved tree ensemble + logistic regression model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from nextpick.functions.numbers import (
    absolute,
    code_unit_product,
    sigmoid,
    wrapping_power,
)
from nextpick.models.forest import Forest
from nextpick.models.stored import load_nets, net_to_columns
from nextpick.operators.categories import assemble_features, build_frequency_index
from nextpick.sources.sinks import write_by_status, write_csv, write_table
from nextpick.sources.tables import read_input, read_model_table, read_table, table_path
from nextpick.sources.workspace import new_scratch_dir

# Feature columns, in feature vector order.
FEATURES = [
    "age",
    "job",
    "marital",
    "education",
    "in_default",
    "balance",
    "housing",
    "loan",
    "contact",
    "call_day",
    "call_month",
    "duration",
    "campaign",
    "pdays",
    "previous",
    "poutcome",
]
NUMERIC_FEATURES = [
    "age",
    "balance",
    "call_day",
    "duration",
    "campaign",
    "pdays",
    "previous",
]
CATEGORICAL_FEATURES = [name for name in FEATURES if name not in NUMERIC_FEATURES]


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add ``label``, ``n_missing`` and ``status`` ('bad_label', 'missing_feature' or 'ok')."""
    n_missing_sql = " + ".join(f"int({name} IS NULL)" for name in FEATURES)
    labelled = calls.selectExpr(
        "*",
        "CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label",
        f"{n_missing_sql} AS n_missing",
    )
    return labelled.withColumn(
        "status",
        expr(
            "CASE WHEN label IS NULL THEN 'bad_label' WHEN n_missing > 0 THEN 'missing_feature' ELSE 'ok' END"
        ),
    )


def filter_valid_calls(calls: DataFrame) -> DataFrame:
    return (
        validate_calls(calls)
        .filter("status = 'ok'")
        .select("call_id", "label", *FEATURES)
    )


def ingest_calls(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    strict: bool = False,
    input_format: str = "csv",
) -> DataFrame:
    """Load semicolon-delimited CSV into ``calls``, quarantining invalid rows; if ``strict``, fail on a bad label."""
    calls = validate_calls(read_input(spark, csv_path, "campaign_calls", input_format))
    if strict and (invalid_row := calls.filter("status = 'bad_label'").first()):
        raise ValueError(
            f"Call {invalid_row.call_id} has the label {invalid_row.y!r}; only 'yes' and 'no' are allowed"
        )
    return write_by_status(calls, output_dir, "calls")


def score_calls(
    spark: SparkSession,
    model_dir: str,
    calls_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Score calls with the saved trees and regression weights, and write ``scored_calls``.

    The whole model is evaluated as a single SQL projection.
    """
    forest = Forest.from_table(read_model_table(spark, model_dir, "tree_nodes"))
    net = load_nets(read_model_table(spark, model_dir, "net_layers"), ["campaign"])[
        "campaign"
    ]
    margin = (
        forest.total_weight()
        + net_to_columns(net, [col(name) for name in NUMERIC_FEATURES])[0]
    )
    margins = read_input(spark, calls_path, "campaign_calls", input_format).select(
        "call_id", margin.alias("margin")
    )
    scored = margins.withColumns(
        {"probability": sigmoid(col("margin")), "prediction": expr("int(margin > 0)")}
    )
    return write_table(scored, output_dir, "scored_calls")


def campaign_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the calls through semicolon-delimited CSV and return them with their validation status."""
    scratch_dir = new_scratch_dir(spark, "calls")
    write_csv(_read_calls(spark, data_dir), scratch_dir, "csv", separator=";")
    ingested = ingest_calls(
        spark, f"{scratch_dir}/csv", scratch_dir, input_format="multiline-csv"
    )
    return ingested.select("call_id", "job", "y", "label", "n_missing", "status")


def category_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the calls' string columns by frequency."""
    return build_frequency_index(
        _read_calls(spark, data_dir), [*CATEGORICAL_FEATURES, "y"]
    )


def campaign_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid call's label and a feature vector of its numeric values and category indices."""
    calls = filter_valid_calls(_read_calls(spark, data_dir))
    return assemble_features(calls, FEATURES, CATEGORICAL_FEATURES).select(
        "call_id", "label", "features"
    )


def tree_leaf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each call as a sparse one-hot vector of the leaves it reaches in the saved trees."""
    forest = Forest.from_table(read_table(spark, data_dir, "tree_nodes"))
    return _read_calls(spark, data_dir).select(
        "call_id",
        lit(len(forest.leaves)).alias("n_slots"),
        forest.slots().alias("slots"),
    )


def tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved leaf's decision rule and weight, with its total and positive call counts."""
    forest = Forest.from_table(read_table(spark, data_dir, "tree_nodes"))
    rules = [(leaf.weight, leaf.words()) for leaf in forest.leaves]
    return build_leaf_report(
        forest, _read_calls(spark, data_dir), col("y") == "yes", rules
    )


def tree_lr_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's margin, probability and prediction from the saved tree + logistic regression model."""
    return score_calls(
        spark,
        data_dir,
        table_path(data_dir, "campaign_calls"),
        new_scratch_dir(spark, "scored-calls"),
    )


def scalar_helpers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute balance, an integer power and a product of character codes for each call."""
    return _read_calls(spark, data_dir).select(
        "call_id",
        absolute(col("balance")).alias("abs_balance"),
        wrapping_power(col("campaign"), col("previous")).alias("campaign_power"),
        code_unit_product(col("job")).alias("job_product"),
    )


def build_leaf_report(
    forest: Forest,
    calls: DataFrame,
    is_positive: Column,
    rules: list[tuple[float, str]],
) -> DataFrame:
    leaf_stats = forest.explain(calls, is_positive, rules)
    return leaf_stats.selectExpr(
        "tree_no",
        "leaf_no",
        "slot",
        "rule",
        "weight",
        "n_rows AS n_calls",
        "n_positive AS n_yes",
    )


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_calls")
