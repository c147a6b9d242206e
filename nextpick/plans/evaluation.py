"""Evaluation metrics for click models, computed from logged scores. A *checkpoint* is a (model, step) pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, desc, expr, when

from nextpick.functions.numbers import log_loss
from nextpick.operators import metrics
from nextpick.operators.ordering import top_per_group
from nextpick.sources.tables import read_table

CHECKPOINT_KEYS = ["model", "step"]
TOP_N = 20
# Sentinel for checkpoints with only one class, where AUC is undefined.
SINGLE_LABEL_AUC = -0.5


def auc_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per checkpoint; tied scores count as 0.5."""
    return metrics.auc(_read_valid_scores(spark, data_dir), CHECKPOINT_KEYS).fillna(
        SINGLE_LABEL_AUC, ["auc"]
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC per checkpoint to within 0.002, without sorting the score log."""
    return metrics.approximate_auc(
        _read_valid_scores(spark, data_dir), CHECKPOINT_KEYS
    ).fillna(SINGLE_LABEL_AUC, ["auc"])


def gauc_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group AUC (GAUC) per checkpoint: how often a reviewer's clicked product outscores an unclicked one."""
    return metrics.gauc(
        _read_valid_scores(spark, data_dir), CHECKPOINT_KEYS, "reviewer_id"
    ).withColumnRenamed("n_users", "n_reviewers")


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GAUC by model and step, flagging each improvement and each model's best checkpoint."""
    return metrics.mark_improvements(
        gauc_by_checkpoint(spark, data_dir).drop("n_reviewers"),
        ["model"],
        "step",
        "gauc",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per checkpoint, with one point per distinct score."""
    return metrics.roc_points(_read_valid_scores(spark, data_dir), CHECKPOINT_KEYS)


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per checkpoint and threshold."""
    curve_points = metrics.f1_points(
        _read_valid_scores(spark, data_dir), CHECKPOINT_KEYS
    )
    return curve_points.select(
        *CHECKPOINT_KEYS,
        "point_no",
        "threshold",
        "precision_value",
        "recall_value",
        "f1"
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each checkpoint, with its confusion matrix counts."""
    return metrics.best_f1(_read_valid_scores(spark, data_dir), CHECKPOINT_KEYS)


def argmax_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1 accuracy per checkpoint: how often a reviewer clicked their highest-scored product."""
    accuracy = metrics.top1_accuracy(
        _read_valid_scores(spark, data_dir), CHECKPOINT_KEYS, "reviewer_id", "asin"
    )
    return accuracy.withColumnRenamed("n_users", "n_reviewers")


def log_loss_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss per checkpoint, with counts of valid and skipped rows."""
    is_valid = metrics.has_valid_label_and_score()
    return (
        read_table(spark, data_dir, "eval_scores")
        .groupBy(CHECKPOINT_KEYS)
        .agg(
            count_if(is_valid).alias("n_rows"),
            count_if(~is_valid).alias("n_skipped"),
            avg(when(is_valid, log_loss(col("label"), col("score")))).alias("log_loss"),
        )
    )


def rank_scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products per checkpoint and reviewer, deduplicated to each product's latest score."""
    group_keys = [*CHECKPOINT_KEYS, "reviewer_id"]
    valid_scores = read_table(spark, data_dir, "eval_scores").filter(
        "reviewer_id IS NOT NULL AND asin IS NOT NULL AND score BETWEEN 0 AND 1"
    )
    latest_scores = valid_scores.groupBy(*group_keys, "asin").agg(
        expr("max(struct(scored_at, score)).score AS score")
    )
    return top_per_group(
        latest_scores, group_keys, [desc("score"), "asin"], TOP_N
    ).select(*group_keys, "rank_no", "asin", "score")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_scores").filter(
        metrics.has_valid_label_and_score()
    )
