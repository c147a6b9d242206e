"""Binary classification metrics. Inputs have ``label`` (0 or 1) and ``score``; results are grouped by ``keys``.

The ranking metrics first aggregate to one row per distinct score, then compute cumulative counts with
``with_prefix_sums``, so they tolerate any amount of skew towards one model or user.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from nextpick.functions.numbers import rounded_sort_key
from nextpick.operators.ordering import with_prefix_sums


def has_valid_label_and_score() -> Column:
    """Return a never-null predicate for logged rows with a binary label and a score between 0 and 1."""
    return expr(
        "label IS NOT NULL AND score IS NOT NULL AND label IN (0, 1) AND score BETWEEN 0 AND 1"
    )


def confusion_by_threshold(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return confusion counts with each distinct score as ``threshold``, numbered from the highest by ``point_no``.

    ``pos`` and ``neg`` count the rows with exactly that score, ``tp`` and ``fp`` count those with at
    least that score, and ``n_pos`` and ``n_neg`` are the class totals.
    """
    negated_df = scored_df.select(*keys, "label", (-col("score")).alias("descending"))
    histogram_df = negated_df.groupBy(*keys, "descending").agg(
        expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg")
    )
    pos, neg = col("pos"), col("neg")
    prefix_sums = {"points_above": lit(1), "pos_above": pos, "neg_above": neg}
    cumulative_df = with_prefix_sums(
        histogram_df,
        keys,
        ["descending"],
        prefix_sums,
        {"n_pos": pos, "n_neg": neg},
        sample_from=negated_df,
    )
    return cumulative_df.selectExpr(
        *keys,
        "points_above + 1 AS point_no",
        "0D - descending AS threshold",
        "pos",
        "neg",
        "pos_above + pos AS tp",
        "neg_above + neg AS fp",
        "n_pos",
        "n_neg",
    )


def roc_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full ROC curve. A rate is null if its class is absent."""
    return confusion_by_threshold(scored_df, keys).selectExpr(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, n_pos) AS tpr",
        "try_divide(fp, n_neg) AS fpr",
    )


def f1_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the confusion counts with ``precision_value``, ``recall_value`` and ``f1`` at every threshold."""
    return confusion_by_threshold(scored_df, keys).selectExpr(
        "*",
        "tp / (tp + fp) AS precision_value",
        "try_divide(tp, n_pos) AS recall_value",
        "2 * tp / (tp + fp + n_pos) AS f1",
    )


def best_f1(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes F1, with its confusion counts. Ties go to the highest threshold."""
    best_point = expr(
        "max(struct(f1, threshold, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn)) AS best"
    )
    best_df = f1_points(scored_df, keys).groupBy(*keys).agg(best_point)
    return best_df.select(
        *keys, *(f"best.{name}" for name in ("threshold", "f1", "tp", "fp", "fn", "tn"))
    )


def auc(
    scored_df: DataFrame, keys: Sequence[str], tie_credit: float = 0.5
) -> DataFrame:
    """Return ``n_pos``, ``n_neg`` and ``auc``, the fraction of positive-negative pairs ranked correctly.

    ``auc`` is null if either class is absent.
    """
    concordant_pairs = expr(f"sum(neg * (tp - pos + {tie_credit}D * pos))")
    auc_expr = try_divide(concordant_pairs, expr("double(n_pos) * n_neg")).alias("auc")
    return (
        confusion_by_threshold(scored_df, keys)
        .groupBy(*keys, "n_pos", "n_neg")
        .agg(auc_expr)
    )


def overall_auc(scored_df: DataFrame) -> float | None:
    """Return the AUC over all rows, or None if either class is absent."""
    row = auc(scored_df, []).first()
    return row and row.auc


def approximate_auc(
    scored_df: DataFrame, keys: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Approximate ``auc`` to within ``max_error`` in a single pass that shuffles only quantile sketches.

    Each class is summarized by evenly spaced quantiles of its scores. The quantile error is in rank
    rather than value, so the bound holds however tightly the scores are clustered.
    """
    n_quantiles = round(2 / max_error)
    levels = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    quantiles_df = scored_df.groupBy(*keys, "label").agg(
        count("*").alias("n_rows"),
        expr(
            f"percentile_approx(score, array({levels}), {4 * n_quantiles}) AS quantiles"
        ),
    )
    points_df = quantiles_df.select(
        *keys, "label", "n_rows", explode("quantiles").alias("score")
    )
    score_window = Window.partitionBy(*keys).orderBy("score")
    mid_rank = (rank().over(score_window) + count("*").over(score_window)) / 2
    grouped = points_df.withColumn("mid_rank", mid_rank).groupBy(*keys)
    summary_df = grouped.agg(
        expr("max(if(label = 1, n_rows, 0)) AS n_pos"),
        expr("max(if(label = 0, n_rows, 0)) AS n_neg"),
        expr("avg(mid_rank) FILTER (WHERE label = 1) AS positive_rank"),
    )
    estimate = (col("positive_rank") - (n_quantiles + 1) / 2) / n_quantiles
    return summary_df.select(
        *keys, "n_pos", "n_neg", when(col("n_neg") > 0, estimate).alias("auc")
    )


def gauc(scored_df: DataFrame, keys: Sequence[str], user_col: str) -> DataFrame:
    """Return ``gauc``, the mean per-user AUC over the ``n_users`` with both labels. Tied scores get no credit."""
    user_auc_df = auc(
        scored_df.filter(col(user_col).isNotNull()), [*keys, user_col], tie_credit=0.0
    ).filter("auc IS NOT NULL")
    return user_auc_df.groupBy(*keys).agg(
        count("*").alias("n_users"), avg("auc").alias("gauc")
    )


def top1_accuracy(
    scored_df: DataFrame, keys: Sequence[str], user_col: str, item_col: str
) -> DataFrame:
    """Return ``n_hits`` and ``accuracy`` of each user's top-scored item, over the ``n_users`` who clicked."""
    valid_df = scored_df.filter(col(user_col).isNotNull() & col(item_col).isNotNull())
    top_label = F.min(struct((-col("score")).alias("descending"), item_col, "label"))[
        "label"
    ]
    users_df = (
        valid_df.groupBy(*keys, user_col)
        .agg(top_label.alias("hit"), F.max("label").alias("clicked"))
        .filter("clicked = 1")
    )
    return users_df.groupBy(*keys).agg(
        count("*").alias("n_users"),
        F.sum("hit").alias("n_hits"),
        avg("hit").alias("accuracy"),
    )


def mark_improvements(
    curve_df: DataFrame, keys: Sequence[str], step_col: str, metric_col: str
) -> DataFrame:
    """Add ``improved`` for steps that beat the previous best (initially zero), and ``is_best`` for the last of them."""
    step_window = Window.partitionBy(*keys).orderBy(step_col)
    value = rounded_sort_key(col(metric_col), 9)
    previous_best = coalesce(
        F.max(value).over(step_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    best_step = F.max(when(col("improved"), col(step_col))).over(
        Window.partitionBy(*keys)
    )
    return curve_df.withColumn("improved", value > previous_best).withColumn(
        "is_best", best_step.eqNullSafe(col(step_col))
    )
