"""Pooling and normalisation of vector columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, size, var_pop

from nextpick.functions.vectors import (
    components,
    dice,
    multiply,
    total,
    wide_feature_positions,
)
from nextpick.operators.ordering import with_prefix_sums


def get_vector_dim(vectors: DataFrame, column: str) -> int:
    """Return the dimension of the vectors in ``column``, or 1 if the DataFrame is empty."""
    first_row = vectors.select(size(column)).first()
    return first_row[0] if first_row else 1


def with_history_mean(
    events: DataFrame,
    event_columns: Sequence[str],
    vector_col: str,
    dim: int,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``event_no`` and ``pooled``, the mean vector of the user's earlier events; drop each user's first event.

    ``event_columns`` lists the user column followed by the sort columns. Prefix sums make the cost linear
    in a user's event count, whereas materializing each history would make it quadratic.
    """
    user_col, *order_by = event_columns
    sum_exprs = {
        f"_sum{position}": value
        for position, value in enumerate(components(vector_col, dim))
    }
    prefix_sums = with_prefix_sums(
        events,
        [user_col],
        order_by,
        {"_n_earlier": lit(1), **sum_exprs},
        sample_from=sample_from,
    )
    means_sql = ", ".join(f"{name} / _n_earlier" for name in sum_exprs)
    return prefix_sums.filter("_n_earlier > 0").selectExpr(
        *events.columns,
        "int(_n_earlier + 1) AS event_no",
        f"array({means_sql}) AS pooled",
    )


def with_cross_features(
    df: DataFrame, history_col: str, candidate_col: str, dim: int
) -> DataFrame:
    """Add the cross features of two vector columns: ``elementwise``, ``wide``, ``dot`` and ``first_sum``."""
    elementwise = col("elementwise")
    return df.withColumn(
        "elementwise", multiply(col(history_col), col(candidate_col))
    ).withColumns(
        {
            "wide": array(
                *(elementwise[position] for position in wide_feature_positions(dim))
            ),
            "dot": total(elementwise),
            "first_sum": col(history_col)[0].cast("double") + col(candidate_col)[0],
        }
    )


def with_dice_activation(
    vectors: DataFrame, column: str, alpha: float, beta: float, epsilon: float
) -> DataFrame:
    """Add ``dice``, the Dice activation of each vector, using means and variances over the whole DataFrame."""
    values = components(column, get_vector_dim(vectors, column))
    statistics = vectors.agg(
        array(*map(avg, values)), array(*map(var_pop, values))
    ).first()
    means = [mean or 0.0 for mean in statistics[0]]
    stddevs = [
        ((variance or 0.0) + epsilon) ** 0.5 + epsilon for variance in statistics[1]
    ]
    return vectors.withColumn(
        "dice", dice(col(column), lit(means), lit(stddevs), alpha, beta)
    )
