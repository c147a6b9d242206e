"""Expressions on vectors stored as numeric arrays. Results are in double precision."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    expr,
    get,
    lit,
    transform,
    when,
    zip_with,
)

from nextpick.functions.numbers import sigmoid


def components(vector_col: str, dim: int) -> list[Column]:
    """Return one column per dimension. Aggregates over these support map-side combining and code generation."""
    return [expr(f"double({vector_col}[{index}])") for index in range(dim)]


def mean_vector(vector_col: str, dim: int) -> Column:
    """Aggregate vectors into their elementwise mean."""
    return array(*(avg(value) for value in components(vector_col, dim)))


def sum_vector(vector_col: str, weight: Column | None = None) -> Column:
    """Aggregate vectors into their elementwise sum, optionally weighted. Uses one expression for any dimension."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(vector_col)), weight))


def multiply(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x.cast("double") * y)


def total(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def is_nonzero(vector: Column) -> Column:
    """Check whether the vector has a nonzero element, which cosine similarity requires."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def wide_feature_positions(dim: int) -> list[int]:
    """Return the indices (first, last, middle) whose products feed a wide-and-deep model's linear term."""
    return [0, dim - 1, dim // 2]


def prelu(vector: Column, alpha: float) -> Column:
    """Apply parametric ReLU: keep positive values and scale the rest by ``alpha``."""
    return transform(
        vector.cast("array<double>"), lambda x: when(x > 0, x).otherwise(alpha * x)
    )


def dice(
    vector: Column, means: Column, stddevs: Column, alpha: float, beta: float
) -> Column:
    """Apply the Dice activation, a smooth rectifier that adapts to each dimension's mean and standard deviation."""

    def activate(x: Column, index: Column) -> Column:
        gate = sigmoid(beta * (x - get(means, index)) / get(stddevs, index))
        return x * (alpha + (1 - alpha) * gate)

    return transform(vector.cast("array<double>"), activate)
