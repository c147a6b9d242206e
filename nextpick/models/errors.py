"""Error handling for inputs with no usable training rows."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from nextpick.sources.tables import create_local_df

Query = Callable[[SparkSession, str], DataFrame]


class NoUsableRowsError(ValueError):
    """Raised when a job cannot fit a model because its input has no usable rows."""


def empty_if_no_usable_rows(schema: str) -> Callable[[Query], Query]:
    """Decorate a model-based query to return an empty DataFrame with ``schema`` on ``NoUsableRowsError``."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoUsableRowsError:
                return create_local_df(spark, [], schema)

        return wrapper

    return decorator
