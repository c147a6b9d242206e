"""Frequency-ordered indexing of categorical string columns."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, lit

from nextpick.operators.blocks import collect_if_small
from nextpick.operators.joins import salted_lookup_join
from nextpick.operators.ordering import with_prefix_sums
from nextpick.settings import Limit
from nextpick.sources.workspace import materialize

# Estimated size per label, including the copies held by the query plan and its tasks.
_LABEL_BYTES = 1024


def build_frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``category``, ``n_rows`` and ``category_idx`` for each column's categories.

    The most frequent category has index 0, and ties are broken by ascending string value.
    """
    values_df = df.unpivot([], list(columns), "column_name", "category").filter(
        "category IS NOT NULL"
    )
    counts_df = materialize(
        values_df.groupBy("column_name", "category").agg(count("*").alias("n_rows")),
        "categories",
    )
    ranked_df = with_prefix_sums(
        counts_df.withColumn("rarity", -col("n_rows")),
        ["column_name"],
        ["rarity", "category"],
        {"place": lit(1)},
    )
    return ranked_df.selectExpr(
        "column_name", "category", "n_rows", "int(place) AS category_idx"
    )


def collect_index_labels(
    index_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]] | None:
    """Collect each column's categories in index order. Return None if there are too many for a plan or a model."""
    collected = collect_if_small(index_df, _LABEL_BYTES)
    if collected is None:
        return None
    labels = {column: [] for column in columns}
    for row in collected.sort_by("category_idx").to_pylist():
        labels[row["column_name"]].append(row["category"])
    return labels


def fit_indexer(df: DataFrame, output_cols: Mapping[str, str]) -> StringIndexerModel:
    """Fit a frequency-ordered ``StringIndexer``, with ``output_cols`` mapping each input column to its output.

    Unseen values share one index. The model holds all categories, so their cardinality is checked first.
    """
    n_categories = (
        df.unpivot([], list(output_cols), "column_name", "category").distinct().count()
    )
    if n_categories * _LABEL_BYTES > Limit.BROADCAST_BYTES.of(df.sparkSession):
        raise ValueError(
            f"The text features have too many distinct values for one model: {n_categories}"
        )
    return StringIndexer(
        inputCols=list(output_cols),
        outputCols=list(output_cols.values()),
        handleInvalid="keep",
    ).fit(df)


def assemble_features(
    df: DataFrame, feature_cols: Sequence[str], string_cols: Sequence[str]
) -> DataFrame:
    """Add ``features``, an array of the feature columns with each string replaced by its frequency index.

    The column's Spark ML metadata records which positions are categorical and their cardinalities.
    A small index is inlined in the query plan as literals, and a large one is applied with joins.
    """
    index_df = build_frequency_index(df, string_cols)
    labels = collect_index_labels(index_df, string_cols)
    indexed_df = df
    if labels is not None:
        cardinalities = {column: len(values) for column, values in labels.items()}
        label_arrays = {
            column: lit(values).cast("array<string>")
            for column, values in labels.items()
        }
        indexed_df = df.withColumns(
            {
                f"_{name}": array_position(label_arrays[name], col(name)) - 1
                for name in labels
            }
        )
    else:
        index_df = materialize(index_df, "categories")
        cardinalities = dict(index_df.groupBy("column_name").count().collect())
        for column in string_cols:
            lookup_df = index_df.filter(col("column_name") == column).select(
                "category", "category_idx"
            )
            indexed_df = salted_lookup_join(
                indexed_df,
                lookup_df.toDF(column, f"_{column}"),
                column,
                "left",
                sample_from=df,
            )

    attributes = {
        "numeric": [
            {"idx": idx, "name": name}
            for idx, name in enumerate(feature_cols)
            if name not in cardinalities
        ],
        "nominal": [
            {"idx": idx, "name": name, "num_vals": cardinalities[name]}
            for idx, name in enumerate(feature_cols)
            if name in cardinalities
        ],
    }
    vector = array(
        *(
            col(f"_{name}" if name in string_cols else name).cast("double")
            for name in feature_cols
        )
    )
    metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(feature_cols)}}
    return indexed_df.select(*df.columns, vector.alias("features", metadata=metadata))
