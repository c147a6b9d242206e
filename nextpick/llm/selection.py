"""Helpers for joining a selection computed on a narrow projection back to the full document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, xxhash64

from nextpick.operators.joins import lookup_join, salted_lookup_join
from nextpick.sources.workspace import materialize


def document_key_columns() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which distinguishes documents with null or duplicate ids."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    ]


def select_documents(
    docs: DataFrame,
    key_columns: list[Column],
    all_keys: DataFrame,
    selected_keys: DataFrame,
) -> DataFrame:
    """Return one full ``docs`` row per row of ``selected_keys``. Text is shuffled at most once, except for duplicates.

    ``all_keys`` has one row per document. Both key DataFrames must have the columns ``key_columns`` produces on ``docs``.
    """
    key_names = docs.select(*key_columns).columns
    all_keys, selected_keys = (
        df.select(to_json(struct(*key_names)).alias("key"))
        for df in (all_keys, selected_keys)
    )
    keyed_docs = docs.select(
        to_json(struct(*key_columns)).alias("key"), struct("*").alias("row")
    )
    selected_keys = materialize(selected_keys, "chosen")
    duplicate_keys = materialize(
        all_keys.groupBy("key").count().filter("count > 1").drop("count"), "repeated"
    )
    if duplicate_keys.isEmpty():
        return lookup_join(keyed_docs, selected_keys, "key").select("row.*")
    unique_keys = materialize(
        salted_lookup_join(selected_keys, duplicate_keys, "key", "left_anti"), "chosen"
    )
    duplicate_docs = salted_lookup_join(
        keyed_docs, duplicate_keys, "key", "left_semi", sample_from=all_keys
    )
    selected_duplicates = salted_lookup_join(
        selected_keys,
        materialize(duplicate_docs.dropDuplicates(["key"]), "copies"),
        "key",
    )
    return (
        salted_lookup_join(keyed_docs, unique_keys, "key", sample_from=all_keys)
        .unionByName(selected_duplicates)
        .select("row.*")
    )
