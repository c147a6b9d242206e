"""Pipeline that converts raw documents to packed training sequences. Part of ``nextpick.llm``.

Each stage consumes the output of the previous one. Its result is materialized as Parquet in the
cluster's shared storage and read back, so losing an executor never recomputes an earlier stage.

Every stage processes the full text, ignores columns outside the ``documents`` schema, and returns no rows
for empty input. Rows with a null or duplicate id are processed normally, and null is a valid source.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from nextpick.llm.jaccard import drop_near_duplicates
from nextpick.llm.language import LanguageModel
from nextpick.llm.mixing import mix_sources
from nextpick.llm.packing import tokenise_and_split, pack_pieces
from nextpick.llm.personal_data import mask_personal_data
from nextpick.llm.queries import cycling_weight
from nextpick.llm.tables import read_corpus_table
from nextpick.sources.workspace import materialize_with_cleanup

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents, drop those it rejects, and relabel the rest.

    Texts with no letters are rejected. If no document has a label, all documents are rejected.
    """
    predictions_df = LanguageModel.fit(docs).identify(docs.select(DOCUMENT_COLUMNS))
    return (
        predictions_df.filter("accepted")
        .withColumn("lang", col("lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each cluster of exact and near duplicates.

    Texts with no words are not clustered. Null ids sort last, and rows with the same id and text are kept once.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain and obfuscated PII with placeholder tags and recompute ``n_chars``. Null texts stay null."""
    return mask_personal_data(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times.

    Null texts and texts with no words contribute nothing to the mix and are dropped.
    """
    return mix_sources(docs, cycling_weight()).documents(docs.select(DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including duplicates, into 1,024-token sequences.

    Returns one row per document chunk. A null or empty text produces only the end-of-document token.
    """
    return pack_pieces(tokenise_and_split(docs)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_identifiers),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = materialize_with_cleanup(
            spark, stage_name, partial(stage_fn, spark, docs, sf_dir)
        )
    return docs
