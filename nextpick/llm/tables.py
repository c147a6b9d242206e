"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from nextpick.sources.files import get_directory_size
from nextpick.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
_REPARTITION_BYTES_RANGE = range(2 << 20, 256 << 20)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``, loading only the columns in its declared schema.

    A table with fewer files than cores may also have too few row groups, so a small one is repartitioned across all cores.
    """
    path = table_path(data_dir, table)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if (
        len(df.inputFiles()) < n_cores
        and get_directory_size(spark, path) in _REPARTITION_BYTES_RANGE
    ):
        return df.repartition(n_cores)
    return df
