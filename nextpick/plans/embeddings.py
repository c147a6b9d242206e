"""Word and movie embeddings: training, export and nearest-neighbour search."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from nextpick.functions.numbers import rounded_sort_key
from nextpick.functions.text import (
    tokens,
    format_vector_line,
    parse_vector_line_key,
    parse_vector_line_values,
)
from nextpick.functions.vectors import is_nonzero
from nextpick.models.training import Schedule
from nextpick.models.word_vectors import SkipGram, learn_vectors
from nextpick.operators.cells import find_approximate_neighbours
from nextpick.operators.matching import explode_matches
from nextpick.operators.nearest import (
    COSINE_DECIMALS,
    find_exact_neighbours,
    broadcast_nearest_neighbours,
)
from nextpick.operators.pooling import get_vector_dim
from nextpick.operators.sequences import numbered_ratings
from nextpick.sources.feeds import read_feed, read_lines
from nextpick.sources.sinks import (
    show_top_rows,
    write_lines,
    write_model_table,
    write_report,
    write_table,
)
from nextpick.sources.tables import read_input, read_model_table, read_table, table_path
from nextpick.sources.workspace import frees_scratch, new_scratch_dir, materialize

N_NEIGHBOURS = 40
N_QUERY_PRODUCTS = 100
SEED = 1234
SHARDS = 8


@frees_scratch
def train_word_vectors(
    spark: SparkSession,
    corpus_path: str,
    model_dir: str,
    width: int = SkipGram.width,
    min_count: int = SkipGram.min_count,
    epochs: int = SkipGram.epochs,
    seed: int = SEED,
    show_word: str | None = None,
    input_format: str = "parquet",
    shards: int = SHARDS,
    shard_events: int = Schedule.shard_events,
) -> DataFrame:
    """Train word vectors on space-separated text and save them as a table and as ``word:v1 v2 ...`` lines.

    Also prints the 40 nearest neighbours of ``show_word``, which defaults to the most frequent word.
    """
    model = SkipGram(width=width, min_count=min_count, epochs=epochs)
    words = _explode_words(read_lines(spark, corpus_path, "corpus", input_format))
    schedule = Schedule(shards, shard_events)
    vectors = write_model_table(
        learn_vectors(words, model, seed, schedule), model_dir, "word_vectors"
    )
    export_vector_text(vectors, "word", "vector", model_dir)
    write_report(
        spark,
        model_dir,
        vocabulary_size=vectors.count(),
        seed=seed,
        **asdict(model),
        **asdict(schedule),
    )
    if show_word is None and (
        most_frequent := vectors.orderBy(desc("n_tokens"), "word").first()
    ):
        show_word = most_frequent.word
    if show_word is not None:
        show_top_rows(
            find_synonyms(spark, model_dir, show_word), ["rank_no"], N_NEIGHBOURS
        )
    return vectors


def find_synonyms(
    spark: SparkSession, model_dir: str, word: str, count: int = N_NEIGHBOURS
) -> DataFrame:
    """Load saved word vectors and return the nearest neighbours of ``word`` by cosine similarity."""
    vectors = _filter_nonzero_vectors(
        read_model_table(spark, model_dir, "word_vectors"), "word", "vector"
    )
    query = vectors.filter(col("key") == word)
    if query.isEmpty():
        raise ValueError(f"{word!r} is not in the vocabulary")
    neighbours = broadcast_nearest_neighbours(
        query, vectors, get_vector_dim(vectors, "vector"), count
    )
    return explode_matches(
        neighbours, "rank_no", synonym="id", cosine="score"
    ).withColumnRenamed("key", "word")


@frees_scratch
def train_movie_embeddings(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    seed: int = SEED,
    input_format: str = "parquet",
    shards: int = SHARDS,
    shard_events: int = Schedule.shard_events,
) -> DataFrame:
    """Train and write ``movie_embeddings``, treating each user's viewing sequence as a sentence."""
    events = numbered_ratings(read_input(spark, ratings_path, "ratings", input_format))
    words = materialize(
        events.selectExpr(
            "user_id AS sequence", "event_no - 1 AS place", "movie_id AS word"
        ),
        "events",
    )
    vectors = learn_vectors(words, SkipGram(), seed, Schedule(shards, shard_events))
    return write_table(
        vectors.toDF("movie_id", "n_events", "vector"), output_dir, "movie_embeddings"
    )


def export_vector_text(
    vectors: DataFrame, key: str, vector: str, output_dir: str
) -> DataFrame:
    """Write ``vector_text`` files, and return their lines with the key and vector parsed back from each."""
    lines = write_lines(
        vectors.select(format_vector_line(col(key), col(vector))),
        output_dir,
        "vector_text",
    )
    line = col("line")
    return lines.select(
        parse_vector_line_key(line).alias(key),
        line,
        parse_vector_line_values(line).alias(vector),
    )


def word_vectors_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 50-dimensional vector for every word that occurs at least five times in the corpus."""
    return train_word_vectors(
        spark,
        table_path(data_dir, "file_lines"),
        new_scratch_dir(spark, "word-vectors"),
    )


def word_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's trained vector and its 40 nearest neighbours."""
    model = SkipGram()
    words = _explode_words(read_feed(spark, data_dir, "corpus"))
    vectors = materialize(
        learn_vectors(words, model, SEED, Schedule(SHARDS)), "word-vectors"
    )
    neighbours = find_exact_neighbours(
        vectors.selectExpr("word AS key", "vector"), model.width, N_NEIGHBOURS
    )
    return vectors.join(neighbours, col("word") == col("key")).selectExpr(
        "word", "vector", "matches.id AS synonyms", "matches.score AS cosines"
    )


def sequence_movie_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 50-dimensional embedding per movie from its context in users' viewing sequences."""
    return train_movie_embeddings(
        spark,
        table_path(data_dir, "ratings"),
        new_scratch_dir(spark, "movie-embeddings"),
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences in the corpus and the number of lines that contain it."""
    # Append each line's distinct tokens to its token array so both counts are partially aggregated before a single shuffle.
    return (
        _tokenize_lines(read_feed(spark, data_dir, "corpus"))
        .selectExpr(
            "size(tokens) AS length", "concat(tokens, array_distinct(tokens)) AS words"
        )
        .selectExpr("length", "posexplode_outer(words) AS (place, word)")
        .filter("word IS NOT NULL")
        .groupBy("word")
        .agg(
            expr("count_if(place < length) AS n_tokens"),
            expr("count_if(place >= length) AS n_lines"),
        )
    )


def vector_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product vectors as text and return each line with its parsed key and vector."""
    vectors = read_table(spark, data_dir, "product_vectors")
    return export_vector_text(
        vectors, "asin", "embedding", new_scratch_dir(spark, "vector-text")
    )


def nearest_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 40 nearest neighbours by cosine similarity for each of the 100 most reviewed products."""
    vectors = _filter_nonzero_vectors(
        read_table(spark, data_dir, "product_vectors"), "asin", "embedding"
    )
    review_counts = (
        read_table(spark, data_dir, "reviews").groupBy(col("asin").alias("key")).count()
    )
    queries = (
        vectors.join(review_counts, "key")
        .orderBy(desc("count"), "key")
        .limit(N_QUERY_PRODUCTS)
        .drop("count")
    )
    return _explode_product_neighbours(
        broadcast_nearest_neighbours(
            queries, vectors, get_vector_dim(vectors, "vector"), N_NEIGHBOURS
        )
    )


def approx_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's 40 approximate nearest neighbours, with cosine similarity rounded to nine decimals."""
    vectors = _filter_nonzero_vectors(
        read_table(spark, data_dir, "product_vectors"), "asin", "embedding"
    )
    neighbours = _explode_product_neighbours(
        find_approximate_neighbours(
            vectors, get_vector_dim(vectors, "vector"), N_NEIGHBOURS
        )
    )
    return neighbours.withColumn(
        "cosine", rounded_sort_key(col("cosine"), COSINE_DECIMALS) / 10**COSINE_DECIMALS
    )


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line IS NOT NULL").select(
        "line_id", tokens(col("line")).alias("tokens")
    )


def _explode_words(lines: DataFrame) -> DataFrame:
    words = _tokenize_lines(lines).selectExpr(
        "line_id AS sequence", "posexplode_outer(tokens) AS (place, word)"
    )
    return words.filter("word IS NOT NULL")


def _filter_nonzero_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    return (
        vectors.select(key, vector)
        .toDF("key", "vector")
        .filter(is_nonzero(col("vector")))
    )


def _explode_product_neighbours(neighbours: DataFrame) -> DataFrame:
    return explode_matches(
        neighbours, "rank_no", neighbour_asin="id", cosine="score"
    ).withColumnRenamed("key", "asin")
