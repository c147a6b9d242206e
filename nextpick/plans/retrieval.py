"""Train, serve and evaluate next-movie retrieval models."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    posexplode,
    sort_array,
    struct,
    transform,
)

from nextpick.functions.draws import random_split
from nextpick.functions.numbers import rounded_sort_key
from nextpick.models import movie_scoring
from nextpick.models.checkpoints import Checkpoints
from nextpick.models.retrieval import train_retrieval_net
from nextpick.models.retrieval_net import RetrievalNet
from nextpick.models.stored import Net, load_nets, nets_to_dataframe
from nextpick.models.training import Schedule
from nextpick.operators.catalogue import with_labels
from nextpick.operators.joins import salted_lookup_join, shuffle_join
from nextpick.operators.matching import explode_matches
from nextpick.operators.ordering import dense_index
from nextpick.operators.ratings import deduplicate_by_user, distinct_movies
from nextpick.operators.sequences import (
    WINDOW_LENGTH,
    example_age,
    numbered_ratings,
    rating_events,
    build_history_windows,
)
from nextpick.plans.viewing import SPLIT_SEED, TRAIN_FRACTION
from nextpick.session import run_concurrently
from nextpick.sources.sinks import write_model_table, write_report, write_table
from nextpick.sources.tables import read_input, read_model_table, read_table, table_path
from nextpick.sources.workspace import new_scratch_dir, materialize

TOP_N = 20
N_RETRIEVED = 100
SHARDS = 8


def train_retrieval(
    spark: SparkSession,
    ratings_path: str,
    model_dir: str,
    epochs: int = 3,
    train_share: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
    input_format: str = "parquet",
    shards: int = SHARDS,
    shard_events: int = Schedule.shard_events,
) -> DataFrame:
    """Train the retrieval model on users in the train split and predict the top 20 movies for every window.

    An interrupted run resumes from its last checkpoint. The model is saved as the tables ``net_layers``
    and ``movie_vectors`` (which includes each movie's label), so ``model_dir`` can be used wherever a
    saved retrieval model is expected. The training log records each epoch's loss and top-1 accuracy
    over the full vocabulary.
    """
    events = materialize(
        numbered_ratings(read_input(spark, ratings_path, "ratings", input_format)),
        "events",
    )
    vocabulary = dense_index(events.select("movie_id").distinct(), "movie_id", "label")
    split = random_split(train_share, seed, "user_id")
    train_events = events.filter(split == "train")
    samples = build_history_windows(
        salted_lookup_join(train_events, vocabulary, "movie_id"), "user_id", "label"
    ).select("user_id", "event_no", "history", "label", example_age("rated_at", events))
    n_samples = train_events.filter(col("event_no") > WINDOW_LENGTH).count()
    checkpoints = Checkpoints(spark, f"{model_dir}/checkpoints")
    schedule = Schedule(shards, shard_events)
    embeddings, net = train_retrieval_net(
        samples,
        n_samples,
        vocabulary,
        RetrievalNet(),
        checkpoints,
        epochs,
        seed,
        schedule,
    )
    embeddings, _ = run_concurrently(
        spark,
        partial(write_model_table, embeddings, model_dir, "movie_vectors"),
        partial(
            write_model_table,
            nets_to_dataframe(spark, {"retrieval": net}),
            model_dir,
            "net_layers",
        ),
    )

    keys = ["user_id", "event_no", "movie_id"]
    top_movies = movie_scoring.retrieve(
        movie_scoring.build_window_profiles(events, embeddings, net),
        keys,
        embeddings,
        net,
        TOP_N,
    )
    return top_movies.select(*keys, split, "matches.id").toDF(
        "user_id", "event_no", "target", "split", "top_movies"
    )


def evaluate_retrieval(
    spark: SparkSession, model_dir: str, ratings_path: str, output_dir: str
) -> DataFrame:
    """Evaluate a saved retrieval model on every window, writing hits per target movie and an overall accuracy report."""
    embeddings, net = _load_retrieval_model(spark, model_dir)
    events = materialize(
        numbered_ratings(read_input(spark, ratings_path, "ratings"), embeddings),
        "events",
    )
    profiles = movie_scoring.build_window_profiles(events, embeddings, net)
    top_movies = movie_scoring.retrieve(
        profiles, ["user_id", "event_no", "movie_id"], embeddings, net, TOP_N
    )
    target_rank = array_position("matches.id", col("movie_id"))
    hits = top_movies.groupBy("movie_id").agg(
        count("*").alias("n_samples"),
        count_if(target_rank == 1).alias("hits_at_1"),
        count_if(target_rank > 0).alias("hits_at_20"),
    )
    hits = write_table(hits, output_dir, "hits_by_movie")
    accuracy = hits.selectExpr(
        *(f"sum(hits_at_{k}) / sum(n_samples) AS accuracy_at_{k}" for k in (1, TOP_N))
    ).first()
    write_report(spark, output_dir, **accuracy.asDict())
    return hits


def retrieve_movies(
    spark: SparkSession, model_dir: str, ratings_path: str, top_n: int = TOP_N
) -> DataFrame:
    """Predict the top N next movies with a saved retrieval model for each user with at least nine events."""
    embeddings, net = _load_retrieval_model(spark, model_dir)
    events = rating_events(read_input(spark, ratings_path, "ratings"), embeddings)
    top_movies = movie_scoring.retrieve(
        movie_scoring.build_serving_profiles(events, embeddings, net),
        ["user_id"],
        embeddings,
        net,
        top_n,
    )
    return explode_matches(top_movies, "rank_no", movie_id="id", logit="score")


def retrieval_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a retrieval model and return its top 20 movies for every nine-movie window."""
    return train_retrieval(
        spark,
        table_path(data_dir, "ratings"),
        new_scratch_dir(spark, "retrieval-model"),
    )


def retrieval_window_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved retrieval model's top-1 and top-20 hits per target movie."""
    return evaluate_retrieval(
        spark,
        data_dir,
        table_path(data_dir, "ratings"),
        new_scratch_dir(spark, "retrieval-accuracy"),
    )


def retrieve_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 next movies from the saved retrieval model."""
    return retrieve_movies(spark, data_dir, table_path(data_dir, "ratings"))


def retrieve_then_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve 100 unseen candidate movies per user, rerank them by click score and return the top 20."""
    embeddings = read_table(spark, data_dir, "movie_vectors")
    nets = load_nets(
        read_table(spark, data_dir, "net_layers"), ["retrieval", "movie_click"]
    )
    events = rating_events(read_table(spark, data_dir, "ratings"), embeddings)
    # The set collected per user is bounded by the model's vocabulary size.
    seen_movies = events.groupBy("user_id").agg(collect_set("movie_id").alias("seen"))
    profiles = shuffle_join(
        movie_scoring.build_serving_profiles(events, embeddings, nets["retrieval"]),
        seen_movies,
        "user_id",
    )
    candidates = movie_scoring.retrieve_unseen_with_click_scores(
        profiles, embeddings, nets["retrieval"], nets["movie_click"], N_RETRIEVED
    )

    def to_sort_struct(match: Column, index: Column) -> Column:
        sort_key = -rounded_sort_key(match["click"], movie_scoring.LOGIT_DECIMALS)
        fields = {
            "sort_key": sort_key,
            "id": match["id"],
            "retrieval_rank": index + 1,
            "click": match["click"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    # Each user's candidates are in a single row, so sort within the array to avoid a partition-wide sort.
    reranked = F.slice(sort_array(transform("matches", to_sort_struct)), 1, TOP_N)
    top_movies = candidates.select("user_id", posexplode(reranked)).selectExpr(
        "user_id",
        "pos + 1 AS rank_no",
        "col.id AS movie_id",
        "col.retrieval_rank",
        "col.click AS score",
    )
    with_titles = with_labels(
        top_movies, "movie_id", read_table(spark, data_dir, "movies"), title="title"
    )
    return with_titles.select(
        "user_id", "rank_no", "movie_id", "title", "retrieval_rank", "score"
    )


def score_whole_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every movie with the saved click model and return each user's top 20."""
    embeddings = read_table(spark, data_dir, "movie_vectors")
    net = load_nets(read_table(spark, data_dir, "net_layers"), ["movie_click"])[
        "movie_click"
    ]
    history = (
        read_table(spark, data_dir, "ratings").select("user_id", "movie_id").dropna()
    )
    history = deduplicate_by_user(history, distinct_movies)
    profiles = movie_scoring.build_user_profiles(
        history, embeddings, width=len(net[0].weights) // 2
    )
    top_movies = movie_scoring.rank_by_click_score(profiles, embeddings, net, TOP_N)
    return explode_matches(top_movies, "rank_no", movie_id="id", score="score")


def _load_retrieval_model(spark: SparkSession, model_dir: str) -> tuple[DataFrame, Net]:
    nets = load_nets(read_model_table(spark, model_dir, "net_layers"), ["retrieval"])
    return read_model_table(spark, model_dir, "movie_vectors"), nets["retrieval"]
