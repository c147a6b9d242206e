"""Streaming jobs that serve ranking requests and monitor logged model scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from nextpick.functions.numbers import epoch_seconds, floor_divide, log_loss
from nextpick.models.click_scoring import load_click_model, rank_requests
from nextpick.operators.metrics import has_valid_label_and_score
from nextpick.sources.tables import schema_ddl
from nextpick.sources.versions import AppendTable, UpsertTable
from nextpick.sources.workspace import materialize
from nextpick.streaming.runner import (
    FILES_PER_BATCH,
    StreamSpec,
    read_stream,
    replay,
    run_streams,
)

SECONDS_PER_HOUR = 3600


def answer_request_stream(
    spark: SparkSession,
    requests_dir: str,
    output_dir: str,
    model_dir: str,
    model: str = "deep_fm",
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append each request's top-ranked candidates to ``answers``, deduplicating retries by ``request_id``."""
    embeddings, networks = load_click_model(spark, model_dir, [model])
    table = AppendTable(
        spark,
        f"{output_dir}/answers",
        "request_id bigint, rank_no int, asin string, score double",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: ranking reads it twice, and each read would rerun the stateful deduplication.
        table.commit(
            rank_requests(
                materialize(batch_df, "requests"), embeddings, networks, model
            ),
            batch_id,
        )

    new_requests = read_stream(
        spark, requests_dir, "rank_requests", files_per_batch
    ).dropDuplicates(["request_id"])
    run_streams(output_dir, follow, answers=StreamSpec(new_requests, process_batch))
    return table.read()


def monitor_scores(
    spark: SparkSession,
    scores_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain ``hourly_scores``: the row count, click count, mean score and log loss per model and UTC hour."""
    hour_start = (
        floor_divide(epoch_seconds(col("scored_at")), SECONDS_PER_HOUR)
        * SECONDS_PER_HOUR
    )
    scores = read_stream(spark, scores_dir, "eval_scores", files_per_batch).filter(
        has_valid_label_and_score()
    )
    hourly_metrics = scores.groupBy("model", hour_start.alias("hour_start")).agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_pos"),
        avg("score").alias("mean_score"),
        avg(log_loss(col("label"), col("score"))).alias("log_loss"),
    )
    table = UpsertTable(
        spark,
        f"{output_dir}/hourly_scores",
        schema_ddl(hourly_metrics),
        ["model", "hour_start"],
    )
    run_streams(
        output_dir, follow, hourly_scores=StreamSpec(hourly_metrics, table.commit)
    )
    return table.read()


def stream_rank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request stream and return the rankings produced by the stored DeepFM model."""
    return replay(
        spark,
        data_dir,
        "rank_requests",
        partial(answer_request_stream, model_dir=data_dir),
    )


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the score stream and return each click model's hourly log loss and calibration metrics."""
    return replay(spark, data_dir, "eval_scores", monitor_scores)
