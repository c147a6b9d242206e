"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated until it reaches the source's target.
A document's virtual finish time is its queue's cumulative word count, including itself, divided by that
target. Sorting by finish time interleaves the queues so that every segment of the stream has the target
proportions. The stream is then truncated to the word budget.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    create_map,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    size,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from nextpick.llm.selection import select_documents, document_key_columns
from nextpick.operators.batches import to_numpy
from nextpick.operators.joins import salted_lookup_join
from nextpick.operators.ordering import with_prefix_sums
from nextpick.sources.tables import schema_ddl, create_local_df
from nextpick.sources.workspace import materialize


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``usage`` has one row per input row: doc_id, size, source_size, target (of its source), taken (words
    sampled, including repeats), source and text_hash. ``stream`` has one row per occurrence of a document:
    doc_id, source, text_hash, size, epoch and position (its word offset in the mix).
    """

    usage: DataFrame
    stream: DataFrame

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, once per occurrence in the mix, with all columns unchanged."""
        return select_documents(docs, _document_key_columns(), self.usage, self.stream)


def weight_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Build a weight expression for ``mix_sources`` that looks up weights by source name."""
    weight_map = create_map(
        *map(
            lit,
            chain.from_iterable(
                (name, float(value)) for name, value in weights.items()
            ),
        )
    )
    return coalesce(
        try_element_at(weight_map.cast("map<string, double>"), "source"), lit(default)
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix (doc_id, source, text) rows into a stream with a budget of ``budget_share`` times their total word count.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in code
    point order with nulls last). The budget is allocated by weight, with each source capped at
    ``max_epochs`` times its size and the excess redistributed to the others. Each source deviates from its
    target by less than one of its own documents, and the stream never exceeds the budget.

    Words are delimited by ASCII whitespace. Null and empty texts have size 0 and are never sampled, nor are
    sources without a positive weight. Every row counts as a document, including duplicate rows and rows with
    a null ID. Ties in finish time are broken by source rank, so results do not depend on partitioning.
    Other columns are ignored, and empty input produces an empty mix.
    """
    word_count = (
        coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize(docs.select(*_document_key_columns(), word_count), "sizes")
    source_targets = _compute_source_targets(
        doc_sizes, weight, budget_share, max_epochs
    )

    shuffle_order = [
        asc_nulls_last("source"),
        xxhash64(lit(seed), "doc_id", "text_hash"),
        col("doc_id"),
    ]
    queued = _with_word_offsets(doc_sizes, shuffle_order).withColumn(
        "queue", struct("source")
    )
    queued = salted_lookup_join(queued, source_targets, "queue")

    offset_in_source = col("words_before") - col("source_start")

    def build_schedule_entry(epoch: Column) -> Column:
        cumulative_words = epoch * col("source_size") + offset_in_source + col("size")
        return struct(
            (cumulative_words / col("target")).alias("finish"),
            "source_rank",
            epoch.alias("epoch"),
        )

    def is_queued(epoch: Column) -> Column:
        return (col("size") > 0) & (
            epoch * col("source_size") + offset_in_source < col("target")
        )

    schedule = transform(
        F.filter(lit(list(range(max_epochs))), is_queued), build_schedule_entry
    )
    entries = queued.select("doc_id", "source", "text_hash", "size", inline(schedule))
    budget = budget_share * (source_targets.agg(F.sum("source_size")).first()[0] or 0)
    stream = _with_word_offsets(entries, [col("finish"), col("source_rank")])
    stream = stream.filter(col("words_before") + col("size") <= budget)

    last_finish, last_rank = stream.agg(F.max(struct("finish", "source_rank"))).first()[
        0
    ] or (0.0, 0)
    sampled = F.filter(
        schedule,
        lambda x: (x.finish < last_finish)
        | ((x.finish == last_finish) & (x.source_rank <= last_rank)),
    )
    sampled_words = (col("size") * size(sampled)).alias("taken")
    return MixResult(
        queued.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "text_hash",
        ),
        stream.select(
            "doc_id",
            "source",
            "text_hash",
            "size",
            "epoch",
            col("words_before").alias("position"),
        ),
    )


def _document_key_columns() -> list[Column]:
    return [*document_key_columns(), col("source").cast("string").alias("source")]


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's rank, size, starting word offset and target word count.

    Targets are allocated by water-filling. Sources reach their caps in ascending order of size / weight.
    Assuming that exactly the sources before a given one are capped yields a candidate number of words per
    unit weight for the rest; the actual value is the maximum over these candidates.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_sizes = materialize(
        source_sizes.withColumn("is_unnamed", isnull("source")), "source-sizes"
    )
    prefix_sums = {"source_rank": lit(1), "source_start": col("source_size")}
    ranked = with_prefix_sums(
        source_sizes,
        [],
        ["is_unnamed", "source"],
        prefix_sums,
        {"all_words": col("source_size")},
    )
    weighted = ranked.withColumn("weight", when(weight > 0, weight.cast("double")))
    cap = when(col("weight").isNotNull(), max_epochs * col("source_size")).otherwise(0)
    weighted = weighted.withColumns(
        {"cap": cap, "fills_at": col("source_size") / col("weight")}
    )
    prefix_sums = {"capped_words": col("cap"), "capped_weight": col("weight")}
    source_stats = materialize(
        with_prefix_sums(
            weighted, [], ["fills_at"], prefix_sums, {"all_weight": col("weight")}
        ),
        "sources",
    )
    remaining_budget = budget_share * col("all_words") - col("capped_words")
    words_per_weight = source_stats.agg(
        F.max(try_divide(remaining_budget, col("all_weight") - col("capped_weight")))
    ).first()[0]
    target = least(
        col("cap").cast("double"), col("weight") * (words_per_weight or 0.0)
    ).alias("target")
    return source_stats.select(
        struct("source").alias("queue"),
        "source_rank",
        "source_size",
        "source_start",
        target,
    )


def _with_word_offsets(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition and sort by ``order``, then add ``words_before``, the exclusive prefix sum of ``size``."""

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            sizes = to_numpy(batch["size"], np.int64)
            yield batch.append_column(
                "in_range", pa.array(running_total + np.cumsum(sizes) - sizes)
            )
            running_total += sizes.sum()

    # Use the input partition ID as a tiebreaker so that identical rows can be split across range partitions.
    partitioned = (
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*order, "origin")
        .drop("origin")
    )
    partitioned = partitioned.sortWithinPartitions(*order).withColumn(
        "range_no", spark_partition_id()
    )
    local_offsets = materialize(
        partitioned.mapInArrow(
            add_local_offsets, f"{schema_ddl(partitioned)}, in_range bigint"
        ),
        "ranges",
    )
    # Collects only one row per shuffle partition.
    partition_totals = dict(
        sorted(local_offsets.groupBy("range_no").sum("size").collect())
    )
    partition_starts = list(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    joined = local_offsets.join(
        broadcast(
            create_local_df(
                df.sparkSession, partition_starts, "range_no int, start bigint"
            )
        ),
        "range_no",
    )
    return joined.select(
        *df.columns, (col("start") + col("in_range")).alias("words_before")
    )
