from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from nextpick.llm import queries
from nextpick.llm.mixing import mix_sources, weight_by_source
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of, read_table_rows

ROWS = [
    *((n, generate_text(5 + n % 40, n), None, "hot") for n in range(400)),
    *(
        (
            400 + n,
            generate_text(20, n),
            None,
            ["Z", "a", "\uff5e", "😀", None, ""][n % 6],
        )
        for n in range(150)
    ),
    *((600 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(700, "one much repeated row", None, "a")] * 60,
    (None, generate_text(9, 1), None, None),
    (701, None, None, "wordless"),
    (702, generate_text(30_000, 2), None, "one long text"),
]


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * budget_per_weight > 3 * source_sizes[source]
            ]
        ):
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(usage, input_rows):
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in input_rows
    )
    rows_by_source = defaultdict(list)
    for row in usage:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    max_doc_size = max(row.size for row in usage)
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert (
            epochs <= {0, 1, 2, 3}
            and max(epochs, default=0) - min(epochs, default=0) <= 1
        )
    assert 0 <= sum(row.size - row.taken for row in usage) < max_doc_size


def test_standard_documents_meet_source_targets(spark, large_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(large_dir, "documents")
    ]
    assert_meets_targets(queries.source_mix(spark, large_dir).collect(), rows)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, set_conf):
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", ROWS), "size", "target", "queue", "origin"
    )
    mix = mix_sources(docs, queries.cycling_weight())
    usage = mix.usage.collect()
    assert_meets_targets(
        usage, [(doc_id, text, source) for doc_id, text, _, source in ROWS]
    )

    expected_counts = Counter()
    mixed_docs = mix.documents(docs)
    for row in usage:
        expected_counts[row.doc_id] += row.taken // max(row.size, 1)
    assert (
        mixed_docs.columns == docs.columns
        and Counter(row.doc_id for row in mixed_docs.collect()) == expected_counts
    )

    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_mix = mix_sources(
        create_corpus_df(spark, "documents", ROWS[::-1]).repartition(7),
        queries.cycling_weight(),
    )
    assert_same_rows(repartitioned_mix.usage, [tuple(row) for row in usage])


def test_every_sliding_window_of_stream_has_target_proportions(spark):
    rows = [
        (n, generate_text(10, n), None, ["web", "books", "spam"][n % 3])
        for n in range(900)
    ]
    mix = mix_sources(
        create_corpus_df(spark, "documents", rows),
        weight_by_source({"web": 1, "books": 3}),
        budget_share=0.8,
    )
    positions, sizes, sources = zip(
        *sorted(rows_of(mix.stream.select("position", "size", "source")))
    )
    assert (
        list(positions) == list(accumulate(sizes[:-1], initial=0))
        and sum(sizes) == 7200
    )
    assert set(sources) == {"web", "books"}
    assert all(
        9 <= sources[start : start + 40].count("web") <= 11
        for start in range(len(sources) - 40)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no_rows", "no_words"]
)
def test_handles_empty_input(spark, rows):
    mix = mix_sources(
        create_corpus_df(spark, "documents", rows), queries.cycling_weight()
    )
    assert_same_rows(
        mix.usage.drop("text_hash"),
        [(doc_id, 0, 0, 0.0, 0, None) for doc_id, _ in rows],
    )
    assert mix.stream.collect() == []
