"""The documents in this module, including their addresses and numbers, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from nextpick.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    write_data_dir,
    replace_random_words,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

CLEAN_DOCS = [
    (n, generate_text(120, n, language), language, f"s{n % 4}")
    for n, language in enumerate(list(SYLLABLES) * 20)
]
DIRTY_DOCS = [
    (100, CLEAN_DOCS[0][1], "en", "s0"),
    (101, replace_random_words(CLEAN_DOCS[1][1], 1, 0), None, None),
    (102, f"{generate_text(90, -500)} jo [at] example [dot] org 192.0.2.1", None, "s1"),
    (103, "12345 !!!", "en", "s2"),
    (104, None, None, None),
    (None, generate_text(20_000, -501, "de"), None, "s3"),
    CLEAN_DOCS[5],
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, "documents", CLEAN_DOCS + DIRTY_DOCS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, run_stage in STAGES:
        assert docs_df.columns == DOCUMENT_COLUMNS
        docs_df = materialize(
            run_stage(
                spark,
                with_conflicting_columns(
                    docs_df, "accepted", "lang_pred", "size", "ids"
                ),
                data_dir,
            ),
            "stage",
        )
        stage_outputs.append(docs_df.collect())
    identified, deduplicated, masked, mixed, chunks = stage_outputs

    assert Counter(row.doc_id for row in identified) == Counter(
        [*range(60), 5, 100, 101, 102, None]
    )
    assert {row.doc_id: row.lang for row in identified if row.doc_id in (101, 102)} == {
        101: "de",
        102: "en",
    }
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(60), 102, None]
    )
    texts = {row.doc_id: row.text for row in masked}
    assert texts[102].endswith(" <EMAIL> <IP>") and all(
        texts[row[0]] == row[1] for row in CLEAN_DOCS
    )
    assert len(masked) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in masked
    )
    repeat_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(masked) and max(repeat_counts.values()) == 3
    assert (
        Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == repeat_counts
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        [(*chunk[:-1], bytes(chunk.ids)) for chunk in chunks],
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("language_id", 0), ("near_duplicates", 7), ("personal_data", 14)],
)
def test_stages_handle_unfiltered_edge_case_rows(spark, name, n_rows):
    docs_df = create_corpus_df(
        spark, "documents", [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    assert len(dict(STAGES)[name](spark, docs_df, "").collect()) == n_rows


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, "documents", [])
        ).collect()
        == []
    )
