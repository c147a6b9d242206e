import zlib

import numpy as np
import pytest

from nextpick.llm import queries
from nextpick.llm.language import LanguageModel
from tests.llm.corpus import (
    SYLLABLES,
    write_data_dir,
    documents,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of, read_table_rows

LABELLED_DOCS = [
    (n, generate_text(80, n, language), language)
    for n, language in enumerate(list(SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(create_corpus_df(spark, "documents", LABELLED_DOCS))


def predict_languages(model, docs):
    return rows_of(
        model.identify(docs).orderBy("doc_id").select("lang_pred", "score", "accepted")
    )


def test_held_out_accuracy(spark, large_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(large_dir, "documents")}
    predictions = queries.document_languages(spark, large_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == docs_by_id[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                row.accepted
                for row in predictions
                if docs_by_id[row.doc_id]["n_chars"] > 200
            ]
        )
        > 0.995
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def fit_and_predict(dir_name, held_out_label):
        rows = [
            (n, text, lang if zlib.crc32(str(n).encode()) % 5 else held_out_label)
            for n, text, lang in LABELLED_DOCS
        ]
        return queries.document_languages(
            spark, write_data_dir(spark, tmp_path / dir_name, "documents", rows)
        )

    assert_same_rows(fit_and_predict("one", "xx"), fit_and_predict("other", None))


def test_fit_ignores_row_order_duplicates_and_invalid_rows(spark, model):
    rows = [
        *LABELLED_DOCS[::-1],
        *[LABELLED_DOCS[0]] * 200,
        (None, "text", None),
        (1, None, "xx"),
        (2, "123", "yy"),
    ]
    assert (
        LanguageModel.fit(
            with_conflicting_columns(
                create_corpus_df(spark, "documents", rows), "draw", "rank_no"
            )
        )
        == model
    )


def test_rejects_low_margin_predictions(spark, model):
    known_lang, unknown_lang = predict_languages(
        model,
        documents(
            spark, [generate_text(60, -1, "de").upper(), "совсем другой язык " * 9]
        ),
    )
    assert (known_lang[0], known_lang[2]) == ("de", True)
    assert (
        unknown_lang[0] in SYLLABLES and unknown_lang[1] < 0.02 and not unknown_lang[2]
    )


def test_prediction_uses_full_text(spark, model):
    text = generate_text(3_000, -2, "en") + " " + generate_text(100_000, -3, "es")
    assert predict_languages(model, documents(spark, [text]))[0][0] == "es"


def test_handles_non_alphabetic_text_duplicates_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        create_corpus_df(
            spark, "documents", [(None, None), (1, ""), (1, ""), (2, "12 ² ?!")]
        ),
        "score",
        "guess",
    )
    assert predict_languages(model, docs) == [("und", 0.0, False)] * 4
    assert set(model.identify(docs).columns) == {*docs.columns, "lang_pred", "accepted"}


def test_handles_empty_and_single_language_training_data(spark):
    empty_df = create_corpus_df(spark, "documents", [])
    docs = documents(spark, ["some words"])
    assert predict_languages(LanguageModel.fit(empty_df), docs) == [("und", 0.0, False)]
    assert predict_languages(
        LanguageModel.fit(create_corpus_df(spark, "documents", [(1, "a", "en")])), docs
    ) == [("en", 1.0, True)]
    assert predict_languages(LanguageModel.fit(empty_df), empty_df) == []
