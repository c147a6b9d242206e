from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from nextpick.models.word_vectors import SkipGram
from nextpick.operators import cells
from nextpick.plans import embeddings
from tests.conftest import TINY_LIMITS
from tests.support import (
    assert_same_rows,
    rating_histories,
    read_report,
    rows_of,
    read_table_rows,
    write_rows,
    write_text,
)


def l2_normalize(vectors):
    return np.array(vectors) / np.linalg.norm(vectors, axis=-1, keepdims=True)


def read_corpus(data_dir):
    return [
        row["line"]
        for row in read_table_rows(data_dir, "file_lines")
        if row["feed"] == "corpus" and row["line"]
    ]


def assert_adjacent_tokens_are_similar(embedding_rows, sentences):
    counts = Counter(token for sentence in sentences for token in sentence)
    assert {key: count for key, count, _ in embedding_rows} == {
        key: count for key, count in counts.items() if count >= 5
    }
    vectors = {key: l2_normalize(vector) for key, _, vector in embedding_rows}
    assert np.isfinite(list(vectors.values())).all() and {
        len(vector) for vector in vectors.values()
    } == {50}

    def mean_cosine(pairs):
        return np.mean(
            [
                vectors[a] @ vectors[b]
                for a, b in pairs
                if a != b and a in vectors and b in vectors
            ]
        )

    shuffled = np.random.default_rng(0).permutation(list(counts.elements()))
    assert (
        mean_cosine(pair for sentence in sentences for pair in pairwise(sentence))
        > mean_cosine(pairwise(shuffled)) + 0.1
    )


def test_adjacent_words_get_similar_vectors(spark, large_dir, capsys):
    sentences = [
        [token for token in line.split(" ") if token] for line in read_corpus(large_dir)
    ]
    embedding_rows = rows_of(embeddings.word_vectors_train(spark, large_dir))
    assert_adjacent_tokens_are_similar(embedding_rows, sentences)
    most_frequent_word = max(embedding_rows, key=lambda row: row[1])[0]
    assert capsys.readouterr().out.count(f"\n|{most_frequent_word}") == 40


def test_size_limits_do_not_affect_vectors(spark, medium_dir, set_limits):
    baseline_rows = rows_of(embeddings.word_vectors_train(spark, medium_dir))
    set_limits(TINY_LIMITS)
    assert_same_rows(
        embeddings.word_vectors_train(spark, medium_dir), baseline_rows, tolerance=1e-5
    )


@pytest.mark.parametrize("piece_tokens", [3, 1024])
def test_each_context_pair_is_generated_once_across_chunk_boundaries(
    spark, piece_tokens
):
    model = SkipGram(piece_tokens=piece_tokens)
    # Drop every seventh token to simulate rare-word filtering.
    tokens_df = (
        spark.range(42_000)
        .filter("id % 7 > 0")
        .selectExpr("id div 21000", "id % 21000", "id")
    )
    ids, positions = model.pairs(
        model.pieces(tokens_df.toDF("sequence", "place", "token_id")).toArrow()
    )
    context_pairs = (
        (a, b)
        for a in range(42_000)
        for b in range(a - 5, a + 6)
        if a != b and a // 21_000 == b // 21_000
    )
    assert sorted(map(tuple, ids[positions].tolist())) == [
        (a, b) for a, b in context_pairs if a % 7 and b % 7
    ]


def test_consecutively_watched_movies_get_similar_vectors(spark, large_dir):
    sentences = [
        [movie for _, movie in history]
        for history in rating_histories(large_dir).values()
    ]
    assert_adjacent_tokens_are_similar(
        rows_of(embeddings.sequence_movie_embeddings(spark, large_dir)), sentences
    )


def test_word_vector_job_exports_and_reloads_model(spark, medium_dir, tmp_path, capsys):
    corpus_path = write_text(
        tmp_path / "corpus.txt", [*read_corpus(medium_dir), *["a:b c"] * 5]
    )
    model_dir = str(tmp_path / "model")
    vectors_df = embeddings.train_word_vectors(
        spark, corpus_path, model_dir, show_word="a:b", input_format="text"
    )
    assert capsys.readouterr().out.count("|a:b") == 40
    assert (
        read_report(model_dir)["vocabulary_size"]
        == vectors_df.count()
        == spark.read.text(f"{model_dir}/vector_text").count()
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        embeddings.find_synonyms(spark, model_dir, "no such word")


def test_synonyms_are_nearest_neighbours_of_returned_vectors(
    spark, medium_dir, any_limits
):
    words, vectors, synonyms, cosines = zip(
        *rows_of(embeddings.word_synonyms(spark, medium_dir))
    )
    word_index = {word: index for index, word in enumerate(words)}
    exact_cosines = l2_normalize(vectors) @ l2_normalize(vectors).T - 9 * np.eye(
        len(words)
    )
    np.testing.assert_allclose(cosines, -np.sort(-exact_cosines)[:, :40], atol=1e-8)
    np.testing.assert_allclose(
        cosines,
        [
            row[[word_index[word] for word in synonym_list]]
            for row, synonym_list in zip(exact_cosines, synonyms)
        ],
        atol=1e-8,
    )


def assert_high_neighbour_recall(spark, data_dir):
    products = [
        row
        for row in read_table_rows(data_dir, "product_vectors")
        if any(row["embedding"])
    ]
    asin_index = {row["asin"]: index for index, row in enumerate(products)}
    unit_vectors = l2_normalize([row["embedding"] for row in products])
    exact_cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(products))
    k = min(40, len(products) - 1)
    neighbours_by_product = defaultdict(list)
    for asin, *neighbour in sorted(
        rows_of(embeddings.approx_product_neighbours(spark, data_dir))
    ):
        neighbours_by_product[asin_index[asin]].append(neighbour)
    n_hits = 0
    for product, neighbours in neighbours_by_product.items():
        ranks, asins, cosines = zip(*neighbours)
        assert (
            ranks == tuple(range(1, len(set(asins)) + 1))
            and (np.diff(cosines) <= 0).all()
        )
        np.testing.assert_allclose(
            cosines,
            exact_cosines[product, [asin_index[asin] for asin in asins]],
            atol=1e-8,
        )
        n_hits += (
            np.array(cosines) >= np.sort(exact_cosines[product])[-k] - 1e-8
        ).sum()
    assert n_hits >= 0.85 * k * len(products)


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_approximate_neighbours(spark, request, folder):
    assert_high_neighbour_recall(spark, request.getfixturevalue(folder))


@pytest.mark.parametrize("n_vectors", [0, 1, 2])
def test_approximate_neighbours_in_tiny_catalogue(spark, tmp_path, n_vectors):
    vectors = [
        ("zero", [0.0, 0.0], 0.0),
        ("a", [1.0, 0.0], 0.0),
        ("b", [-2.0, 0.0], 0.0),
    ]
    write_rows(spark, tmp_path, "product_vectors", vectors[: n_vectors + 1])
    expected = [("a", 1, "b", -1.0), ("b", 1, "a", -1.0)] if n_vectors == 2 else []
    assert (
        sorted(rows_of(embeddings.approx_product_neighbours(spark, str(tmp_path))))
        == expected
    )


def test_approximate_neighbours_with_unclustered_and_duplicate_vectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cells, "_MAX_GROUP_VECTORS", 400)
    vectors = np.random.default_rng(0).normal(size=(4500, 32))
    vectors[:1500], vectors[-1] = vectors[0], 0
    write_rows(
        spark,
        tmp_path,
        "product_vectors",
        [(str(index), vector.tolist(), 0.0) for index, vector in enumerate(vectors)],
    )
    assert_high_neighbour_recall(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query",
    [
        embeddings.word_vectors_train,
        embeddings.word_synonyms,
        embeddings.sequence_movie_embeddings,
    ],
)
def test_empty_vocabulary_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
