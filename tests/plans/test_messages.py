"""Test message jobs that have no exact expected output, using invariants and held-out accuracy."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from patronkit.models.sentiment import SentimentModel
from patronkit.plans.messages import corpus, queries, sequences
from patronkit.plans.similarity import queries as similarity
from patronkit.runtime import create_small_df
from patronkit.sources.tables import read_table
from tests.builders import (
    distance_matrix,
    read_pandas_table,
    tokenize,
)
from tests.comparison import assert_same_rows

LABELLED_TEXT_SCHEMA = "id bigint, text string, label int"


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return (
        queries.message_sentiment_labels(spark, data_dir)
        .toPandas()
        .set_index("message_id")
    )


def count_words(data_dir) -> Counter:
    tweets = read_pandas_table(data_dir, "messages").tweet
    return Counter(word for tweet in tweets for word in tokenize(tweet))


def test_corpus_is_balanced_shuffled_and_reproducible(spark, data_dir, lexicon, labels):
    corpus_df = queries.labelled_corpus_build(spark, data_dir)
    rows = corpus_df.toPandas()
    minority_count = labels.label.value_counts()[[-1, 1]].min()
    assert sorted(rows.shuffle_pos) == list(range(1, 50 * (minority_count // 25) + 1))
    assert (
        rows.message_id.is_unique and rows.label.value_counts().max() <= minority_count
    )
    assert rows.label.tolist() == labels.label[rows.message_id].tolist()
    assert set(rows.label) == {-1, 1}
    assert rows[["label", "message_id"]].corrwith(rows.shuffle_pos).abs().max() < 0.1

    repartitioned_df = read_table(spark, data_dir, "messages").repartition(11)
    assert_same_rows(
        corpus.build_corpus(repartitioned_df, lexicon), corpus_df.collect()
    )


def test_model_learns_rare_sentiment_words_in_large_vocabulary(spark):
    # Synthetic words: the word at index n is positive if n is odd, and frequency decreases with n.
    words = ["".join(letters) for letters in product("bcdfghjklmnpqr", repeat=3)][:2400]
    word_ids = [n for n in range(len(words)) for _ in range(2 + 200 // (n + 10))]
    rows = [
        (i, f"that was {words[n]} today", n % 2)
        for i, n in enumerate(word_ids, start=1)
    ]
    model = SentimentModel.train(
        create_small_df(spark, rows, LABELLED_TEXT_SCHEMA), "id", "text"
    )
    test_df = create_small_df(
        spark, [(n, word, n % 2) for n, word in enumerate(words)], LABELLED_TEXT_SCHEMA
    )
    scored = model.score(test_df, "text").toPandas()
    assert (scored.score - scored.label).abs().max() < 0.3


def test_empty_corpus_gives_neutral_model(spark):
    empty_df = create_small_df(spark, [], LABELLED_TEXT_SCHEMA)
    model = SentimentModel.train(empty_df, "id", "text")
    scored = model.score(create_small_df(spark, [("good",)], "text string"), "text")
    assert scored.first().score == pytest.approx(0.5, abs=0.01)


def test_sequence_statistics_are_logged(spark, small_dir, caplog):
    caplog.set_level("INFO", sequences.__name__)
    queries.message_padded_sequences(spark, small_dir)
    lengths = [
        len(tokenize(tweet)) for tweet in read_pandas_table(small_dir, "messages").tweet
    ]
    expected = len(count_words(small_dir)), lengths.count(0), min(lengths), max(lengths)
    assert caplog.records[-1].args == expected


def test_word_vectors_cover_frequent_words_and_reflect_sentiment(
    spark, data_dir, lexicon
):
    result = similarity.word_vectors(spark, data_dir).toPandas().set_index("word")
    frequent_words = {
        word: count for word, count in count_words(data_dir).items() if count >= 5
    }
    assert result.occurrences.to_dict() == frequent_words

    sentiment_words = [word for word in frequent_words if lexicon.polarities.get(word)]
    signs = np.array([lexicon.polarities[word] > 0 for word in sentiment_words])
    vectors = np.stack(result.word_vector[sentiment_words])
    upper = np.triu_indices(len(sentiment_words), 1)
    cosines = (vectors @ vectors.T)[upper]
    same_sign = (signs[:, None] == signs)[upper]
    assert (
        vectors.shape[1] == 300
        and cosines[same_sign].mean() > cosines[~same_sign].mean() + 0.03
    )

    similar_words = (
        similarity.similar_words(spark, data_dir).toPandas().sort_values("rank_no")
    )
    for query, antonym in [("good", "bad"), ("bad", "good")]:
        query_cosines = result.word_vector.map(
            np.array(result.word_vector[query]).dot
        ).drop(query)
        rows = similar_words[similar_words.query_word == query]
        assert rows.word.tolist() == [antonym, *query_cosines.nlargest(5).index]
        assert np.allclose(rows.cosine, query_cosines[rows.word])


def test_approximate_embedding_neighbours_meet_recall_target(spark, data_dir):
    embeddings = read_pandas_table(data_dir, "embeddings").set_index("vec_id").embedding
    matrix = np.stack(embeddings).astype(float)
    kth_distance = dict(
        zip(embeddings.index, np.sort(distance_matrix(matrix, matrix), axis=1)[:, 5])
    )
    pairs = similarity.embedding_neighbours_approx(spark, data_dir).toPandas()
    assert len(pairs) == 5 * len(embeddings)
    assert (
        pairs.euclidean_distance <= pairs.vec_id.map(kth_distance) + 1e-9
    ).mean() >= 0.9
