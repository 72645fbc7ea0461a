import random

import numpy as np
import pytest

from patronkit.models.word_vectors import WordVectors
from patronkit.operators import terms
from patronkit.runtime import materialize, create_small_df

FRUITS = ["apple", "pear", "plum"]
TOOLS = ["hammer", "saw", "drill"]
# The synthetic corpus combines two sentence templates with these edge cases.
EDGE_CASE_TEXTS = ["alone", "alone", "", "unheard", "plum unheard2 plum saw"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(14)
    texts = EDGE_CASE_TEXTS + [
        f"eat ripe {rng.choice(FRUITS)} today" for _ in range(60)
    ]
    texts += [f"use sharp {rng.choice(TOOLS)} today" for _ in range(60)]
    rows = [(doc_id, text.split()) for doc_id, text in enumerate(texts)]
    return materialize(create_small_df(spark, rows, "id bigint, words array<string>"))


@pytest.fixture(scope="module")
def learned(docs):
    return WordVectors.learn(docs, "id", least_occurrences=2, dimensions=20)


@pytest.fixture(scope="module")
def vector_of(learned):
    return {row.word: np.array(row.word_vector) for row in learned.by_word().collect()}


def test_words_in_similar_contexts_have_similar_vectors(vector_of):
    assert vector_of["apple"] @ vector_of["pear"] > 0.9
    assert vector_of["apple"] @ vector_of["saw"] < 0.5


def test_word_without_context_has_full_size_unit_vector(vector_of):
    assert "alone" in vector_of and "unheard" not in vector_of
    vectors = np.stack(list(vector_of.values()))
    assert vectors.shape[1] == 20 and np.allclose(np.linalg.norm(vectors, axis=1), 1)


def test_out_of_vocabulary_word_uses_mean_of_known_ngrams(spark, learned, vector_of):
    def ngrams(word):
        text = f"<{word}>"
        return {text[i : i + n] for n in range(3, 7) for i in range(len(text) - n + 1)}

    words_df = create_small_df(spark, [("pearsaw",), ("zq",)], "word string")
    result = learned.of_unknown_words(words_df).toPandas().set_index("word")
    matches = [
        [v for w, v in vector_of.items() if gram in ngrams(w)]
        for gram in ngrams("pearsaw")
    ]
    ngram_vectors = [np.mean(vectors, axis=0) for vectors in matches if vectors]

    assert result.piece_count.to_dict() == {"pearsaw": len(ngrams("pearsaw")), "zq": 3}
    assert result.known_pieces.to_dict() == {"pearsaw": len(ngram_vectors), "zq": 0}
    assert np.allclose(result.word_vector["pearsaw"], np.mean(ngram_vectors, axis=0))
    assert result.word_vector["zq"] is None
