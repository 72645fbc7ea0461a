import math
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from patronkit.llm import queries
from patronkit.llm.additive import score_texts
from patronkit.llm.ppm import ALPHABET_SIZE, ESCAPE_METHODS, PpmSettings, fit_ppm_model
from patronkit.llm.unigram import fit_unigram_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

START, END = -1, 256
TRAINING_TEXTS = [
    *(generate_text(seed, 60) for seed in range(12)),
    generate_text(0, 60),
    *EDGE_CASE_TEXTS,
]
HELD_OUT_TEXTS = [generate_text(50, 80), "Quite other words: zyx \x7f ü 😀", "t"]


def tokenize(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


class ReferencePpm:
    """Textbook PPM model that trains one symbol at a time and scores with symbol exclusion."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.seen = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in self.steps(text):
                for context in contexts:
                    self.seen[context][symbol] += 1
                    if self.seen[context][symbol] > 1:
                        break

    def steps(self, text):
        text_bytes = (
            b" ".join(tokenize(text))
            if self.settings.as_words
            else (text or "").encode()
        )
        symbols = (START, *text_bytes, END)
        for pos in range(1, len(symbols)):
            starts = range(max(pos - self.settings.order, 0), pos + 1)
            yield (symbols[start:pos] for start in starts), symbols[pos]

    def probability(self, contexts, symbol):
        method = self.settings.escape
        escape_prob = 1.0
        excluded = set()
        for counts in filter(None, map(self.seen.get, contexts)):
            escape = method.fixed + method.per_symbol * len(counts)
            total = escape + sum(
                n - method.discount for s, n in counts.items() if s not in excluded
            )
            if symbol in counts:
                return escape_prob * (counts[symbol] - method.discount) / total
            escape_prob *= escape / total
            excluded.update(counts)
        return escape_prob / (ALPHABET_SIZE - len(excluded))

    def log10(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def scores(spark, model, texts):
    rows_by_id = collect_by_id(score_texts(documents(spark, texts), {"lm": model}))
    return [rows_by_id[doc_id].lm for doc_id in range(len(texts))]


def test_reference_ppm_probabilities_sum_to_one_per_context():
    reference = ReferencePpm(TRAINING_TEXTS, PpmSettings(order=3))
    for context_iter, _ in reference.steps("tari mo zz"):
        contexts = list(context_iter)
        assert sum(
            reference.probability(contexts, symbol) for symbol in range(ALPHABET_SIZE)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, method", [(0, "A"), (2, "C"), (6, "D")])
def test_code_lengths_match_reference_ppm(spark, order, method):
    settings = PpmSettings(order, ESCAPE_METHODS[method])
    texts = TRAINING_TEXTS + HELD_OUT_TEXTS
    model = fit_ppm_model(documents(spark, TRAINING_TEXTS), settings=settings)
    reference = ReferencePpm(TRAINING_TEXTS, settings)
    for text, score in zip(texts, scores(spark, model, texts)):
        assert score.units == len((text or "").encode()) + 1
        assert score.log10 == pytest.approx(
            reference.log10(text), abs=1e-9 * score.units
        )


def test_scores_are_independent_of_broadcast_size(spark):
    train_docs = documents(spark, TRAINING_TEXTS)
    docs = documents(spark, TRAINING_TEXTS + HELD_OUT_TEXTS)

    def fit_and_score(head_bytes):
        models = {
            "words": fit_unigram_model(train_docs, head_bytes=head_bytes),
            "bytes": fit_ppm_model(
                train_docs, settings=PpmSettings(head_bytes=head_bytes)
            ),
        }
        broadcast_sizes = [model.weights.head.num_rows for model in models.values()]
        return broadcast_sizes, collect_by_id(score_texts(docs, models))

    (
        (full_sizes, expected),
        (partial_sizes, partial_scores),
        (empty_sizes, tail_scores),
    ) = map(fit_and_score, (1 << 30, 12_000, 0))
    assert empty_sizes == [0, 0] and all(
        0 < partial < full for partial, full in zip(partial_sizes, full_sizes)
    )
    assert partial_scores == expected and tail_scores == expected


def test_sample_scores_match_reference_models(spark, small_dir):
    docs = read_sample_rows(small_dir, "documents")
    held_out = {
        d["doc_id"] for d in docs if zlib.crc32(str(d["doc_id"]).encode()) % 5 == 1
    }
    train_texts = [doc["text"] for doc in docs if doc["doc_id"] not in held_out]
    counts = Counter(token for text in train_texts for token in [*tokenize(text), END])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    reference = ReferencePpm(train_texts, PpmSettings(as_words=True))

    actual = collect_by_id(queries.language_model_scores(spark, small_dir))
    assert len(actual) == len(docs)
    for doc in docs:
        row, tokens = actual[doc["doc_id"]], [*tokenize(doc["text"]), END]
        in_vocab_count = sum(token in counts for token in tokens)
        assert row[1:5] == (
            doc["doc_id"] in held_out,
            len(tokens),
            in_vocab_count,
            counts.total(),
        )
        unigram_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_score, reference.log10(doc["text"])), 1e-8
        )


def test_fluent_text_scores_higher_than_reversed_text(spark):
    model = fit_ppm_model(
        documents(spark, [generate_text(seed, 400) for seed in range(20)])
    )
    fluent_score, reversed_score = scores(
        spark, model, [generate_text(99, 100), generate_text(99, 100)[::-1]]
    )
    assert (
        fluent_score.log10 > reversed_score.log10 / 2
        and fluent_score.hits > reversed_score.hits
    )


def test_text_longer_than_one_slice_is_not_truncated(spark):
    texts = ["ab", "abc " * 300_000 + "zebra", None]
    settings = PpmSettings(order=1)
    model = fit_ppm_model(
        documents(spark, texts), settings=replace(settings, head_bytes=300)
    )
    expected = map(ReferencePpm(texts, settings).log10, texts)
    assert [s.log10 for s in scores(spark, model, texts)] == pytest.approx(
        list(expected), abs=1e-3
    )


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    docs = documents(spark, ["a b", "b c", None]).selectExpr(
        "nullif(doc_id, 1) AS doc_id", "text"
    )
    docs = with_conflicting_columns(
        docs.union(docs), "key row row_no weight head_lm lm"
    )
    model = fit_unigram_model(docs, head_bytes=0)
    scored = score_texts(docs, {"lm": model}).collect()
    row_counts = Counter((row.doc_id, row.row_no, *row.lm[1:]) for row in scored)
    assert row_counts == {
        (0, "extra", 3, 3): 2,
        (None, "extra", 3, 3): 2,
        (2, "extra", 1, 1): 2,
    }
    assert (model.tokens, model.distinct) == (14, 4)
    assert score_texts(docs.limit(0), {"lm": model}).collect() == []

    (uniform_score,) = scores(spark, fit_ppm_model(docs.limit(0)), ["abc"])
    assert uniform_score == pytest.approx((-4 * math.log10(ALPHABET_SIZE), 4, 0))
    assert scores(spark, fit_unigram_model(docs.limit(0)), ["abc"]) == [(0, 2, 0)]
