import hashlib
import json
import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronkit.llm import bpe, queries
from patronkit.llm.vocabulary import Vocabulary, read_tokenizer
from patronkit.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

BYTES, WORDS = FILES = queries.PACKING_TOKENIZER, queries.WORD_TOKENIZER
FRAGMENTS = [
    *" \n\t'slE1.-ΣİÅ漢😀̣́한 \x1c\x85 ",
    *(
        "the",
        "'ll",
        "'re",
        "<|endoftext|>",
        "<|endof",
        "ing" * 30,
        " " * 70,
        "!'" * 40,
        "7" * 70,
    ),
    # A letter, an uppercase letter, a digit and two combining marks from recent Unicode versions.
    *"\u088f\ua7cb\U00011de0\u07fd\u0898",
]
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@cache
def coders(name):
    spec = read_tokenizer(name)
    vocabulary = Vocabulary(spec)
    streaming_coders = bpe.StreamingEncoder(vocabulary), bpe.StreamingDecoder(
        vocabulary
    )
    return Tokenizer.from_str(spec), *streaming_coders


def split_into_chunks(values, chunk_size):
    return [values[i : i + chunk_size] for i in range(0, len(values), chunk_size)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_match_reference_tokenizer(spark, untidy_dir, tmp_path):
    reference, *_ = coders(WORDS)
    texts = [row["text"] for row in read_sample_rows(untidy_dir, "documents")]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.token_digests(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert actual[doc_id][1:] == (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decoded),
        )


@pytest.mark.parametrize("name", FILES)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.integers(1, 90)
)
@DETERMINISTIC_SETTINGS
def test_encoding_is_independent_of_chunk_size(name, text, chunk_size):
    reference, encoder, _ = coders(name)
    ids = np.frombuffer(
        b"".join(encoder.encode(split_into_chunks(text, chunk_size))), "<u4"
    )
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_unicode_normalization_and_pretokenization_match_reference(name):
    reference, encoder, _ = coders(name)
    code_points = [
        *range(0xD800),
        *range(0xF900, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    for chunk in split_into_chunks(code_points, 16):
        text = " ".join(f"A{chr(code_point)}\u0301\u0323b" for code_point in chunk)
        assert (
            encoder.ids_of(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", FILES)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 51_000), max_size=30),
    st.integers(1, 5),
)
@DETERMINISTIC_SETTINGS
def test_decoding_is_independent_of_chunk_size(name, ids, chunk_size):
    reference, _, decoder = coders(name)
    text = "".join(decoder.decode(split_into_chunks(np.array(ids, int), chunk_size)))
    assert text == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", FILES)
def test_encodes_very_long_word_in_bounded_memory(name):
    transducer = bpe.MergeTransducer(Vocabulary(read_tokenizer(name)))
    word = "".join(
        random.Random(0).choices(["the", "re", "a", "in", "s", "tion"], k=20_000)
    )
    ids = []
    for chunk in split_into_chunks(word[:-1].encode(), 100):
        ids += transducer.feed(chunk)
        assert len(transducer.pending) <= 3 * transducer.lookahead < len(word) / 20
    ids += transducer.finish(word[-1].encode())
    assert ids == coders(name)[0].encode(word, add_special_tokens=False).ids


def test_lookahead_bound_is_longest_merge_chain_with_increasing_rank():
    token_widths = dict.fromkeys(range(4), 1) | dict.fromkeys(range(4, 7), 2)
    right_to_left_merges = [(2, 3, 4), (1, 2, 5), (0, 1, 6)]
    assert bpe.compute_lookahead_bound(right_to_left_merges, token_widths) == 3
    assert bpe.compute_lookahead_bound(right_to_left_merges[::-1], token_widths) == 1


def test_byte_level_round_trip_is_lossless(spark):
    spec = read_tokenizer(BYTES)
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids decoded"
    )
    rows = bpe.decode(bpe.encode(docs_df.union(docs_df), spec), spec).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(row.decoded == (row.text or "") for row in rows)
    assert bpe.round_trip(docs_df.union(docs_df), spec).collect() == rows
    assert bpe.decode(bpe.encode(documents(spark, []), spec), spec).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    first_id, *remaining_ids = (
        coders(WORDS)[0].encode("Zürich hills", add_special_tokens=False).ids
    )
    rows = [(None,), ([],), ([first_id, None, -5, 10**6, *remaining_ids],)]
    df = create_small_df(spark, rows, "token_ids array<int>")
    decoded = bpe.decode(df, read_tokenizer(WORDS), readable=True).collect()
    assert [row.decoded for row in decoded] == ["", "", "zürich hills"]


@pytest.mark.parametrize("stage", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_stages(stage):
    spec = json.loads(read_tokenizer(BYTES)) | {stage: {"type": "Other"}}
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary(json.dumps(spec))
