import weakref
import zlib
from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from tokenizers import Tokenizer

from patronkit.llm import packing, queries
from patronkit.llm.conversations import conversation_examples
from patronkit.llm.packing import SequenceLimits
from patronkit.llm.vocabulary import pack_token_ids, read_tokenizer
from patronkit.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "doc_id bigint, token_ids binary, loss_mask binary"


@pytest.fixture(scope="module")
def spec():
    return read_tokenizer(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(spec):
    tokenizer = Tokenizer.from_str(spec)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_segments(segments, group_col, offset_col):
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        groups[segment[group_col]].append(segment)
    for group in groups.values():
        offsets = np.cumsum([0, *(segment.length for segment in group)])
        assert [segment[offset_col] for segment in group] == offsets[:-1].tolist()
    return groups


def assert_valid_packing(segments, texts, encode):
    """Assert that each token is packed once and no sequence overflows; return sequence lengths."""
    segments_by_doc = group_segments(segments, "doc_id", "start")
    assert segments_by_doc.keys() == texts.keys()
    for doc_id, doc_segments in segments_by_doc.items():
        ids = [*encode(texts[doc_id]), 0]
        assert (
            {s.doc_tokens for s in doc_segments}
            == {sum(s.length for s in doc_segments)}
            == {len(ids)}
        )
        for segment in doc_segments:
            segment_tokens = ids[segment.start : segment.start + segment.length]
            assert segment_tokens and segment.ids_crc32 == zlib.crc32(
                pack_token_ids(segment_tokens)
            )
    sequences = group_segments(segments, "sequence_id", "offset").values()
    lengths = [sum(segment.length for segment in sequence) for sequence in sequences]
    assert max(lengths) <= 1024
    return lengths


def test_sample_documents_are_fully_packed_with_minimal_padding(
    spark, untidy_dir, ids_of
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(untidy_dir, "documents")
    }
    lengths = assert_valid_packing(
        queries.packed_pieces(spark, untidy_dir).collect(), texts, ids_of
    )
    assert sum(lengths) / (1024 * len(lengths)) > 0.99


def test_edge_case_token_ids_match_tokenizers_library(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000), "\n" * 1_200_000 + "far down"]
    docs = with_conflicting_columns(
        documents(spark, texts), "token_ids loss_mask start length sequence_id"
    )
    assert_valid_packing(
        queries.pack_documents(docs).collect(), dict(enumerate(texts)), ids_of
    )


def test_instruction_examples_are_packed_and_assembled_within_limits(
    spark, spec, ids_of
):
    # The prompts and responses are synthetic test data.
    rows = [
        (n, generate_text(n, n % 40), generate_text(-n, n * 7 % 30)) for n in range(200)
    ] + [(200, None, None)]
    pairs = create_small_df(
        spark, rows, "doc_id bigint, prompt string, response string"
    )
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=48)
    segments = packing.pack(packing.instruction_examples(pairs, spec, 0), limits)

    for doc_id, doc_segments in group_segments(
        segments.collect(), "doc_id", "start"
    ).items():
        prompt, response = ids_of(rows[doc_id][1]), [*ids_of(rows[doc_id][2]), 0]
        assert b"".join(s.token_ids for s in doc_segments) == pack_token_ids(
            prompt + response
        )
        assert b"".join(s.loss_mask for s in doc_segments) == bytes(
            [0] * len(prompt) + [1] * len(response)
        )

    sequences = packing.assemble_sequences(segments, limits).collect()
    assert {(len(row.token_ids), len(row.loss_mask)) for row in sequences} == {
        (4 * 128, 128)
    }
    assert max(sum(row.segment_lengths) for row in sequences) == 128
    assert max(len(row.segment_lengths) for row in sequences) == 3
    assert max(sum(row.loss_mask) for row in sequences) == 48
    expected_loss_tokens = sum(len(ids_of(response)) + 1 for *_, response in rows)
    assert sum(sum(row.loss_mask) for row in sequences) == expected_loss_tokens


def test_segments_with_complementary_demands_share_a_sequence(spark):
    short_and_dense = pack_token_ids(range(30)), bytes([1] * 30)
    long_and_sparse = pack_token_ids(range(70)), bytes([0] * 60 + [1] * 10)
    rows = [(n, *(short_and_dense if n < 20 else long_and_sparse)) for n in range(40)]
    examples = create_small_df(spark, rows, EXAMPLE_SCHEMA).coalesce(1)
    segments = packing.pack(
        examples, SequenceLimits(tokens=100, segments=4, loss_tokens=40)
    ).collect()
    assert (
        len(segments) == 40 and len({segment.sequence_id for segment in segments}) == 20
    )


def test_pack_handles_nulls_duplicates_and_short_masks(spark):
    ids = pack_token_ids([7, 8, 9])
    rows = [
        (1, ids, None),
        (1, ids, None),
        (None, ids, b"\0"),
        (2, None, None),
        (3, b"", b""),
    ]
    segments = packing.pack(create_small_df(spark, rows, EXAMPLE_SCHEMA)).collect()
    actual = sorted(
        (segment.doc_id or 0, segment.length, segment.loss_tokens)
        for segment in segments
    )
    assert actual == [(0, 3, 2), (1, 3, 3), (1, 3, 3)]


def test_empty_input_produces_no_segments(spark):
    assert queries.pack_documents(documents(spark, [])).collect() == []


def test_sequence_limits_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)


def test_placement_matches_reference_dot_product_packer(spark):
    rng = np.random.default_rng(5)
    limits = SequenceLimits(tokens=1009, segments=5, loss_tokens=499)
    lengths = rng.choice(np.arange(1, 499), 60, replace=False)
    demands = np.column_stack([lengths, np.ones(60, int), rng.integers(0, lengths + 1)])
    capacity = np.array(astuple(limits))
    pending = list(range(60))
    expected = []
    while pending:
        remaining, weights = capacity.copy(), (demands[pending] / capacity).sum(axis=0)
        expected.append([])
        while candidates := [n for n in pending if (demands[n] <= remaining).all()]:
            best = max(
                candidates,
                key=lambda n: (weights * demands[n] * remaining / capacity**2).sum(),
            )
            expected[-1].append(best)
            pending.remove(best)
            remaining -= demands[best]

    rows = [
        (n, pack_token_ids([7] * size), (b"\1" * loss_tokens).ljust(size, b"\0"))
        for n, (size, _, loss_tokens) in enumerate(demands.tolist())
    ]
    segments = packing.pack(
        create_small_df(spark, rows, EXAMPLE_SCHEMA).coalesce(1), limits
    ).collect()
    sequences = sorted(group_segments(segments, "sequence_id", "offset").items())
    assert [
        [segment.doc_id for segment in sequence] for _, sequence in sequences
    ] == expected

    tied_examples = create_small_df(
        spark, [(n, pack_token_ids([7] * 400), None) for n in (2, 1)], EXAMPLE_SCHEMA
    )
    assert packing.pack(tied_examples.coalesce(1), limits).first().doc_id == 2


def reference_encode_conversations(rows, encode):
    """Return the token IDs and loss mask for each conversation."""
    encoded = defaultdict(lambda: ([], bytearray()))
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: [(x is not None, x) for x in row]
    ):
        header = encode(f"{role or ''}\n")
        body = [*encode(text), 0]
        encoded[conv_id][0].extend(header + body)
        encoded[conv_id][1].extend(
            [0] * len(header) + [role == "assistant"] * len(body)
        )
    return encoded


def test_sample_conversations_are_fully_packed_and_exercise_every_limit(
    spark, large_dir, ids_of
):
    rows = [tuple(row.values()) for row in read_sample_rows(large_dir, "conversations")]
    segments = queries.packed_conversations(spark, large_dir).collect()
    segments_by_conv = group_segments(segments, "conv_id", "start")
    for conv_id, (ids, mask) in reference_encode_conversations(rows, ids_of).items():
        assert sum(segment.length for segment in segments_by_conv[conv_id]) == len(ids)
        for segment in segments_by_conv[conv_id]:
            span = slice(segment.start, segment.start + segment.length)
            assert segment[-2:] == (
                zlib.crc32(pack_token_ids(ids[span])),
                zlib.crc32(mask[span]),
            )
            assert segment.loss_tokens == sum(mask[span])

    # A limit is binding if it alone stops a segment of a later sequence from fitting in an earlier one.
    sequence_ids = np.array([segment.sequence_id for segment in segments])
    demands = np.array([(s.length, 1, s.loss_tokens) for s in segments])
    is_binding = np.zeros(3, bool)
    for sequence_id in set(sequence_ids):
        remaining = astuple(queries.CONVERSATION_LIMITS) - demands[
            sequence_ids == sequence_id
        ].sum(axis=0)
        exceeds = demands[sequence_ids > sequence_id] > remaining
        is_binding |= exceeds[exceeds.sum(axis=1) == 1].any(axis=0)
        assert (remaining >= 0).all()
    assert is_binding.all()


def test_malformed_and_long_conversations_preserve_all_turns(spark, spec, ids_of):
    # The turns are synthetic test data.
    rows = [
        (1, n // 2, ("user", "assistant")[n % 2], generate_text(n, 5)) for n in range(7)
    ]
    rows += [
        (2, 0, "assistant", None),
        (2, 0, "assistant", None),
        (2, None, None, generate_text(9, 9000)),
    ]
    rows += [(None, 1, "user", ""), (None, 0, "system", "Be brief.")]
    turns = create_small_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    examples = conversation_examples(
        with_conflicting_columns(turns, "place key"), spec, 0, 3
    ).sort("example")
    actual = examples.select("example.*", "token_ids", "loss_mask").collect()
    assert [row[:2] for row in actual] == [(None, 0), (1, 0), (1, 1), (1, 2), (2, 0)]
    for conv_id, (ids, mask) in reference_encode_conversations(rows, ids_of).items():
        chunks = [row[2:] for row in actual if row.conv_id == conv_id]
        assert list(map(b"".join, zip(*chunks))) == [pack_token_ids(ids), mask]
    assert conversation_examples(turns.limit(0), spec, 0).collect() == []


def test_tokenization_and_packing_share_one_python_worker(spark, spec):
    docs = documents(
        spark, [None, "", *(generate_text(n, 90 * n) for n in range(1, 20))]
    )
    plan = queries.pack_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "EvalPython" not in plan
    unfused, fused = (
        packing.pack(
            packing.document_examples(docs, spec, 0, deferred=deferred)
        ).collect()
        for deferred in (False, True)
    )
    assert fused == unfused


def test_encoder_is_freed_without_garbage_collection(spec):
    encoder = packing._Encoder(spec)
    encoder.encode("a few words")
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None
