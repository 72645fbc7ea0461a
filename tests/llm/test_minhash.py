import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from patronkit.llm import graph, minhash, queries
from patronkit.llm.minhash import (
    MinHashSettings,
    Sketcher,
    drop_near_duplicates,
    near_duplicate_groups,
)
from patronkit.llm.sql import NEAR_DUPLICATE_DOCUMENTS
from patronkit.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    run_duckdb_query,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_deduplicate(texts, threshold):
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        >= threshold * (len(left) + len(right) - overlap)
        > 0
    ]
    roots = find_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingle_set), roots[n], roots[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def mutate_text(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def numbered(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_near_duplicate_report_matches_brute_force_sql(spark, untidy_dir):
    expected = run_duckdb_query(NEAR_DUPLICATE_DOCUMENTS, untidy_dir, "documents")
    assert sum(not is_kept for *_, is_kept in expected) > 20
    assert_same_rows(queries.near_duplicate_documents(spark, untidy_dir), expected)


@pytest.mark.parametrize("block_weight", [20_000, MinHashSettings.block_weight])
def test_splitting_large_groups_into_blocks_preserves_links(spark, block_weight):
    rng = random.Random(1)
    near_duplicates = [
        mutate_text(generate_text(1, 200), rng.randint(0, 2), rng) for _ in range(150)
    ]
    around_threshold = [
        mutate_text(generate_text(2, 200), rng.randint(2, 5), rng) for _ in range(150)
    ]
    boilerplate = [
        f"{generate_text(3, 150)} {generate_text(n, 25)}" for n in range(100, 160)
    ]
    chain = [numbered("c", start, start + 100) for start in range(0, 400, 8)]
    texts = near_duplicates + around_threshold + boilerplate + chain
    rng.shuffle(texts)
    settings = MinHashSettings(block_weight=block_weight)
    actual_df = near_duplicate_groups(documents(spark, texts), settings)
    assert_same_rows(actual_df, brute_force_deduplicate(texts, Fraction(4, 5)))


def test_tile_rows_scale_linearly_with_templated_documents(spark, monkeypatch):
    def link_tiles_spy(tiles, bodies, settings):
        tile_row_counts[-1] += tiles.count()
        return original_link_tiles(tiles, bodies, settings)

    original_link_tiles = minhash._link_tiles
    tile_row_counts = []
    template = generate_text(3, 150)
    monkeypatch.setattr(minhash, "_link_tiles", link_tiles_spy)
    for size in (200, 800):
        tile_row_counts.append(0)
        texts = [f"{template} {numbered(f'own{n}.', 0, 25)}" for n in range(size)]
        texts += [f"{text} more" for text in texts[::10]]
        settings = MinHashSettings(block_weight=40_000)
        actual_df = near_duplicate_groups(documents(spark, texts), settings).orderBy(
            "doc_id"
        )
        assert [row.component_id for row in actual_df.collect()] == [
            *range(size),
            *range(0, size, 10),
        ]
    assert tile_row_counts[1] <= 5 * tile_row_counts[0]


def test_threshold_uses_exact_jaccard_similarity_of_full_texts(spark):
    at_threshold = [numbered("a", 0, 104), numbered("a", 0, 89)]
    below_threshold = [numbered("b", 0, 1004), numbered("b", 0, 853)]
    shared_prefix_texts = [
        generate_text(4, 20_000) + " " + generate_text(seed, 30_000) for seed in (5, 6)
    ]
    short_texts = ["Few WORDS", "few\twords", "few words more", "É", "é"]
    texts = [
        *at_threshold,
        *below_threshold,
        *shared_prefix_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "address node kept component_id s"
    )
    expected = brute_force_deduplicate(texts, Fraction(85, 100))
    assert [root for _, _, root, _ in expected[:11]] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        6,
        8,
        9,
        10,
    ]
    assert_same_rows(
        near_duplicate_groups(docs_df, MinHashSettings(threshold=0.85)), expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_keeps_one_row_per_group_with_duplicate_ids(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(graph, "BROADCAST_ROWS", broadcast_rows)
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    expected_rows = [(5, text_a), (5, text_b), (None, text_c), (7, None), (8, "")]
    duplicate_rows = [
        (5, text_a),
        (None, text_a),
        (6, text_a + " more"),
        (9, text_b),
        (None, text_c),
    ]
    docs_df = create_small_df(
        spark, expected_rows + duplicate_rows, "doc_id bigint, text string"
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "address row")
    )
    assert_same_rows(
        deduplicated_df, [(*row, "extra", "extra") for row in expected_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_signature_collision_rate_estimates_jaccard_similarity():
    sketcher = Sketcher(MinHashSettings(coordinates=1024))
    texts = numbered("w", 0, 30_004), numbered("w", 10_000, 40_004)
    left_signature, right_signature = (
        sketcher.signature(sketcher.shingles(text.encode())) for text in texts
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(0.5, abs=0.05)
