import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patronkit.llm import key_index
from patronkit.llm.key_index import KeyIndex, WordIndex


def reference_key_positions(indexed_keys, lookup_keys):
    positions = {key: position for position, key in enumerate(indexed_keys)}
    return [positions.get(key, -1) for key in lookup_keys]


def test_large_key_index_matches_dict_lookup():
    rng = np.random.default_rng(0)
    indexed_keys = rng.permutation(300_000)[:130_000] << 8
    lookup_keys = np.arange(300_000) << 8
    assert KeyIndex(indexed_keys).places(
        lookup_keys
    ).tolist() == reference_key_positions(indexed_keys.tolist(), lookup_keys.tolist())


@settings(deadline=None)
@given(
    st.lists(st.text("abé ", max_size=3), unique=True),
    st.lists(st.text("abé ", max_size=3)),
)
def test_word_index_matches_dict_lookup(indexed_words, lookup_words):
    index = WordIndex(pa.array(indexed_words, pa.string()))
    assert index.places(
        pa.array(lookup_words, pa.string())
    ).tolist() == reference_key_positions(indexed_words, lookup_words)


def test_word_index_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        key_index, "hash", lambda word: word.count(b".") * len(word), raising=False
    )
    index = WordIndex(pa.array(["a", "bb"]))
    assert index.places(pa.array(["bb", "cc", "a", "ddd"])).tolist() == [1, -1, 0, -1]
