"""Byte-pair encoding (BPE) vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Sequence
from pathlib import Path

from tokenizers import normalizers

from patronkit.llm.characters import is_unicode_3_2

ID_BYTES = 4
MAX_CACHED_WORDS = 200_000
MAX_CACHED_WORD_LENGTH = 40

# Default split pattern of the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern for vocabularies that use an end-of-word suffix and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LIBRARY_NORMALISERS = {"NFC": normalizers.NFC(), "Lowercase": normalizers.Lowercase()}
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON text from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_alphabet() -> list[str]:
    """Return the byte-to-character table, remapping space and unprintable bytes from U+0100 up."""
    extra = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(extra)
        for c in map(chr, range(0x100))
    ]


class Vocabulary:
    """The tokens, merges and preprocessing steps of a byte-level BPE tokenizer.

    Unsupported steps raise ``ValueError`` rather than being approximated.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain BPE models are supported")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [
            m.split(" ") if isinstance(m, str) else m for m in model["merges"]
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.specials = _parse_special_tokens(spec["added_tokens"])
        self.pattern = _get_split_pattern(
            _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        self.decodes_bytes = spec["decoder"] is not None
        if self.decodes_bytes and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder {spec['decoder']}")

        steps = _get_stage_steps(spec["normalizer"], "normalizers")
        if self.pattern == WORD_PATTERN:
            steps = [step for step in steps if step != _COLLAPSE_SPACE]
        self._normalisers = [step["type"] for step in steps]
        if not set(self._normalisers) <= _LIBRARY_NORMALISERS.keys():
            raise ValueError(f"unsupported normalisers {self._normalisers}")

        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._byte_of = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }

    def split_at_specials(self, text: str) -> tuple[list[tuple[str, int]], str]:
        """Split on special tokens into ``(preceding text, token id)`` pairs and trailing text."""
        *parts, trailing_text = self._special.split(text)
        return list(zip(parts[::2], map(self.specials.get, parts[1::2]))), trailing_text

    def normalise(self, text: str) -> str:
        """Normalise text before splitting. Lowercasing is per character, with no final-sigma rule.

        Python's built-ins are much faster, so the ``tokenizers`` normalisers are used only for
        text with characters newer than Unicode 3.2.
        """
        use_library = bool(self._normalisers) and not is_unicode_3_2(text)
        for step in self._normalisers:
            if use_library:
                text = _LIBRARY_NORMALISERS[step].normalize_str(text)
            elif step == "NFC":
                text = unicodedata.normalize("NFC", text)
            else:
                text = text.replace("Σ", "σ").lower()
        return text

    def raw_bytes(self, token: str) -> bytes:
        """Decode a token to its raw bytes, dropping any end-of-word suffix."""
        if token in self.specials:
            return token.encode()
        return bytes(map(self._byte_of.__getitem__, token.removesuffix(self.word_end)))


class TokenIdCache(dict):
    """Cache of packed token ids for the first ``capacity`` short strings, with no eviction."""

    def __init__(
        self, encode: Callable[[str], bytes], capacity: int = MAX_CACHED_WORDS
    ) -> None:
        self._encode, self._capacity = encode, capacity

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH and len(self) < self._capacity:
            self[word] = ids
        return ids


def with_word_cache(encode: Callable[[str], bytes]) -> Callable[[str], bytes]:
    """Wrap ``encode`` with a per-word cache so that frequent words are encoded only once.

    This is safe because neither split pattern joins a word's leading space to the preceding text.
    """
    encode_with_space = TokenIdCache(lambda word: encode(" " + word)).__getitem__

    def encode_text(text: str) -> bytes:
        first, *rest = _SPACE_BEFORE_WORD.split(text)
        return encode(first) + b"".join(map(encode_with_space, rest))

    return encode_text


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    """List the steps of a pipeline stage, which may be ``None``, a single step or a sequence."""
    if stage is None:
        return []
    return stage[steps_key] if stage["type"] == "Sequence" else [stage]


def _parse_special_tokens(added_tokens: Sequence[dict]) -> dict[str, int]:
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[option] for token in added_tokens for option in unsupported_options):
        raise ValueError("added tokens must be matched exactly as they are written")
    return {token["content"]: token["id"] for token in added_tokens}


def _get_split_pattern(steps: Sequence[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": pattern,
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern == {"Regex": WORD_PATTERN}:
            return WORD_PATTERN
    raise ValueError(f"unsupported pre-tokenizer {steps}")
