"""Detection and redaction of personal identifiers (PII), including obfuscated ones.

A cascade of transducers normalises homoglyphs, spelled-out digits and written-out "at" and "dot".
Each transducer tracks the source offsets of every output character. Detectors run on both the
source and the normalised text. Spans in the normalised text are mapped back to source offsets, so
a redaction covers exactly the obfuscated text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.llm.batches import map_texts

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, is_plain: boolean>>"
)

# Maps Cyrillic and Greek letters to their Latin look-alikes.
HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТХаеорсухѕіјԁһ", "ABEKMHOPCTXaeopcyxsijdh")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu")),
    "。": ".",
    "−": "-",
}
DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# Common email top-level domains, excluding those that are also everyday words.
TOP_LEVEL_DOMAINS = """
    au biz br ca ch cn co com de edu es eu fr gov info io jp mil net nl org pl ru se uk
""".split()

_DIGIT_NAME = f"(?:{'|'.join(DIGIT_NAMES)})"
_BRACKETED_AT = r" {0,2}[\[({<] ?(?:at|@) ?[\])}>] {0,2}"
_BRACKETED_DOT = r" {0,2}[\[({<] ?(?:dot|\.) ?[\])}>] {0,2}"
_OBFUSCATED_DOT = f"(?:{_BRACKETED_DOT}| dot )"
_OBFUSCATED_DOMAIN = rf"[\w-]++(?:(?:\.| dot )[\w-]++)*?(?:{_BRACKETED_DOT}\w| dot (?:{'|'.join(TOP_LEVEL_DOMAINS)})\b)"
# Text that does not match this pattern cannot contain an identifier, plain or obfuscated.
_PREFILTER_PATTERN = (
    r"[0-9@]|[^\x00-\x7F\xC0-\x{17E}]"
    rf"|(?i:\b(?:dot|{_DIGIT_NAME})\b|[\[({{<] ?(?:at\b|\.))"
)


class Span(NamedTuple):
    """An identifier's code point range ``[start, end)``; plain if found without deobfuscation."""

    start: int
    end: int
    kind: str
    is_plain: bool


def find_identifiers(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add an ``identifiers`` column with the PII spans in each text, sorted by start and kind.

    Null or empty text has no spans, and long text is scanned in full. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. An existing
    ``identifiers`` column is overwritten.
    """

    def find_spans(texts: pa.Array) -> list[Sequence[Span]]:
        return [
            identifiers(text.as_py()) if is_candidate else ()
            for text, is_candidate in zip(texts, _matches_prefilter(texts))
        ]

    return docs.withColumn(
        "identifiers", map_texts(text_column, find_spans, SPANS_TYPE)
    )


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each identifier with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping identifiers share the first one's placeholder. Null text stays null, and all other
    characters, rows and columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        is_candidate = _matches_prefilter(texts)
        redacted = [
            _redact_text(text) for text in texts.filter(is_candidate).to_pylist()
        ]
        return pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))

    return docs.withColumn(
        text_column,
        F.when(
            F.isnotnull(text_column), map_texts(text_column, redact_batch, "string")
        ),
    )


def identifiers(text: str) -> list[Span]:
    """Return all plain PII spans, plus any others not already covered by spans of the same kind."""
    spans = [Span(*detection, True) for detection in _detect(text, _PLAIN_DETECTORS)]
    covered = {kind: np.zeros(len(text), bool) for kind in PII_KINDS}
    for span in spans:
        covered[span.kind][span.start : span.end] = True

    normalised = deobfuscate(text)
    for match_start, match_end, kind in _detect(
        normalised.text, _PLAIN_DETECTORS + _UNDELIMITED_DETECTORS
    ):
        start = int(normalised.starts[match_start])
        end = int(normalised.ends[match_end - 1])
        if not covered[kind][start:end].all():
            covered[kind][start:end] = True
            spans.append(Span(start, end, kind, False))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _matches_prefilter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in identifiers(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


class Aligned(NamedTuple):
    """Text with an offset mapping: character ``i`` came from ``starts[i]:ends[i]`` in the source."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def rewrite(
        self, pattern: regex.Pattern, replacer: Callable[[regex.Match], str]
    ) -> "Aligned":
        """Replace each match with at most one character, which inherits the match's source span."""
        ends = self.ends.copy()
        keep_mask = np.ones(len(self.text), bool)

        def replace(match: regex.Match) -> str:
            replacement = replacer(match)
            ends[match.start()] = ends[match.end() - 1]
            keep_mask[match.start() + len(replacement) : match.end()] = False
            return replacement

        return Aligned(
            pattern.sub(replace, self.text), self.starts[keep_mask], ends[keep_mask]
        )


def deobfuscate(text: str) -> Aligned:
    """Return the deobfuscated text with an offset mapping to the source."""
    folded = text.translate(
        {ord(character): _fold_to_ascii(character) for character in set(text)}
    )
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    aligned = Aligned(folded, offsets[:-1], offsets[1:])
    for pattern, replacer in _TRANSDUCERS:
        aligned = aligned.rewrite(pattern, replacer)
    return aligned


def _fold_to_ascii(character: str) -> str:
    """Return the character's ASCII equivalent, or the character itself if there is none."""
    normalised = unicodedata.normalize("NFKC", character)
    if len(normalised) == 1 and normalised.isascii():
        return normalised
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    return (
        "-"
        if unicodedata.category(character) == "Pd"
        else HOMOGLYPHS.get(character, character)
    )


def _compile_ignore_case(pattern: str) -> regex.Pattern:
    return regex.compile(pattern, regex.IGNORECASE | regex.ASCII)


_TRANSDUCERS = (
    (regex.compile(r"\p{Cf}+"), lambda match: ""),
    (
        _compile_ignore_case(rf"\b({_DIGIT_NAME})\b(?:[ -](?={_DIGIT_NAME}\b))?"),
        lambda match: str(DIGIT_NAMES.index(match[1].lower())),
    ),
    (regex.compile(r"[Oo](?<=[0-9].)(?=[0-9])"), lambda match: "0"),
    (regex.compile(r"[Il](?<=[0-9].)(?=[0-9])"), lambda match: "1"),
    (_compile_ignore_case(r"\bplus ?(?=[0-9])"), lambda match: "+"),
    # Treat a bare "at" as an ordinary word unless a plausible obfuscated domain follows it.
    (
        _compile_ignore_case(rf"{_BRACKETED_AT}| @ | at (?={_OBFUSCATED_DOMAIN})"),
        lambda match: "@",
    ),
    (_compile_ignore_case(rf"(?<=\w){_OBFUSCATED_DOT}(?=\w)"), lambda match: "."),
)


class _Detector(NamedTuple):
    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]


def _detect(
    text: str, detectors: Sequence[_Detector]
) -> Iterator[tuple[int, int, str]]:
    for kind, pattern, is_valid in detectors:
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


# (*SKIP) resumes the search after a run that failed to match. No match can start inside the run,
# and retrying at each position would take quadratic time on very long words.
_PLAIN_DETECTORS = (
    _Detector(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        bool,
    ),
    _Detector("ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    _Detector("card", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    _Detector("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)
# The plain patterns merge adjacent numbers into a single match that is too long to be valid.
_UNDELIMITED_DETECTORS = (
    _Detector(
        "card",
        regex.compile(
            r"(?<![0-9])[0-9]{4}(?:[0-9]{10,15}|(?:[ -][0-9]{4}){3})(?![0-9])"
        ),
        _is_card,
    ),
    _Detector(
        "phone",
        regex.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?![0-9])"),
        _is_phone,
    ),
)
