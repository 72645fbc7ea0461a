"""Unicode character handling that matches the ``tokenizers`` library.

Python, the ``regex`` module and ``tokenizers`` each use a different Unicode version. For recently
added characters they disagree on letter classification, lowercasing and composition, any of which
can change token ids.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

PLANE_SIZE = 1 << 16

_UNICODE_CLASS_PATTERN = r"\\p\{\w+\}|\\s"


def compile_split_pattern(pattern: str) -> re.Pattern:
    """Compile a split pattern, expanding its Unicode classes as ``tokenizers`` defines them."""
    bracketed = re.sub(
        rf"\[[^]]*\]|({_UNICODE_CLASS_PATTERN})",
        lambda match: f"[{match[1]}]" if match[1] else match[0],
        pattern.replace(r"\S", r"[^\s]"),
    )
    return re.compile(
        re.sub(
            _UNICODE_CLASS_PATTERN,
            lambda match: _expand_unicode_class(match[0]),
            bracketed,
        )
    )


def is_unicode_3_2(text: str) -> bool:
    """Return whether the text is all Unicode 3.2, and so normalises identically across versions."""
    return text.isascii() or _unicode_3_2_pattern().fullmatch(text) is not None


@cache
def _unicode_3_2_pattern() -> re.Pattern:
    assigned = (c for c in next(_planes()) if unicodedata.ucd_3_2_0.category(c) != "Cn")
    return re.compile(f"[{_format_char_ranges(''.join(assigned))}]*+")


@cache
def _expand_unicode_class(unicode_class: str) -> str:
    filter_to_class = normalizers.Replace(
        Regex(f"[^{unicode_class}]+"), ""
    ).normalize_str
    return _format_char_ranges("".join(map(filter_to_class, _planes())))


def _planes() -> Iterator[str]:
    """Yield the characters of each Unicode plane, excluding surrogates."""
    for start in range(0, sys.maxunicode, PLANE_SIZE):
        code_points = np.arange(start, start + PLANE_SIZE, dtype="<u4")
        yield code_points.tobytes().decode("utf-32-le", "ignore")


def _format_char_ranges(characters: str) -> str:
    """Format characters, given in ascending order, as ranges for a regex character class."""
    code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08X}-\U{run[-1]:08X}" for run in runs)
