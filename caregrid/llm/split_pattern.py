"""Compile a tokenizer's split pattern with character classes pinned to tiktoken's definitions.

Which characters count as letters or numbers changes with each Unicode version, and every regex
engine ships its own tables. The classes are therefore read from tiktoken once and expanded into
explicit code point ranges, so executors split text identically regardless of installed versions.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import tiktoken

_MAX_BMP_CODE_POINT = 0xFFFF
_ESCAPE_PATTERN = r"\\[pP]\{\w+\}|\\."


@dataclass(frozen=True)
class SplitPattern:
    """A full Unicode pattern, plus a faster one for text in the Basic Multilingual Plane (BMP)."""

    full: re.Pattern
    basic: re.Pattern

    def split(self, text: str) -> list[str]:
        """Return all matches in order."""
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.basic if is_bmp else self.full).findall(text)


def pinned(pattern: str) -> SplitPattern:
    """Compile a tiktoken pattern, expanding its character classes into explicit ranges."""

    def compile_expanded(max_code_point: int) -> re.Pattern:
        def expand_class(match: re.Match, template: str = "[{}]") -> str:
            if match[0].startswith("["):
                return re.sub(
                    _ESCAPE_PATTERN, lambda inner: expand_class(inner, "{}"), match[0]
                )
            return (
                template.format(_char_class_ranges(match[0], max_code_point))
                if match[0][1] in "pPsSdDwW"
                else match[0]
            )

        return re.compile(
            re.sub(rf"\[(?:\\.|[^\]])*\]|{_ESCAPE_PATTERN}", expand_class, pattern)
        )

    return SplitPattern(
        compile_expanded(sys.maxunicode), compile_expanded(_MAX_BMP_CODE_POINT)
    )


def _char_class_ranges(name: str, max_code_point: int) -> str:
    edges = np.flatnonzero(
        np.diff(
            _char_class_mask(name)[: max_code_point + 1], prepend=False, append=False
        )
    )
    return "".join(
        rf"\U{start:08x}-\U{end - 1:08x}" for start, end in edges.reshape(-1, 2)
    )


@cache
def _char_class_mask(name: str) -> np.ndarray:
    """Return a mask of the code points in a class, using an encoding that drops all others."""
    if name[1].isupper():
        return ~_char_class_mask(name[:2].lower() + name[2:])
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = True
    return mask
