"""The pre-tokenization regex that splits text into pieces for byte-level BPE to encode independently."""

from __future__ import annotations

import re
import sys

import numpy as np
import tiktoken

# Do not change: the vocabularies depend on this exact pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def compile_split_pattern() -> re.Pattern[str]:
    """Compile `SPLIT_PATTERN` with its letter, number and whitespace classes expanded to match tiktoken's.

    Regex engines support different Unicode versions. With another engine's classes, text in a newly added script
    would be split differently, producing different tokens in training and serving.
    """
    letters, numbers, spaces = map(_expand_character_class, (r"\p{L}", r"\p{N}", r"\s"))
    replacements = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    return re.compile(
        re.sub(
            "|".join(map(re.escape, replacements)),
            lambda match: replacements[match[0]],
            SPLIT_PATTERN,
        )
    )


def _expand_character_class(character_class: str) -> str:
    """Expand a character class into explicit code point ranges.

    A tiktoken encoding drops anything its pattern does not match, so a round trip returns only the class members.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.frombuffer(
        encoding.decode(encoding.encode_ordinary(all_chars)).encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08X}-\U{run[-1]:08X}" for run in runs)
