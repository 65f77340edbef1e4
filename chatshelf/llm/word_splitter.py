"""Pre-tokenization for byte-level BPE: split text into words, whose boundaries merges never cross."""

import re
import sys
import unicodedata
from functools import cache
from itertools import groupby

import regex
from tokenizers.pre_tokenizers import ByteLevel

# The byte-level pre-tokenizer pattern, with placeholders for the letter and number character classes.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"


class WordSplitter:
    """Pre-tokenizer that matches the ``tokenizers`` library.

    Code points in ``unknown_codes`` are newer than the library's Unicode tables and are treated as punctuation.
    """

    def __init__(self, unknown_codes: list[int]):
        base = {"letter": r"\p{L}", "number": r"\p{N}"}
        known = {
            name: (
                f"[{chars}--[{_format_char_ranges(unknown_codes)}]]"
                if unknown_codes
                else chars
            )
            for name, chars in base.items()
        }
        self._quick, self._exact = (
            regex.compile(_PATTERN.format(**classes), regex.V1)
            for classes in (base, known)
        )
        bmp_ranges = _format_char_ranges(
            [code for code in unknown_codes if code <= 0xFFFF]
        )
        self._may_be_new = re.compile(f"[{bmp_ranges}\U00010000-\U0010ffff]")

    def split(self, text: str) -> list[str]:
        """Split a text into words that concatenate back to the original text."""
        return (self._exact if self._may_be_new.search(text) else self._quick).findall(
            text
        )


@cache
def newer_than_library() -> list[int]:
    """Return alphanumeric code points that are unassigned in ``unicodedata`` and punctuation in ``tokenizers``."""
    alphanumeric = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned = (char for char in alphanumeric if unicodedata.category(char) == "Cn")
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [ord(char) for char in unassigned if len(pre_tokenize(f"!{char}")) == 1]


def _format_char_ranges(codes: list[int]) -> str:
    runs = (
        [code for _, code in run]
        for _, run in groupby(enumerate(codes), lambda pair: pair[1] - pair[0])
    )
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
