"""Pre-tokenization: split text into the pieces that a tokenizer encodes separately."""

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex

from tillroll.llm.texts import (
    CHUNK_CHARACTERS,
    build_character_class_table,
    to_code_points,
)

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"

# The standard GPT-2 split into contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = _CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Letters and numbers assigned after Unicode 16. The regex module recognises them, but tiktoken
# treats them as unassigned and splits them like punctuation.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
)

# Check one broad range first so Latin, Greek and Cyrillic text skips the full list of ranges.
_POST_UNICODE_16_CHAR = re.compile(f"[{_RANGES[0]}-{_RANGES[-1]}](?<=[{_RANGES}])")
_NONCHARACTER = chr(0xFFFF)

_CONTRACTION = re.compile(_CONTRACTIONS)
_END_OF_WORD = regex.compile(r"\p{L}(?!\p{L})|\Z")


class PreTokenizer:
    """Splits text into the matches of a pattern, using Unicode 16 character classes.

    ``SPLIT_PATTERN`` has a vectorised fast path, since its matches can be derived from the classes
    of adjacent characters. Other patterns fall back to a much slower regex search.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._is_customary = pattern == SPLIT_PATTERN
        if self._is_customary:
            self._classes = build_character_class_table([r"\s", r"\p{L}", r"\p{N}"])

    def pieces(self, text: str) -> pa.LargeBinaryArray:
        """Return the UTF-8 bytes of every match in ``text``, processing it in chunks."""
        masked_text = (
            text if text.isascii() else _POST_UNICODE_16_CHAR.sub(_NONCHARACTER, text)
        )
        split_fn = self._by_classes if self._is_customary else self._by_search
        return pa.chunked_array(
            split_fn(text, masked_text), pa.large_binary()
        ).combine_chunks()

    def _by_search(self, text: str, masked_text: str) -> Iterator[pa.Array]:
        matches = (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        )
        while batch := list(islice(matches, CHUNK_CHARACTERS)):
            yield pa.array(batch, pa.large_binary())

    def _by_classes(self, text: str, masked_text: str) -> Iterator[pa.Array]:
        start = 0
        while start < len(text):
            stop = _END_OF_WORD.search(masked_text, start + CHUNK_CHARACTERS).end()
            data = text[start:stop].encode()
            char_offsets = np.flatnonzero(
                np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
            )
            offsets = char_offsets.compress(self._borders(masked_text[start:stop]))
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            yield pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
            start = stop

    def _borders(self, text: str) -> np.ndarray:
        """Return a boolean mask of match starts, with an extra boundary for the end of the text.

        A match is a run of one character class. The last whitespace character before other text is
        split from its run, and attached to that text if it is a plain space. Contractions are
        recognised only at the start of a match.
        """
        code_points = to_code_points(text)
        classes = self._classes.take(code_points)
        boundaries = np.ones(len(text) + 1, bool)
        boundaries[1:-1] = classes[1:] != classes[:-1]
        is_last_whitespace = boundaries[1:-1] & (classes[:-1] == 0)
        boundaries[:-2] |= is_last_whitespace
        boundaries[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
        for contraction in _CONTRACTION.finditer(text):
            if boundaries[contraction.start()]:
                boundaries[contraction.start() + 1], boundaries[contraction.end()] = (
                    False,
                    True,
                )
        return boundaries
