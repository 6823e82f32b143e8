"""Reading texts inside a task, a bounded stretch at a time."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex

CHUNK_CHARACTERS = 1 << 16


def iter_utf8(column: pa.Array) -> Iterator[bytes]:
    """The bytes of each text, one at a time. Null is empty."""
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def iter_texts(column: pa.Array) -> Iterator[str]:
    """Each text, one at a time. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return (data.decode(errors="replace") for data in iter_utf8(column))


def iter_text_chunks(text: str, size: int = CHUNK_CHARACTERS) -> Iterator[str]:
    """All of ``text`` in stretches of at most ``size``, cut after a space where there is one."""
    start = 0
    while len(text) - start > size:
        stop = text.rfind(" ", start, start + size) + 1 or start + size
        yield text[start:stop]
        start = stop
    yield text[start:]


def to_code_points(text: str) -> np.ndarray:
    """The characters of ``text`` as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_character_class_table(patterns: Sequence[str]) -> np.ndarray:
    """For every code point, the place of the first pattern it matches, or else their number."""
    everything = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = everything.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(everything), len(patterns), np.uint8)
    for number, pattern in reversed(list(enumerate(patterns))):
        for run in regex.finditer(f"{pattern}+", characters):
            classes[run.start() : run.end()] = number
    return classes


def slice_by_bytes(
    rows: pa.RecordBatch | pa.Array, max_bytes: int = 1 << 20
) -> Iterator:
    """``rows`` in parts that are single rows or hold at most ``max_bytes``."""
    if len(rows) <= 1 or rows.nbytes <= max_bytes:
        yield rows
    else:
        yield from slice_by_bytes(rows[: len(rows) // 2], max_bytes)
        yield from slice_by_bytes(rows[len(rows) // 2 :], max_bytes)
