"""Language-agnostic features that measure text composition and repetition."""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.texts import (
    CHUNK_CHARACTERS,
    build_character_class_table,
    to_code_points,
    iter_texts,
    iter_text_chunks,
)

_CHARACTER_CLASS_PATTERNS = {
    "capitals": r"\p{Lu}",
    "other_letters": r"[\p{L}\p{M}]",
    "digits": r"\p{N}",
    "line_ends": r"\n",
    "spaces": r"\s",
    "stops_and_commas": r"[.,;:。、，]",
    "exclamations": r"[!?！？]",
    "quotes_and_brackets": r"""['"\p{Pi}\p{Pf}\p{Ps}\p{Pe}\p{Pd}]""",
}

FEATURES = (
    *_CHARACTER_CLASS_PATTERNS,
    "symbols",
    "plain_words",
    "short_words",
    "long_words",
    "commonest_word",
    "stuttered_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
    "brevity",
    "log_word_length",
    "log_words",
)

_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 20, 4

# Must be odd so that combining word hashes into a phrase hash loses no bits.
_PHRASE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _split_in_chunks(text: str, separator: str | None) -> Iterator[list[str]]:
    """Yield ``text.split(separator)`` roughly one chunk at a time, keeping segments intact."""
    separator_pattern = re.compile(re.escape(separator) if separator else r"\s")
    start = 0
    while boundary := separator_pattern.search(text, start + CHUNK_CHARACTERS):
        yield text[start : boundary.start()].split(separator)
        start = boundary.end()
    yield text[start:].split(separator)


def _compute_segment_stats(
    text: str, separator: str | None = None
) -> Iterator[np.ndarray]:
    """Return 64-bit hash, length and ``isalpha`` arrays for ``text.split(separator)``."""
    hashes, lengths, is_alpha = [], [], []
    for segments in _split_in_chunks(text, separator):
        digests = map(xxh3_64_intdigest, map(str.encode, segments))
        hashes.append(np.fromiter(digests, np.uint64, len(segments)))
        lengths.append(np.fromiter(map(len, segments), np.int32, len(segments)))
        is_alpha.append(np.fromiter(map(str.isalpha, segments), bool, len(segments)))
    return map(np.concatenate, (hashes, lengths, is_alpha))


def _count_repeated_phrases(word_hashes: np.ndarray) -> int:
    """Count the n-grams of ``_PHRASE_WORDS`` words that duplicate an earlier n-gram."""
    phrase_hashes = np.zeros(max(len(word_hashes) - _PHRASE_WORDS + 1, 0), np.uint64)
    for offset in range(_PHRASE_WORDS):
        phrase_hashes *= _PHRASE_HASH_MULTIPLIER
        phrase_hashes += word_hashes[offset : offset + len(phrase_hashes)]
    phrase_hashes.sort()
    return np.count_nonzero(phrase_hashes[1:] == phrase_hashes[:-1])


def _compute_features(text: str, class_table: np.ndarray) -> list[float]:
    """Compute the feature vector for a text with at least one word.

    All but the last two features are square roots of ratios, because the first few anomalies
    carry the most signal.
    """
    char_counts = sum(
        np.bincount(
            class_table.take(to_code_points(chunk)),
            minlength=len(_CHARACTER_CLASS_PATTERNS) + 1,
        )
        for chunk in iter_text_chunks(text)
    )
    word_hashes, word_lengths, is_alpha = _compute_segment_stats(text)
    _, frequencies = np.unique(word_hashes, return_counts=True)
    line_hashes, line_lengths, _ = _compute_segment_stats(text, "\n")
    _, unique_line_indices = np.unique(line_hashes, return_index=True)
    word_counts = [
        is_alpha.sum(),
        (is_alpha & (word_lengths <= _SHORT_WORD)).sum(),
        (word_lengths >= _LONG_WORD).sum(),
        frequencies.max() - 1,
        (word_hashes[1:] == word_hashes[:-1]).sum(),
        len(word_hashes) - len(frequencies),
        _count_repeated_phrases(word_hashes),
    ]
    ratios = [
        *char_counts / len(text),
        *np.divide(word_counts, len(word_hashes)),
        (line_lengths.sum() - line_lengths[unique_line_indices].sum()) / len(text),
        1 / len(word_hashes),
    ]
    return [*np.sqrt(ratios), math.log(word_lengths.mean()), math.log(len(word_hashes))]


def text_features(text: str | Column) -> Column:
    """Return an array of the ``FEATURES`` values, or null for a null or blank text.

    Features are computed over the whole text, so repeats count regardless of distance. Words,
    phrases and lines are compared by hash to limit memory use on very long texts.
    """

    @F.arrow_udf("array<float>")
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        class_table = build_character_class_table(
            list(_CHARACTER_CLASS_PATTERNS.values())
        )

        def extract_features(text: str) -> np.ndarray | None:
            return (
                np.float32(_compute_features(text, class_table))
                if text and not text.isspace()
                else None
            )

        for texts in batches:
            yield pa.array(
                [extract_features(text) for text in iter_texts(texts)],
                pa.list_(pa.float32()),
            )

    return features_udf(text)
