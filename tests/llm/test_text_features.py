"""Tests for long-text features against reference counts. All texts are synthetic."""

import math
from collections import Counter

import pytest

from tests.llm.corpora import documents
from tests.support import collect_tuples
from tillroll.llm.text_features import FEATURES, text_features
from tillroll.llm.texts import CHUNK_CHARACTERS

BLOCK = "".join(f"a{n} b{n} the c{n}\n" for n in range(3_500))

TEXTS = {
    "pasted block": BLOCK * 10,
    "no spaces": BLOCK.replace(" ", "\N{IDEOGRAPHIC SPACE}") * 3,
    "long lines": (BLOCK.replace("\n", " ") + "\n") * 3,
    "long words": ("x" * 2 * CHUNK_CHARACTERS + " ") * 2,
    "two refrains": "tick " * 30_000 + "tock " * 30_000,
    "wide gap": "end" + " " * 3 * CHUNK_CHARACTERS + "end",
    "short": "to be or not\nto be or not\n",
    "one word": "word",
}


def compute_expected_features(text: str) -> dict[str, float]:
    words, lines = text.split(), text.split("\n")
    four_grams = list(zip(words, words[1:], words[2:], words[3:]))
    ratios = {
        "commonest_word": (max(Counter(words).values()) - 1) / len(words),
        "stuttered_words": sum(a == b for a, b in zip(words, words[1:])) / len(words),
        "repeated_words": (len(words) - len(set(words))) / len(words),
        "repeated_phrases": (len(four_grams) - len(set(four_grams))) / len(words),
        "repeated_lines": (sum(map(len, lines)) - sum(map(len, set(lines))))
        / len(text),
        "digits": sum(map(str.isdigit, text)) / len(text),
    }
    sqrt_ratios = {name: math.sqrt(ratio) for name, ratio in ratios.items()}
    return sqrt_ratios | {"log_words": math.log(len(words))}


@pytest.mark.parametrize("name", TEXTS)
def test_features_are_computed_across_chunk_boundaries(spark, name):
    assert len(BLOCK) > CHUNK_CHARACTERS
    [(values,)] = collect_tuples(
        documents(spark, [TEXTS[name]]).select(text_features("text"))
    )
    actual = dict(zip(FEATURES, values))
    expected = compute_expected_features(TEXTS[name])
    assert {feature: actual[feature] for feature in expected} == pytest.approx(expected)
