"""Test BPE encoding against tiktoken and plain BPE, and check that round trips are lossless."""

import hashlib
import os
import sys
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_table, session_settings, collect_sorted_tuples
from tillroll.llm import queries, recipe
from tillroll.llm.byte_pairs import Codec
from tillroll.llm.pieces import SPLIT_PATTERN, PreTokenizer
from tillroll.llm.tokenizing import Tokenizer, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], recipe.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks, SPLIT_PATTERN)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding_args = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **encoding_args).encode_ordinary


def encode_to_ids(codec, text):
    return np.frombuffer(codec.encode(text), "<u4")


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text(" \n\t\x1c\x85'stdeé1漢")
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    assert encode_to_ids(codec, text).tolist() == expected_ids(text)
    assert codec.decode(encode_to_ids(codec, text)) == text.encode()


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(character_class):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding_args = {
        "pat_str": character_class,
        "mergeable_ranks": byte_ranks,
        "special_tokens": {},
    }
    expected = bytes(
        tiktoken.Encoding("own", **encoding_args).encode_ordinary(all_chars)
    ).decode()
    actual = PreTokenizer(character_class).pieces(all_chars).cast("string").to_pylist()
    assert not set(actual) ^ set(expected)


def test_default_pretokenizer_matches_regex_search():
    class_based = PreTokenizer(SPLIT_PATTERN)
    regex_based = PreTokenizer(f"(?:{SPLIT_PATTERN})")
    short_texts = [
        "".join(chars)
        for size in range(6)
        for chars in product(" \n'sl1é!", repeat=size)
    ]
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for text in [*short_texts, "".join(short_texts), all_chars]:
        assert class_based.pieces(text).equals(regex_based.pieces(text)), text[:9]


@pytest.mark.parametrize("repeats", [1, 10_000])
def test_unicode_letters_unknown_to_tiktoken_split_as_symbols(
    codec, expected_ids, repeats
):
    text = "a\U000323b0's \ua7ce'll 7\U00011de0'd" * repeats
    assert encode_to_ids(codec, text).tolist() == expected_ids(text)
    assert codec.decode(encode_to_ids(codec, text)) == text.encode()


@pytest.mark.parametrize(
    "unit", ["a", " ", "ab", "=-", "漢字", "😀", "0", "the", "<|endoftext|>"]
)
def test_long_runs_merge_across_chunk_boundaries(codec, expected_ids, unit):
    for repeats in (3, 33, 1001, 20_003):
        assert encode_to_ids(codec, unit * repeats).tolist() == expected_ids(
            unit * repeats
        )


def test_join_is_associative_and_exact_for_random_vocabularies():
    rng = Random(4)
    for _ in range(60):
        merges = sorted(
            {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
        )
        rng.shuffle(merges)
        codec = Codec(
            {token: rank for rank, token in enumerate([b"a", b"b", *merges])}, ".+"
        )
        chunks = [bytes(rng.choices(b"ab", k=rng.randint(0, 30))) for _ in range(3)]
        a, b, c = map(codec.merge, chunks)
        expected = codec.merge(b"".join(chunks))
        assert (
            codec.join(codec.join(a, b), c)
            == expected
            == codec.join(a, codec.join(b, c))
        )
        assert codec.reduce(b"".join(chunks)) == expected


def test_bpe_round_trip_query_matches_tiktoken_digests(
    spark, corpus, corpus_dir, expected_ids
):
    expected = []
    for row in corpus.orderBy("doc_id").collect():
        ids = np.array(expected_ids(row.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, corpus_dir)) == expected


def test_tokenizer_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, expected_ids
):
    tokenizer = recipe.load_tokenizer(spark)
    encoded_df = odd_docs.select("text", tokenizer.encode("text").alias("ids"))
    for text, ids, decoded in encoded_df.withColumn(
        "decoded", tokenizer.decode("ids")
    ).collect():
        assert ids == expected_ids(text or "") and decoded.decode() == (text or "")
    round_trip_df = tokenizer.round_trip(odd_docs).selectExpr(
        "doc_id", "string(decoded) text"
    )
    assert_same_table(round_trip_df, odd_docs.select("doc_id", "text").fillna(""))
    assert tokenizer.round_trip(no_docs).count() == 0
    null_ids_df = spark.createDataFrame([(None,)], "ids array<int>")
    assert null_ids_df.select(tokenizer.decode("ids")).first()[0] == b""


def test_load_tokenizer_limits_arrow_batch_size_unless_configured(spark):
    with session_settings(spark, {recipe.ARROW_BATCH_SETTING: "9m"}):
        recipe.load_tokenizer(spark)
        assert spark.conf.get(recipe.ARROW_BATCH_SETTING) == "9m"
    recipe.load_tokenizer(spark)
    assert spark.conf.get(recipe.ARROW_BATCH_SETTING) == str(recipe.ARROW_BATCH_BYTES)


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark, codec):
    for unknown_id in (-1, 10**6):
        with pytest.raises(ValueError, match="vocabulary"):
            codec.decode(np.array([unknown_id]))
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer(spark, {b"a": 0})
