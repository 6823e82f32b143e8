"""Tests for exact deduplication against the reference SQL."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_preserved,
    run_corpus_sql,
    documents,
    collect_sorted_ids,
)
from tests.support import assert_same_table, collect_sorted_tuples
from tillroll.llm import __main__ as command_line
from tillroll.llm import queries
from tillroll.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillroll.sql_files import load_sql


def run_reference_sql(docs):
    return run_corpus_sql(
        load_sql("identical_texts"), documents=docs.select("doc_id", "text")
    )


def test_query_matches_reference_sql(spark, corpus, corpus_dir):
    assert_same_table(queries.exact_dedup(spark, corpus_dir), run_reference_sql(corpus))


@pytest.mark.parametrize("digest", [F.xxhash64, F.length], ids=["strong", "colliding"])
def test_salted_groups_merge_by_content_despite_hash_collisions(
    spark, as_if_huge, digest
):
    texts = ["hot text" if i % 3 == 0 else f"text {i % 140}" for i in range(900)]
    docs = documents(spark, [*texts, "Hot text", "hot text "]).repartition(7)
    assert_same_table(
        find_exact_duplicates(docs, digest=digest, unsalted_copies=2),
        run_reference_sql(docs),
    )


def test_keep_rule_and_content_expression_are_configurable(spark):
    result = find_exact_duplicates(
        documents(spark, ["b", "A", "a"]), keep=F.min, content=F.lower("text")
    )
    assert collect_sorted_tuples(result.drop("text_sha256")) == [
        (0, 0, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
    ]


def test_find_duplicates_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        assert_same_table(find_exact_duplicates(docs), run_reference_sql(docs))


def test_drop_duplicates_leaves_retained_rows_unchanged(spark, as_if_huge):
    docs = documents(spark, [*["Hot", "hot"] * 40, "alone", None, ""])
    deduped = drop_exact_duplicates(docs, keep=F.min, content=F.lower("text"))
    assert collect_sorted_tuples(deduped.select("doc_id", "text")) == [
        (0, "Hot"),
        (80, "alone"),
        (81, None),
    ]


def test_drop_duplicates_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduped = drop_exact_duplicates(odd_docs)
    assert collect_sorted_ids(deduped) == [2, 3, 4, 5, 6, 6, 7, 8, 9, None]
    assert_columns_preserved(deduped)
    assert drop_exact_duplicates(no_docs).count() == 0


def test_cli_writes_result_to_parquet(spark, corpus, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["exact_dedup", corpus_dir, str(tmp_path / "copies")])
    assert_same_table(
        spark.read.parquet(str(tmp_path / "copies")), run_reference_sql(corpus)
    )
