"""Tests for line deduplication against hand-computed templates and reference line counts."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted_tuples, collect_tuples
from tillroll.llm import line_dedup, queries
from tillroll.llm.line_dedup import drop_recurring_lines


def collect_texts(result):
    return [
        text
        for (text,) in collect_tuples(result.documents.orderBy("doc_id").select("text"))
    ]


@pytest.mark.parametrize("lines_in_one_part", [2, 100])
def test_templates_replace_variable_fields_with_wildcards(
    spark, as_if_huge, monkeypatch, lines_in_one_part
):
    monkeypatch.setattr(line_dedup, "_LINES_IN_ONE_PART", lines_in_one_part)
    users = "ana bo cy di ed flo".split()
    towns = "Ulm Pau Rio Ely Ayr".split()
    texts = [
        f"Page {i} of 90\n{generate_text(i)}\n"
        f"This entry was posted by {users[i % 6]} from {towns[i % 5]} and is  closed\n"
        f"Mail web{i}@example.com"
        for i in range(30)
    ]
    result = drop_recurring_lines(documents(spark, texts))
    assert collect_texts(result) == [generate_text(i) for i in range(30)]
    assert collect_sorted_tuples(result.templates) == [
        ("Mail <*>", 30, 30),
        ("Page <*> of <*>", 30, 30),
        ("This entry was posted by <*> from <*> and is closed", 30, 30),
    ]


def test_keeps_similar_lines_that_are_not_boilerplate(spark):
    texts = [
        "It is a fine day today\n10 20\nSeen twice\nAgain\nAgain\nAgain",
        "It is a long way home\n11 21\nSeen twice",
        "It is a poor old cat\n12 22",
        *["A page with exact copies"] * 4,
    ]
    assert collect_texts(drop_recurring_lines(documents(spark, texts))) == texts


def test_preserves_blank_lines_and_order_and_supports_keep_first(spark):
    texts = [
        "one\n\n* * *\ntwo\nLog in",
        "* * *\r\n\nthree\n Log in\nLog in",
        "Log in\n*  * *",
    ]
    docs = documents(spark, texts)
    cleaned = drop_recurring_lines(docs).documents.drop("lang", "source")
    assert collect_sorted_tuples(cleaned) == [
        (0, "one\n\ntwo", 8, 2),
        (1, "\nthree", 6, 3),
        (2, "", 0, 2),
    ]
    assert collect_texts(drop_recurring_lines(docs, keep_first=True)) == [
        texts[0],
        "\nthree",
        "",
    ]


def test_query_removes_recurring_lines_with_few_false_positives(
    spark, corpus, corpus_dir
):
    def count_texts_per_line(docs):
        texts = {row.text for row in docs.collect()}
        return Counter(
            line for text in texts for line in set(text.split("\n")) if line.strip()
        )

    before = count_texts_per_line(corpus)
    after = count_texts_per_line(queries.line_dedup(spark, corpus_dir))
    recurring = {line for line, text_count in before.items() if text_count >= 3}
    assert len(recurring) > 20 and set(after) <= set(before) - recurring
    assert len(after) > 0.995 * (len(before) - len(recurring))


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    footer = "\n" + generate_text(0, 5000) + "\nShare this" * 2000
    rows = [
        (doc_id, text and text + footer, *rest)
        for doc_id, text, *rest in make_edge_case_rows()
    ]
    cleaned = drop_recurring_lines(
        with_conflicting_columns(documents(spark, rows))
    ).documents
    assert_columns_preserved(cleaned, "lines_dropped")
    assert_same_table(cleaned.drop("lines_dropped"), odd_docs.drop("lines_dropped"))
    assert drop_recurring_lines(no_docs).documents.count() == 0
