"""Tests for source mixing: hand-computed token budgets and the documents sampled to fill them."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import assert_columns_preserved, documents, collect_sorted_ids
from tests.support import as_pandas, get_physical_plan, collect_sorted_tuples
from tillroll.llm import mixing, queries, recipe
from tillroll.llm.mixing import Level, mix_sources

LEVELS = [Level("lang"), Level("source")]


def make_leaf_documents(spark, **doc_counts):
    """Create the given number of ten-word documents for each ``lang_source``."""
    leaves = [
        leaf.split("_") for leaf, count in doc_counts.items() for _ in range(count)
    ]
    return documents(
        spark, [(doc_id, "word " * 10, *leaf) for doc_id, leaf in enumerate(leaves)]
    )


def collect_budgets(mixture):
    return {f"{row.lang}_{row.source}": row.budget for row in mixture.leaves.collect()}


def test_shortfall_is_redistributed_to_siblings_only(spark):
    docs = make_leaf_documents(spark, en_a=5, en_b=100, en_c=100, de_a=100, de_b=100)
    levels = [Level("lang"), Level("source", {"b": 2, ("de", "b"): 3})]
    mixture = mix_sources(docs, levels, total_tokens=2000, max_epochs=2)
    assert collect_budgets(mixture) == {
        "en_a": 100,
        "en_b": 600,
        "en_c": 300,
        "de_a": 250,
        "de_b": 750,
    }
    sampled_counts = Counter(
        f"{row.lang}_{row.source}" for row in mixture.documents.collect()
    )
    assert {
        leaf: 10 * count for leaf, count in sampled_counts.items()
    } == collect_budgets(mixture)


def test_shortfall_propagates_to_parent_when_siblings_are_exhausted(spark, as_if_huge):
    docs = make_leaf_documents(
        spark, en_a=5, en_b=15, de_a=30, de_b=200, fr_a=200, es_a=50
    )
    mixture = mix_sources(
        docs, [Level("lang", {"es": 0}), Level("source")], 2400, max_epochs=1
    )
    expected = {
        "en_a": 50,
        "en_b": 150,
        "de_a": 300,
        "de_b": 800,
        "fr_a": 1100,
        "es_a": 0,
    }
    assert collect_budgets(mixture) == expected
    assert (
        mixture.documents.count()
        == mixture.documents.select("doc_id").distinct().count()
        == 240
    )


def test_budget_is_capped_at_total_capacity(spark):
    mixture = mix_sources(
        make_leaf_documents(spark, en_a=4, de_a=6), LEVELS, 10**6, max_epochs=2.5
    )
    assert Counter(row.epoch for row in mixture.documents.collect()) == {
        0: 10,
        1: 10,
        2: 5,
    }


def test_partial_epoch_takes_seeded_prefix_closest_to_budget(spark):
    docs = documents(spark, ["word " * (1 + i % 37) for i in range(300)])
    tokens_per_epoch = sum(1 + i % 37 for i in range(300))
    order = docs.select("doc_id").orderBy(F.expr("xxhash64(7, 1L, doc_id)")).collect()
    order = [row.doc_id for row in order]
    prefix_length = min(
        range(300), key=lambda n: abs(sum(1 + d % 37 for d in order[:n]) - 2001)
    )

    mixed = mix_sources(
        docs.repartition(5), LEVELS, tokens_per_epoch + 2001, seed=7
    ).documents
    expected = [(0, i) for i in range(300)] + [
        (1, d) for d in sorted(order[:prefix_length])
    ]
    assert collect_sorted_tuples(mixed.select("epoch", "doc_id")) == expected


def test_training_mixture_matches_domain_weights(spark, corpus_dir):
    mixed = as_pandas(queries.source_mixing(spark, corpus_dir))
    token_fractions = mixed.groupby("domain").n_tokens.sum() / mixed.n_tokens.sum()
    assert token_fractions.to_dict() == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.01)
    assert mixed.doc_id.value_counts().max() == recipe.MAX_EPOCHS


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    mixed = mix_sources(odd_docs, LEVELS, 10**9, max_epochs=1).documents
    assert collect_sorted_ids(mixed) == [4, 5, 5, 6, 6, 7, 8, 9, None]
    assert_columns_preserved(mixed, "epoch")
    assert mix_sources(no_docs, LEVELS).documents.count() == 0


def test_budget_allocation_avoids_cross_join(spark, monkeypatch):
    plans = []

    def lookup_spy(df, *keys, original_lookup=mixing.Lookup):
        plans.append(get_physical_plan(df))
        return original_lookup(df, *keys)

    monkeypatch.setattr(mixing, "Lookup", lookup_spy)
    mixed = mix_sources(make_leaf_documents(spark, en_a=3), LEVELS).documents
    assert not re.search("NestedLoop|Cartesian", "".join(plans))
    assert "hashpartitioning" not in get_physical_plan(mixed)


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="source"):
        Level("source", {"a": -1})
