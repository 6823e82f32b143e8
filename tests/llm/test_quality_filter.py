"""Tests for the quality filter: held-out accuracy, pairwise ranking and the quantile cutoff."""

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    collect_sorted_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import as_pandas, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.bradley_terry import fit_ranker
from tillroll.llm.corpus import read_corpus_table
from tillroll.llm.quality_filter import FeaturisedCorpus

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_scores_held_out_documents_without_label_leakage(
    spark, corpus, corpus_dir, tmp_path
):
    labels = read_corpus_table(spark, corpus_dir, "labels")
    predictions = queries.quality_classifier(spark, corpus_dir)
    scored = as_pandas(predictions.join(labels, "doc_id", "left"))
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out & scored.quality.notna()]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) as quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(
        queries.quality_classifier(spark, str(tmp_path))
    ) == collect_sorted_tuples(predictions)


def test_ranker_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(5)
    true_weights = np.array([2.0, -1.0, 0.0])
    first, second = rng.normal(size=(2, 30_000, 3))
    first_wins = (rng.logistic(size=30_000) < (first - second) @ true_weights)[:, None]
    winners = np.where(first_wins, first, second)
    losers = np.where(first_wins, second, first)
    assert fit_ranker(winners, losers, 0.5, ridge=1e-6).weights == pytest.approx(
        true_weights, abs=0.06
    )


def test_ranks_by_preferences_and_drops_exact_fraction(spark, as_if_huge):
    # Each text contains more noise symbols than the previous one.
    featurised = FeaturisedCorpus(
        documents(spark, [generate_text(1) + " #" * n for n in range(40)])
    )
    pairs = [(n, n + 6) for n in range(0, 34, 3)] + [(0, 999), (None, 1)]
    preferences = spark.createDataFrame(pairs, ["winner_id", "loser_id"])
    ranker = featurised.learn_from_preferences(preferences)
    for drop_fraction, expected_count in [(0, 40), (0.25, 30), (1, 0)]:
        assert collect_sorted_ids(
            featurised.rate(ranker, drop_fraction).kept()
        ) == list(range(expected_count))


def test_keeps_clean_documents_and_drops_bulk_spam(spark, corpus, corpus_dir):
    labels = read_corpus_table(spark, corpus_dir, "labels")
    ranker = FeaturisedCorpus(corpus).learn_from_labels(labels)
    clean_docs = corpus.join(labels.where("quality = 1"), "doc_id", "left_semi")
    spam_docs = documents(
        spark, [(-1 - n, "BUY!! NOW!! $$$ " * 50) for n in range(200)]
    )
    for docs in (clean_docs, clean_docs.unionByName(spam_docs)):
        filtered = as_pandas(FeaturisedCorpus(docs).rate(ranker).kept())
        assert filtered.doc_id.min() >= 0 and len(filtered) >= 0.99 * clean_docs.count()


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels = spark.createDataFrame(
        [(1, 1), (5, 1), (5, 1), (6, None), (7, 0), (None, 0)], LABEL_SCHEMA
    )
    featurised = FeaturisedCorpus(odd_docs)
    scores = as_pandas(featurised.rate(featurised.learn_from_labels(labels)).scores)
    assert (
        len(scores) == len(make_edge_case_rows()) and scores.score.between(0, 1).all()
    )
    assert (
        scores[scores.doc_id == 5].passed.all()
        and not scores[scores.doc_id == 7].passed.any()
    )

    filtered = featurised.rate(
        featurised.learn_from_labels(labels.where("quality = 1"))
    ).kept()
    assert collect_sorted_ids(filtered) == [4, 5, 5, 6, 6, 7, 8, 9, None]
    assert_columns_preserved(filtered)
    empty_corpus = FeaturisedCorpus(no_docs)
    assert empty_corpus.rate(empty_corpus.learn_from_labels(labels)).kept().count() == 0
