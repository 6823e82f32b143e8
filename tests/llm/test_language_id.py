"""Tests for language identification: held-out accuracy and rejection of unknown languages."""

import numpy as np
import pytest

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import as_pandas, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.language_id import fit_languages
from tillroll.llm.ngram_vectors import NgramCounter


@pytest.fixture(scope="module")
def model(corpus):
    return fit_languages(corpus, sample_per_language=80)


def test_identifies_held_out_texts_without_label_leakage(
    spark, corpus, corpus_dir, tmp_path
):
    predictions = queries.language_id(spark, corpus_dir)
    held_out = as_pandas(predictions.join(corpus, "doc_id").where("held_out"))
    assert len(held_out) > 300
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.score.between(0, 1).all() and held_out.rejected.mean() < 0.06

    wrong_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) as lang"
    corpus.selectExpr("doc_id", "text", wrong_label_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(
        queries.language_id(spark, str(tmp_path))
    ) == collect_sorted_tuples(predictions)


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all(
        model.languages.count(language) > 1 for language in ("de", "en", "es", "fr")
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_unknown_languages_are_rejected(spark, model):
    unknown_language_texts = [
        "Вчера вечером мы долго гуляли по старому парку и говорили о книгах.",
        "Kylmänä talvipäivänä pikku kyyhkyt pysyvät mökin katolla ja kujertavat hiljaa.",
    ]
    for row in model.identify(documents(spark, unknown_language_texts)).collect():
        assert (
            row.rejected
            and row.detected_lang == "und"
            and row.nearest_lang in model.languages
        )


def test_language_with_two_scripts_gets_one_centroid_per_script(spark):
    texts = ["dobar dan prijatelju " + "a" * n for n in range(5)]
    texts += ["добар дан пријатељу " + "а" * n for n in range(4)]
    docs = documents(spark, [(doc_id, text, "sr") for doc_id, text in enumerate(texts)])
    predictions = fit_languages(docs, centroids_per_language=2).identify(docs)
    assert as_pandas(predictions).similarity.min() > 0.9


def test_ngram_counter_does_not_truncate_long_text():
    counter = NgramCounter(longest_ngram=3, bucket_bits=16)
    prefix = "abc " * 40_000
    assert counter.counts(prefix + "xyz").sum() - counter.counts(prefix).sum() == 11


def test_handles_edge_cases_and_empty_input(model, odd_docs, no_docs):
    for fitted_model in (model, fit_languages(odd_docs)):
        predictions = as_pandas(fitted_model.identify(odd_docs))
        assert len(predictions) == len(make_edge_case_rows())
        assert sorted(predictions[predictions.nearest_lang == "und"].doc_id) == [
            1,
            2,
            3,
            7,
        ]
    assert model.identify(no_docs).count() == 0
    untrained_predictions = (
        fit_languages(no_docs).identify(odd_docs).select("nearest_lang", "similarity")
    )
    assert set(collect_sorted_tuples(untrained_predictions)) == {("und", 0.0)}
