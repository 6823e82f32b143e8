"""Tests for the corpus pipeline, checking each stage against the previous stage's output."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import assert_columns_preserved
from tests.support import as_pandas
from tillroll.llm.corpus import read_corpus_table
from tillroll.llm.simhash import find_near_duplicates
from tillroll.workspace import materialize

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, corpus, corpus_dir, monkeypatch):
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    corpus_pipeline.run_pipeline(spark, corpus_dir)
    assert all(df.dtypes == corpus.dtypes for df in stage_outputs[:-1])
    filtered, cleaned, deduped, mixed, encoded = map(as_pandas, stage_outputs)

    labels = as_pandas(read_corpus_table(spark, corpus_dir, "labels"))
    pass_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.98
    assert sorted(cleaned.doc_id) == sorted(filtered.doc_id)
    license_texts = [
        set(df.text[df.text.str.contains("MIT License")]) for df in (filtered, cleaned)
    ]
    assert len(license_texts[0]) > 2 and len(license_texts[1]) == 1
    clusters = as_pandas(find_near_duplicates(stage_outputs[1]))
    assert sorted(deduped.doc_id) == sorted(set(clusters.component_id))
    assert set(mixed.doc_id) < set(deduped.doc_id) and mixed.doc_id.duplicated().any()
    assert sorted(encoded.doc_id) == sorted(mixed.doc_id)
    assert [len(np.frombuffer(ids, "<u4")) for ids in encoded.packed_ids] == list(
        encoded.n_tokens
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, corpus_dir, name
):
    result = STAGES[name](spark, odd_docs, corpus_dir)
    if name == "bpe_round_trip":
        assert result.count() == odd_docs.count()
    else:
        assert result.dtypes == odd_docs.dtypes
        assert_columns_preserved(result)
    assert STAGES[name](spark, no_docs, corpus_dir).count() == 0
