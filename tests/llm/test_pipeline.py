"""Tests for the corpus pipeline. The email address is synthetic."""

import pytest

import corpus_pipeline
from tests.builders import collect_sorted
from tests.llm.samples import (
    documents,
    replace_words,
    make_edge_case_documents,
    make_text,
)
from vacancyflow.llm.tokens import tokenize
from vacancyflow.storage import materialize_iteration


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [(doc_id, make_text(doc_id, 80)) for doc_id in range(100, 200)]
    near_duplicate, pii_text, low_quality_text = (
        replace_words(clean_rows[0][1], 79),
        f"{make_text(201, 60)} jo@example.org",
        make_text(202, 60) + "#" * 50,
    )
    dirty_rows = [(200, near_duplicate), (201, pii_text), (202, low_quality_text)]
    docs = documents(spark, make_edge_case_documents() + clean_rows + dirty_rows)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = outputs[name] = materialize_iteration(
            stage(spark, docs, str(tmp_path)), name
        )
    filtered_ids, deduped_ids, masked_ids, mixed_ids, packed_ids = (
        {doc_id for (doc_id,) in collect_sorted(df, "doc_id")}
        for df in outputs.values()
    )
    assert filtered_ids == {5, 6, 7, 8, None, -9, 2**62, *range(100, 202)}
    assert deduped_ids == masked_ids == filtered_ids - {7, None, 200}
    expected = f"{make_text(201, 60)} [EMAIL]"
    assert collect_sorted(
        outputs["personal_data"].where("doc_id = 201"), "text", "n_chars"
    ) == [(expected, len(expected))]
    assert set() < mixed_ids < masked_ids and packed_ids == mixed_ids


def test_mixing_stage_uses_configured_target_weights(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.TARGETS_SETTING, '{"lang": {"en": 3, "de": 2}}')
    docs = documents(
        session, [(doc_id, make_text(doc_id, 10)) for doc_id in range(6000)]
    )
    counts_by_lang = dict(
        collect_sorted(
            corpus_pipeline.mix(session, docs, str(tmp_path)).groupBy("lang").count()
        )
    )
    assert counts_by_lang == pytest.approx({"en": 1800, "de": 1200}, rel=0.06)


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    documents(spark, [], clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_documents_with_null_or_duplicate_ids_are_each_packed_once(spark, tmp_path):
    docs = documents(
        spark,
        [
            (doc_id, make_text(n, 80 + n))
            for n, doc_id in enumerate([None, None, 1, 1, 2])
        ],
        clashing=False,
    )
    packed_df = corpus_pipeline.pack(
        spark, corpus_pipeline.deduplicate(spark, docs, str(tmp_path)), str(tmp_path)
    )
    assert collect_sorted(packed_df, "doc_id", "ids") == collect_sorted(
        tokenize(docs), "doc_id", "ids"
    )
