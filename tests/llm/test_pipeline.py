import pytest

import corpus_pipeline
from patronkit.llm import batches
from patronkit.runtime import create_small_df, store
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = [generate_text(n, 150 if n < 39 else 40_000) for n in range(40)]
    # The corrupted text and the email address are synthetic test data.
    dirty_texts = {
        40: f"{generate_text(40, 150)} Write to jo [at] example [dot] com today.",
        41: None,
        42: "1234 5678",
        43: "Too short.",
        44: generate_text(44, 150).replace(" ", "### "),
        45: clean_texts[0],
        46: clean_texts[1] + " One more line.",
    }
    texts = dict(enumerate(clean_texts)) | dirty_texts
    rows = [
        (n, text, "aa" if n % 9 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows + rows[2:3], DOCUMENT_SCHEMA),
        "language row kept start",
    )
    expected_dtypes = docs.dtypes
    removed_by_stage = {}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = store(stage(spark, docs, ""))
        removed_ids = input_docs.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_by_stage[name] = sorted(row.doc_id for row in removed_ids.collect())
        assert docs.dtypes == expected_dtypes
    assert removed_by_stage == {
        "language_id": [41, 42],
        "quality_rules": [43, 44],
        "near_dedup": [2, 45, 46],
        "pii": [],
    }

    output_by_id = collect_by_id(docs)
    assert [output_by_id[n].text for n in range(40)] == clean_texts
    assert output_by_id[40].text.endswith("Write to [EMAIL] today.")
    assert all(row.n_chars == len(row.text) for row in output_by_id.values())
    segments = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {segment.doc_id for segment in segments} == output_by_id.keys()


def test_removes_low_quality_and_duplicate_sample_documents(spark, untidy_dir):
    packed_ids = {
        segment.doc_id for segment in corpus_pipeline.run(spark, untidy_dir).collect()
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(untidy_dir, "documents")
    }
    low_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(untidy_dir, "labels")
        if row["quality"] == 0
    }
    assert len({texts[n] for n in packed_ids}) == len(packed_ids) > 0.6 * len(texts)
    assert packed_ids.isdisjoint(low_quality_ids)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_small_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, small_dir, data_dir, tmp_path
):
    checkpoint_docs = create_small_df(
        spark, [(1, "left over", "aa", None, 9)], DOCUMENT_SCHEMA
    )
    for name, _ in corpus_pipeline.STAGES[:3]:
        checkpoint_docs.write.parquet(f"{tmp_path}/{name}/attempt-1")
    (tmp_path / "pii" / "attempt-1").mkdir(parents=True)
    segments = corpus_pipeline.run_into(spark, small_dir, str(tmp_path)).collect()
    assert [(segment.doc_id, segment.length) for segment in segments] == [(1, 3)]
    assert (tmp_path / "pii" / "attempt-2" / "_SUCCESS").exists()
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run_into(spark, data_dir, str(tmp_path))
    assert (
        corpus_pipeline.run_into(spark, small_dir, str(tmp_path)).collect() == segments
    )


def test_language_filter_does_not_drop_unlabeled_corpus(spark):
    rows = [
        (n, text, None, None, 0)
        for n, text in enumerate([generate_text(1, 9), "漢字", "42", None])
    ]
    filtered_docs = corpus_pipeline.filter_language(
        spark, create_small_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert sorted(filtered_docs.collect()) == rows[:2]


def test_stages_set_batch_size_limit_unless_already_configured(spark):
    def run_stage_and_pop_batch_limit() -> int:
        corpus_pipeline.redact_personal_data(
            spark, create_small_df(spark, [], DOCUMENT_SCHEMA), ""
        )
        batch_limit = spark.conf.get(batches.BATCH_BYTES_SETTING)
        spark.conf.unset(batches.BATCH_BYTES_SETTING)
        return int(batch_limit)

    spark.conf.set(batches.BATCH_BYTES_SETTING, 1000)
    assert run_stage_and_pop_batch_limit() == 1000
    assert run_stage_and_pop_batch_limit() == batches.BATCH_BYTES
