import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from stridebeat.scratch import materialize
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, inject_task_failure, expect_task_failure

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = generate_text(72, "shared")
# The email address is synthetic.
TEXTS = {
    1: generate_text(200, 1),
    2: "too short",
    3: generate_text(200, 3).replace(" ", "### | "),
    4: generate_text(200, 1).replace("\n", "\n\n"),
    5: f"{generate_text(207, 5)}\n{PASSAGE}",
    6: f"{generate_text(207, 6)} {PASSAGE}",
    7: f"{generate_text(90, 7)} someone@example.org {generate_text(90, 8)}",
}


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    docs = make_documents(spark, TEXTS.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    *cleaning_stages, packing_stage = STAGES.values()
    doc_ids_by_stage = []
    for stage in cleaning_stages:
        input_docs, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [[1, 4, 5, 6, 7]] + [[1, 5, 6, 7]] * 3
    redacted_text = TEXTS[7].replace("someone@example.org", "[EMAIL]")
    expected_texts = TEXTS | {6: f"{generate_text(207, 6)} ", 7: redacted_text}
    assert_same_rows(
        docs,
        [
            (doc_id, expected_texts[doc_id], len(expected_texts[doc_id]))
            for doc_id in doc_ids_by_stage[-1]
        ],
    )
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)),
        packing_stage(spark, docs, str(tmp_path)),
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_data, name):
    docs = make_edge_case_documents(spark)
    result_df = materialize(STAGES[name](spark, docs, sample_data))
    assert result_df.filter("doc_id = 7").count() == 2
    assert result_df.dtypes == docs.dtypes or name == "best_fit_packing"
    assert materialize(STAGES[name](spark, docs.limit(0), sample_data)).count() == 0


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    make_documents(spark, TEXTS.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def fail_stage(spark, docs, sf_dir):
        return inject_task_failure(docs)

    def select_doc_ids(spark, docs, sf_dir):
        return docs.select("doc_id")

    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run_resumable(
            spark, str(tmp_path), str(tmp_path / "stages")
        )

    with expect_task_failure():
        run_pipeline(STAGES["quality_rules"], fail_stage)
    assert_same_rows(
        run_pipeline(fail_stage, select_doc_ids), [(1,), (4,), (5,), (6,), (7,)]
    )
