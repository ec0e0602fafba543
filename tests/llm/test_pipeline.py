"""Test that the corpus pipeline applies its stages in sequence."""

import random

import corpus_pipeline
from quayside.llm.frames import checkpoint_step
from quayside.runtime import create_small_df
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    texts = [
        generate_text(rng, 90) if doc_id % 2 else "BUY!! " * (40 + doc_id)
        for doc_id in range(60)
    ]
    # The email address is synthetic test data.
    texts += [
        texts[3].replace(" ", "  ", 1),
        texts[5] + " more",
        generate_text(rng, 90) + " jo@example.org",
    ]
    labels_df = create_small_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(2, 60)],
        "doc_id long, quality int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = corpus(spark, make_edge_case_rows(texts)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    stage_df, rows_by_stage = documents_df, {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == documents_df.dtypes
        stage_df = checkpoint_step(stage(spark, stage_df, str(tmp_path)))
        rows_by_stage[name] = {
            row.doc_id: row
            for row in stage_df.filter("doc_id BETWEEN 2 AND 62").collect()
        }
    high_quality_ids = set(range(3, 60, 2))
    assert rows_by_stage["quality"].keys() == high_quality_ids | {60, 61, 62}
    assert rows_by_stage["exact_dedup"].keys() == high_quality_ids | {61, 62}
    assert (
        rows_by_stage["near_dedup"].keys()
        == rows_by_stage["personal_data"].keys()
        == rows_by_stage["packing"].keys()
        == high_quality_ids | {62}
    )
    redacted = rows_by_stage["personal_data"][62]
    assert redacted.text.endswith(" <EMAIL>") and redacted.n_chars == len(redacted.text)


def test_empty_corpus_returns_empty_manifest(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_small_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
