"""Tests for the corpus pipeline, using synthetic documents that trigger each stage."""

import random

import corpus_pipeline
from cartledger.llm.corpus import store
from cartledger.sources.tables import write_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    apply_random_edits,
    generate_text,
)


def write_corpus(spark, output_dir, rows, benchmark_items):
    write_table(
        spark.createDataFrame([], "doc_id long, toxic int"), output_dir, "labels"
    )
    write_table(
        spark.createDataFrame(benchmark_items, "item_id long, text string"),
        output_dir,
        "benchmark",
    )
    return write_table(documents(spark, rows), output_dir, "documents")


def test_each_stage_affects_only_expected_rows(spark, target):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    benchmark_text = generate_text(rng, 30)
    rows = [
        (1, f"{original} you stupid idiot"),
        (2, original),
        (3, apply_random_edits(rng, original, 2)),
        (4, f"{generate_text(rng, 100)} {benchmark_text}"),
        (5, "write to made.up@example.com"),
    ]
    docs = write_corpus(spark, target, rows + EDGE_CASE_ROWS, [(1, benchmark_text)])
    affected_ids = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = store(stage(spark, docs, target))
        assert output_df.dtypes == docs.dtypes
        affected_rows = collect_row_counts(docs, "doc_id", "text") - collect_row_counts(
            output_df, "doc_id", "text"
        )
        docs, affected_ids[name] = output_df, sorted(
            doc_id for doc_id, _ in affected_rows
        )
    assert affected_ids == {
        "toxicity": [1],
        "near_duplicates": [3, 9006],
        "decontamination": [4],
        "pii": [5],
    }
    masked_row = docs.filter("doc_id = 5").first()
    assert masked_row.text.startswith("write to ") and masked_row.n_chars == len(
        masked_row.text
    )
    pieces_df = corpus_pipeline.packed(spark, docs, target)
    assert collect_row_counts(
        pieces_df.filter("start = 0"), "doc_id"
    ) == collect_row_counts(docs, "doc_id")


def test_empty_corpus_produces_empty_output(spark, target):
    write_corpus(spark, target, [], [])
    assert corpus_pipeline.run(spark, target).collect() == []
