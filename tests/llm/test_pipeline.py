"""Tests that each pipeline stage handles its injected cases and leaves clean documents unchanged."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.storage import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, data_dir, texts, labels, benchmark_items):
    docs = plain.table(
        spark,
        [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts],
        DOCUMENTS_SCHEMA,
    )
    plain.add_conflicting_columns(docs, "score", "repeats").coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    plain.table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    plain.table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_removes_injected_duplicates_toxicity_and_benchmark_contamination(
    spark, tmp_path
):
    rng = random.Random(16)
    clean = {doc_id: plain.random_text(rng, 150) for doc_id in range(100)} | {
        100: None,
        None: "no id",
    }
    # "zonkly" is a placeholder for abusive language.
    toxic = {
        doc_id: f"{plain.random_text(rng, 80)} zonkly {plain.random_text(rng, 70)}"
        for doc_id in range(200, 250)
    }
    question = plain.random_text(rng, 20)
    injected = {
        300: clean[1],
        301: f"{clean[2]} more",
        302: f"Quote:{clean[3][:400]}#End",
        303: f"Solve {question}",
    }
    labels = [(doc_id, 0) for doc_id in range(80)] + [
        (doc_id, 1) for doc_id in range(200, 240)
    ]
    data_dir = write_corpus(
        spark, tmp_path, (clean | toxic | injected).items(), labels, [(1, question)]
    )

    rows = corpus_pipeline.run(spark, data_dir).collect()
    tokenizer = plain.build_tokenizer()
    assert {row.doc_id: row.text for row in rows} == clean | {
        302: "Quote:#End"
    } and len(rows) == len(clean) + 1
    for row in rows:
        assert row.token_ids == tokenizer.encode_ordinary(
            row.text or ""
        ) and row.n_tokens == len(row.token_ids)
        assert (
            row.n_chars == (row.text and len(row.text))
            and row.score == row.repeats == row.key == "mine"
        )


def test_each_stage_preserves_duplicate_rows_and_empty_or_long_texts_without_n_chars(
    spark, tmp_path
):
    rng = random.Random(17)
    texts = [
        (1, ""),
        (2, ""),
        (3, plain.random_text(rng, 60_000)),
        *[(4, plain.random_text(rng, 150))] * 3,
    ]
    data_dir = write_corpus(
        spark, tmp_path, [], [(3, 0), (4, 0)], [(1, plain.random_text(rng, 20))]
    )
    docs = materialize(
        plain.table(
            spark,
            [(*row, "en") for row in texts],
            "doc_id bigint, text string, lang string",
        )
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        result_df = stage(spark, docs, data_dir)
        assert result_df.columns[:3] == docs.columns
        assert_same_rows(result_df.select("doc_id", "text"), texts)


def test_empty_tables(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
        )
        == []
    )
