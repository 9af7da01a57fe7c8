"""Test exact matching of benchmark passages and removal of contaminated spans or documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import array_join, col, sequence

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.llm import plain
from twinsift.llm import decontamination
from twinsift.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from twinsift.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = " ".join(f"w{i}" for i in range(20))
LONG_ITEMS = [(2, QUESTION), (10, QUESTION), (10, QUESTION)]
ITEMS = [
    *LONG_ITEMS,
    (3, "Two words"),
    (4, "Élan"),
    (5, "?!"),
    (6, None),
    (None, "no id"),
]


@pytest.mark.parametrize("broadcast_bytes", [40, 2**20])
def test_matches_reference_with_single_or_chunked_broadcast(spark, broadcast_bytes):
    filler = plain.random_text(random.Random(6), 30_000)
    texts = [None, "", "...", "two", "élan Élan", "no id"]
    texts += [QUESTION.upper().replace(" ", ",\n"), QUESTION[:37], QUESTION[:41]]
    texts += [
        "two_words" + " x" * 38,
        "two words" + " x" * 39,
        f"{filler} {QUESTION} two words {QUESTION}",
    ]
    rows = [(doc_id, text) for text in texts for doc_id in (1, 1, None)]
    docs_df = plain.add_conflicting_columns(plain.table(spark, rows), "items", "words")
    actual = find_contamination(
        docs_df,
        plain.table(spark, ITEMS, BENCHMARK_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        num_words, num_matched, item_ids = plain.compute_contamination(row.text, ITEMS)
        assert (row.n_words, row.n_hit, row["items"]) == (
            num_words,
            num_matched,
            item_ids,
        )
        assert row.contaminated == (num_matched > 0 and 20 * num_matched >= num_words)


def test_million_window_benchmark_uses_single_scan_without_false_positives(
    spark, monkeypatch
):
    candidate_counts = []
    original_suspects = decontamination._suspects

    def suspects_spy(*args):
        candidates_df = original_suspects(*args)
        candidate_counts.append(candidates_df.filter("phrase IS NOT NULL").count())
        assert not plain.uses_python_udf(candidates_df)
        return candidates_df

    monkeypatch.setattr(decontamination, "_suspects", suspects_spy)
    words_col = sequence(col("id") * 1_012, col("id") * 1_012 + 1_011).cast(
        "array<string>"
    )
    benchmark_df = spark.range(1_000).select(
        col("id").alias("item_id"), array_join(words_col, " ").alias("text")
    )
    docs_df = plain.table(
        spark,
        [
            (1, " ".join(map(str, range(5_070, 5_090)))),
            (2, plain.random_text(random.Random(1), 9_000)),
        ],
    )
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).selectExpr("n_hit", "string(items)"),
        [(20, "[5]"), (0, "[]")],
    )
    assert candidate_counts == [8]


def test_shared_prompt_reports_each_item_once(spark, monkeypatch):
    row_counts = []
    original_summarize = decontamination._summarize

    def summarize_spy(suspects, hits, items, percent):
        row_counts.extend([hits.count(), items.count()])
        return original_summarize(suspects, hits, items, percent)

    monkeypatch.setattr(decontamination, "_summarize", summarize_spy)
    benchmark_df = plain.table(
        spark, [(i, f"{QUESTION} case{i}") for i in range(1_000)], BENCHMARK_SCHEMA
    )
    result = find_contamination(
        plain.table(spark, [(1, f"{QUESTION} or " * 200)]), benchmark_df
    ).first()
    assert (result.n_hit, len(result["items"])) == (4_000, 1_000) and row_counts == [
        200 * 8,
        1_000,
    ]


def test_removes_contaminated_spans_or_documents(spark):
    texts = [f"» Before, {QUESTION}! After.", "Clean.", None, "(Two words)" + " x" * 50]
    docs_df = plain.table(spark, enumerate(texts, 1))
    benchmark_df = plain.table(spark, ITEMS, BENCHMARK_SCHEMA)
    cleaned_df = remove_contaminated_spans(
        find_contamination(docs_df, benchmark_df)
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned_df,
        [(1, "» Before, After."), (2, "Clean."), (3, None), (4, "(x" + " x" * 49)],
    )
    assert_same_rows(
        drop_contaminated(plain.add_conflicting_columns(docs_df), benchmark_df).select(
            "doc_id"
        ),
        [(2,), (3,), (4,)],
    )


def test_empty_inputs(spark):
    docs_df = plain.table(spark, [(1, "two words")])
    benchmark_df = plain.table(spark, ITEMS, BENCHMARK_SCHEMA)
    assert collect_rows(find_contamination(docs_df.limit(0), benchmark_df)) == []
    assert collect_rows(find_contamination(docs_df, benchmark_df.limit(0))) == [
        (1, "two words", 2, 0, [], [], False)
    ]


def test_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(
        benchmark_contamination(spark, data_dir),
        collect_rows(run_sql(BENCHMARK_CONTAMINATION_SQL, data_dir)),
    )
