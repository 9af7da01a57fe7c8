"""Test that the filtered similarity join finds the same pairs and groups as brute-force shingle set comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.brute_force import clusters
from tests.comparing import assert_same_rows, track_join_row_counts, collect_rows
from tests.llm import plain
from twinsift.llm import jaccard
from twinsift.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from twinsift.llm.queries import near_duplicate_documents


def expected_groups(texts):
    components = clusters(texts, plain.links(texts))
    return [
        (doc_id, len(plain.shingles(text)), components[doc_id][0])
        for doc_id, text in texts.items()
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(2))
    return " ".join(words)


@pytest.fixture(scope="module")
def drifting():
    """Generate clusters of texts by editing earlier ones, so that many pairs are near the similarity threshold."""
    rng = random.Random(3)
    texts = [plain.random_text(rng, num_words) for num_words in (9, 30, 60, 120, 400)]
    while len(texts) < 220:
        texts = list(
            dict.fromkeys(
                [*texts, apply_random_edits(rng, rng.choice(texts), rng.randint(1, 3))]
            )
        )
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 55)])
def test_finds_each_similar_pair_exactly_once(spark, drifting, size, percent):
    pairs_df = similar_pairs(
        plain.table(spark, drifting.items()), shingle_words=size, percent=percent
    )
    assert_same_rows(
        pairs_df,
        [
            (*pair, score)
            for pair, score in plain.links(drifting, size, percent).items()
        ],
    )


def test_groups_match_reference_with_many_small_tasks(spark, drifting, rows_per_task):
    rows_per_task(100)
    groups_df = near_duplicate_groups(plain.table(spark, drifting.items()))
    assert_same_rows(groups_df.drop("text"), expected_groups(drifting))


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = plain.random_text(random.Random(4), 60_000)
    texts = [None, "", "", " \t", "a b", "A\x0b b ", "a\xa0b", "É", "é"]
    texts += ["a b c d e f g h", "a b c d e f g h i", "z " * 9, "z " * 5]
    texts = dict(enumerate([*texts, long_text, long_text[900:]]))
    docs_df = plain.add_conflicting_columns(
        plain.table(spark, [*texts.items(), (4, "a b"), (None, "a b")]),
        "component_id",
        "size",
    )
    groups_df = near_duplicate_groups(docs_df).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(
        groups_df, [*expected_groups(texts), (4, 1, 4), (None, None, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (0, 1, 2, 3, 4, 4, 6, 7, 8, 9, 11, 13, None)],
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    verified_pairs = []
    original_verify = jaccard._verify

    def verify_spy(pairs, *args):
        verified_pairs.extend(collect_rows(pairs))
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    base_text = plain.random_text(rng, 200)
    texts = [base_text] * 1_000 + [
        apply_random_edits(rng, base_text, 3) for _ in range(2_000)
    ]
    groups_df = near_duplicate_groups(plain.table(spark, enumerate(texts)))
    assert collect_rows(groups_df.select("component_id").distinct()) == [(0,)]
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * len(texts)


def test_templated_documents_produce_fewer_join_rows_than_cross_join(
    spark, monkeypatch
):
    rng = random.Random(6)
    join_row_counts = track_join_row_counts(monkeypatch)
    template = plain.random_text(rng, 200).split()
    slot_values = [[rng.randrange(4) for _ in range(20)] for _ in range(900)]
    slot_values += [
        [rng.choice([value] * 4 + [value ^ 1]) for value in values]
        for values in slot_values[:100]
    ]
    texts = [
        " ".join(
            f"{word}{values[i // 10]}" if i % 10 == 5 else word
            for i, word in enumerate(template)
        )
        for values in slot_values
    ]
    shingle_sets = [set(map(hash, plain.shingles(text))) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    expected_pairs = [
        (i, j)
        for i, j in pairs
        if 9 * len(shingle_sets[i] & shingle_sets[j]) >= 8 * len(shingle_sets[i])
    ]
    groups_df = near_duplicate_groups(plain.table(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, group[0])
            for doc_id, group in clusters(range(len(texts)), expected_pairs).items()
        ],
    )
    assert len(expected_pairs) > 30 and join_row_counts[0] < 0.75 * len(texts) ** 2


def test_bitmap_filter_prunes_long_templated_documents_before_shingle_lookup(
    spark, monkeypatch
):
    rng = random.Random(7)
    lookup_counts = {"bitmap": 0, "shared": 0}
    original_lookup = jaccard.look_up_ends

    def lookup_spy(pairs, table, *args, **kwargs):
        lookup_counts[
            "shared" if "shared" in table.columns else "bitmap"
        ] += pairs.count()
        return original_lookup(pairs, table, *args, **kwargs)

    monkeypatch.setattr(jaccard, "look_up_ends", lookup_spy)
    template = list(enumerate(plain.random_text(rng, 2_050).split()))
    variants = [
        " ".join(word + rng.choice("abcd") * (i % 10 == 5) for i, word in template)
        for _ in range(60)
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *(apply_random_edits(rng, variant, 40) for variant in variants[:8]),
            ]
        )
    )
    expected_pairs = plain.links(texts)
    pairs_df = similar_pairs(plain.table(spark, texts.items()))
    assert_same_rows(
        pairs_df, [(*pair, score) for pair, score in expected_pairs.items()]
    )
    assert (
        lookup_counts["bitmap"] > 1_000
        and 0 < len(expected_pairs) <= lookup_counts["shared"] <= 8
    )


def test_empty_input(spark):
    assert collect_rows(near_duplicate_groups(plain.table(spark, []))) == []


def test_sample_corpus(spark, data_root):
    texts = dict(
        plain.read_parquet_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    )
    assert_same_rows(
        near_duplicate_documents(spark, str(data_root / "sf0.01")),
        expected_groups(texts),
    )
