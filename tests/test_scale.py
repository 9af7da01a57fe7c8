"""Tests for scalable query plans and partitioning, and for exact results on long chains and dense groups."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, when

from tests import brute_force as plain
from tests.catalogue import assert_query_matches_reference
from tests.comparing import assert_same_rows, collect_rows
from tests.expected import Expected, group_rows
from tests.made_up import write_tables
from twinsift import label_records
from twinsift.operators.components import connected_components
from twinsift.operators.similar import drop_singleton_signatures
from twinsift.operators.skew import salted_join, salted_repartition
from twinsift.plans import labelling, pairs, sets


def partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def write_people_table(data_dir, given_names):
    people = [
        {
            "rec_id": rec_id,
            "given_name": name,
            "surname": "Lee",
            "date_of_birth": "1980",
        }
        for rec_id, name in enumerate(given_names)
    ]
    return write_tables(data_dir, {"people": people})


@pytest.fixture
def skewed(spark):
    name = when(col("id") < 10_000, "Unknown").otherwise(md5(col("id").cast("string")))
    return spark.range(30_000).withColumn("name", name)


def test_labelling_prunes_columns_and_shuffles_once(spark, data_root, capsys):
    labelling.label_records(spark, str(data_root / "sf0.01")).explain("formatted")
    plan = capsys.readouterr().out
    tree = plan.split("\n\n")[0]
    assert [
        tree.count(node)
        for node in ("Scan", "Exchange", "Window", "ArrowEvalPython", "Join")
    ] == [1, 1, 1, 1, 0]
    assert "SinglePartition" not in plan
    assert (
        "ReadSchema: struct<rec_id:bigint,given_name:string,surname:string,date_of_birth:string>"
        in plan
    )


def test_labelling_splits_hot_key_across_partitions(skewed, rows_per_task):
    rows_per_task(1_500)
    sizes = partition_sizes(label_records(skewed, ["name"], "id"))
    assert sum(sizes) == 30_000 and max(sizes) < 2_200


def test_salted_join_splits_hot_key_and_matches_unsalted_join(
    spark, skewed, rows_per_task
):
    rows_per_task(1_000)
    lookup_df = spark.createDataFrame(
        [("Unknown", 1), ("Unknown", 2), (None, 3), ("absent", 4)],
        "name string, value int",
    )
    joined_df = salted_join(
        skewed, lookup_df, "name", "left", spread_by="id", fan_out=2
    )
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "name", "left")))
    sizes = partition_sizes(joined_df)
    assert max(sizes) < 2 * sum(sizes) / len(sizes)


def signed(keys):
    """Generate one signature shared by all keys, one shared by the first two, and a unique one per key."""
    return keys.selectExpr(
        "id",
        "explode(array_compact(array(-1L, if(id < 2, -2L, NULL), id))) AS signature",
    )


def test_salted_repartition_splits_hot_signature_across_partitions(
    spark, rows_per_task
):
    rows_per_task(200)
    salted_df = salted_repartition(
        spark.range(20_000), signed, "signature", spread_by="id"
    )
    # AQE would otherwise coalesce partitions this small.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows = collect_rows(
            salted_df.select("signature", "is_hot", spark_partition_id())
        )
    hot_rows_by_partition = Counter(
        partition_id for signature, _, partition_id in rows if signature == -1
    )
    assert (
        hot_rows_by_partition.total() == 20_000
        and max(hot_rows_by_partition.values()) < 8_000
    )
    assert (
        len({partition_id for signature, _, partition_id in rows if signature == -2})
        == 1
    )
    assert len(rows) == 40_002 and all(
        is_hot == (signature == -1) for signature, is_hot, _ in rows
    )


@pytest.mark.parametrize(
    ("count", "task_size"), [(6, 1), (3_000, 100), (3_000, 500_000)]
)
def test_drop_singleton_signatures_preserves_shared_signatures(
    spark, rows_per_task, count, task_size
):
    rows_per_task(task_size)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = collect_rows(drop_singleton_signatures(spark.range(count), signed))
    expected_shared = [(0, -2), (1, -2), *((key_id, -1) for key_id in range(count))]
    assert sorted(row for row in actual if row[1] < 0) == sorted(expected_shared)
    assert len(actual) < len(expected_shared) + 10


def test_connected_components_on_path_star_and_random_graphs(spark, rows_per_task):
    rows_per_task(500)
    rng = random.Random(5)
    edges = [*pairwise(range(600)), *((1_000, leaf) for leaf in range(700, 1_400))]
    edges += [
        (rng.randrange(2_000, 2_600), rng.randrange(2_000, 2_600)) for _ in range(300)
    ]
    actual = collect_rows(
        connected_components(spark.createDataFrame(edges, "one bigint, other bigint"))
    )
    components = group_rows(actual, lambda row: row[1]).values()
    min_id_by_node = {
        node: min(members)[0] for members in components for node, _ in members
    }
    expected = {
        node: min_id
        for node, (min_id, size) in plain.clusters(range(2_600), edges).items()
        if size > 1
    }
    assert len(actual) == len(expected) and min_id_by_node == expected


def test_anchored_run_over_many_distinct_keys_extends_to_last_row(
    spark, tmp_path, rows_per_task
):
    rows_per_task(20)
    data_dir = write_people_table(
        tmp_path, [f"Bartholomew Maximilian {i:02}" for i in [*range(90), 5, 5, 89]]
    )
    assert_same_rows(
        pairs.anchored_runs_job(spark, data_dir), Expected(data_dir).anchored_runs_job()
    )


@pytest.mark.parametrize("task_size", [2, 5])
def test_sweeps_propagate_state_across_blocks(
    spark, tmp_path, rows_per_task, task_size
):
    """The variants match the base name but not each other, so each iteration removes only one of them."""
    rows_per_task(task_size)
    variants = ["Bartholomew Maximilian" + letter * 4 for letter in ["", *"bcdfghj"]]
    chained_names = [
        "Wilhelmina Ann" + "z" * num_edits + "a" * (9 - num_edits)
        for num_edits in range(10)
    ]
    data_dir = write_people_table(
        tmp_path, ["Al", *variants, *chained_names, *chained_names[:2]]
    )
    expected = Expected(data_dir)
    assert max(removed_in or 0 for _, removed_in in expected.dedupe_until_stable()) == 7
    assert_same_rows(
        labelling.dedupe_until_stable(spark, data_dir), expected.dedupe_until_stable()
    )
    assert_same_rows(sets.anchored_sets(spark, data_dir), expected.anchored_sets())


@pytest.mark.parametrize(
    ("name", "task_size"), [("dedupe_until_stable", 2), ("anchored_sets", 16)]
)
def test_sweeps_match_reference_on_many_similar_keys(
    spark, tmp_path, rows_per_task, name, task_size
):
    rows_per_task(task_size)
    rng = random.Random(2)
    names = [
        "".join(rng.choices("abcde", k=rng.randint(2, 6))) + " Wilhelmina"
        for _ in range(400)
    ]
    assert_query_matches_reference(spark, name, write_people_table(tmp_path, names))


def test_blocked_pairs_finds_all_matches_in_large_block(spark, tmp_path, rows_per_task):
    rows_per_task(5_000)
    rng = random.Random(9)
    names = {
        "".join(rng.choices("aeéklmn", k=rng.randrange(7))) + " Wilhelmina"
        for _ in range(300)
    }
    names |= {"Long remark " * 12 + suffix for suffix in ("a", "b", "cc")}
    keys = sorted(f"{name} Lee 1980" for name in names)
    expected = [
        ("Lee", "1980", *pair, *plain.scores(*pair))
        for pair in combinations(keys, 2)
        if plain.match(*pair)
    ]
    assert_same_rows(
        pairs.blocked_pairs(spark, write_people_table(tmp_path, sorted(names))),
        expected,
    )
