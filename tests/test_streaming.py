"""Streaming results don't depend on batch borders, restarts or replays."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import OUTPUT_LEVELS
from tests.catalogue import QUERIES, assert_query_matches_reference
from tests.comparing import assert_same_rows
from tests.expected import Expected, select_columns
from tests.made_up import (
    START_TIME,
    generate_edge_case_tables,
    write_rows,
    write_tables,
)
from twinsift.plans.register import KEY_COLUMNS, people
from twinsift.sources.tables import stream_table
from twinsift.streaming import register as upkeep
from twinsift.streaming.feed import MessageDeduplicator
from twinsift.streaming.register import LabelUpkeep, RegisterScreener
from twinsift.streaming.tables import AppendTable, UpsertTable, build_cluster_filter
from twinsift.streaming.uploads import UploadDeduplicator


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_a_restarted_job_carries_on(spark, tmp_path, rows_per_task, name):
    rows_per_task(400)
    tables = generate_edge_case_tables()
    streamed = "csv_files" if name == "stream_dedupe_uploads" else "people_feed"
    data_dir = write_tables(tmp_path / "data", {"people": tables["people"]})
    output_dir = str(tmp_path / "out")

    write_rows(
        tmp_path / "data" / f"{streamed}.parquet" / "early.parquet",
        streamed,
        tables[streamed][::2],
    )
    QUERIES[name](spark, data_dir, output_dir)
    write_rows(
        tmp_path / "data" / f"{streamed}.parquet" / "late.parquet",
        streamed,
        tables[streamed][1::2],
    )
    assert_query_matches_reference(spark, name, data_dir, output_dir)


def test_uploads_land_in_the_outputs_or_in_quarantine(spark, odd_dir, tmp_path):
    job = UploadDeduplicator(spark, str(tmp_path), "0,1,2")
    job.catch_up(stream_table(spark, odd_dir, "csv_files"))
    files = Expected(odd_dir).uploads.items()
    unreadable = [
        (file_id, file.status) for file_id, file in files if file.status != "ok"
    ]
    assert_same_rows(
        job.output("quarantine").read().select("file_id", "reason"), unreadable
    )

    labelled = [
        {**row, "file_id": file_id}
        for file_id, file in files
        for row in file.labelled()
    ]
    for name, levels in OUTPUT_LEVELS.items():
        expected = select_columns(
            (row for row in labelled if row["level"] in levels),
            "file_id",
            "rec_id",
            "position",
        )
        assert_same_rows(
            job.output(name).read().select("file_id", "record_no", "position"), expected
        )


def test_copies_of_one_message_are_thinned_out_before_the_shuffle(spark, tmp_path):
    messages = [
        {"message_id": 2**60 + number} for number in [*range(50), *[7] * 30_000]
    ]
    data_dir = write_tables(tmp_path / "data", {"people_feed": messages})
    job = MessageDeduplicator(spark, str(tmp_path / "out"))
    query = job.start(stream_table(spark, data_dir, "people_feed"), availableNow=True)
    query.awaitTermination()
    assert job.result().count() == 50
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_screening_one_message_at_a_time_finds_neighbours_across_zones(
    spark, tmp_path, rows_per_task
):
    """Zones hold two keys here, and each message sorts just before its match, so every other one crosses a border."""
    rows_per_task(200)
    register = [
        {
            "rec_id": number,
            "given_name": letter * 8,
            "surname": "Lee",
            "date_of_birth": "1980-02-14",
        }
        for number, letter in enumerate("abcdefghijkl")
    ]
    data_dir = write_tables(tmp_path / "data", {"people": register})
    for number, row in enumerate(register[4:8]):
        message = {**row, "message_id": number, "date_of_birth": "1980-02-13"}
        write_rows(
            tmp_path / "data" / "people_feed.parquet" / f"{number}.parquet",
            "people_feed",
            [message],
        )

    job = RegisterScreener(
        spark, str(tmp_path / "out"), people(spark, data_dir), KEY_COLUMNS, "rec_id"
    )
    screened = job.catch_up(stream_table(spark, data_dir, "people_feed", batch_bytes=1))
    assert len(job.screened.batches()) == screened.filter("is_known").count() == 4
    columns = ("message_id", "is_known", "matched_id", "sequence_score")
    assert_same_rows(
        screened.select(*columns), Expected(data_dir).stream_screen_against_clean()
    )


class StopsAfterWriting(LabelUpkeep):
    """Fails when a batch's outputs are written but the stream hasn't recorded that yet."""

    def _apply(self, batch, batch_id):
        super()._apply(batch, batch_id)
        raise RuntimeError("stopped on purpose")


def test_labels_are_right_after_every_small_batch_also_when_it_is_replayed(
    spark, tmp_path, rows_per_task
):
    rows_per_task(200)
    register = generate_edge_case_tables()["people"]
    data_dir = write_tables(tmp_path / "data", {"people": register})
    folder = str(tmp_path / "out")
    labelled = Expected(data_dir).labelled
    firsts, uniques = (
        [row for row in labelled if row["level"].startswith(word)]
        for word in ("First", "Unique")
    )
    later = START_TIME.replace(year=2026)
    batches = [
        [{**firsts[3], "given_name": "Moved away"}, {**uniques[5], "rec_id": 7_000}],
        [{**uniques[-2], "rec_id": 7_000}, {**firsts[9], "rec_id": -99}],
    ]

    def catch_up(job_class):
        job = job_class(spark, folder, people(spark, data_dir), KEY_COLUMNS)
        return job.catch_up(stream_table(spark, data_dir, "people_feed"))

    for batch_no, rows in enumerate(batches):
        messages = [
            {**row, "message_id": 10 * batch_no + no, "entered_at": later}
            for no, row in enumerate(rows)
        ]
        write_rows(
            tmp_path / "data" / "people_feed.parquet" / f"{batch_no}.parquet",
            "people_feed",
            messages,
        )
        if batch_no:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                catch_up(StopsAfterWriting)
        assert_same_rows(
            catch_up(LabelUpkeep), Expected(data_dir).stream_label_upkeep()
        )
    assert AppendTable(spark, f"{folder}/labels/changes").read().count() <= 12


def test_a_small_batch_sorts_and_scores_little_also_after_an_empty_start(
    spark, tmp_path, rows_per_task, monkeypatch
):
    rows_per_task(2_000)
    draw, sizes = random.Random(8), {}
    names = ["".join(draw.choices("abc", k=9)) for _ in range(3_002)]
    messages = [
        {"message_id": no, "rec_id": no % 3_001, "given_name": name}
        for no, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path / "data", {"people": []})
    job = LabelUpkeep(
        spark, str(tmp_path / "out"), people(spark, data_dir), KEY_COLUMNS
    )

    def deliver(name, rows):
        write_rows(
            tmp_path / "data" / "people_feed.parquet" / f"{name}.parquet",
            "people_feed",
            rows,
        )
        return job.catch_up(stream_table(spark, data_dir, "people_feed"))

    def counting(step):
        def counted(rows, *rest, **options):
            sizes[step.__name__] = rows.count()
            return step(rows, *rest, **options)

        return counted

    deliver("large", messages[:-2])
    for step in (upkeep.with_neighbours, upkeep.with_match_scores):
        monkeypatch.setattr(upkeep, step.__name__, counting(step))
    assert_same_rows(
        deliver("small", messages[-2:]), Expected(data_dir).stream_label_upkeep()
    )
    assert sizes["with_neighbours"] < 700 and sizes["with_match_scores"] <= 8


def test_a_clustered_table_reads_only_the_pages_that_are_asked_for(
    spark, tmp_path, rows_per_task
):
    rows_per_task(20_000)
    table = UpsertTable(spark, str(tmp_path), ["id"], cluster_by="bucket")
    table.write(spark.range(100_000).selectExpr("id", "int(id % 5000) AS bucket"), 0)
    found = table.read().filter(build_cluster_filter("bucket", range(0, 5_000, 250)))
    assert len(found.collect()) == 400
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 10_000


def test_upserts_read_the_same_before_and_after_a_snapshot(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    batches = [[("a", 1), ("a", 2), (None, 3)], [("b", 4)], [("a", 5)], [(None, 6)], []]
    for batch_id, rows in [*enumerate(batches[:3]), *list(enumerate(batches))[2:]]:
        table.write(spark.createDataFrame(rows, "key string, value int"), batch_id)
    assert table.snapshots.batches() == [2]
    assert_same_rows(table.read(before=2), [("a", 1), ("a", 2), (None, 3), ("b", 4)])
    assert_same_rows(table.read(), [("a", 5), ("b", 4), (None, 6)])


def test_an_unfinished_batch_is_invisible(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.write(spark.range(2), 0)
    write_rows(tmp_path / "batch=1" / "part-0.parquet", "lineitem", [{}])
    assert_same_rows(table.read(), [(0,), (1,)])


def test_a_batch_that_touches_every_zone_sorts_the_labels_once(
    spark, tmp_path, rows_per_task, monkeypatch
):
    rows_per_task(2_000)
    draw = random.Random(8)
    sizes = []
    sort = upkeep.with_neighbours
    names = sorted(
        "Wilhelmina " + "".join(draw.choices("abcdefgh", k=6)) for _ in range(2_000)
    )
    register = [{"rec_id": no, "given_name": name} for no, name in enumerate(names)]
    # Both ends leave, and whole zones, and the two neighbours of a row. One message changes nothing.
    moving = [0, 1, *range(500, 560), 900, 902, *range(25, 2_000, 50), 1_999, 2_000]
    changes = {no: draw.choice(names) for no in moving} | {901: names[901]}
    feed = [
        {"message_id": no, "rec_id": no, "given_name": name}
        for no, name in changes.items()
    ]

    def counted(rows, *rest, **options):
        sizes.append(rows.count())
        return sort(rows, *rest, **options)

    monkeypatch.setattr(upkeep, "with_neighbours", counted)
    assert_query_matches_reference(
        spark,
        "stream_label_upkeep",
        write_tables(tmp_path, {"people": register, "people_feed": feed}),
    )
    assert sum(sizes) < 1.4 * len(register)


@pytest.mark.parametrize(
    "numbers", [range(3, 900), range(5, 2_000, 3), [0, 31, 32, 64]]
)
def test_clusters_are_chosen_exactly_and_without_a_list(spark, numbers):
    chosen = build_cluster_filter("id", numbers)
    assert_same_rows(spark.range(2_100).filter(chosen), zip(numbers))
    assert " IN " not in str(chosen).upper()
