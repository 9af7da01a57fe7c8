"""Test job outputs, logs and return values end to end. All persons are synthetic."""

from __future__ import annotations

import csv
import logging
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tests.brute_force import DUPLICATE, FIRST, OUTPUT_LEVELS
from tests.comparing import assert_same_rows, collect_rows
from tests.expected import PEOPLE_COLUMNS, Expected
from twinsift import dedupe, find_runs, label_records, list_token_set_pairs
from twinsift.cli import main
from twinsift.jobs.identities import assign_person_ids
from twinsift.jobs.reporting import reconcile_row_counts
from twinsift.jobs.suppression import suppress_opt_outs
from twinsift.operators.history import as_of, record_history
from twinsift.plans import exact, labelling, uploads
from twinsift.sources.tables import read_table, write_table
from twinsift.storage import CHECKPOINT_SETTING

PERSONS_CSV = """rec_id,given_name,surname,date_of_birth,sex
1,jonathan,smithers,1980-02-14,M
2,jonathan,smithers,1980-02-14,M
3,jonathon,smithers,1980-02-14,M
4,maria,gonzalez,1975-07-30,F
5,maria,gonzales,1975-07-30,F
6,Maria,Gonzalez,1975-07-30,F
7,adam,lee,,M
8,adam,lee,,M
9,zoe,adams,1999-12-01,F
10,zoé,adams,1999-12-01,F
11,peter,o'brien,1966-01-09,M
12,peter,obrien,1966-01-09,M
13,aa,bb,2001-01-01,F
"""
HEADER = PERSONS_CSV.splitlines()[0].split(",")


@pytest.fixture
def persons(tmp_path):
    (tmp_path / "persons.csv").write_text(PERSONS_CSV, encoding="utf-8")
    return str(tmp_path / "persons.csv")


def read_csv_output(output_dir):
    """Return the records of a CSV output directory, reading its part files in name order."""
    records = []
    for part_file in sorted(output_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def ids(output_dir):
    return [int(record["rec_id"]) for record in read_csv_output(output_dir)]


def test_dedupe_writes_sorted_outputs_and_overwrites_on_rerun(
    spark, persons, tmp_path, rows_per_task, caplog
):
    rows_per_task(3)
    caplog.set_level(logging.INFO, "twinsift")
    output_dir = tmp_path / "out"
    assert tuple(dedupe(spark, persons, "1,2,3,17", str(output_dir))) == (
        13,
        5,
        6,
        2,
        True,
        11,
        7,
    )
    assert ids(output_dir / "matching_sets") == [7, 8, 1, 2, 3, 5, 4, 11, 12, 9, 10]
    assert ids(output_dir / "duplicates") == [8, 2, 3, 4, 12, 10]
    assert ids(output_dir / "clean") == [6, 13, 7, 1, 5, 11, 9]
    assert list(read_csv_output(output_dir / "matching_sets")[0].values()) == [
        "7",
        "adam",
        "lee",
        "",
        "M",
        FIRST,
    ]
    assert list(read_csv_output(output_dir / "duplicates")[0]) == [
        *HEADER,
        "match_level",
    ]
    assert list(read_csv_output(output_dir / "clean")[0]) == HEADER
    assert [
        int(pair["first_position"])
        for pair in read_csv_output(output_dir / "match_log")
    ] == [2, 4, 5, 7, 9, 11]
    for message in (
        "Read 13 records",
        "Ignoring '17'",
        "5 firsts + 6 duplicates + 2 uniques = 13",
        "Wrote 7 records",
    ):
        assert message in caplog.text

    dedupe(spark, persons, "1,2,3", str(output_dir), threshold=99, id_column="rec_id")
    assert ids(output_dir / "duplicates") == [8, 2]


def test_equal_keys_preserve_input_order_across_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("rec_id,full.name\n9,ann\n")
    (tmp_path / "in" / "b.csv").write_text("rec_id,full.name\n5,ann\n1,ann\n7,ann\n")
    dedupe(spark, str(tmp_path / "in"), "1", str(tmp_path / "out"))
    assert ids(tmp_path / "out" / "matching_sets") == [9, 5, 1, 7]


@pytest.mark.parametrize(
    ("text", "counts"), [("a,b\n", (0, 0, 0, 0)), ("a,b\nx,1\nx,1\n", (2, 0, 0, 2))]
)
def test_empty_input_or_invalid_column_selection_yields_no_duplicates(
    spark, tmp_path, text, counts
):
    (tmp_path / "in.csv").write_text(text)
    assert (
        tuple(dedupe(spark, str(tmp_path / "in.csv"), "x", str(tmp_path / "out")))[:4]
        == counts
    )


def test_rejects_reserved_column_names(spark, tmp_path):
    with pytest.raises(ValueError, match="sort_position"):
        dedupe(spark, spark.range(1).toDF("sort_position"), "0", str(tmp_path))
    with pytest.raises(ValueError, match="next_row"):
        label_records(
            spark.range(1).selectExpr("id", "'mine' AS next_row"), ["id"], "id"
        )


def test_dedupe_cleans_up_checkpoint_files(spark, persons, tmp_path):
    def list_checkpoint_files():
        return {
            path
            for path in Path(spark.conf.get(CHECKPOINT_SETTING)).rglob("*")
            if path.is_file()
        }

    files_before = list_checkpoint_files()
    dedupe(spark, persons, "1", str(tmp_path / "out"))
    assert list_checkpoint_files() == files_before


def test_write_failure_is_logged_and_aborts_job(spark, persons, caplog):
    assert main(["dedupe", persons, "--columns", "1", "--output", persons]) == 6
    assert f"Could not write {persons}/" in caplog.text


def test_retired_person_ids_are_never_reused(spark, tmp_path):
    def run_job(names_by_id, previous_ids_df):
        records_df = spark.createDataFrame(
            names_by_id.items(), "rec_id bigint, name string"
        )
        assign_person_ids(
            records_df, ["name"], "rec_id", previous_ids_df, str(tmp_path)
        )
        return [
            read_table(spark, str(tmp_path), name)
            for name in ("person_ids", "retired_ids")
        ]

    initial_ids_df = spark.createDataFrame(
        [(1, 1), (2, 9), (3, 3)], "rec_id bigint, person_id bigint"
    )
    updated_ids_df, retired_ids_df = run_job({1: "ann", 2: "ann"}, initial_ids_df)
    assert_same_rows(updated_ids_df, [(1, 1, 9), (2, 1, 9)])
    assert_same_rows(retired_ids_df, [(9, 1), (3, None)])
    assert_same_rows(
        run_job({1: "ann", 2: "bob"}, updated_ids_df)[0], [(1, 1, 10), (2, 10, 10)]
    )


def test_runs_use_direct_rather_than_transitive_matches(spark):
    keys = [
        "abcdefghijklmnop" + suffix + " 1"
        for suffix in ("qrst", "qrsu", "qrvu", "qwvu", "xwvu")
    ]
    runs_df = find_runs(spark, spark.createDataFrame(zip(keys), ["name"]), ["name"])
    assert sorted(collect_rows(runs_df.select("sort_position", "run_end"))) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, None),
    ]


def test_token_set_pairs_reference_input_row_numbers(spark, persons):
    pairs_df = list_token_set_pairs(spark, persons, "1,2,3").select(
        "first_sequence", "second_sequence", "score"
    )
    assert_same_rows(
        pairs_df,
        [(6, 7, 100), (0, 1, 100), (1, 2, 96), (4, 3, 96), (10, 11, 94), (8, 9, 97)],
    )


def test_row_count_mismatch_logs_warning(caplog):
    assert not reconcile_row_counts(5, firsts=1, duplicates=1, uniques=1)
    assert [record.levelno for record in caplog.records] == [logging.WARNING]


def test_command_line(spark, persons, tmp_path, capsys):
    assert main(["columns", persons]) == 0
    assert "1\tgiven_name\n" in capsys.readouterr().out
    assert main(["columns", persons, "--types"]) == 0
    assert "1\tgiven_name\tstring" in capsys.readouterr().out

    assert (
        main(
            [
                "runs",
                persons,
                "--columns",
                "1,2,3",
                "--output",
                str(tmp_path),
                "--list-positions",
            ]
        )
        == 0
    )
    match_indices = [
        record["match_index"] for record in read_csv_output(tmp_path / "runs")
    ]
    assert match_indices == [
        "",
        "",
        "3",
        "",
        "5,6",
        "6",
        "",
        "8",
        "",
        "10",
        "",
        "12",
        "",
    ]

    (tmp_path / "empty.csv").touch()
    options = ["--columns", "0", "--output", str(tmp_path)]
    assert [
        main(["dedupe", str(tmp_path / name), *options])
        for name in ("absent.csv", "empty.csv")
    ] == [3, 4]


def test_exact_split_preserves_all_columns(spark, odd_dir, tmp_path):
    result_rows = collect_rows(exact.exact_split_job(spark, odd_dir, str(tmp_path)))
    assert sorted(ids(tmp_path / "exact_matches")) == sorted(
        rec_id for rec_id, level, _ in result_rows if level
    )
    assert list(read_csv_output(tmp_path / "exact_matches")[0]) == [
        *PEOPLE_COLUMNS,
        "match_level",
    ]
    assert read_table(spark, str(tmp_path), "remainder").columns == [
        *PEOPLE_COLUMNS,
        "remainder_position",
    ]


def test_screening_quarantines_rows_with_all_columns(spark, odd_dir, tmp_path):
    labelling.screened_labels(spark, odd_dir, str(tmp_path))
    expected = Expected(odd_dir)
    rejected_rows = [
        (*map(expected.by_id[rec_id].get, PEOPLE_COLUMNS), reason)
        for rec_id, reason, _ in expected.screened_labels()
        if reason
    ]
    assert_same_rows(read_table(spark, str(tmp_path), "quarantine"), rejected_rows)


def test_reports_results_per_request(spark, odd_dir, tmp_path, caplog):
    labelled_rows = collect_rows(
        uploads.requested_dedupe_runs(spark, odd_dir, str(tmp_path))
    )
    for name, levels in OUTPUT_LEVELS.items():
        output_df = read_table(spark, str(tmp_path), name).select(
            "request_id", "record_no"
        )
        assert_same_rows(
            output_df, [row[:2] for row in labelled_rows if row[3] in levels]
        )

    expected = Expected(odd_dir)
    row_counts = Counter(row[0] for row in labelled_rows)
    expected_report = []
    for request in expected.table("match_requests"):
        status = getattr(
            expected.uploads.get(request["file_id"]), "status", "unknown_file"
        )
        reconciliation = (
            (row_counts[request["request_id"]], True)
            if status == "ok"
            else (None, None)
        )
        expected_report.append((request["request_id"], status, *reconciliation))
    report_df = read_table(spark, str(tmp_path), "request_report")
    assert_same_rows(
        report_df.select("request_id", "status", "total_rows", "reconciles"),
        expected_report,
    )
    assert "set aside: unknown_file" in caplog.text


def test_merge_and_purge_accounts_for_every_file(spark, odd_dir, tmp_path):
    labelled_rows = collect_rows(
        uploads.merge_purge_uploads(spark, odd_dir, str(tmp_path))
    )
    files = Expected(odd_dir).uploads.items()
    counts = Counter(
        (file_id, level == DUPLICATE) for file_id, *_, level in labelled_rows
    )

    def read_output(name):
        return read_table(spark, str(tmp_path), name)

    clean_rows = [row[:2] for row in labelled_rows if row[3] != DUPLICATE]
    unreadable_files = [
        (file_id, file.status) for file_id, file in files if file.status != "ok"
    ]
    assert_same_rows(read_output("clean").select("file_id", "record_no"), clean_rows)
    assert_same_rows(read_output("unreadable_files"), unreadable_files)
    assert_same_rows(
        read_output("file_report").drop("record_count"),
        [
            (file_id, counts[file_id, False], counts[file_id, True])
            for file_id, file in files
            if file.status == "ok"
        ],
    )


def test_opt_out_matching_any_record_suppresses_person(spark, tmp_path, caplog):
    names = [
        "jonathan smithers",
        "jonathon smithers",
        "maria gonzales",
        "maria gonzalez",
        "zoe adams",
        "--",
    ]
    register_df = spark.createDataFrame(
        [(name, i) for i, name in enumerate(names)], "name string, id bigint"
    )
    opt_outs_df = spark.createDataFrame(
        [(7, "yonathon smithers"), (8, "yonathon smithers"), (9, "--")], ["no", "name"]
    )
    write_table(register_df, str(tmp_path), "contact_list")
    with caplog.at_level(logging.INFO, "twinsift"):
        groups_df = suppress_opt_outs(
            register_df, "id", opt_outs_df, "no", ["name"], str(tmp_path)
        )
    assert_same_rows(groups_df.filter("suppressed"), [(0, 2, 1, 2, 7, True)])
    assert_same_rows(
        read_table(spark, str(tmp_path), "contact_list"),
        [(names[i], i) for i in (2, 4, 5)],
    )
    assert "3 kept + 1 duplicates + 2 withheld = 6 input records." in caplog.text


def test_as_of_returns_point_in_time_snapshot(spark, rows_per_task):
    rows_per_task(5)
    schema = "rec_id int, entered_at timestamp, name string"
    register_df = spark.createDataFrame(
        [(1, None, "ann"), (2, datetime(2024, 1, 9), None)], schema
    )
    versions = [
        (1, datetime(2024, 1, day), "ann" if day % 10 else "anne", day)
        for day in range(1, 32)
    ]
    history_df = record_history(
        register_df,
        spark.createDataFrame(versions * 2, f"{schema}, message_id int"),
        ["name"],
    )
    assert history_df.count() == 8
    for timestamp, expected in {
        "2023-01-01": [(1, 0, "ann")],
        "2024-01-20": [(1, 3, "anne"), (2, 0, None)],
    }.items():
        assert_same_rows(
            as_of(history_df, timestamp).select("rec_id", "version_no", "name"),
            expected,
        )


def test_history_plan_has_single_shuffle_and_sort(spark, rows_per_task, capsys):
    schema = "rec_id int, entered_at timestamp, name string"
    register_df = spark.createDataFrame(
        [(1, None, "ann"), (None, None, None), (2, None, "bo")], schema
    )
    versions = [
        (i % 2 or None, datetime(2024, 1, 1 + i // 4), ["ann", None][i // 12 % 2], i)
        for i in range(40)
    ]
    feed_df = spark.createDataFrame(
        [*versions, (2, None, "bob", 40)] * 2, f"{schema}, message_id int"
    )
    history_df = record_history(register_df, feed_df, ["name"])
    history_df.explain("formatted")
    physical_plan = capsys.readouterr().out.split("\n\n")[0]
    assert [
        physical_plan.count(operator)
        for operator in ("Exchange", "Sort", "Scan parquet")
    ] == [1, 1, 0]
    rows_per_task(100)
    assert_same_rows(
        record_history(register_df, feed_df, ["name"]), collect_rows(history_df)
    )
    assert history_df.count() == 10
