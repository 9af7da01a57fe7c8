"""Test CSV reading and writing. The malformed files are synthetic."""

from __future__ import annotations

import gzip
import random

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.expected import Upload
from twinsift import EmptyInputError, MalformedInputError, read_csv, write_csv
from twinsift.sources import csv_files
from twinsift.sources.uploads import read_uploads, explode_upload_records


@pytest.fixture
def read(spark, tmp_path):
    def read_text(text, *args, **kwargs):
        (tmp_path / "input.csv").write_bytes(text.encode())
        return read_csv(spark, str(tmp_path / "input.csv"), *args, **kwargs)

    return read_text


def test_missing_file_raises_file_not_found_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize("text", ["", "\n\n", "  \r\n"])
def test_empty_file_raises_empty_input_error(read, text):
    with pytest.raises(EmptyInputError):
        read(text)


@pytest.mark.parametrize(
    "text",
    ["a,b\n1,2\n1,2,3\n", "a,b\n1,2,\n", 'a,b\n"open,2\n', 'a,b\n"x\ny","open\n3,4\n'],
)
def test_rejects_extra_fields_and_unclosed_quotes(read, text):
    with pytest.raises(MalformedInputError):
        read(text)


def test_rejects_non_utf8_encoding(spark, tmp_path):
    (tmp_path / "input.csv").write_bytes("name\nZoé\n".encode("latin-1"))
    with pytest.raises(MalformedInputError, match="UTF-8"):
        read_csv(spark, str(tmp_path / "input.csv"))


def test_deduplicates_header_names(read):
    df = read("\ufeffa,a,,A,b.c\n")
    assert df.columns == ["a", "a.1", "Unnamed: 2", "A.2", "b.c"] and df.count() == 0


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_handles_blank_lines_missing_fields_and_null_markers(read, line_end):
    df = read(
        line_end.join(["a,b,c", "1,NA, x ", "", " \t", "2,y", '3,"null",None', ""])
    )
    assert df.columns == ["a", "b", "c"]
    assert collect_rows(df) == [(1, None, " x "), (2, "y", None), (3, None, "None")]


def test_preserves_line_breaks_in_quoted_fields(read):
    df = read('\ufeffa,b\r\n"x\r\ny","p\nq"\r\n\r\nshort\r\n5" nail,"\r\n"\r\n1,2\r\n')
    assert df.columns == ["a", "b"]
    assert collect_rows(df) == [
        ("x\r\ny", "p\nq"),
        ("short", None),
        ('5" nail', "\r\n"),
        ("1", "2"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_partitions_large_file_and_preserves_row_order(spark, read, line_end):
    lines = ["number,text", *(f'{i},"a,b"' for i in range(1_000)), ""]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = read(line_end.join(lines), order_column="place")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(df.inputFiles()) > 3
    assert [row.number for row in df.orderBy("place").collect()] == list(range(1_000))


@pytest.mark.parametrize(
    ("name", "pack"), [("a list, 100%25 é+.csv", bytes), ("list.csv.gz", gzip.compress)]
)
def test_handles_special_characters_in_file_names_and_compression(
    spark, tmp_path, name, pack
):
    (tmp_path / name).write_bytes(pack('\ufeffa,b\r1,"x\ry"\r2,z'.encode()))
    assert collect_rows(read_csv(spark, str(tmp_path))) == [(1, "x\ry"), (2, "z")]


def test_empty_directory_raises_empty_input_error(spark, tmp_path):
    with pytest.raises(EmptyInputError):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("text", "records"),
    [
        ('a,b\n"x\ry",p\n', [("x\ry", "p")]),
        ('a,b\n"x\ny",p\r\nq,r\r\ns,t\n', [("x\ny", "p"), ("q", "r"), ("s", "t")]),
        ('a,b\r\n"x\ny","r\r"\r\n', [("x\ny", "r\r")]),
        ('a,b\n"x\ny",p\r"Bob" Smith,r\n', [("x\ny", "p"), ("Bob Smith", "r")]),
    ],
)
def test_handles_mixed_line_endings_and_text_after_quotes(read, text, records):
    assert collect_rows(read(text)) == records


@pytest.mark.parametrize(
    ("lines_per_piece", "line_end"), [(1, "\n"), (7, "\n"), (3, "\r")]
)
def test_parallel_parsing_of_random_text_matches_reference_parser(
    spark, read, rows_per_task, lines_per_piece, line_end
):
    rng = random.Random(lines_per_piece)
    snippets = [
        "".join(rng.choices('aé,,"""\n\n\r \t\\', k=rng.randrange(14))) + "\n"
        for _ in range(1_500)
    ]
    header = "\n" * 40 + 'h,"e\n\n",a,d\n'
    body = [
        snippet for snippet in snippets if Upload.parse(header + snippet).status == "ok"
    ]
    text = "".join([header, "a,a,a,a\n", *body, '"' + "long\n" * 900 + '"'])
    text = text.translate({ord("\n"): line_end, ord(line_end): "\n"})
    rows_per_task(100 * lines_per_piece)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = read(text, order_column="place")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(df.inputFiles()) > 3
    assert (
        list(map(list, collect_rows(df.orderBy("place").drop("place"))))
        == Upload.parse(text).records
    )


def test_shuffles_only_records_that_cross_split_boundaries(spark, read, monkeypatch):
    calls = []
    original_materialize = csv_files.materialize

    def spy_materialize(input_df):
        materialized_df = original_materialize(input_df)
        calls.append(
            (
                "Exchange" in input_df._jdf.queryExecution().executedPlan().toString(),
                materialized_df.count(),
            )
        )
        return materialized_df

    monkeypatch.setattr(csv_files, "materialize", spy_materialize)
    text = "number,text\n" + "".join(f'{i},"one\ntwo\nthree"\n' for i in range(2_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = read(text, order_column="place")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_rows(df.orderBy("place").drop("place")) == [
        (i, "one\ntwo\nthree") for i in range(2_000)
    ]
    assert [has_shuffle for has_shuffle, _ in calls] == [False, True] and 0 < calls[1][
        1
    ] <= len(text) // 2_000
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


@pytest.mark.parametrize("split_bytes", [3, 16])
def test_reads_headers_and_records_spanning_splits_in_multiple_files(
    spark, tmp_path, split_bytes
):
    header = '\n \n\n\n"first\n\nname","a\n""b"""\n'
    bodies = [
        '"\n\n","\n"\n"x\n",y\r"\nz",\n',
        "",
        'a line that is longer than any split,"\n,""\n"\n5" nail,last',
    ]
    for i, body in enumerate(bodies):
        (tmp_path / f"{i}.csv").write_bytes((header + body).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.maxPartitionNum", 3)
    try:
        df = read_csv(spark, str(tmp_path), order_column="place")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.maxPartitionNum")
    expected = [
        record for body in bodies for record in Upload.parse(header + body).records
    ]
    assert list(map(list, collect_rows(df.orderBy("place").drop("place")))) == expected


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("given,surname\nann,lee\n")
    (tmp_path / "other.csv").write_text("surname,given\nlee,ann\n")
    with pytest.raises(MalformedInputError, match="header"):
        read_csv(spark, str(tmp_path))


def test_rejects_value_that_does_not_match_schema(read):
    with pytest.raises(MalformedInputError, match="column id"):
        read("id\n1\nx\n", "id int")


def test_writes_blank_single_column_records(spark, tmp_path):
    rows = [("ann",), (None,), (" ",)]
    write_csv(spark.createDataFrame(rows, "name string"), str(tmp_path), "out")
    assert_same_rows(read_csv(spark, str(tmp_path / "out")), rows)


def test_explicit_schema_preserves_leading_zeros(read):
    assert collect_rows(read("id,postcode\n01,00123\n", "id int, postcode string")) == [
        (1, "00123")
    ]


def test_round_trip_preserves_values(spark, tmp_path):
    texts = [
        'say "hi"',
        '"',
        "a,b",
        " outer ",
        "back\\slash\\",
        '\\"',
        "#1",
        "ж𝐙",
        None,
    ]
    texts += ["two\nlines", "cr\r\nlf", "c\rr"]
    rows = [(i, text, 1e16 * i, i % 2 == 0) for i, text in enumerate(texts)]
    write_csv(
        spark.createDataFrame(rows, "id long, text string, size double, even boolean"),
        str(tmp_path),
        "out",
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "out")), rows)
    assert any(
        '1,"""",1e+16,False\n' in part_file.read_text()
        for part_file in (tmp_path / "out").glob("*.csv")
    )


def test_upload_parsing_of_random_text_matches_reference_parser(spark):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices('aa,,"""\n\n\r \t\\', k=rng.randrange(14)))
        for _ in range(3_000)
    ]
    texts += ["h,e,a,d\n" + text for text in texts] + [
        'a\n"' + 'x""' * 50_000 + '"',
        "a," * 5_000,
        "a\n" * 20_000,
    ]
    expected = list(map(Upload.parse, texts))
    uploads_df = read_uploads(
        spark.createDataFrame(list(enumerate(texts)), "file_id long, content string")
    )
    assert sorted(collect_rows(uploads_df.select("file_id", "status", "header"))) == [
        (file_id, upload.status, upload.header or None)
        for file_id, upload in enumerate(expected)
    ]
    assert sorted(collect_rows(explode_upload_records(uploads_df).drop("header"))) == [
        (file_id, *indexed_row)
        for file_id, upload in enumerate(expected)
        for indexed_row in enumerate(upload.records)
    ]
