"""Tests for key column selection and match key formatting."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from tests.comparing import collect_rows
from tests.expected import Upload
from tests.made_up import SELECTIONS
from twinsift import read_csv
from twinsift.functions.keys import match_keys
from twinsift.functions.selection import resolve_columns

COLUMNS = ["c0", "c1", "c2"]


@pytest.mark.parametrize(
    ("selection", "chosen", "warnings"),
    [
        ("2,0", ["c2", "c0"], 0),
        ("1,1", ["c1"], 0),
        ("1, 1", ["c1", "c1"], 0),
        ("0,3", ["c0"], 1),
        ("0,-1", ["c0"], 1),
        ("0,x,", ["c0"], 2),
        ("c1", [], 1),
        ([2, "c1", 9], ["c2", "c1"], 1),
    ],
)
def test_resolves_columns_and_warns_on_invalid_entries(
    caplog, selection, chosen, warnings
):
    assert resolve_columns(COLUMNS, selection) == chosen
    assert (
        sum(record.levelno == logging.WARNING for record in caplog.records) == warnings
    )


def test_unknown_column_name_raises():
    with pytest.raises(ValueError, match="c9"):
        resolve_columns(COLUMNS, ["c1", "c9"])


@pytest.mark.parametrize(
    "selection", [selection for selection in SELECTIONS if selection is not None]
)
def test_resolve_columns_matches_reference_parser(selection):
    entries = Upload("ok", COLUMNS, []).entries(selection)
    assert resolve_columns(COLUMNS, selection) == [
        COLUMNS[index] for *_, index in entries if index is not None
    ]


def test_match_keys_format_inferred_csv_types(spark, tmp_path):
    path = tmp_path / "typed.csv"
    lines = [
        "1,2.5,x,True,01,",
        "2,,NA,False,02,7",
        "3,1e16,null,True,03,8",
        "4,0.00001, None ,True,04,9",
    ]
    path.write_text("\n".join(["a,b,c,d,e,f", *lines]))
    expected = {
        "a": ("1", "2", "3", "4"),
        "ab": ("1.0 2.5", "2.0 nan", "3.0 1e+16", "4.0 1e-05"),
        "abc": ("1 2.5 x", "2 nan nan", "3 1e+16 nan", "4 1e-05  None "),
        "ad": ("1 True", "2 False", "3 True", "4 True"),
        "ae": ("1 1", "2 2", "3 3", "4 4"),
        "fc": ("nan x", "7.0 nan", "8.0 nan", "9.0  None "),
        "cc": ("x x", "nan nan", "nan nan", " None   None "),
        "": ("", "", "", ""),
    }
    records_df = read_csv(spark, str(path))
    keys_df = records_df.orderBy("a").select(
        *match_keys(records_df, [list(columns) for columns in expected])
    )
    assert list(zip(*collect_rows(keys_df))) == list(expected.values())


def test_match_keys_format_floats_doubles_and_dates(spark):
    records_df = spark.createDataFrame(
        [(0.1, 2e23, date(1980, 2, 14))], "single float, double double, day date"
    )
    assert (
        records_df.select(*match_keys(records_df, [records_df.columns])).first()[0]
        == "0.1 2e+23 1980-02-14"
    )
