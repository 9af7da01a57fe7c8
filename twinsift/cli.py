"""Command-line interface for running the matching jobs on a single CSV input."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from twinsift.functions.csv_text import deduplicate_column_names
from twinsift.functions.similarity import DEFAULT_THRESHOLD, DEFAULT_TOKEN_SET_THRESHOLD
from twinsift.jobs.matching import dedupe, find_runs, list_token_set_pairs
from twinsift.operators.runs import match_index
from twinsift.sources.csv_files import (
    EmptyInputError,
    MalformedInputError,
    read_csv,
    read_header,
    write_csv,
)

logger = logging.getLogger("twinsift")

_EXIT_CODES = {
    FileNotFoundError: 3,
    EmptyInputError: 4,
    MalformedInputError: 5,
    PySparkException: 6,
    Py4JJavaError: 6,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s",
        filename=options.log_file,
        encoding="utf-8",
    )
    logger.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("twinsift")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        options.run(spark, options)
    except tuple(_EXIT_CODES) as error:
        logger.error("%s", error)
        return next(
            code
            for error_type, code in _EXIT_CODES.items()
            if isinstance(error, error_type)
        )
    return 0


def _show_columns(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.types or options.schema:
        columns = read_csv(spark, options.input, options.schema).dtypes
    else:
        columns = zip(
            deduplicate_column_names(
                read_header(spark, options.input), identity=str.lower
            )
        )
    for index, column_info in enumerate(columns):
        print(index, *column_info, sep="\t")


def _run_dedupe(spark: SparkSession, options: argparse.Namespace) -> None:
    summary = dedupe(
        spark, options.input, options.columns, options.output, **_job_options(options)
    )
    for name, value in summary.asDict().items():
        print(f"{name}\t{value}")


def _write_runs(spark: SparkSession, options: argparse.Namespace) -> None:
    runs = find_runs(
        spark, options.input, options.columns, **_job_options(options)
    ).orderBy("sort_position")
    if options.list_positions:
        runs = runs.withColumn("match_index", match_index())
    write_csv(runs, options.output, "runs")


def _write_pairs(spark: SparkSession, options: argparse.Namespace) -> None:
    pairs = list_token_set_pairs(
        spark, options.input, options.columns, **_job_options(options)
    )
    write_csv(pairs, options.output, "pairs")


def _job_options(options: argparse.Namespace) -> dict:
    return {
        "threshold": options.threshold,
        "id_column": options.id_column,
        "schema": options.schema,
    }


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "input",
        help="a headed CSV file, or a folder of such files with the same header",
    )
    input_parser.add_argument(
        "--schema",
        help="names and types such as 'id bigint, postcode string'; default: inferred",
    )
    input_parser.add_argument(
        "--log-file", help="log to this file instead of the console"
    )

    match_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    match_parser.add_argument(
        "--columns",
        required=True,
        help="the key columns by number from 0, such as 1,2,3",
    )
    match_parser.add_argument(
        "--output", required=True, help="the folder below which the outputs are written"
    )
    match_parser.add_argument(
        "--id-column",
        help="a unique column that orders equal keys; default: the input order",
    )

    parser = argparse.ArgumentParser(
        prog="twinsift", description="Find nearly duplicate records in CSV files."
    )
    subparsers = parser.add_subparsers(required=True)
    columns_parser = subparsers.add_parser(
        "columns", parents=[input_parser], help="list the numbered columns"
    )
    columns_parser.add_argument(
        "--types",
        action="store_true",
        help="also infer their types, which reads the whole input",
    )
    columns_parser.set_defaults(run=_show_columns)
    for name, handler, threshold, help_text in (
        (
            "dedupe",
            _run_dedupe,
            DEFAULT_THRESHOLD,
            "write matching sets, duplicates and clean records",
        ),
        (
            "runs",
            _write_runs,
            DEFAULT_THRESHOLD,
            "give each record the following records that match it",
        ),
        (
            "pairs",
            _write_pairs,
            DEFAULT_TOKEN_SET_THRESHOLD,
            "list the neighbours that the token-set score accepts",
        ),
    ):
        subparser = subparsers.add_parser(name, parents=[match_parser], help=help_text)
        subparser.add_argument(
            "--threshold",
            type=int,
            default=threshold,
            help="score to exceed; default: %(default)s",
        )
        subparser.set_defaults(run=handler)
    subparsers.choices["runs"].add_argument(
        "--list-positions", action="store_true", help="spell out each run"
    )
    return parser
