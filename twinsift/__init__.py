"""Find duplicate and near-duplicate records in tables of any size with Apache Spark."""

import sys

from pyspark import cloudpickle

from twinsift.functions.keys import with_match_key
from twinsift.functions.similarity import keys_match, sequence_score, token_set_score
from twinsift.jobs.matching import dedupe, find_runs, list_token_set_pairs
from twinsift.operators.labels import (
    clean_records,
    duplicates,
    label_records,
    matching_sets,
    summarize_labels,
)
from twinsift.sources.csv_files import (
    EmptyInputError,
    MalformedInputError,
    read_csv,
    write_csv,
)

__all__ = [
    "EmptyInputError",
    "MalformedInputError",
    "clean_records",
    "dedupe",
    "duplicates",
    "find_runs",
    "keys_match",
    "label_records",
    "list_token_set_pairs",
    "matching_sets",
    "read_csv",
    "sequence_score",
    "summarize_labels",
    "token_set_score",
    "with_match_key",
    "write_csv",
]

# Pickle executor-side functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
