"""Registry of the built-in queries by name, with reference SQL for those that can be expressed in SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.expected import Expected
from twinsift import plans
from twinsift.plans import exact, labelling, linking, register, streams

_MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(plans.__path__, "twinsift.plans.")
]

QUERIES = {
    name: function
    for module in _MODULES
    if module is not register
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

REFERENCE_SQL = {
    "sorted_positions": labelling.SORTED_POSITIONS_SQL,
    "head_records": exact.HEAD_RECORDS_SQL,
    "sort_records": exact.SORT_RECORDS_SQL,
    "column_duplicate_counts": exact.COLUMN_DUPLICATE_COUNTS_SQL,
    "exact_duplicate_counts": exact.EXACT_DUPLICATE_COUNTS_SQL,
    "repeated_rows_keep_first": exact.REPEATED_ROWS_KEEP_FIRST_SQL,
    "repeated_rows_keep_last": exact.REPEATED_ROWS_KEEP_LAST_SQL,
    "repeated_rows_all": exact.REPEATED_ROWS_ALL_SQL,
    "drop_repeated_rows": exact.DROP_REPEATED_ROWS_SQL,
    "drop_repeated_subset": exact.DROP_REPEATED_SUBSET_SQL,
    "exact_split_job": exact.EXACT_SPLIT_SQL,
    "merge_feed_into_people": linking.MERGED_REGISTER_SQL,
    "record_history_job": linking.RECORD_HISTORY_SQL,
    "stream_drop_redeliveries": streams.DISTINCT_MESSAGES_SQL,
    "stream_first_per_key": streams.FIRST_PER_KEY_SQL,
    "stream_hourly_duplicates": streams.HOURLY_REPEATS_SQL,
    "stream_double_entries": streams.DOUBLE_ENTRIES_SQL,
}

DETERMINISTIC_QUERIES = [
    name for name in QUERIES if name in REFERENCE_SQL or hasattr(Expected, name)
]


def assert_query_matches_reference(spark, name, data_dir, *args):
    """Run a deterministic query and compare the result with its reference SQL or brute-force implementation."""
    result_df = QUERIES[name](spark, data_dir, *args)
    if name in REFERENCE_SQL:
        expected_table = run_sql(REFERENCE_SQL[name], data_dir)
        assert result_df.columns == expected_table.column_names
        assert_same_rows(result_df, collect_rows(expected_table))
    else:
        assert_same_rows(result_df, getattr(Expected(data_dir), name)())
