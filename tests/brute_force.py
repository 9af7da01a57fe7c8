"""Brute-force reference implementation of the matching rules, in plain Python and sharing no code with the library."""

from __future__ import annotations

import math
import re
from collections import Counter
from difflib import SequenceMatcher
from functools import cache
from itertools import pairwise

FIRST = "First in matching set"
DUPLICATE = "Duplicate"
UNIQUE = "Unique"
OUTPUT_LEVELS = {
    "matching_sets": (FIRST, DUPLICATE),
    "duplicates": (DUPLICATE,),
    "clean": (FIRST, UNIQUE),
}
KEY_COLUMNS = ("given_name", "surname", "date_of_birth")
MISSING_MARKERS = {
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "null",
        "NULL",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
    ),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
}


@cache
def sequence_score(first, second):
    return SequenceMatcher(None, first, second).ratio() * 100


@cache
def token_set_score(first, second):
    def tokenize(text):
        chars = (char for char in text if not 0x80 <= ord(char) <= 0xFF)
        return set(
            "".join(char if char.isalnum() or char == "_" else " " for char in chars)
            .lower()
            .split()
        )

    tokens_a = tokenize(first)
    tokens_b = tokenize(second)
    if not tokens_a or not tokens_b:
        return 0
    shared, left, right = (
        " ".join(sorted(tokens_a & tokens_b) + sorted(diff))
        for diff in ((), tokens_a - tokens_b, tokens_b - tokens_a)
    )
    return round(
        max(
            sequence_score(shared, left),
            sequence_score(shared, right),
            sequence_score(left, right),
        )
    )


def scores(one, other):
    first, second = sorted((one, other))
    return sequence_score(first, second), token_set_score(first, second)


def match(one, other, threshold=90):
    first, second = sorted((one, other))
    return all(
        math.floor(scorer(first, second)) > threshold
        for scorer in (sequence_score, token_set_score)
    )


def key_of(row, columns=KEY_COLUMNS):
    return " ".join("nan" if row[name] is None else row[name] for name in columns)


def levels(links):
    """Return the match levels of len(links) + 1 rows, where links[i] is whether rows i and i + 1 match."""
    return [
        DUPLICATE if matches_prev else FIRST if matches_next else UNIQUE
        for matches_prev, matches_next in pairwise([False, *links, False])
    ]


def label(
    rows,
    key=key_of,
    order=lambda row: row["rec_id"],
    threshold=90,
    guard=lambda one, other: True,
):
    """Return sorted copies of the rows with ``key``, ``position`` and ``level`` added."""
    sorted_rows = sorted(
        ({**row, "key": key(row)} for row in rows),
        key=lambda row: (row["key"], order(row)),
    )
    links = [
        guard(left, right) and match(left["key"], right["key"], threshold)
        for left, right in pairwise(sorted_rows)
    ]
    row_levels = levels(links)
    return [
        {**row, "position": position, "level": row_levels[position]}
        for position, row in enumerate(sorted_rows)
    ]


def level_counts(labelled):
    counts = Counter(row["level"] for row in labelled)
    return counts[FIRST], counts[DUPLICATE], counts[UNIQUE]


def group_matching_sets(labelled):
    groups = []
    for row in labelled:
        if row["level"] != DUPLICATE:
            groups.append([])
        groups[-1].append(row)
    return groups


def find_run_ends(keys, threshold=90):
    """For each sorted key, return the end position of its run of consecutive matches, or its own position if none."""
    ends = []
    for position, key in enumerate(keys):
        end = (
            max(position, ends[-1])
            if position and keys[position - 1] == key
            else position
        )
        while end + 1 < len(keys) and match(key, keys[end + 1], threshold):
            end += 1
        ends.append(end)
    return ends


def clusters(ids, edges):
    """Map each id to the lowest id and the size of its connected component."""
    neighbours = {node: [] for node in ids}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    components = {}
    for start in sorted(neighbours):
        if start not in components:
            visited, frontier = {start}, {start}
            while frontier:
                frontier = {
                    neighbour for node in frontier for neighbour in neighbours[node]
                } - visited
                visited |= frontier
            components.update(dict.fromkeys(visited, (start, len(visited))))
    return components


def parse_csv(text):
    """Parse CSV text character by character and return the status and the records, header first."""
    if text is None:
        return "missing", []
    records, fields, state, has_content = [], [""], "start", False
    for char in text.removeprefix("\ufeff") + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char in "\r\n":
            records += [fields] if has_content else []
            fields, state, has_content = [""], "start", False
        elif char == ",":
            fields = [*fields, ""]
            state = "start"
            has_content = True
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state, has_content = "quoted", True
        else:
            fields[-1] += char
            state = "plain"
            has_content = has_content or char not in " \t"
    if state == "quoted" or any(len(record) > len(records[0]) for record in records):
        return "malformed", []
    return ("ok" if records else "empty"), records


def column_type(values):
    """Infer a column's type from its string values, where None marks a missing value."""
    non_null = [value for value in values if value is not None]

    def all_match(pattern):
        return all(re.fullmatch(pattern, value, re.ASCII) for value in non_null)

    if not values:
        return "text"
    if (
        non_null == values
        and all_match(r" *[+-]?\d+ *")
        and all(-(2**63) <= int(value) < 2**63 for value in values)
    ):
        return "integer"
    if all_match(r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf) *"):
        return "float"
    return "boolean" if all_match("(?i)true|false") else "text"


def build_typed_key(values, types):
    """Build a match key from values (strings or numbers, None if missing), formatted by their column types."""
    widen_to_float = "float" in types and set(types) <= {"integer", "float"}

    def format_value(value, dtype):
        if value is None:
            return "nan"
        if dtype == "integer":
            return repr(float(int(value)) if widen_to_float else int(value))
        return (
            repr(float(value))
            if dtype == "float"
            else str(value).capitalize() if dtype == "boolean" else value
        )

    return " ".join(map(format_value, values, types))


def f1_score(outcomes):
    """Return the F1 score of (predicted, actual) pairs."""
    counts = Counter(outcomes)
    tp = counts[True, True]
    return 2 * tp / (2 * tp + counts[True, False] + counts[False, True]) if tp else 0.0
