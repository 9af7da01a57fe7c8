"""Expected results of the built-in queries, computed by brute force from the tables in a data directory."""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations, count, pairwise, product

import pyarrow.parquet as pq

from tests import brute_force as plain
from tests.brute_force import (
    DUPLICATE,
    KEY_COLUMNS,
    UNIQUE,
    key_of,
    label,
    level_counts,
    match,
    scores,
)

TEXT_COLUMNS = (*KEY_COLUMNS, "sex", "address", "postcode", "phone", "email", "notes")
PEOPLE_COLUMNS = ("rec_id", *TEXT_COLUMNS, "source_id", "entered_at")
KEY_COLUMN_ORDERS = (
    KEY_COLUMNS,
    ("surname", "given_name", "date_of_birth"),
    ("date_of_birth", "surname", "given_name"),
)


def select_columns(rows, *columns):
    return [tuple(row[name] for name in columns) for row in rows]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_survivor_ids(labelled):
    return {
        row["rec_id"]: rows[0]["rec_id"]
        for rows in plain.group_matching_sets(labelled)
        for row in rows
    }


@dataclass
class Upload:
    status: str
    header: list
    records: list

    @classmethod
    def parse(cls, text):
        status, records = plain.parse_csv(text)
        header, *records = records or [[]]
        padded = (record + [""] * (len(header) - len(record)) for record in records)
        values = [
            [None if field in plain.MISSING_MARKERS else field for field in record]
            for record in padded
        ]
        return cls(status, header, values)

    @cached_property
    def names(self):
        names, suffix_counts = [], Counter()
        for index, field in enumerate(self.header):
            name = field or f"Unnamed: {index}"
            while name in names:
                suffix_counts[name] += 1
                name += f".{suffix_counts[name]}"
            names.append(name)
        return names

    @cached_property
    def types(self):
        return [
            plain.column_type([record[index] for record in self.records])
            for index in range(len(self.header))
        ]

    def entries(self, selection):
        for text in dict.fromkeys((selection or "").split(",")):
            if not re.fullmatch(r"[+-]?\d+", text.strip()):
                yield text, "not_integer", None
            elif 0 <= int(text) < len(self.header):
                yield text, "selected", int(text)
            else:
                yield text, "negative" if int(text) < 0 else "too_large", None

    def labelled(self, selection="0,1,2", threshold=90):
        key_indices = [
            index for _, _, index in self.entries(selection) if index is not None
        ]

        def build_key(row):
            record = self.records[row["rec_id"]]
            return plain.build_typed_key(
                [record[index] for index in key_indices],
                [self.types[index] for index in key_indices],
            )

        return label(
            [{"rec_id": record_no} for record_no in range(len(self.records))],
            build_key,
            threshold=threshold,
        )


class Expected:
    """Reference results: each query has a method of the same name that returns its expected rows as tuples."""

    def __init__(self, data_dir):
        self.table = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
        self.label_by = cache(
            lambda columns: label(self.people, lambda row: key_of(row, columns))
        )

    @property
    def people(self):
        return self.table("people")

    @property
    def labelled(self):
        return self.label_by(KEY_COLUMNS)

    @cached_property
    def by_id(self):
        return {row["rec_id"]: row for row in self.labelled}

    @cached_property
    def keys(self):
        return sorted({row["key"] for row in self.labelled})

    @cached_property
    def sets(self):
        return [
            group
            for group in plain.group_matching_sets(self.labelled)
            if len(group) > 1
        ]

    @cached_property
    def uploads(self):
        return {
            row["file_id"]: Upload.parse(row["content"])
            for row in self.table("csv_files")
        }

    @cached_property
    def runnable_requests(self):
        pairs = (
            (request, self.uploads.get(request["file_id"]))
            for request in self.table("match_requests")
        )
        return [
            (request, upload)
            for request, upload in pairs
            if upload and upload.status == "ok"
        ]

    @cached_property
    def merged(self):
        def recency_key(row):
            return (
                row["entered_at"] is not None,
                row["entered_at"],
                row.get("message_id", -math.inf),
            )

        versions = group_rows(
            [*self.people, *self.table("people_feed")], lambda row: row["rec_id"]
        )
        return label([max(rows, key=recency_key) for rows in versions.values()])

    @cached_property
    def verdicts(self):
        net_votes = Counter()
        for vote in self.table("reviewed_pairs"):
            pair = tuple(
                sorted({vote["left_rec_id"], vote["right_rec_id"]} & self.by_id.keys())
            )
            net_votes[pair] += {True: 1, False: -1, None: 0}[vote["same_person"]]
        return {
            pair: margin > 0
            for pair, margin in net_votes.items()
            if margin and len(pair) == 2
        }

    def keys_of(self, pair):
        return [self.by_id[rec_id]["key"] for rec_id in pair]

    def verdict_split(self, held_out):
        return {
            pair: verdict
            for pair, verdict in self.verdicts.items()
            if (pair[0] % 5 == 0) == held_out
        }

    def links(self, columns):
        matched_pairs = (
            pair
            for pair in pairwise(self.label_by(columns))
            if pair[1]["level"] == DUPLICATE
        )
        return {tuple(sorted(row["rec_id"] for row in pair)) for pair in matched_pairs}

    def label_records(self):
        return select_columns(self.labelled, "rec_id", "key", "position", "level")

    def clean_records(self):
        return select_columns(
            (row for row in self.labelled if row["level"] != DUPLICATE), *PEOPLE_COLUMNS
        )

    def match_summary(self):
        n_first, n_duplicate, n_unique = level_counts(self.labelled)
        return [
            (
                len(self.people),
                n_first,
                n_duplicate,
                n_unique,
                True,
                n_first + n_duplicate,
                n_first + n_unique,
            )
        ]

    def typed_match_keys(self):
        rows = self.table("enrolments")
        types = {"surname": "text", "balance": "float", "consent": "boolean"}
        for name in ("branch_no", "household_size"):
            types[name] = (
                "float" if any(row[name] is None for row in rows) else "integer"
            )
        key_column_sets = (
            ("surname", "branch_no", "household_size", "balance", "consent"),
            ("branch_no", "balance"),
            ("branch_no", "consent"),
        )
        return [
            (
                row["enrolment_id"],
                *(
                    plain.build_typed_key(
                        map(row.get, columns), [types[name] for name in columns]
                    )
                    for columns in key_column_sets
                ),
            )
            for row in rows
        ]

    def labels_same_birth_date(self):
        labelled = label(
            self.people,
            guard=lambda left, right: left["date_of_birth"] == right["date_of_birth"],
        )
        return select_columns(labelled, "rec_id", "level")

    def labels_within_source(self):
        source_groups = group_rows(self.people, lambda row: row["source_id"]).values()
        return select_columns(
            (row for rows in source_groups for row in label(rows)),
            "rec_id",
            "source_id",
            "position",
            "level",
        )

    def normalized_key_labels(self):
        def build_normalized_key(row):
            text = unicodedata.normalize(
                "NFKD", " ".join(row[name] or "" for name in KEY_COLUMNS)
            )
            text = "".join(
                char for char in text if unicodedata.category(char)[0] != "M"
            ).casefold()
            text = "".join(
                char if unicodedata.category(char)[0] in "LN" else " " for char in text
            )
            return " ".join(text.split())

        return select_columns(
            label(self.people, build_normalized_key), "rec_id", "key", "level"
        )

    def whole_record_labels(self):
        return [
            (row["rec_id"], len(row["key"]), row["level"])
            for row in self.label_by(TEXT_COLUMNS)
        ]

    def exact_then_near_labels(self):
        exact_groups = group_rows(
            self.people, lambda row: tuple(map(row.get, PEOPLE_COLUMNS[1:]))
        ).values()
        levels = dict(
            select_columns(
                label(
                    [min(rows, key=lambda row: row["rec_id"]) for rows in exact_groups]
                ),
                "rec_id",
                "level",
            )
        )
        return [(rec_id, levels.get(rec_id, "Exact Match")) for rec_id in self.by_id]

    def screened_labels(self):
        def get_exclusion_reason(row):
            if not all(
                any(char.isalnum() for char in row[name] or "") for name in KEY_COLUMNS
            ):
                return "incomplete"
            return "placeholder" if row["date_of_birth"] == "1900-01-01" else None

        levels = dict(
            select_columns(
                label([row for row in self.people if not get_exclusion_reason(row)]),
                "rec_id",
                "level",
            )
        )
        return [
            (row["rec_id"], get_exclusion_reason(row), levels.get(row["rec_id"]))
            for row in self.people
        ]

    def dedupe_until_stable(self):
        remaining, removal_iteration = self.labelled, {}
        for iteration in count(1):
            duplicate_ids = [
                curr["rec_id"]
                for prev, curr in pairwise(remaining)
                if match(prev["key"], curr["key"])
            ]
            if not duplicate_ids:
                return [
                    (rec_id, removal_iteration.get(rec_id)) for rec_id in self.by_id
                ]
            removal_iteration.update(dict.fromkeys(duplicate_ids, iteration))
            remaining = [
                row for row in remaining if row["rec_id"] not in removal_iteration
            ]

    def duplicate_rate_by_source(self):
        source_names = dict(
            select_columns(self.table("source_systems"), "source_id", "source_name")
        )
        return [
            (
                source_id,
                source_names.get(source_id),
                len(rows),
                *level_counts(rows),
                level_counts(rows)[1] / len(rows),
            )
            for source_id, rows in group_rows(
                self.labelled, lambda row: row["source_id"]
            ).items()
        ]

    def threshold_sweep(self):
        return [
            (threshold, *level_counts(label(self.people, threshold=threshold)))
            for threshold in range(80, 101)
        ]

    def key_choice_comparison(self):
        def get_matched_ids(rows):
            return {row["rec_id"] for row in rows if row["level"] != UNIQUE}

        for selection in ("1,2,3", "2,1,3", "3,2,1", "1,2,3,4", "2,3"):
            rows = self.label_by(
                tuple(PEOPLE_COLUMNS[int(index)] for index in selection.split(","))
            )
            baseline_ids = get_matched_ids(self.labelled)
            matched_ids = get_matched_ids(rows)
            keys = {row["key"] for row in rows}
            yield selection, len(keys), *level_counts(rows), len(
                matched_ids - baseline_ids
            ), len(baseline_ids - matched_ids)

    def match_pair_log(self):
        for position, ((left_id, left_key), (right_id, right_key)) in enumerate(
            pairwise(select_columns(self.labelled, "rec_id", "key"))
        ):
            if match(left_key, right_key):
                yield left_id, right_id, left_key, right_key, position, position + 1, *scores(
                    left_key, right_key
                )

    def anchored_runs_job(self):
        ends = plain.find_run_ends([row["key"] for row in self.labelled])
        return [
            (
                row["rec_id"],
                row["key"],
                position,
                end - position,
                end if end > position else None,
            )
            for position, (row, end) in enumerate(zip(self.labelled, ends))
        ]

    def token_set_pairs_job(self):
        index_by_id = {rec_id: index for index, rec_id in enumerate(sorted(self.by_id))}
        for (left_id, left_key), (right_id, right_key) in pairwise(
            select_columns(self.labelled, "rec_id", "key")
        ):
            if (score := plain.token_set_score(left_key, right_key)) > 88:
                yield left_id, right_id, index_by_id[left_id], index_by_id[
                    right_id
                ], left_key, right_key, score

    def sequence_scores(self):
        adjacent_pairs = pairwise(select_columns(self.labelled, "rec_id", "key"))
        return [
            (left_id, right_id, plain.sequence_score(left_key, right_key))
            for (left_id, left_key), (right_id, right_key) in adjacent_pairs
        ]

    def token_set_scores(self):
        adjacent_pairs = pairwise(select_columns(self.labelled, "rec_id", "key"))
        return [
            (left_id, right_id, plain.token_set_score(left_key, right_key))
            for (left_id, left_key), (right_id, right_key) in adjacent_pairs
        ]

    def scorer_disagreements(self):
        for (left_id, left_key), (right_id, right_key) in pairwise(
            select_columns(self.labelled, "rec_id", "key")
        ):
            sequence, token_set = scores(left_key, right_key)
            if (sequence >= 91) != (token_set >= 91):
                yield left_id, right_id, left_key, right_key, sequence, token_set, (
                    "sequence" if sequence >= 91 else "token_set"
                )

    def multi_pass_pairs(self):
        pairs_by_pass = [self.links(columns) for columns in KEY_COLUMN_ORDERS]
        return [
            (*pair, *(pair in pass_pairs for pass_pairs in pairs_by_pass))
            for pair in set().union(*pairs_by_pass)
        ]

    def wide_neighbourhood_pairs(self):
        key_counts = Counter(row["key"] for row in self.labelled)
        return [
            (left_key, right_key, distance, key_counts[left_key], key_counts[right_key])
            for position, left_key in enumerate(self.keys)
            for distance, right_key in enumerate(
                self.keys[position + 1 : position + 5], 1
            )
            if match(left_key, right_key)
        ]

    def blocked_pairs(self):
        return [
            (*blocking_key, *pair, *scores(*pair))
            for blocking_key, rows in group_rows(
                self.labelled, lambda row: (row["surname"], row["date_of_birth"])
            ).items()
            if None not in blocking_key
            for pair in combinations(sorted({row["key"] for row in rows}), 2)
            if match(*pair)
        ]

    def matching_set_members(self):
        for rows in plain.group_matching_sets(self.labelled):
            for position, row in enumerate(rows):
                yield row["rec_id"], rows[0]["rec_id"], position, len(rows)

    def dedupe_error_audit(self):
        survivor_ids = get_survivor_ids(self.labelled)
        for (left_id, right_id), verdict in self.verdicts.items():
            same_set = survivor_ids[left_id] == survivor_ids[right_id]
            keys_match = match(*self.keys_of((left_id, right_id)))
            causes = (
                ("missed_by_rule", "missed_by_order")
                if verdict
                else ("merged_by_chain", "merged_by_rule")
            )
            distance = abs(
                self.by_id[left_id]["position"] - self.by_id[right_id]["position"]
            )
            yield left_id, right_id, verdict, same_set, keys_match, distance, (
                "right" if same_set == verdict else causes[keys_match]
            )

    def stable_person_ids_job(self):
        old_survivors = get_survivor_ids(self.labelled)
        new_survivors = get_survivor_ids(self.merged)
        overlap_counts = Counter(
            (old_survivors[rec_id], new_survivors[rec_id]) for rec_id in old_survivors
        )
        best_successors, inherited_ids = {}, {}
        for old_id, survivor in sorted(
            overlap_counts, key=lambda pair: (-overlap_counts[pair], pair)
        ):
            if best_successors.setdefault(old_id, survivor) == survivor:
                inherited_ids.setdefault(survivor, old_id)
        generated_ids = zip(
            sorted({*new_survivors.values()} - {*inherited_ids}),
            count(max(old_survivors.values(), default=0) + 1),
        )
        person_ids = inherited_ids | dict(generated_ids)
        return [
            (
                rec_id,
                old_survivors.get(rec_id),
                set_id,
                inherited_ids.get(set_id),
                person_ids[set_id],
            )
            for rec_id, set_id in new_survivors.items()
        ]

    def suppress_opt_outs_job(self):
        opt_outs = group_rows(
            (row for row in self.table("enrolments") if row["consent"] is False), key_of
        )
        matches_by_key = {
            key: [opt_out_key for opt_out_key in opt_outs if match(key, opt_out_key)]
            for key in self.keys
        }
        for rows in plain.group_matching_sets(self.labelled):
            row_matches = [matches_by_key[row["key"]] for row in rows]
            enrolment_ids = {
                row["enrolment_id"]
                for keys in row_matches
                for key in keys
                for row in opt_outs[key]
            }
            yield rows[0]["rec_id"], len(rows), sum(map(bool, row_matches)), len(
                enrolment_ids
            ), min(enrolment_ids, default=None), bool(enrolment_ids)

    def golden_records(self):
        for rows in plain.group_matching_sets(self.labelled):
            values = (
                next((row[name] for row in rows if row[name] is not None), None)
                for name in TEXT_COLUMNS
            )
            yield rows[0]["rec_id"], len(rows), *values

    def matching_set_sizes(self):
        return [
            (size, len(sets), sum(rows[0]["key"] == rows[-1]["key"] for rows in sets))
            for size, sets in group_rows(self.sets, len).items()
        ]

    def largest_matching_sets(self):
        largest = sorted(self.sets, key=lambda rows: (-len(rows), rows[0]["rec_id"]))[
            :100
        ]
        return [
            (
                rank,
                rows[0]["rec_id"],
                len(rows),
                len({row["key"] for row in rows}),
                rows[0]["key"],
                rows[-1]["key"],
            )
            for rank, rows in enumerate(largest, 1)
        ]

    def chain_drift(self):
        return [
            (
                row["rec_id"],
                row["key"],
                survivor["rec_id"],
                survivor["key"],
                distance,
                *scores(survivor["key"], row["key"]),
            )
            for survivor, *duplicates in self.sets
            for distance, row in enumerate(duplicates, 1)
            if not match(survivor["key"], row["key"])
        ]

    def anchored_sets(self):
        groups = []
        for row in self.labelled:
            if not groups or not match(groups[-1][0]["key"], row["key"]):
                groups.append([])
            groups[-1].append(row)
        return [
            (row["rec_id"], rows[0]["rec_id"], len(rows))
            for rows in groups
            for row in rows
        ]

    def set_field_conflicts(self):
        for rows in self.sets:
            for name in ("sex", "address", "postcode", "phone", "email"):
                values = [row[name] for row in rows if row[name] is not None]
                if len(set(values)) > 1:
                    yield rows[0]["rec_id"], name, len(set(values)), len(values)

    def source_overlap(self):
        sources_per_set = (
            sorted({row["source_id"] for row in rows} - {None}) for rows in self.sets
        )
        overlap_counts = Counter(
            pair
            for source_ids in sources_per_set
            for pair in combinations(source_ids, 2)
        )
        return [(*pair, n_sets) for pair, n_sets in overlap_counts.items()]

    def part_catalog_dedupe(self):
        lines_by_part = group_rows(
            self.table("lineitem"), lambda line: line["l_partkey"]
        )
        columns = ("p_name", "p_brand", "p_type")
        parts = label(
            self.table("part"),
            lambda row: key_of(row, columns),
            lambda row: row["p_partkey"],
        )
        for rows in plain.group_matching_sets(parts):
            quantities = [
                line["l_quantity"] or 0.0
                for row in rows
                for line in lines_by_part[row["p_partkey"]]
            ]
            yield rows[0]["p_partkey"], rows[0]["key"], len(rows), len(
                quantities
            ), math.fsum(quantities)

    def csv_file_checks(self):
        for file_id, upload in self.uploads.items():
            counts = (len(upload.header), len(upload.records), len(upload.records) + 1)
            yield file_id, upload.status, *(
                counts if upload.status == "ok" else (None,) * 3
            )

    def csv_column_types(self):
        return [
            (
                file_id,
                index,
                name,
                dtype,
                sum(record[index] is None for record in upload.records),
            )
            for file_id, upload in self.uploads.items()
            for index, (name, dtype) in enumerate(zip(upload.names, upload.types))
        ]

    def read_csv_records(self):
        return [
            (
                file_id,
                record_no,
                *(
                    record[upload.header.index(name)] if name in upload.header else None
                    for name in TEXT_COLUMNS
                ),
            )
            for file_id, upload in self.uploads.items()
            for record_no, record in enumerate(upload.records)
        ]

    def resolve_column_selections(self):
        return [
            (
                request["request_id"],
                entry_no,
                text,
                outcome,
                index,
                None if index is None else upload.names[index],
            )
            for request, upload in self.runnable_requests
            for entry_no, (text, outcome, index) in enumerate(
                upload.entries(request["column_selection"])
            )
        ]

    def requested_dedupe_runs(self):
        for request, upload in self.runnable_requests:
            threshold = 90 if request["threshold"] is None else request["threshold"]
            for row in upload.labelled(request["column_selection"], threshold):
                yield request["request_id"], row["rec_id"], row["key"], row["level"]

    def file_match_lists(self):
        for file_id, upload in self.uploads.items():
            rows = upload.labelled()
            for row, end in zip(
                rows, plain.find_run_ends([row["key"] for row in rows])
            ):
                positions = ",".join(map(str, range(row["position"] + 1, end + 1)))
                yield file_id, row["rec_id"], row["key"], row["position"], positions

    def merge_purge_uploads(self):
        rows = [
            dict(zip(("file_id", "record_no", *TEXT_COLUMNS), record))
            for record in self.read_csv_records()
        ]
        labelled = label(rows, order=lambda row: (row["file_id"], row["record_no"]))
        return select_columns(labelled, "file_id", "record_no", "key", "level")

    def stream_dedupe_uploads(self):
        for file_id, upload in self.uploads.items():
            counts = (len(upload.records), *level_counts(upload.labelled()))
            yield file_id, upload.status, *(
                counts if upload.status == "ok" else (None,) * 4
            )

    def link_enrolments(self):
        find_best_match = make_neighbour_linker(self.labelled)
        return [
            (row["enrolment_id"], *find_best_match(key_of(row)))
            for row in self.table("enrolments")
        ]

    def stream_screen_against_clean(self):
        find_best_match = make_neighbour_linker(
            [row for row in self.labelled if row["level"] != DUPLICATE]
        )
        matches = {
            row["message_id"]: find_best_match(key_of(row))
            for row in self.table("people_feed")
        }
        return [
            (message_id, rec_id is not None, rec_id, score)
            for message_id, (rec_id, _, score) in matches.items()
        ]

    def stream_label_upkeep(self):
        return select_columns(self.merged, "rec_id", "key", "level")

    def label_changes_after_merge(self):
        old_levels = dict(select_columns(self.labelled, "rec_id", "level"))
        feed_ids = {row["rec_id"] for row in self.table("people_feed")}
        for rec_id, level in select_columns(self.merged, "rec_id", "level"):
            if old_levels.get(rec_id) != level:
                yield rec_id, old_levels.get(rec_id), level, rec_id in feed_ids

    def entity_clusters(self):
        components = plain.clusters(
            self.by_id, [pair[:2] for pair in self.multi_pass_pairs()]
        )
        return [(rec_id, *cluster) for rec_id, cluster in components.items()]

    def cluster_weak_links(self):
        cluster_by_id = {
            rec_id: tuple(cluster) for rec_id, *cluster in self.entity_clusters()
        }
        edges_by_cluster = group_rows(
            (pair[:2] for pair in self.multi_pass_pairs()),
            lambda pair: cluster_by_id[pair[0]],
        )
        for cluster, edges in edges_by_cluster.items():
            for left_id, right_id in (
                edge for edge in edges if len(set(self.keys_of(edge))) == 2
            ):
                components = plain.clusters(
                    set().union(*edges), set(edges) - {(left_id, right_id)}
                )
                if components[left_id][0] != components[right_id][0]:
                    yield left_id, right_id, *cluster, components[left_id][
                        1
                    ], components[right_id][1]

    def shared_value_clusters(self):
        edges = [
            (rows[0]["rec_id"], row["rec_id"])
            for first_col, second_col in (
                ("surname", "date_of_birth"),
                ("phone", "date_of_birth"),
                ("email", "given_name"),
            )
            for values, rows in group_rows(
                self.people, lambda row: (row[first_col], row[second_col])
            ).items()
            for row in rows
            if all(values)
        ]
        return [
            (rec_id, *cluster)
            for rec_id, cluster in plain.clusters(self.by_id, edges).items()
        ]

    def reviewed_clusters(self):
        rejected_pairs = {
            pair for pair, verdict in self.verdicts.items() if not verdict
        }
        components = plain.clusters(
            self.by_id,
            (self.links(KEY_COLUMNS) | self.verdicts.keys()) - rejected_pairs,
        )
        conflicting_clusters = {
            components[left_id]
            for left_id, right_id in rejected_pairs
            if components[left_id] == components[right_id]
        }
        return [
            (rec_id, *cluster, cluster in conflicting_clusters)
            for rec_id, cluster in components.items()
        ]

    def rule_quality(self):
        rules = {
            "both_90": match,
            "sequence_90": lambda *keys: scores(*keys)[0] >= 91,
            "token_set_88": lambda *keys: scores(*keys)[1] > 88,
            "equal_keys": str.__eq__,
        }
        for name, rule in rules.items():
            confusion = Counter(
                (rule(*self.keys_of(pair)), verdict)
                for pair, verdict in self.verdicts.items()
            )
            tp, fp, fn = (
                confusion[True, True],
                confusion[True, False],
                confusion[False, True],
            )
            precision_recall = (
                tp / (tp + errors) if tp + errors else None for errors in (fp, fn)
            )
            yield name, tp, fp, fn, confusion[False, False], *precision_recall

    def learned_thresholds(self):
        def make_f1_scorer(held_out):
            score_counts = Counter(
                (*map(int, scores(*self.keys_of(pair))), verdict)
                for pair, verdict in self.verdict_split(held_out).items()
            )

            def compute_f1(sequence_threshold, token_set_threshold):
                outcomes = Counter()
                for (sequence, token_set, verdict), n_pairs in score_counts.items():
                    outcomes[
                        sequence > sequence_threshold
                        and token_set > token_set_threshold,
                        verdict,
                    ] += n_pairs
                return plain.f1_score(outcomes)

            return compute_f1

        train_scorer = make_f1_scorer(held_out=False)
        train_f1, best_thresholds = max(
            (train_scorer(*thresholds), thresholds)
            for thresholds in product(range(50, 100), repeat=2)
        )
        return [
            (
                *best_thresholds,
                train_f1,
                make_f1_scorer(held_out=True)(*best_thresholds),
            )
        ]

    def learned_key_columns(self):
        def compute_f1(columns, held_out):
            reviewed_pairs = self.verdict_split(held_out).items()
            return plain.f1_score(
                (
                    match(*(key_of(self.by_id[rec_id], columns) for rec_id in pair)),
                    verdict,
                )
                for pair, verdict in reviewed_pairs
            )

        subsets = [
            subset
            for size in range(1, 5)
            for subset in combinations(TEXT_COLUMNS[:4], size)
        ]
        subset_scores = sorted(
            (",".join(subset), compute_f1(subset, False), compute_f1(subset, True))
            for subset in subsets
        )
        return [
            (*row, row == max(subset_scores, key=lambda row: row[1]))
            for row in subset_scores
        ]

    def learned_field_weights(self):
        columns = TEXT_COLUMNS[:8]
        comparison_vectors = [
            {
                name: left[name] == right[name]
                for name in columns
                if None not in (left[name], right[name])
            }
            for left, right in pairwise(self.labelled)
        ]

        def likelihood(vector, rates):
            return math.prod(
                rates[name] if agrees else 1 - rates[name]
                for name, agrees in vector.items()
            )

        def estimate_agreement_rate(name, weights):
            observations = [
                (weight, vector[name])
                for weight, vector in zip(weights, comparison_vectors)
                if name in vector
            ]
            return (sum(weight for weight, agrees in observations if agrees) + 1) / (
                sum(weight for weight, _ in observations) + 2
            )

        m, u, match_prior = (
            dict.fromkeys(columns, 0.9),
            dict.fromkeys(columns, 0.1),
            0.5,
        )
        for _ in range(20):
            weights = [
                1
                / (
                    1
                    + (1 - match_prior)
                    * likelihood(vector, u)
                    / (match_prior * likelihood(vector, m))
                )
                for vector in comparison_vectors
            ]
            m = {name: estimate_agreement_rate(name, weights) for name in columns}
            u = {
                name: estimate_agreement_rate(name, [1 - weight for weight in weights])
                for name in columns
            }
            match_prior = (sum(weights) + 1) / (len(comparison_vectors) + 2)
        return [
            (
                name,
                m[name],
                u[name],
                math.log2(m[name] / u[name]),
                math.log2((1 - m[name]) / (1 - u[name])),
                match_prior,
            )
            for name in columns
        ]


def make_neighbour_linker(labelled):
    """Return a function that maps a key to the (id, key, score) of its best-matching neighbour in sort order."""
    first_id_by_key = {row["key"]: row["rec_id"] for row in reversed(labelled)}
    keys = sorted(first_id_by_key)

    def find_best_match(key):
        position = bisect_right(keys, key)
        matching_keys = [
            candidate
            for candidate in keys[max(position - 1, 0) : position + 1]
            if match(key, candidate)
        ]
        best_key = max(
            matching_keys, key=lambda candidate: scores(key, candidate)[0], default=None
        )
        return (
            (None, None, None)
            if best_key is None
            else (first_id_by_key[best_key], best_key, scores(key, best_key)[0])
        )

    return find_best_match
