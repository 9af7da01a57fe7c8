"""Sequential reference implementations of the corpus operators, and helpers for building test DataFrames."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
import xxhash
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsift.llm.bpe import SPLIT_PATTERN
from twinsift.llm.queries import VOCABULARY_FILE

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' temporary and output columns."""
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in dict.fromkeys(["key", "_row", "row", "id", *names])
        ),
    )


def read_parquet_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(rng, num_words):
    """Generate synthetic text from random words."""
    return " ".join(
        "".join(rng.choices("abcdefghié", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def uses_python_udf(df):
    return (
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
        is not None
    )


def repeats(texts, window_size=100):
    """Map each document ID to its maximal repeated byte spans."""
    seen, spans_by_doc = set(), {}
    for doc_id, text in sorted(texts.items()):
        encoded, spans = (text or "").encode(), []
        for start in range(len(encoded) - window_size + 1):
            if (window := encoded[start : start + window_size]) not in seen:
                seen.add(window)
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + window_size)
            else:
                spans.append((start, start + window_size))
        spans_by_doc[doc_id] = spans
    return spans_by_doc


def without(text, spans):
    encoded = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del encoded[start:end]
    return bytes(encoded)


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def links(texts, size=5, percent=80):
    """Map each pair of document IDs that meets the threshold to its Jaccard similarity."""
    sets = {doc_id: shingles(text, size) for doc_id, text in sorted(texts.items())}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    unions = {
        (left, right): len(sets[left]) + len(sets[right]) - shared
        for (left, right), shared in overlaps.items()
    }
    return {
        pair: shared / unions[pair]
        for pair, shared in overlaps.items()
        if 100 * shared >= percent * unions[pair]
    }


def compute_contamination(text, items, window_size=13):
    """Return the word count, the contaminated word count and the IDs of the matching benchmark items."""

    def split_words(source):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (source or "").translate(_ASCII_LOWER)
        )

    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(len(item_words), window_size)
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def containment(text, template, max_drift=0.25):
    """Return the largest fraction of a template's 3-word shingles found in the text at similar relative offsets."""

    def get_shingles(source):
        words = re.findall(r"[^\W_]+", source.lower())
        return list(zip(words, words[1:], words[2:]))

    template_shingles = get_shingles(template)
    pairs = product(enumerate(get_shingles(text)), enumerate(template_shingles))
    matches = [(i - j, a) for (i, a), (j, b) in pairs if a == b]
    tolerance = len(template_shingles) * max_drift
    counts = (
        len(
            {shingle for offset, shingle in matches if 0 <= offset - start <= tolerance}
        )
        for start, _ in matches
    )
    return max(counts, default=0) / len(set(template_shingles))


def build_tokenizer(ranks=None):
    if ranks is None:
        lines = (
            (Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def simhash(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    shingle_texts = [
        " ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingle_texts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def leaf_digest(values):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves):
    """Return the Merkle root and each leaf's inclusion proof as a list of (sibling or None, sibling is on the left)."""
    level, proofs = list(leaves), [[] for _ in leaves]
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index >> len(proof)
            proof.append(
                (
                    level[node_index ^ 1] if node_index ^ 1 < len(level) else None,
                    node_index % 2 == 1,
                )
            )
        level = [sha256(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def build_expected_manifest(entries):
    """Build (id, leaf, subroot, root, proof) manifest rows from (id, group, leaf) entries."""
    groups = defaultdict(list)
    for row_id, group, leaf in sorted(
        entries, key=lambda row: [(row[i] is not None, row[i]) for i in (1, 0, 2)]
    ):
        groups[group].append((row_id, leaf))
    trees = [
        build_merkle_tree([leaf for _, leaf in members]) for members in groups.values()
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (*member, subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups.values(), trees, subroot_proofs
        )
        for member, proof in zip(members, proofs)
    ]


def compute_root_from_proof(node, proof):
    for sibling, is_left in proof:
        node = sha256(sibling, node) if is_left else sha256(node, sibling or "")
    return node


def build_expected_trie(conversations):
    """Return one row per trie node for {id: [(role, text), ...]}; the last field lists the IDs ending at that node."""

    def add_node(parent, text):
        depth = parent.depth + 1 if parent else 0
        nodes.append(
            SimpleNamespace(
                parent=parent, depth=depth, text=text, ids=[], ends=[], children={}
            )
        )
        return nodes[-1]

    nodes = []
    root = add_node(None, "")
    for conv_id, turns in sorted(conversations.items()):
        (node := root).ids.append(conv_id)
        for turn in turns:
            node.children[turn] = node = node.children.get(turn) or add_node(
                node, turn[1]
            )
            node.ids.append(conv_id)
        node.ends.append(conv_id)
    for node in reversed(nodes):
        children = node.children.values()
        node.leaves = sum(child.leaves for child in children) or 1
        node.saved = (len(node.ids) - 1) * len(node.text.encode()) + sum(
            child.saved for child in children
        )
    return [
        (
            node.ids[0],
            node.depth,
            node.parent and node.parent.ids[0],
            len(node.ids),
            len(node.children),
        )
        + (node.leaves, node.saved, tuple(node.ends))
        for node in nodes
    ]
