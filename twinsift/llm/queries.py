"""Predefined queries over a directory of corpus tables, each a function ``(spark, data_dir) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Where an operator returns full
texts, its query reports their sizes and digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from twinsift.llm.bpe import BytePairModel, decode, encode
from twinsift.llm.decontamination import find_contamination
from twinsift.llm.documents import text_or_empty
from twinsift.llm.extraction import extract_main_text
from twinsift.llm.jaccard import near_duplicate_groups
from twinsift.llm.licenses import scan_licenses
from twinsift.llm.neighbours import VectorIndex
from twinsift.llm.repeats import find_repeats, non_repeated_bytes
from twinsift.llm.simhash import simhash_groups
from twinsift.llm.toxicity import (
    DEFAULT_THRESHOLD,
    classify_toxicity,
    train_and_calibrate,
)
from twinsift.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from twinsift.sizing import repartition_across_cores
from twinsift.sources.tables import create_literal_table, read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
),
counts AS (SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN counts USING (id) WHERE NOT is_item
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours (excluding itself) of each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. URLs that match no rule are allowed."""
    rules = create_literal_table(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document, with the supporting matches."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "matches"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing all 100-byte substrings that occurred earlier."""
    removed_bytes = aggregate(
        "repeats", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        removed_bytes.cast("bigint").alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2(non_repeated_bytes(text_or_empty("text"), col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document. ``predicted`` uses a threshold of 0.5; ``rejected`` uses the per-language ``threshold``."""
    docs = read_table(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir)
    classified = classify_toxicity(docs, *train_and_calibrate(docs, labels))
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return classified.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose 5-word shingles have a Jaccard similarity of at least 0.8."""
    grouped = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within a Hamming distance of 4."""
    grouped = simhash_groups(read_table(spark, data_dir, "documents"))
    return grouped.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; report the token count and the digests of the token ids and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in ids
            ],
            pa.string(),
        )

    model = load_vocabulary(tokenizer_dir)
    encoded = encode(
        repartition_across_cores(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ),
        model,
    )
    return decode(encoded, model).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which benchmark items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> BytePairModel:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairModel.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the training split. A fifth of the documents is held out to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
