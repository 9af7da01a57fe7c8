"""Allow or block URLs by host and path rules, using only native Spark expressions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are equi-joined to the
rules on the first four bytes of their SHA-256 digest, and each match is verified against the full digest. The cost per
URL is therefore independent of the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
)

from twinsift.llm.documents import ascii_lower, join_results, row_key, text_or_empty
from twinsift.operators.skew import lookup_join
from twinsift.storage import materialize, materialize_with_cleanup

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HASH_PREFIX_BYTES = 4


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (host and path concatenated) and ``verdict`` to every row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. No other URL normalisation is applied.

    A rule matches its host and all subdomains if the path starts with the rule's path. The longest rule wins; ties go
    to the longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.
    Each row is evaluated on its own URL, even if its id is null or duplicated.

    Args:
        rules: rows with ``RULE_SCHEMA``. A null path covers the whole host. Rules with no host, a path that
            doesn't start with ``/``, or an unknown verdict are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW!r} or {BLOCK!r}.")
    key = row_key(id_column, url_column)
    url = text_or_empty(url_column)
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    urls = pages.select(key, host.alias("host"), path.alias("path"))
    best_matches = materialize_with_cleanup(
        pages.sparkSession, lambda: _find_best_matching_rules(urls, _hash_rules(rules))
    )
    with_verdicts = join_results(
        pages.withColumns({"host": host, "path": path}), key, best_matches
    )
    return with_verdicts.withColumn("verdict", coalesce("verdict", lit(default)))


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    is_valid = (
        host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
        & col("verdict").isin(ALLOW, BLOCK)
    )
    rule = concat(host, path)
    # Structs compare field by field, and "block" sorts after "allow".
    sizes = length(rule).alias("size"), length(host).alias("host_size")
    precedence = struct(*sizes, "verdict", rule.alias("rule"))
    return materialize(
        rules.filter(is_valid)
        .select(
            _hash_prefix(sha2(rule, 256)).alias("prefix"),
            sha2(rule, 256).alias("rule_digest"),
            precedence.alias("precedence"),
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("path_length"),
        )
        .distinct()
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    # Expand only to lengths that occur in the rules; their count is bounded by the length of the longest rule.
    rule_lengths = rules.agg(collect_set("labels"), collect_set("path_length")).first()
    label_counts, path_lengths = (
        lit(sorted(lengths)).cast("array<int>") for lengths in rule_lengths
    )
    trailing_labels = transform(
        label_counts, lambda n: call_function("substring_index", "host", lit("."), -n)
    )
    host_suffixes = array_distinct(trailing_labels)
    path_prefixes = array_distinct(transform(path_lengths, lambda n: left("path", n)))
    candidates = (
        urls.select(
            "key", path_prefixes.alias("prefixes"), explode(host_suffixes).alias("host")
        )
        .select("key", "host", explode("prefixes").alias("path"))
        .select("key", sha2(concat("host", "path"), 256).alias("digest"))
        .withColumn("prefix", _hash_prefix(col("digest")))
    )
    matches = lookup_join(candidates, rules, "prefix", spread_by="key").filter(
        "digest = rule_digest"
    )
    return (
        matches.groupBy("key")
        .agg(F.max("precedence").alias("best"))
        .select("key", "best.rule", "best.verdict")
    )


def _hash_prefix(hex_digest: Column) -> Column:
    return conv(substring(hex_digest, 1, 2 * _HASH_PREFIX_BYTES), 16, 10).cast("bigint")
