"""Find and remove benchmark passages in training documents, using only native Spark expressions.

The hashes of the benchmark's distinct word windows (n-grams) are broadcast as a packed set, at eight bytes each. Every
document window probes that set without a shuffle. Only the few candidates found in it pass the scan, and these count as
hits if their words also match. Benchmark items are looked up last, once per document and item set.

Words are runs of digits, ASCII letters in either case, and non-ASCII characters.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from twinsift.functions.columns import named
from twinsift.llm.documents import (
    ascii_lower,
    join_results,
    index_range,
    row_key,
    split_words,
    text_or_empty,
)
from twinsift.operators.skew import lookup_join
from twinsift.sizing import (
    BROADCAST_BYTES,
    broadcast_if_small,
    repartition_across_cores,
)
from twinsift.storage import materialize, materialize_with_cleanup

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Each hash maps to a bucket, which stores a four-byte fingerprint of it. Per-bucket overhead doubles that size.
_HASHES_PER_BUCKET = 16
_BYTES_PER_HASH = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with the ``benchmark`` (``item_id``, ``text``).

    An item's windows are its n-grams of ``window`` words; a shorter item is one window, and one without words has none.
    Each row is evaluated on its own text, even if its id is null or duplicated. The added columns are:

    * ``n_words`` and ``n_hit``: the word count, and the number of words covered by a matching window;
    * ``hits``: the matches in order, as word positions from ``start`` (inclusive) to ``end`` (exclusive);
    * ``items``: the distinct ids of the matched items, as sorted strings. Items with a null id match but aren't listed;
    * ``contaminated``: whether there are hits and they cover at least ``percent`` percent of the words.

    The default ``broadcast_bytes`` fits four million distinct windows. Larger sets are broadcast in parts, with one
    scan of ``docs`` per part; increase it if the executors have enough memory.
    """
    report = _build_contamination_report(
        docs, benchmark, id_column, text_column, window, percent, broadcast_bytes
    )
    return join_results(docs, row_key(id_column, text_column), report)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows that ``find_contamination`` doesn't flag as contaminated, unchanged."""
    report = _build_contamination_report(
        docs, benchmark, id_column, text_column, window, percent, broadcast_bytes
    )
    contaminated_keys = broadcast_if_small(report.filter("contaminated").select("key"))
    return docs.join(
        contaminated_keys,
        row_key(id_column, text_column) == contaminated_keys["key"],
        "left_anti",
    )


def remove_contaminated_spans(found: DataFrame, text_column: str = "text") -> DataFrame:
    """Remove each matched word and its trailing separators from the texts returned by ``find_contamination``."""
    text = named(text_column)
    hit_positions = flatten(
        transform("hits", lambda span: sequence(span["start"], span["end"] - 1))
    )

    def concat_unmatched_words(words: Column) -> Column:
        return array_join(
            transform(
                array_except(index_range(size(words)), hit_positions),
                lambda index: words[index],
            ),
            "",
        )

    # Wrap the words in a single-element array so they are computed once rather than once per position.
    unmatched_text = transform(
        array(regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)),
        concat_unmatched_words,
    )
    cleaned_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), unmatched_text[0]
    )
    return found.withColumn(
        text_column, when(col("n_hit") > 0, cleaned_text).otherwise(text)
    )


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    window: int,
    percent: int,
    broadcast_bytes: int,
) -> DataFrame:
    def compute() -> DataFrame:
        windows = materialize(_item_windows(benchmark, window))
        phrases = materialize(_deduplicate_windows(windows))
        n_phrases, lengths = phrases.agg(count("*"), collect_set("length")).first()
        texts = repartition_across_cores(
            docs.select(
                row_key(id_column, text_column),
                text_or_empty(text_column).alias("text"),
            )
        )
        probes = _build_probe_hashes(texts, sorted(lengths) or [window])
        n_parts = max(math.ceil(n_phrases * _BYTES_PER_HASH / broadcast_bytes), 1)
        n_buckets = n_parts * (n_phrases // (n_parts * _HASHES_PER_BUCKET) + 1)
        phrase_parts = (
            phrases.filter(pmod("hash", lit(n_parts)) == part_index)
            for part_index in range(n_parts)
        )
        candidates = reduce(
            DataFrame.union,
            (materialize(_suspects(probes, part, n_buckets)) for part in phrase_parts),
        )
        phrase_lookup = phrases.select("phrase", "length", "item_set")
        hits = materialize(
            lookup_join(
                candidates.filter("phrase IS NOT NULL"),
                phrase_lookup,
                "phrase",
                spread_by="key",
            )
        )
        return _summarize(candidates, hits, _matched_item_ids(hits, windows), percent)

    return materialize_with_cleanup(docs.sparkSession, compute)


def _tokenize_words(text: Column) -> Column:
    return split_words(ascii_lower(text), f"[{_SEPARATORS}]+")


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"),
        _tokenize_words(text_or_empty("text")).alias("words"),
    )
    starts = index_range(
        greatest(size("words") - window + 1, least(size("words"), lit(1)))
    )
    windows = items.select(
        "item_id",
        explode(transform(starts, lambda start: F.slice("words", start + 1, window))),
    )
    window_hash = aggregate(
        "col",
        lit(0).cast("bigint"),
        lambda acc, word: _extend_hash(acc, xxhash64(word)),
    )
    window_columns = {
        "phrase": array_join("col", " "),
        "length": size("col"),
        "hash": window_hash,
    }
    return windows.withColumns(window_columns).drop("col").distinct()


def _deduplicate_windows(windows: DataFrame) -> DataFrame:
    """Return one row per distinct window, with ``item_set``, a 128-bit XOR checksum of the items that contain it."""
    checksum_halves = (
        bit_xor(xxhash64(lit(seed), "item_id")).alias(f"half_{seed}")
        for seed in range(2)
    )
    return windows.groupBy("phrase", "length", "hash").agg(
        struct(*checksum_halves).alias("item_set")
    )


def _extend_hash(window_hash: Column, word_hash: Column) -> Column:
    return xxhash64(window_hash.bitwiseXOR(word_hash))


def _build_probe_hashes(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per word position and window length. Each hash extends that of the next shorter window."""
    tokenized = texts.select("key", _tokenize_words(col("text")).alias("words"))
    word_hashes = transform("words", lambda word: xxhash64(word))
    hashed = tokenized.withColumns({"n_words": size("words"), "hashes": word_hashes})
    positions = hashed.withColumn("start", explode_outer(index_range(col("n_words"))))
    positions = positions.withColumn("hash_0", lit(0).cast("bigint"))
    for previous_length, length in pairwise([0, *lengths]):
        next_word_hashes = (
            get("hashes", col("start") + offset)
            for offset in range(previous_length, length)
        )
        positions = positions.withColumn(
            f"hash_{length}",
            reduce(_extend_hash, next_word_hashes, col(f"hash_{previous_length}")),
        )
    probes = (
        struct(lit(length).alias("length"), col(f"hash_{length}").alias("hash"))
        for length in lengths
    )
    return positions.select("key", "n_words", "words", "start", inline(array(*probes)))


def _suspects(probes: DataFrame, phrases: DataFrame, buckets: int) -> DataFrame:
    """Return the probes whose hash is in the set, with their ``phrase``, plus every document's first position."""
    bucket = pmod("hash", lit(buckets)).alias("bucket")
    fingerprint = shiftright("hash", 32).cast("int")
    hash_set = phrases.groupBy(bucket).agg(collect_set(fingerprint).alias("tails"))
    joined = probes.select("*", bucket).join(broadcast(hash_set), "bucket", "left")
    is_candidate = array_contains("tails", fingerprint)
    phrase = when(
        is_candidate, array_join(F.slice("words", col("start") + 1, col("length")), " ")
    )
    candidates = joined.filter(is_candidate | (coalesce("start", lit(0)) == 0))
    return candidates.select("key", "n_words", "start", phrase.alias("phrase"))


def _matched_item_ids(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document's matched ``item_id`` values. One phrase per ``item_set`` is enough to look them up."""
    representatives = hits.groupBy("item_set").agg(F.min("phrase").alias("phrase"))
    item_set_members = materialize(
        lookup_join(
            windows, materialize(representatives), "phrase", spread_by="item_id"
        )
    )
    matched_item_sets = hits.select("key", "item_set").distinct()
    return lookup_join(
        matched_item_sets,
        item_set_members.select("item_set", "item_id"),
        "item_set",
        spread_by="key",
    ).drop("item_set")


def _summarize(
    suspects: DataFrame, hits: DataFrame, items: DataFrame, percent: int
) -> DataFrame:
    def accumulate_coverage(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        covered = acc["covered"] + max_end - greatest(acc["reach"], span["start"])
        return struct(covered.alias("covered"), max_end.alias("reach"))

    spans = hits.select(
        "key", struct("start", expr("start + length AS end")).alias("span")
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [suspects, spans, items],
    )
    aggregated = combined.groupBy("key").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        sort_array(collect_set("span")).alias("hits"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    initial_state = struct(lit(0).alias("covered"), lit(0).alias("reach"))
    summary = aggregated.withColumn(
        "n_hit",
        aggregate("hits", initial_state, accumulate_coverage)["covered"].cast("bigint"),
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= percent * col("n_words")
    )
    return summary.select(
        "key",
        "n_words",
        "n_hit",
        "hits",
        "items",
        is_contaminated.alias("contaminated"),
    )
