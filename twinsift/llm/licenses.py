"""Detect license statements anywhere in a document using only native Spark expressions.

Documents are split into windows of word shingles with 50% overlap, and templates into passages of half a window, so
every passage of a quoted template is fully contained in some window. The MinHash band keys of the windows are joined
to an LSH index of the passages. Candidate windows are merged into regions, and each region is verified once by
computing its exact containment: the fraction of the template's shingles that it contains. The cost is therefore linear
in template length, and only windows that share a shingle with some template are passed downstream from the scan.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bit_get,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    lag,
    least,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from twinsift.llm.documents import (
    join_results,
    index_range,
    row_key,
    split_words,
    text_or_empty,
)
from twinsift.llm.license_texts import TEMPLATES, LicenseTemplate
from twinsift.operators.skew import lookup_join
from twinsift.sizing import repartition_across_cores
from twinsift.sources.tables import create_literal_table
from twinsift.storage import materialize, materialize_with_cleanup

TEMPLATE_SCHEMA = "license string, family string, text string"

# Matches a shingle that ends in a version number or one of its later components.
_VERSION_PATTERN = r"(^| )(version|v|\d+) \d+$"
# The shingle bitset allocates one 64-bit word per template shingle, up to this limit (8 MB).
_MAX_BITSET_WORDS = 2**20


@dataclass(frozen=True)
class ScanSettings:
    """Match thresholds and LSH recall settings for a license scan.

    Attributes:
        containment: Minimum fraction of a template's distinct shingles that must occur together.
        drift: Maximum shift between matched shingles due to insertions and deletions, as a fraction of template length.
        miss_rate: Maximum probability that a window meeting ``containment`` for a passage shares no LSH band with it.
        shingle_words: Number of words per shingle, which is also the minimum template length.
        stride: Number of shingles per passage and between window starts. A window spans two strides.
    """

    containment: float = 0.8
    drift: float = 0.25
    miss_rate: float = 0.001
    shingle_words: int = 3
    stride: int = 8

    def least_similarity(self, passage_size: int) -> float:
        """Return the minimum Jaccard similarity between a passage and a window that meets the containment threshold."""
        min_shared = math.ceil(round(self.containment * passage_size, 9))
        return min_shared / (2 * self.stride + passage_size - min_shared)

    def banding(self, passage_size: int) -> tuple[int, int]:
        """Return the rows per band and band count that satisfy ``miss_rate`` for ``passage_size`` shingles.

        Two rows per band give fewer false positives, but a very short passage would need thousands of such bands.
        """
        similarity = self.least_similarity(passage_size)
        rows = 2 if similarity > 1 / 3 else 1
        return rows, math.ceil(
            math.log(self.miss_rate) / math.log1p(-(similarity**rows))
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | DataFrame = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a sorted array of detected ``licenses`` and their supporting ``matches`` to every row.

    Each match has a ``license``, its best ``containment`` and ``near_word``, the approximate word offset where that
    statement first occurs. Matching ignores case and punctuation, and requires the template's version number to be
    present. A match is suppressed by a better overlapping match from the same family, but its license is still reported
    if it matches elsewhere; ties are kept. Rows without a match, including null and empty texts, get two empty arrays.
    Each row is evaluated on its own text, even if its id is null or duplicated. Templates shorter than one shingle
    never match.

    Args:
        templates: A list, or a DataFrame of any size with ``TEMPLATE_SCHEMA``. Broadcast if its measured size is small.
    """
    spark = docs.sparkSession
    key = row_key(id_column, text_column)

    def compute_matches() -> DataFrame:
        templates_df = (
            templates
            if isinstance(templates, DataFrame)
            else create_literal_table(spark, templates, TEMPLATE_SCHEMA)
        )
        library = materialize(_prepare_templates(templates_df, settings))
        template_shingles = materialize(
            library.select(
                "template", posexplode("shingles").alias("offset", "shingle")
            )
        )
        texts = repartition_across_cores(
            docs.select(key, text_or_empty(text_column).alias("text"))
        )
        windows = materialize(_build_windows(texts, template_shingles, settings))
        regions = _find_candidate_regions(
            _find_lsh_candidates(
                windows, materialize(_build_lsh_index(library, settings)), settings
            ),
            settings,
        )
        verified_matches = _verify(
            _find_shared_shingles(regions, windows, template_shingles, settings),
            library.drop("shingles"),
            settings,
        )
        return _aggregate_best_matches(_suppress_overlapping_matches(verified_matches))

    annotated_docs = join_results(
        docs, key, materialize_with_cleanup(spark, compute_matches)
    )
    return annotated_docs.withColumns(
        {name: coalesce(name, array()) for name in ("licenses", "matches")}
    )


def _tokenize(text: Column) -> Column:
    return split_words(lower(text), r"[^\p{L}\p{N}]+")


def _shingle_at(position: Column, settings: ScanSettings) -> Column:
    return concat_ws(
        " ",
        *(get("words", position + offset) for offset in range(settings.shingle_words)),
    )


def _shingle_starts(settings: ScanSettings) -> Column:
    return index_range(F.size("words") - settings.shingle_words + 1)


def _build_shingles(settings: ScanSettings) -> Column:
    return transform(_shingle_starts(settings), lambda pos: _shingle_at(pos, settings))


def _prepare_templates(templates_df: DataFrame, settings: ScanSettings) -> DataFrame:
    """Compute the ``shingles``, match criteria and ``reach`` (maximum match span in strides) of each ``template``."""
    label_columns = "license", "family"
    template_id = xxhash64(
        *(text_or_empty(name) for name in (*label_columns, "text"))
    ).alias("template")
    tokenized = templates_df.select(
        template_id, *label_columns, _tokenize(text_or_empty("text")).alias("words")
    ).distinct()
    shingled = tokenized.filter(F.size("words") >= settings.shingle_words).withColumn(
        "shingles", _build_shingles(settings)
    )
    distinct_shingles = array_distinct("shingles")
    slack = floor(F.size("shingles") * settings.drift).cast("int")
    template_stats = {
        "n_words": F.size("words"),
        "n_wanted": F.size(distinct_shingles),
        "n_versions": F.size(
            F.filter(distinct_shingles, lambda shingle: shingle.rlike(_VERSION_PATTERN))
        ),
        "slack": slack,
        "reach": ceil((F.size("shingles") + slack) / settings.stride).cast("int") + 1,
        "longest_in_family": F.max(F.size("words")).over(Window.partitionBy("family")),
    }
    return shingled.withColumns(template_stats).drop("words")


def _build_windows(
    texts: DataFrame, template_shingles: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return each window's ``start`` and ``words``, pruning windows with no template shingle, which cannot collide."""
    stride, (bitset, bitset_size) = settings.stride, _build_shingle_bitset(
        template_shingles
    )

    def is_bit_set(shingle_hash: Column) -> Column:
        return (
            bit_get(
                get("known", pmod(shiftright(shingle_hash, 6), lit(bitset_size))),
                shingle_hash.bitwiseAND(63),
            )
            == 1
        )

    def build_window(window_index: Column) -> Column:
        words = F.slice(
            "words", window_index * stride + 1, 2 * stride + settings.shingle_words - 1
        )
        return struct((window_index * stride).alias("start"), words.alias("words"))

    tokenized = texts.select("key", _tokenize(col("text")).alias("words")).withColumn(
        "known", bitset
    )
    hashes = transform(
        _shingle_starts(settings), lambda pos: F.hash(_shingle_at(pos, settings))
    )
    stride_indices = transform(
        hashes,
        lambda shingle_hash, pos: when(
            is_bit_set(shingle_hash), floor(pos / stride).cast("int")
        ),
    )
    window_index_pairs = transform(
        array_compact(stride_indices), lambda index: array(index - 1, index)
    )
    window_indices = array_remove(array_distinct(flatten(window_index_pairs)), -1)
    return (
        tokenized.withColumn("found", transform(window_indices, build_window))
        .select("key", inline_outer("found"))
        .dropna()
    )


def _build_shingle_bitset(template_shingles: DataFrame) -> tuple[Column, int]:
    """Return a bounded-size bitset of the shingle hashes, and its length in 64-bit words."""
    size = min(max(template_shingles.count(), 2**14), _MAX_BITSET_WORDS)
    shingle_hash = col("hashed")
    bit_masks = template_shingles.select(F.hash("shingle").alias("hashed")).select(
        pmod(shiftright(shingle_hash, 6), lit(size)).alias("id"),
        expr("shiftleft(1L, hashed & 63)").alias("bits"),
    )
    masks_by_word = (
        template_shingles.sparkSession.range(size)
        .withColumn("bits", lit(0))
        .union(bit_masks)
        .groupBy("id")
    )
    bitset = sort_array(collect_list(struct("id", "bits")))["bits"]
    return masks_by_word.agg(bit_or("bits").alias("bits")).agg(bitset).scalar(), size


def _compute_band_keys(shingled: DataFrame, size: int, bands: Column) -> DataFrame:
    """Explode each row of at most ``size`` ``shingles`` into one row per band, with a MinHash ``band_key``."""
    hashed = shingled.withColumn(
        "shingles",
        transform("shingles", lambda shingle: F.hash(shingle).cast("bigint")),
    )
    hash_columns = {f"hash_{pos}": get("shingles", pos) for pos in range(size)}

    def min_hash(coefficient_column: str) -> Column:
        # Multiplying by an odd number permutes the 32-bit hashes.
        permuted = (
            (col(name) * col(coefficient_column)).bitwiseAND(0xFFFFFFFF)
            for name in hash_columns
        )
        return when(col(coefficient_column) > 0, least(*permuted))

    banded = hashed.withColumns(hash_columns).select(
        "*", inline_outer(bands).alias("first", "second")
    )
    return banded.withColumn(
        "band_key", xxhash64("first", min_hash("first"), min_hash("second"))
    )


def _band_coefficients(rows: int, count: int) -> Column:
    """Return the hash coefficients of the first ``count`` bands with ``rows`` rows each. Unused rows get 0."""
    rng = random.Random(rows)
    coefficients = [
        [rng.randrange(2**30, 2**31) | 1 if row < rows else 0 for row in range(2)]
        for _ in range(count)
    ]
    return expr(
        "array("
        + ", ".join(f"struct({first}L, {second}L)" for first, second in coefficients)
        + ")"
    )


def _build_lsh_index(library: DataFrame, settings: ScanSettings) -> DataFrame:
    stride = settings.stride
    passage_slices = transform(
        index_range(F.size("shingles"), stride),
        lambda start: F.slice("shingles", start + 1, stride),
    )
    passages = library.select(
        "template", "reach", explode(passage_slices).alias("shingles")
    )
    bands_by_size = array(
        *(_band_coefficients(*settings.banding(size)) for size in range(1, stride + 1))
    )
    banded = _compute_band_keys(
        passages, stride, get(bands_by_size, F.size(array_distinct("shingles")) - 1)
    )
    return banded.select("band_key", "template", "reach").distinct()


def _find_lsh_candidates(
    windows: DataFrame, lsh_index: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return the distinct (window, template) pairs that share an LSH band key."""
    max_bands_by_rows = dict(
        sorted(settings.banding(size) for size in range(1, settings.stride + 1))
    )
    bands = concat(
        *(_band_coefficients(rows, count) for rows, count in max_bands_by_rows.items())
    )
    banded = _compute_band_keys(
        windows.withColumn("shingles", _build_shingles(settings)),
        2 * settings.stride,
        bands,
    )
    candidates = lookup_join(
        banded.select("key", "start", "band_key"),
        lsh_index,
        "band_key",
        spread_by="key",
    )
    return candidates.drop("band_key").distinct()


def _find_candidate_regions(candidates: DataFrame, settings: ScanSettings) -> DataFrame:
    """Expand candidate windows into the distinct ``start`` offsets of the strides that each template may cover."""
    stride = settings.stride
    window_spec = Window.partitionBy("key", "template").orderBy("start")
    reach_words = col("reach") * stride
    first_start = greatest(
        col("start") - reach_words,
        lag("start").over(window_spec) + reach_words + stride,
        lit(0),
    )
    starts = explode(sequence("first", col("start") + reach_words, lit(stride)))
    return candidates.withColumn("first", first_start).select(
        "key", "template", starts.alias("start")
    )


def _find_shared_shingles(
    regions: DataFrame,
    windows: DataFrame,
    template_shingles: DataFrame,
    settings: ScanSettings,
) -> DataFrame:
    """Return each ``shingle`` shared by a region and its template, with the implied match start as ``begins``."""
    region_windows = regions.join(windows.distinct(), ["key", "start"])
    first_stride = posexplode(
        F.slice(_build_shingles(settings), 1, settings.stride)
    ).alias("at", "shingle")
    region_shingles = materialize(region_windows).select(
        "key", "template", "start", first_stride
    )
    shared = lookup_join(
        region_shingles, template_shingles, ["template", "shingle"], spread_by="key"
    )
    return shared.selectExpr(
        "key", "template", "shingle", "start + at - offset AS begins"
    )


def _verify(shared: DataFrame, library: DataFrame, settings: ScanSettings) -> DataFrame:
    """Sweep each template's candidate regions and return the positions that meet the containment threshold.

    A shingle counts from its implied match start until ``slack`` words later, and at most once per position.
    """
    enriched = lookup_join(shared, library, "template", spread_by="key").repartition(
        "key"
    )
    interval_end = col("begins") + col("slack") + 1
    previous_end = lag(interval_end).over(
        Window.partitionBy("key", "template", "shingle").orderBy("begins")
    )
    intervals = enriched.withColumns(
        {"arrives": greatest("begins", previous_end), "leaves": interval_end}
    )
    events = intervals.selectExpr(
        "*", "stack(2, arrives, 1, leaves, -1) AS (place, change)"
    )

    cumulative_spec = Window.partitionBy("key", "template").orderBy("place")
    version_delta = when(
        col("shingle").rlike(_VERSION_PATTERN), col("change")
    ).otherwise(0)
    running_counts = events.withColumns(
        {
            "found": F.sum("change").over(cumulative_spec),
            "versions": F.sum(version_delta).over(cumulative_spec),
        }
    )
    scored = running_counts.withColumn("containment", col("found") / col("n_wanted"))
    meets_threshold = col("containment") >= settings.containment
    return scored.filter(
        meets_threshold & expr("versions = n_versions AND place = begins")
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that mostly overlap a same-family match with more ``evidence`` (matched minus missing shingles)."""
    scored_span = struct(
        expr("2 * found - n_wanted AS evidence"),
        "begins",
        expr("begins + n_words AS ends"),
    )
    position_bucket = floor(col("begins") / col("longest_in_family")).alias("stretch")
    scored_matches = matches.select(
        "key",
        "family",
        "license",
        "containment",
        position_bucket,
        scored_span.alias("own"),
    ).distinct()
    neighbor_spec = (
        Window.partitionBy("key", "family").orderBy("stretch").rangeBetween(-1, 1)
    )
    current = col("own")

    def suppresses_current(other: Column) -> Column:
        overlap = least(other["ends"], current["ends"]) - greatest(
            other["begins"], current["begins"]
        )
        min_length = least(
            other["ends"] - other["begins"], current["ends"] - current["begins"]
        )
        return (2 * overlap > min_length) & (other["evidence"] > current["evidence"])

    return scored_matches.withColumn(
        "rivals", collect_list(current).over(neighbor_spec)
    ).filter(~exists("rivals", suppresses_current))


def _aggregate_best_matches(matches: DataFrame) -> DataFrame:
    near_word = min_by(
        greatest("own.begins", lit(0)), struct(-col("containment"), "own.begins")
    )
    containment = F.max("containment").alias("containment")
    best_matches = matches.groupBy("key", "license").agg(
        containment, near_word.alias("near_word")
    )
    match_struct = struct("license", "containment", "near_word")
    matches_by_doc = best_matches.groupBy("key").agg(
        sort_array(collect_list(match_struct)).alias("matches")
    )
    return matches_by_doc.select(
        "key", col("matches.license").alias("licenses"), "matches"
    )
