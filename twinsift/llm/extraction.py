"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of each host.

Aligning a page with a wrapper is the same operation as aligning two wrappers. Each task therefore pre-aggregates its
pages into text-free wrappers, one per host and page structure, and only those are shuffled. They are merged by a tree
reduction keyed on the structure hash. This spreads a skewed host, such as one with a third of all pages, over many
tasks, and makes the wrappers independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    shiftright,
    struct,
)

from twinsift.functions.columns import named
from twinsift.llm.batches import slice_batches
from twinsift.llm.documents import ascii_lower, text_or_empty
from twinsift.llm.main_text import first_wrapper, main_text
from twinsift.llm.wrappers import (
    Node,
    describe,
    dumps,
    generalise,
    loads,
    structure_hash,
)
from twinsift.operators.skew import lookup_join
from twinsift.sizing import repartition_across_cores
from twinsift.storage import materialize, materialize_with_cleanup

_WRAPPER_SCHEMA = "host string, branch bigint, n_pages bigint, wrapper string"
# Each merge round combines the branches that differ only in this many low-order bits.
_BITS_PER_MERGE = 10
_MAX_CACHED_CHARS = 16 * 2**20


def infer_wrappers(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Infer and materialize one row per ``host`` with ``n_pages``, a JSON ``wrapper`` and its readable ``expression``.

    A wrapper includes every element found on any of the host's pages. Pages without a host or HTML are ignored.
    """

    @arrow_udf("string")
    def describe_wrappers(wrapper_jsons: pa.Array) -> pa.Array:
        return pa.array(
            [describe(loads(wrapper.as_py())) for wrapper in wrapper_jsons], pa.string()
        )

    def build_host_wrappers() -> DataFrame:
        sources = repartition_across_cores(
            pages.select(
                _extract_host(url_column).alias("host"),
                _valid_utf8_html(html_column).alias("html"),
            )
        )
        wrappers = materialize(
            sources.filter("host != '' AND html != ''").mapInArrow(
                _build_page_wrappers, _WRAPPER_SCHEMA
            )
        )
        max_pages = (
            wrappers.groupBy("host")
            .agg(F.sum("n_pages").alias("total"))
            .agg(F.max("total"))
            .first()[0]
            or 0
        )
        extra_rounds = max_pages.bit_length() // _BITS_PER_MERGE
        for bits in [
            63 - extra_rounds * _BITS_PER_MERGE,
            *[_BITS_PER_MERGE] * extra_rounds,
        ]:
            shuffled = wrappers.repartition(
                "host", shiftright("branch", bits)
            ).sortWithinPartitions("host", "branch")
            wrappers = shuffled.mapInArrow(
                partial(_merge_branches, bits), _WRAPPER_SCHEMA
            )
        return wrappers.select(
            "host",
            "n_pages",
            describe_wrappers("wrapper").alias("expression"),
            "wrapper",
        )

    return materialize_with_cleanup(pages.sparkSession, build_host_wrappers)


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article: one decoded, whitespace-normalized block per line, in page order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. The text is empty
    if there is no article, e.g. for null HTML. Each row is parsed separately and in full, even if its markup is
    malformed. Pages without a host or wrapper, and page sections missing from the wrapper, are classified from the page
    alone. Duplicate rows or articles never cause article text to be classified as boilerplate. Ties between containers
    are resolved in favor of the first.

    Args:
        wrappers: saved output of ``infer_wrappers``, possibly from an earlier crawl. Inferred from ``pages`` if omitted.
    """

    @arrow_udf("string")
    def extract_articles(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = _WrapperCache()
        for htmls, wrapper_jsons in batches:
            texts = [
                main_text(html.as_py(), cache[wrapper.as_py()])
                for html, wrapper in zip(htmls, wrapper_jsons)
            ]
            yield pa.array(texts, pa.string())

    if wrappers is None:
        wrappers = infer_wrappers(pages, url_column=url_column, html_column=html_column)
    key_columns = [
        _extract_host(url_column).alias("host"),
        named(url_column).alias("url"),
    ]
    keyed_pages = repartition_across_cores(pages).select(
        struct("*").alias("row"), *key_columns
    )
    joined = lookup_join(
        keyed_pages,
        wrappers.filter("n_pages > 1").select("host", "wrapper"),
        "host",
        "left",
        spread_by="url",
    )
    passthrough_columns = (
        col("row")[name].alias(name) for name in pages.columns if name.lower() != "text"
    )
    html = make_valid_utf8(coalesce(col("row")[html_column], lit("")))
    return joined.select(
        *passthrough_columns, extract_articles(html, "wrapper").alias("text")
    )


class _WrapperCache(dict):
    """Cache of parsed wrappers keyed by JSON. Bounded by total length, not entry count, as wrappers can be any size."""

    chars = 0

    def __missing__(self, wrapper_json: str | None) -> Node | None:
        if not wrapper_json:
            return None
        if self.chars > _MAX_CACHED_CHARS:
            self.clear()
            self.chars = 0
        self.chars += len(wrapper_json)
        return self.setdefault(wrapper_json, loads(wrapper_json))


def _build_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one wrapper per host and page structure in each batch, using the structure hash as its ``branch``."""
    for batch in slice_batches(batches, "html"):
        wrappers_by_key: dict[tuple[str, int], Node] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            wrapper = first_wrapper(html.as_py())
            if (
                existing := wrappers_by_key.setdefault(
                    (host, structure_hash(wrapper)), wrapper
                )
            ) is not wrapper:
                generalise(existing, wrapper)
        yield pa.RecordBatch.from_pylist(
            [_to_wrapper_row(*key, wrapper) for key, wrapper in wrappers_by_key.items()]
        )


def _merge_branches(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the wrappers within each branch, then merge, in order, branches differing only in the lowest ``bits`` bits.

    Only three parsed wrappers are held in memory at a time.
    """
    rows = (
        row for batch in slice_batches(batches, "wrapper") for row in batch.to_pylist()
    )
    for key, group in groupby(rows, lambda row: (row["host"], row["branch"] >> bits)):
        branches = (
            (loads(row["wrapper"]) for row in subgroup)
            for _, subgroup in groupby(group, itemgetter("branch"))
        )
        merged = reduce(generalise, (reduce(generalise, branch) for branch in branches))
        yield pa.RecordBatch.from_pylist([_to_wrapper_row(*key, merged)])


def _to_wrapper_row(host: str, branch: int, wrapper: Node) -> dict:
    return {
        "host": host,
        "branch": branch,
        "n_pages": wrapper.pages,
        "wrapper": dumps(wrapper),
    }


def _extract_host(url_column: str) -> Column:
    return ascii_lower(regexp_extract(text_or_empty(url_column), "://([^/?#]*)", 1))


def _valid_utf8_html(html_column: str) -> Column:
    return make_valid_utf8(text_or_empty(html_column))
