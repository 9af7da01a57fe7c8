"""Test wrapper induction by page alignment, and the separation of article text from boilerplate.

All pages in this file are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import html
import random
import re
from functools import reduce
from itertools import product
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit, replace

from tests.comparing import assert_same_rows, collect_rows
from tests.llm import plain
from twinsift.llm import extraction
from twinsift.llm.extraction import extract_main_text, infer_wrappers
from twinsift.llm.html_tokens import LINKS, TEXT, tokenize
from twinsift.llm.main_text import first_wrapper, main_text
from twinsift.llm.queries import page_articles
from twinsift.llm.wrappers import describe, dumps, generalise, loads, parse_page

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{story}"
    "<div class='ad-slot'>{other}</div>{more}"
    "<section id=comments><article><p>{long}</article></section></article></main>"
    "<aside>{other}</aside><form><label>{other}</label></form><footer>{other}</footer>",
    "named": "<div id=topNav>{menu}</div><div class='cookie-bar'>{other}</div><div class='page has-sidebar'>"
    "<div class=post><h1>{title}</h1><div class=body>{story}{more}</div></div>"
    "<div class=sidebar><p>{long}</div></div><div class=comment>{long}</div>",
    "unnamed": "<div>{menu}</div><div>We store what you read.</div><div><h1>{title}</h1>{story}{more}"
    "<p>Tell your friends about us.</p></div><div>{other}</div><div>"
    + "All the small print. " * 200
    + "</div>",
    "tables in a form": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{story}{more}<td>{other}</table></form>",
    "long unnamed comments": "<div class=a>{menu}</div><div class=b><h1>{title}</h1>{story}{more}</div>"
    "<div class=c><h3>Readers say</h3><div class=d><p>{long}</div><div class=d><p>{long}</div></div>",
}


def build_wrapper(pages):
    return loads(dumps(reduce(generalise, map(first_wrapper, pages))))


def generate_page(rng, layout):
    title = plain.random_text(rng, 5)
    intro, section = (
        [plain.random_text(rng, 40) for _ in range(rng.randint(1, 4))] for _ in range(2)
    )
    menu_items = "".join(
        f"<li><a href=/x>{plain.random_text(rng, 1)}</a>"
        for _ in range(rng.randint(2, 6))
    )
    page = LAYOUTS[layout].format(
        menu=f"<ul>{menu_items}</ul>",
        title=title,
        story="".join(f"<p>{text}</p>" for text in intro),
        more=f"<h2>{section[0]}</h2>"
        + "".join(f"<p>{text}</p>" for text in section[1:]),
        other=plain.random_text(rng, 8),
        long=plain.random_text(rng, 400),
    )
    return page, "\n".join([title, *intro, *section])


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>b", "<p>c<p>d"], "(<h1>#text</h1>)?(<p>#text</p>)+"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f<dt>g<dd>h</dl>"],
            "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>",
        ),
        (
            ["<ul></ul>", "<ul><li><a href=x>a</a><li><a href=y>b</a></ul>"],
            "<ul>(<li>#links</li>)*</ul>",
        ),
        (
            ["<div id=post-1>a</div>", "<div id=post-22>b</div>"],
            "<div post>#text</div>",
        ),
    ],
)
def test_mismatches_become_optional_and_repeated_groups(pages, expression):
    assert (
        describe(build_wrapper(pages))
        == describe(build_wrapper(pages[::-1]))
        == expression
    )


@pytest.mark.parametrize(
    "layouts",
    [*([name] for name in LAYOUTS), ["semantic", "named", "tables in a form"]],
    ids=str,
)
def test_extracts_article_from_each_layout(layouts):
    rng = random.Random(14)
    samples = [generate_page(rng, layout) for layout in layouts * 8]
    wrapper = build_wrapper(page for page, _ in samples)
    for page, article in [*samples, generate_page(rng, layouts[0])]:
        assert main_text(page, wrapper) == article


@pytest.mark.parametrize("copies", [2, 50])
def test_aligns_any_number_of_siblings(copies):
    rng = random.Random(17)
    boilerplate = "".join(
        f"<div class={name}>Small print.</div>" for name in "abcdef" * copies
    )
    articles = [plain.random_text(rng, 40) for _ in range(8)]
    pages = [
        f"<article><{tag}>{text}</{tag}>{boilerplate}</article>"
        for tag, text in zip(["p", "pre"] * 4, articles)
    ]
    wrapper = build_wrapper(pages)
    assert [main_text(page, wrapper) for page in pages] == articles


def test_removes_boilerplate_at_any_position_in_slot():
    rng = random.Random(18)
    boilerplate = [f"Clause {i} of the small print." for i in range(12)]
    articles = [[plain.random_text(rng, 40) for _ in range(20)] for _ in range(8)]
    for index in (0, 10, 20):
        pages = [
            "<p>".join(["<article>", *article[:index], *boilerplate, *article[index:]])
            for article in articles
        ]
        wrapper = build_wrapper(pages)
        assert [main_text(page, wrapper).split("\n") for page in pages] == articles


def test_extracts_body_along_with_headline_and_summary():
    body = "Long story. " * 40
    page = f"<div class=a><h1>Title</h1><p>{'Summary. ' * 9}<p>By me</div><div class=b><p>{body}<p>{body}</div>"
    assert main_text(page, None).split("\n") == [
        "Title",
        ("Summary. " * 9).strip(),
        "By me",
        *[body.strip()] * 2,
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p title='a>b'> x &amp;lt;\n <b>y</b>z&#x1F600; 1 < 2<br>next",
            "x &lt; yz😀 1 < 2\nnext",
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>no --><P>yes<style>p{}",
            "yes",
        ),
        (
            "<article><p>same<p>same<p><a href=x>a link</a><p hidden>no</article>",
            "same\nsame\na link",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("&#" + "9" * 5_000 + ";" + "<a " * 5_000, "\ufffd"),
        ("<nav class=ſ>only furniture</nav>", ""),
        ("&#" + "0" * 5_000 + "65;", "A"),
    ],
    ids=range(7),
)
def test_handles_malformed_html(page, text):
    assert main_text(page, None) == main_text(page, build_wrapper([page] * 6)) == text


@pytest.mark.parametrize("depth", [70, 5_000])
def test_preserves_text_and_removes_boilerplate_with_deep_nesting(depth):
    nested_html = (
        "<div>" * depth
        + "<nav>menu</nav><p>B</p><div class=ad>advert</div>"
        + "</div>" * depth
    )
    page = f"<div><article><p>A</p>{nested_html}<p>C</p></article></div>"
    assert (
        main_text(page, None) == main_text(page, build_wrapper([page] * 6)) == "A\nB\nC"
    )


@pytest.mark.parametrize("depth", [70, 5_000])
def test_infers_template_at_any_depth(depth):
    rng = random.Random(19)
    samples = [generate_page(rng, "unnamed") for _ in range(8)]
    pages = ["<div>" * depth + page for page, _ in samples]
    wrapper = build_wrapper(pages)
    assert [main_text(page, wrapper) for page in pages] == [
        article for _, article in samples
    ]
    assert (
        describe(wrapper)
        == "<div>" * depth
        + describe(build_wrapper(page for page, _ in samples))
        + "</div>" * depth
    )


@pytest.mark.parametrize("depth", [10, 5_000])
def test_preserves_text_in_unclosed_elements(depth):
    lines = [f"Line {i}." for i in range(depth)]
    assert main_text("<div>".join(["", *lines]), None).split("\n") == lines


def extract_text_lines(pages):
    wrapper = build_wrapper(pages)
    return [main_text(page, wrapper).split("\n") for page in pages]


def random_name(rng):
    return "".join(rng.choices("bcdfghjklmpqrstvwxz", k=8))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("size", [2, 4, 5, 50])
def test_extraction_is_independent_of_host_page_count(layout, size):
    rng = random.Random(20)
    pages, articles = zip(*(generate_page(rng, layout) for _ in range(size)))
    assert extract_text_lines(pages) == [article.split("\n") for article in articles]


@pytest.mark.parametrize("size", [2, 5, 50])
@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize("stamp", ["div", "p"])
def test_preserves_duplicate_articles_with_different_timestamps(size, box, stamp):
    rng = random.Random(21)
    article = [plain.random_text(rng, num_words) for num_words in (5, 40, 40)]
    body = f"<{box}><h1>{article[0]}</h1><p>{article[1]}<p>{article[2]}</p>"
    timestamps = [f"Served at 12:{minute:02}" for minute in range(size)]
    assert (
        extract_text_lines(
            [f"{body}</{box}><{stamp}>{ts}</{stamp}>" for ts in timestamps]
        )
        == [article] * size
    )
    assert extract_text_lines(
        [f"{body}<{stamp}>{ts}</{stamp}>" for ts in timestamps]
    ) == [[*article, ts] for ts in timestamps]


def test_preserves_edited_and_extended_article_versions():
    rng = random.Random(22)
    article = [plain.random_text(rng, 40) for _ in range(7)]
    edited = [text[:100] + "edit" + text[100:] for text in article[:5]] + article[5:]
    for versions in (
        [article, edited],
        [article, [*article, plain.random_text(rng, 80)]],
    ):
        assert (
            extract_text_lines(
                ["<p>".join(["<article>", *version]) for version in versions]
            )
            == versions
        )


def test_text_shared_only_by_duplicates_is_not_boilerplate_on_large_site():
    rng = random.Random(23)
    articles = [plain.random_text(rng, 40) for _ in range(9)]
    duplicates = [
        f"<article><p>{articles[0]}<blockquote>A quotation.</blockquote>"
    ] * 20
    assert extract_text_lines(
        duplicates + [f"<article><p>{text}" for text in articles]
    )[0] == [articles[0], "A quotation."]


@pytest.mark.parametrize("size", [2, 5, 50])
@pytest.mark.parametrize("box", ["article", "div"])
def test_preserves_headings_and_list_items_shared_by_all_articles(size, box):
    rng = random.Random(24)
    recipes = [
        [
            plain.random_text(rng, 4),
            "Ingredients",
            "Salt",
            plain.random_text(rng, 3),
            "Method",
        ]
        for _ in range(size)
    ]
    recipes = [[*recipe, plain.random_text(rng, 40)] for recipe in recipes]
    layout = f"<{box}>" + "<h1>{}</h1><h2>{}</h2><ul><li>{}<li>{}</ul><h2>{}</h2><p>{}"
    assert extract_text_lines([layout.format(*recipe) for recipe in recipes]) == recipes


@pytest.mark.parametrize(("size", "ending"), [(2, ["The end."]), (4, []), (50, [])])
def test_removes_shared_last_line_of_article_tag_only_with_enough_pages(size, ending):
    rng = random.Random(25)
    articles = [plain.random_text(rng, 40) for _ in range(size)]
    assert extract_text_lines(
        [f"<article><p>{text}<p>The end." for text in articles]
    ) == [[text, *ending] for text in articles]


@pytest.mark.parametrize(
    "markup",
    [
        "<section id=related-work><p>kept</section>",
        "<section class=related-work><p>kept</section>",
        "<section id=discussion><p>kept</section>",
        "<section id=advertising><p>kept</section>",
        "<h2 id=social-history>kept</h2>",
        "<div id=history-of-advertising>kept</div>",
        "<table><tr><td><a href=x>kept</a></table>",
        "<ul><li><a href=x>kept</a></ul>",
        "<p>kept<div class=related-posts>gone</div><div id=comment-list>gone</div><h2 hidden>gone</h2>",
    ],
)
def test_preserves_article_content_with_links_or_boilerplate_like_names(markup):
    rng = random.Random(26)
    articles = [plain.random_text(rng, 40) for _ in range(3)]
    pages = [
        f"<article><p>{article}</p>{markup.replace('kept', article[:9])}</article>"
        for article in articles
    ]
    assert extract_text_lines(pages) == [
        [article, article[:9].strip()] for article in articles
    ]
    assert main_text(pages[0], None).split("\n") == extract_text_lines(pages)[0]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a><p>{}<p>{}<p>{}</div><div class=b><p>{}</div>",
        "<div class=a><p>{}</div><div class=b><p>{}<p>{}<p>{}</div>",
        "<div class=a>{}<br>{}<br>{}</div><div class=b>{}</div>",
        "<div><h1>{}</h1><p>{}</div><div><p>{}</div><div><p>{}</div>",
        "<main><h1>{}</h1><div class=a><p>{}<p>{}</div><div class=b>{}</div></main>",
        "<div class=a><h1>{}</h1></div><div class=b><div class=c><p>{}<p>{}</div><div class=d><p>{}</div></div>",
    ],
)
@pytest.mark.parametrize("size", [1, 6])
def test_preserves_article_split_across_containers(layout, size):
    rng = random.Random(27)
    articles = [[plain.random_text(rng, 40) for _ in range(4)] for _ in range(size)]
    assert (
        extract_text_lines([layout.format(*article) for article in articles])
        == articles
    )


def test_obfuscated_class_names_require_wrapper():
    rng = random.Random(28)
    boilerplate = "".join(f"<p>{plain.random_text(rng, 90)}" for _ in range(4))
    articles = [
        [plain.random_text(rng, 40) for _ in range(rng.randint(2, 4))] for _ in range(3)
    ]
    pages = [
        f"<div class=qx><h1>The site</h1>{boilerplate}</div><div class=zk>{plain.random_text(rng, 6)}</div><div class=wv>"
        f"<p>{'<p>'.join(article)}</div><div class=pf>{boilerplate}</div>"
        for article in articles
    ]
    assert extract_text_lines(pages) == articles
    assert all(
        main_text(page, None).split("\n") != article
        for page, article in zip(pages, articles)
    )


@pytest.mark.parametrize("period", [2, 4, 5, 26, 300])
def test_collapses_repeated_groups_of_any_period(period):
    names = ["".join(letters) for letters in product(ascii_lowercase, repeat=2)][
        -period:
    ]
    tree = parse_page("".join(f"<div class={name}>text</div>" for name in names) * 20)
    assert len(list(tree.walk())) == 2 * period + 2 and tree.children[0].repeated


def test_page_specific_ids_and_classes_do_not_grow_wrapper():
    rng = random.Random(29)

    def make_page():
        sections = "".join(
            f"<h2 id={random_name(rng)}>head</h2><p>text"
            for _ in range(rng.randint(1, 4))
        )
        return f"<div class='post {random_name(rng)}'>{sections}</div><div id={random_name(rng)}>more</div>"

    expression = "<div post>(<h2>#text</h2><p>#text</p>)+</div><div>#text</div>"
    assert describe(build_wrapper(make_page() for _ in range(500))) == expression


def test_random_block_order_keeps_wrapper_small_and_preserves_text():
    rng, pages, articles = random.Random(31), [], []
    templates = ["<p>{}</p>"] * 4 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<pre>{}</pre>",
        "<div class={1}>{0}</div>",
    ]
    for _ in range(400):
        articles.append([plain.random_text(rng, 20) for _ in range(rng.randint(3, 25))])
        body = "".join(
            rng.choice(templates).format(block, random_name(rng))
            for block in articles[-1]
        )
        pages.append(
            f"<article>{body}<center>Tell your friends about us.</center></article>"
        )
    assert (
        len(list(build_wrapper(pages).walk())) < 20
        and extract_text_lines(pages) == articles
    )


def test_wrappers_are_partition_independent_and_match_sequential_extraction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(extraction, "_BITS_PER_MERGE", 3)
    rng = random.Random(30)
    samples = [
        generate_page(rng, layout)
        for layout in ["semantic", "named", "tables in a form"] * 25
    ]
    pages_df = plain.table(
        spark,
        [("http://one.example/", page) for page, _ in samples],
        "url string, html string",
    )
    wrapper_rows = []
    for num_partitions in (1, 7):
        pages_df.repartition(num_partitions).write.parquet(
            str(tmp_path / str(num_partitions))
        )
        wrapper_rows += collect_rows(
            infer_wrappers(spark.read.parquet(str(tmp_path / str(num_partitions))))
        )
    assert len(wrapper_rows) == 2 and wrapper_rows[0] == wrapper_rows[1]
    merged = loads(wrapper_rows[0][-1])
    sequential = build_wrapper(page for page, _ in samples)
    assert all(
        main_text(page, merged) == main_text(page, sequential) == article
        for page, article in samples
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h2> </h2> <br> <article> a b".split()
TAG_SOUP_STRATEGY = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(TAG_SOUP_STRATEGY, min_size=1, max_size=4))
def test_collapsing_and_aligning_tag_soup_preserves_all_blocks(pages):
    wrapper = build_wrapper(f"<article>{page}" for page in pages)
    for page in pages:
        blocks = [value for kind, value in tokenize(page) if kind in (TEXT, LINKS)]
        assert [
            text
            for _, text in sorted(
                block for node in parse_page(page).walk() for block in node.blocks
            )
        ] == blocks
        assert main_text(f"<article>{page}", wrapper) == "\n".join(blocks)


@pytest.mark.parametrize("task_size", [2, 1_000])
def test_handles_multiple_sites_and_edge_cases_with_broadcast_and_shuffle(
    spark, rows_per_task, task_size
):
    rows_per_task(task_size)
    rng = random.Random(15)
    sites = list(enumerate(LAYOUTS)) * 12
    rows = [
        (f"http://{site_id}.example/page", *generate_page(rng, layout))
        for site_id, layout in sites
    ]
    long_article = [plain.random_text(rng, 9) for _ in range(20_000)]
    rows += [rows[0], (None, "<p>a", "a"), ("junk", "", ""), (rows[0][0], None, "")]
    rows.append(("http://x/", "<p>".join(["", *long_article]), "\n".join(long_article)))
    pages_df = plain.table(spark, rows, "url string, html string, article string")
    pages_df = plain.add_conflicting_columns(pages_df, "text", "host", "wrapper")
    wrappers_df = infer_wrappers(pages_df)
    assert dict(collect_rows(wrappers_df.select("host", "n_pages")))["0.example"] == 13
    assert_same_rows(
        extract_main_text(pages_df, wrappers_df).select("text", "host"),
        [(row[2], "mine") for row in rows],
    )


def test_preserves_template_with_thousands_of_shared_nodes(spark):
    rng = random.Random(16)
    nav_html = (
        "<nav>"
        + "".join(f"<div class={random_name(rng)}>entry</div>" for _ in range(1_200))
        + "</nav>"
    )
    samples = [generate_page(rng, "unnamed") for _ in range(12)]
    rows = [
        ("http://large.example/", page + nav_html, article) for page, article in samples
    ]
    pages_df = plain.table(spark, rows, "url string, html string, article string")
    wrappers_df = infer_wrappers(pages_df)
    assert_same_rows(
        extract_main_text(pages_df, wrappers_df).select("text"),
        [(article,) for _, article in samples],
    )
    assert (
        sum(
            node.pages == len(rows)
            for node in loads(wrappers_df.first().wrapper).walk()
        )
        > 2_000
    )


def test_empty_input(spark):
    assert (
        collect_rows(
            extract_main_text(plain.table(spark, [], "url string, html string"))
        )
        == []
    )


def load_sample_articles(data_dir):
    for page_id, url, page in plain.read_parquet_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        yield page_id, url, text, len(text)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_sample_corpus(spark, data_root, tables):
    assert_same_rows(
        page_articles(spark, str(data_root / tables)),
        load_sample_articles(data_root / tables),
    )


def test_sample_corpus_without_semantic_tags_or_class_names(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    obfuscated_html = replace("html", lit('class="ad"'), lit("class=q"))
    for tag, class_name in {"nav": "x", "article": "y", "footer": "z"}.items():
        start_tags_replaced = replace(
            obfuscated_html, lit(f"<{tag}>"), lit(f"<div class={class_name}>")
        )
        obfuscated_html = replace(start_tags_replaced, lit(f"</{tag}>"), lit("</div>"))
    result_df = extract_main_text(pages_df.withColumn("html", obfuscated_html)).select(
        "page_id", "url", "text", length("text")
    )
    assert_same_rows(result_df, load_sample_articles(data_root / "sf0.1"))
