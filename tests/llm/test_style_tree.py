"""Tests for main text extraction with site style trees. All sites and pages are synthetic."""

import math
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from alertctl.llm.markup import parse_outline
from alertctl.llm.queries import page_texts
from alertctl.llm.style_tree import (
    extract_main_text,
    extract_host,
    build_page_trees,
    parse_pages,
)
from alertctl.scratch import materialize_as_table
from tests.llm.corpus import (
    collect_sorted,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.llm.plain_style_tree import compute_reference_tree_stats

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Layouts whose markup identifies each section, so extraction works on a single page.
SEMANTIC_LAYOUTS = {
    "elements": """<header><h1>The Site</h1></header><nav>{menu}</nav><div role="alert">{notice}</div><main><article>
        <header><h1><a href="/self">{title}</a></h1></header><div>{body}</div><footer>{legal}</footer></article>
        <section id="comments"><article><p>{long_comment}</article></section></main><aside>{advert}</aside>
        <form><label>Your name</label><button>Send</button></form><footer>{legal}</footer>""",
    "classes": """<body class="has-sidebar post-{n}"><div id="header">The Site</div><div class="mainMenu">{menu}</div>
        <div class="content-sidebar-wrap"><div class="post-{n} tag-cookies"><h1>{title}</h1>{body}
        <div class="ad-slot">{advert}</div></div><div class="sidebar">{advert}</div></div>
        <ol class="comment-list"><li>{comment}<li>{comment}</ol><div class="cookie_bar">{notice}</div>""",
    "title and lead": """{advert}<div><h1>The Site</h1></div><p>{advert}<div><h1>{title}</h1><div>{lead}</div>
        <div class="entry">{rest}</div></div><div><p>{comment}<p>{comment}<p>{advert}</div><p class="x">{notice}""",
    "nested articles": """<article><h1>{title}</h1>{body}<article><p>{comment}</article>
        <article><p>{long_comment}</article></article>""",
    "headed threads": """<div><h1>{title}</h1>{body}<div><h3>{n} Comments</h3>{thread}</div></div>
        <div><h2>Kommentare (1)</h2><div><p>{long_comment}</div></div>""",
    "wrapping form": """<form><div>{menu}</div><div><h1>{title}</h1>{body}</div><div><p>{advert}</div></form>""",
}

# Layouts without semantic markup, so boilerplate can only be detected by comparing a site's pages.
NON_SEMANTIC_LAYOUTS = {
    "boxes": """<div class="c1">{menu}</div>{sometimes}<div class="c2"><div class="c3"><h1>{title}</h1></div>
        <div class="c4">{body}<p class="c5">{notice}</p><div><h3>Read on</h3>{menu}</div></div>
        <div class="c6">{thread}</div></div><div class="c7">{advert}</div><div class="c8">{legal}</div>""",
    "bare": """<div><p>{notice}</div><div><h1>{title}</h1>{body}<div>Seen {n} times.</div></div>
        <div><p>{legal}</div>""",
    "table": """<table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{advert}
        <tr><td>{legal}</table>""",
    "paragraphs": "<p>{notice}</p><h1>{title}</h1><p>{lead}</p><p>Page {n} of 99</p>{rest}<p>{legal}</p>",
    "lines": "{notice}<h1>{title}</h1>{lines}<hr>{legal}",
    "notice in article": "<article><h1>{title}</h1><p>{lead}</p><p>{notice}</p>{rest}</article>",
    "sections": """<div>{menu}</div><div><h1>{title}</h1>{sections}</div><div><p>{legal}</div>""",
}


def generate_page(layout: str, n: int) -> tuple[str, str]:
    """Return the HTML and expected main text for page ``n`` of a site."""
    title = generate_text(n, 6)
    lines = [
        generate_text(100 * n + i, 5 + (7 * n + 31 * i) % 70) for i in range(4 + n % 4)
    ]
    html = layout.format(
        n=n,
        title=title,
        body="".join(f"<p>{line}</p>" for line in lines),
        lead=lines[0],
        rest="".join(f"<p>{line}</p>" for line in lines[1:]),
        lines="<br><br>".join(lines),
        sections="".join(f"<section><p>{line}</section>" for line in lines),
        menu="<ul>"
        + "".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in generate_text(n, 3 + n, "zo").split()
        )
        + "</ul>",
        notice="We keep small files on your device. Read our policy.",
        sometimes='<div class="c0">The shop is closed on Sunday.</div>' * (n % 2),
        legal=f"{generate_text(0, 400, 'zo')}. Made on day {n}.",
        advert=generate_text(n + 50, 12, "zo"),
        comment=generate_text(n + 60, 20, "zo"),
        long_comment=generate_text(n + 70, 600, "zo"),
        thread="".join(
            f"<div><b>{generate_text(k, 1)}</b><p>{generate_text(n * 50 + k, 12, 'zo')}</p></div>"
            for k in range(30)
        ),
    )
    return html, "\n".join([title, *lines])


def extracted(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [row.text for row in collect_sorted(extract_main_text(pages_df), "page_id")]


@pytest.fixture(scope="module")
def sites(strained_spark):
    """Map each (layout, page count) pair to that site's extracted and expected texts."""
    site_keys = [(name, size) for name in SEMANTIC_LAYOUTS for size in (1, 2, 30)]
    site_keys += [(name, size) for name in NON_SEMANTIC_LAYOUTS for size in (8, 30)]
    page_keys = [
        (name, size, n) for name, size in site_keys for n in range(1, size + 1)
    ]
    pages = [
        generate_page((SEMANTIC_LAYOUTS | NON_SEMANTIC_LAYOUTS)[name], n)
        for name, _, n in page_keys
    ]
    urls = [
        f"https://{name.replace(' ', '-')}.size{size}.example/{n}"
        for name, size, n in page_keys
    ]
    results = {key: ([], []) for key in site_keys}
    texts = extracted(
        strained_spark, [(url, html) for url, (html, _) in zip(urls, pages)]
    )
    for key, actual, (_, expected) in zip(page_keys, texts, pages):
        results[key[:2]][0].append(actual)
        results[key[:2]][1].append(expected)
    return results


@pytest.mark.parametrize("name", SEMANTIC_LAYOUTS)
@pytest.mark.parametrize("size", [1, 2, 30])
def test_removes_semantic_boilerplate_for_any_site_size(sites, name, size):
    actual, expected = sites[name, size]
    assert actual == expected


@pytest.mark.parametrize("name", NON_SEMANTIC_LAYOUTS)
@pytest.mark.parametrize("size", [8, 30])
def test_style_tree_extracts_article_without_semantic_markup(sites, name, size):
    actual, expected = sites[name, size]
    assert actual == expected


def test_template_text_is_detected_per_host(spark):
    def make_page(n):
        return f"<div><p>{generate_text(n, 40)}</p><blockquote>Said again and again.</blockquote></div>"

    pages = [(f"http://one.example/{n}", make_page(n)) for n in range(4)] + [
        ("http://two.example/", make_page(0))
    ]
    assert extracted(spark, pages) == [
        *(generate_text(n, 40) for n in range(4)),
        f"{generate_text(0, 40)}\nSaid again and again.",
    ]


def test_preserves_recurring_headings_tables_and_links_in_articles(spark):
    def make_page(n):
        table = f"<table><tr><th>Name<th>Value<tr><td>Weight<td>{generate_text(n, 9)}</table>"
        return f'<div><p>{generate_text(n, 60)} <a href="/x">see there</a><h2>Facts</h2>{table}<ul><li>{generate_text(n, 2)}</ul></div>'

    actual = extracted(
        spark, [(f"http://one.example/{n}", make_page(n)) for n in range(9)]
    )
    recurring = "see there\nFacts\nName\nValue\nWeight"
    assert actual == [
        f"{generate_text(n, 60)} {recurring}\n{generate_text(n, 9)}\n{generate_text(n, 2)}"
        for n in range(9)
    ]


def test_preserves_text_of_duplicate_and_near_duplicate_pages(spark):
    text = ". ".join(generate_text(n, 9) for n in range(20))
    duplicates = [
        (
            f"http://one.example/?ref={n}",
            f'<p>{text}</p><div class="ad">{generate_text(n, 5)}</div>',
        )
        for n in range(40)
    ]
    near_duplicates = [
        (
            f"http://two.example/{n}",
            f"<article><p>{text}. {generate_text(n, 2)}</article>",
        )
        for n in range(40)
    ]
    assert extracted(spark, duplicates + near_duplicates) == [text] * 40 + [
        f"{text}. {generate_text(n, 2)}" for n in range(40)
    ]


def test_preserves_paragraphs_shared_by_some_pages_or_near_duplicates(spark):
    def lines_of_some(n):
        return [generate_text(n, 40), *["Often said."] * 9 * (n % 2)]

    def lines_of_near_copy(n):
        return [generate_text(1, 30), generate_text(2, 30), generate_text(n + 3, 20)]

    texts = [
        (make_lines.__name__, make_lines(n))
        for make_lines in (lines_of_some, lines_of_near_copy)
        for n in range(10)
    ]
    pages = [
        (f"http://{host}.example/", f"<article><p>{'<p>'.join(lines)}</article>")
        for host, lines in texts
    ]
    assert extracted(spark, pages) == ["\n".join(lines) for _, lines in texts]


def test_tree_stats_match_in_memory_reference(strained_spark):
    sites = [
        [generate_page(layout, n % 7)[0] for n in range(9)]
        for layout in (SEMANTIC_LAYOUTS | NON_SEMANTIC_LAYOUTS).values()
    ]
    pages = [
        (f"http://{site_id}.example/", html)
        for site_id, site in enumerate(sites)
        for html in site
    ]
    parsed_df = parse_pages(
        strained_spark.createDataFrame(
            [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA
        )
    )
    parsed_df = materialize_as_table(parsed_df.coalesce(2))
    trees = dict(build_page_trees(parsed_df).collect())
    layouts = dict(parsed_df.select("page.page_id", "layout").collect())
    for page_id, expected in enumerate(
        tree for site in sites for tree in compute_reference_tree_stats(site)
    ):
        for node, statistics in zip(trees[layouts[page_id]], expected, strict=True):
            assert {name: node[name] for name in statistics} == pytest.approx(
                statistics, abs=1e-8
            )


def test_importance_scores_match_hand_computed_entropies(spark):
    bodies = [
        "<p>same. aa</p>",
        "<p>same. bb</p>",
        "<p>same</p><p>cccc</p>",
        '<p><a href="/">dd</a>ee</p>',
    ]
    pages_df = spark.createDataFrame(
        [(n, "http://one.example/", body) for n, body in enumerate(bodies)], PAGE_SCHEMA
    )
    [(_, (body, paragraphs))] = build_page_trees(parse_pages(pages_df)).collect()
    assert (body.pages, body.styles, paragraphs.styles, paragraphs.chars) == (
        4,
        2,
        1,
        24 / 4,
    )
    assert body.presentation == pytest.approx(
        -sum(p * math.log(p, 5) for p in (3 / 4, 1 / 4))
    )
    assert paragraphs.content == pytest.approx(
        (1 - 12 / 24 * math.log(3, 5)) * (1 - 2 / 24)
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;lt; &#x41;&eacute &nbsp;\n\t b<b>c</b> </p>", ["a &lt; Aé bc"]),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            "<p><b>one<br><p>two</b><li>three<li>four</div></span>",
            ["one", "two", "three", "four"],
        ),
        ("<div>before<p>inside</p>after</div>", ["before", "inside", "after"]),
        (
            '<p hidden>no<p>a<span style="display: none">no</span>b<select><option>no</select>',
            ["ab"],
        ),
        (
            '<P TITLE="a>b">1 < 2</P><![if x]><![odd]>kept<a href="/cut',
            ["1 < 2", "kept"],
        ),
        ("<h2>mismatched</h3>rest &am", ["mismatched", "rest &am"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for _, text in parse_outline(html).blocks] == blocks


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <? -- & # ; " = / p a td li svg table script nav h1'.split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_parses_to_valid_outline(parts):
    nodes, roles, blocks = parse_outline("".join(parts))
    assert len(nodes) == len(roles) and all(
        node.parent < index for index, node in enumerate(nodes)
    )
    assert all(text == " ".join(text.split()) != "" for _, text in blocks)


def test_extracts_normalized_host_from_url(spark):
    expected = {
        "HTTPS://me@WWW.One.example.:8080/a?b#c": "www.one.example",
        "http://[::1]/": "[::1]",
    }
    expected |= {
        "//one.example?x": "one.example",
        "one.example/a": "one.example",
        "/a": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(urls_df.withColumn("host", extract_host(col("url"))).collect()) == expected
    )


@pytest.mark.parametrize("data", ["tiny_data", "small_data"])
def test_page_texts_extracts_articles_from_stored_pages(spark, request, data):
    def extract_article(html):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"<article>(.*)</article>", html, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    data_dir = request.getfixturevalue(data)
    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_parquet_rows(data_dir, "pages")
    ]
    assert collect_sorted(page_texts(spark, data_dir), "page_id") == sorted(
        (*row, len(row[2])) for row in expected
    )


def test_handles_edge_case_large_and_duplicate_rows(strained_spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("no markup", "no markup"),
        ("no markup",) * 2,
    ]
    cases += [
        (f"<p>{long_text}", long_text),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        ("<p>日本語。😀", "日本語。😀"),
    ]
    rows = [
        (None, url, html, text)
        for html, text in cases
        for url in (None, "", f"http://{len(text)}.example")
    ]
    pages_df = strained_spark.createDataFrame(
        [row[:3] for row in rows], PAGE_SCHEMA
    ).withColumn("tags", expr("map(1, 2)"))
    pages_df = with_conflicting_columns(
        pages_df, "page", "site", "layout", "blocks", "text", "_salt"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.drop("html").columns
    assert Counter(result_df.select("url", "text", "site").collect()) == Counter(
        (row[1], row[3], "extra") for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert extracted(spark, []) == []
