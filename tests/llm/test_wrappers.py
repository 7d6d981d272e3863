"""Tests for main text extraction, using synthetic web pages with known article text."""

import html
import re

import pytest

from cablake.llm import queries
from cablake.llm.dom import of_skeleton, parse, to_skeleton
from cablake.llm.tree_matching import Outline
from cablake.llm.wrappers import extract_main_text, induce_wrappers
from cablake.sources.tables import create_local_df, replace_table
from tests.comparison import get_physical_plan
from tests.llm.builders import make_text, read_rows, with_colliding_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LEGAL = make_text(900, 150)
PLEA = make_text(901, 12)


def article(seed: int, paragraphs: int | None = None) -> list[str]:
    """Generate an article's text blocks: a title followed by paragraphs."""
    count = 2 + seed % 4 if paragraphs is None else paragraphs
    return [
        make_text(seed, 4),
        *(make_text(1000 * (n + 1) + seed, 30) for n in range(count)),
    ]


def links(seed: int) -> str:
    return "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in make_text(5000 + seed, 6).split()
    )


def make_body_html(blocks: list[str], tag: str = "p") -> str:
    return "".join(f"<{tag}>{block}</{tag}>" for block in blocks[1:])


def make_replies_html(seed: int) -> str:
    return "".join(
        f"<div><b>r{n}</b><p>{make_text(7000 + 9 * seed + n, 25)}</div>"
        for n in range(4)
    )


LAYOUTS = {
    "unmarked": lambda blocks, seed: (
        f'<div class="a"><ul>{links(seed)}</ul></div><div class="b"><p>{LEGAL}</div>'
        f'<div class="c"><h1>{blocks[0]}</h1>{make_body_html(blocks)}<p>{PLEA}</div>'
        f'<div class="d">{make_text(6000 + seed, 15)}</div><div class="e">{make_replies_html(seed)}</div>'
    ),
    "marked": lambda blocks, seed: (
        f"<header><h1>Site</h1></header><nav>{links(seed)}</nav><main><article><header>"
        f'<h1>{blocks[0]}</h1></header><div class="adBox">{make_text(seed, 9)}</div>{make_body_html(blocks)}'
        f'<p>{PLEA}<section id="comments"><article>{make_replies_html(seed)}</article></section></article>'
        f"<aside>{LEGAL}</aside></main><form><p>{PLEA}</form><footer>{LEGAL}</footer>"
    ),
    "table": lambda blocks, seed: (
        f"<form><table><tr><td>{PLEA}<tr><td><ul>{links(seed)}</ul><td><h1>{blocks[0]}</h1>"
        f"{make_body_html(blocks, 'div')}<td>{make_text(6000 + seed, 8)}</table></form>"
    ),
    "title-apart": lambda blocks, seed: (
        f'<div class="with-sidebar"><div><h1>{blocks[0]}</h1><div class="t">{make_body_html(blocks)}'
        f'</div></div><div class="sidebar">{PLEA}</div></div><div><ul>{links(seed)}</ul></div>'
    ),
}


def extract_page_texts(spark, rows: list[tuple], wrappers=None) -> list[str]:
    pages_df = create_local_df(
        spark, [(n, *row) for n, row in enumerate(rows)], PAGE_SCHEMA
    )
    results = (
        extract_main_text(with_colliding_columns(pages_df), wrappers)
        .orderBy("page_id")
        .collect()
    )
    assert all(row.n_chars == len(row.text) and row.host == "mine" for row in results)
    return [row.text for row in results]


def site(layout: str, articles: list[list[str]]) -> list[tuple[str, str]]:
    pages = (LAYOUTS[layout](blocks, seed) for seed, blocks in enumerate(articles))
    return [(f"https://{layout}.example/{n}", page) for n, page in enumerate(pages)]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a <B>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        ("<td>a<br>b<br> <br/>c", ["a b", "c"]),
        (
            "<header>a</header><p class='post-header'>b<p id=main-header>c<p class=no-ads>d",
            [*"bd"],
        ),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x20AC; 1 < 2", ["<p> &amp; é€ 1 < 2"]),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<p title='a>b' data-x=\"<p>\">c</p></div>d", ["c", "d"]),
        (
            '<p>a <span class="ad"><span>x</span>y</span>b<p hidden>c<p>d<button>e',
            ["a b", "d"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>d<hr>e<!-- f", ["a", "b", "c", "d", "e"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse(page).walk() if node.text] == blocks


def test_collapses_unicode_whitespace_to_single_space():
    for space in filter(str.isspace, map(chr, range(0x110000))):
        page = parse(f"<p>{space}a{space}b{space}<p>c{space} d")
        assert [node.text for node in page.children] == ["a b", "c d"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_skeleton_round_trip_preserves_structure_and_drops_text(layout):
    def get_structure(root):
        attrs = (
            "tag",
            "label",
            "role",
            "classes",
            "digest",
            "chars",
            "link_chars",
            "size",
        )
        return [[getattr(node, attr) for attr in attrs] for node in root.walk()]

    page = parse(LAYOUTS[layout](article(1), 1))
    restored = of_skeleton(to_skeleton(page))
    assert get_structure(restored) == get_structure(page)
    assert [node.is_block for node in restored.walk()] == [
        bool(node.text) for node in page.walk()
    ]
    assert article(1)[0] not in str(to_skeleton(page))


def test_wrapper_voting_does_not_rescan_html_column(spark, folder):
    rows = [(0, *row) for row in site("unmarked", [*map(article, range(8))])]
    wrappers = induce_wrappers(
        replace_table(folder / "pages", create_local_df(spark, rows, PAGE_SCHEMA))
    )
    assert "html:string" not in get_physical_plan(wrappers)
    assert wrappers.select("host", "level").collect() == [("unmarked.example", 0)]


def test_alignment_preserves_order_and_depth_and_prefers_equal_text():
    page = parse("<div><p>new<p>newer<p>same</div><ul><li>x</ul><h2>deep</h2>")
    exemplar = parse("<ul></ul><div><p>old<p>same<h2>deep</h2></div>")
    outline = Outline.of_entries(Outline.entries_of(exemplar))
    pairs = outline.align(page, {node.digest for node in page.walk()})
    assert sorted(node.text or node.tag for node, _ in pairs) == [
        "body",
        "div",
        "new",
        "same",
    ]


def test_induces_template_and_content_slot_per_host(spark):
    articles = [*map(article, range(10)), ["Brief", "Two words."]]
    rows = [row for layout in LAYOUTS for row in site(layout, articles)]
    assert extract_page_texts(spark, rows) == [
        "\n\n".join(blocks) for blocks in articles
    ] * len(LAYOUTS)


def test_induces_wrapper_for_each_host_layout_regardless_of_frequency(spark):
    layouts = LAYOUTS | {
        "flat": lambda blocks, seed: f"<h1>{blocks[0]}</h1><p>{PLEA}{make_body_html(blocks)}",
        "letter": lambda blocks, seed: (
            f"<section><h1>{blocks[0]}</h1>{make_body_html(blocks)}<p>{make_text(902, 12)}</section>"
        ),
    }
    page_counts = {
        "title-apart": 150,
        "table": 40,
        "unmarked": 9,
        "marked": 5,
        "flat": 3,
        "letter": 2,
    }
    host_templates = {
        "bare": "{page}",
        "nested": '<div id="app"><div>{page}</div></div>',
        "all-different": '<div id="{name}"></div>{page}',
    }
    page_layouts = [
        layouts[name] for name, count in page_counts.items() for _ in range(count)
    ]
    rows = []
    for host, template in host_templates.items():
        for seed, layout in enumerate(page_layouts):
            name = "".join("abcdefghij"[int(digit)] for digit in str(seed))
            page = template.format(page=layout(article(seed), seed), name=f"x{name}")
            rows.append((f"https://{host}.example/{seed}", page))
    expected = ["\n\n".join(article(seed)) for seed in range(len(page_layouts))]
    assert extract_page_texts(spark, rows) == expected * len(host_templates)


@pytest.mark.parametrize(
    ("markup", "count"),
    [("<p>{}", 30), ("<div><p>{}</div>", 600)],
    ids=["many siblings", "thousands of nodes"],
)
def test_removes_boilerplate_from_middle_of_long_article(spark, markup, count):
    articles = [
        [f"Part {n} of story {s}." for n in range(2 * count + 9 * s)] for s in range(6)
    ]
    rows = []
    for seed, (title, *blocks) in enumerate(articles):
        blocks.insert(count + 4 * seed, PLEA)
        body = "".join(map(markup.format, blocks))
        rows.append(
            ("http://long.example", f"<article><h1>{title}</h1>{body}</article>")
        )
    assert extract_page_texts(spark, rows) == [
        "\n\n".join(blocks) for blocks in articles
    ]


def test_aligns_all_shared_blocks_of_large_pages():
    def make_listing(name: str, num_before: int, num_after: int):
        entries = [
            f"<div><p>{name} {n}<p>Details</div>" for n in range(num_before + num_after)
        ]
        entries.insert(num_before, f"<div><p>{PLEA}</div>")
        table_rows = "".join(
            f"<tr><td>stop {n}<td>stop {n + 1}<td>{name}" for n in range(3_000)
        )
        return parse(f"{''.join(entries)}<table>{table_rows}</table>")

    page = make_listing("new", 2_000, 2_000)
    outline = Outline.of_entries(Outline.entries_of(make_listing("old", 3_000, 2_500)))
    pairs = outline.align(page, {node.digest for node in page.walk()})
    exact_matches = {
        node for node, matched in pairs if node.text and node.digest == matched.digest
    }
    assert exact_matches == {
        node for node in page.walk() if node.text and not node.text.startswith("new")
    }
    assert (
        len(pairs) == len({matched for _, matched in pairs}) == len(list(page.walk()))
    )


def test_keeps_template_heading_only_when_it_introduces_content(spark):
    recipes = [[make_text(n, 3), "Method", make_text(100 + n, 30)] for n in range(6)]
    layout = '<div role="main"><h1>{}</h1><h2>{}</h2><p>{}<h2>More</h2><ul>' + links(0)
    rows = [("http://recipes.example", layout.format(*blocks)) for blocks in recipes]
    assert extract_page_texts(spark, rows) == [
        "\n\n".join(blocks) for blocks in recipes
    ]


def test_existing_wrappers_apply_to_unseen_pages(spark):
    *training_pages, unseen_page = site("unmarked", [*map(article, range(8))])
    wrappers = induce_wrappers(
        create_local_df(spark, [(0, *row) for row in training_pages], PAGE_SCHEMA)
    )
    assert extract_page_texts(spark, [unseen_page], wrappers) == [
        "\n\n".join(article(7))
    ]
    assert PLEA in extract_page_texts(spark, [unseen_page])[0]


@pytest.mark.parametrize("layout", ["marked", "unmarked"])
def test_heavily_duplicated_article_is_not_treated_as_boilerplate(spark, layout):
    articles = [*[article(1)] * 40, *map(article, range(2, 8))]
    actual = extract_page_texts(spark, site(layout, articles))
    assert actual == ["\n\n".join(blocks) for blocks in articles]


def test_handles_edge_case_and_very_large_pages(spark):
    long_article = article(0, paragraphs=6_000)
    url = "http://odd.example/"
    cases = [
        (url, None, ""),
        (url, "", ""),
        (None, "<p>no address \U0001f695", "no address \U0001f695"),
        ("not a url", "plain text", "plain text"),
        *[(url, "<nav>menu</nav><p>twice", "twice")] * 2,
        (url, "<nav>only a menu</nav>", ""),
        (url, "<div>" * 50_000 + "deep", "deep"),
        (url, "<p>x" * 20_000, "\n\n".join("x" * 20_000)),
        (url, f"&#{'9' * 5_000};&#{'0' * 5_000}65;", "\ufffdA"),
        (url, "before" + '<a b="' * 50_000, "before"),
        (
            url,
            f"<article><h1>{long_article[0]}</h1>{make_body_html(long_article)}",
            "\n\n".join(long_article),
        ),
    ]
    assert extract_page_texts(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]
    assert extract_page_texts(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, sample_tables):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    tables = sample_tables("0.01")
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(tables, "pages")
    }
    assert (
        dict(queries.page_texts(spark, tables).select("page_id", "text").collect())
        == expected
    )
