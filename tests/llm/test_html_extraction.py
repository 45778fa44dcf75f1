"""Test main text extraction on synthetic pages, including deliberately malformed HTML."""

import html
import random
import re
from collections import Counter

import pytest

from caregrid.llm import queries
from caregrid.llm.corpus import read_table
from caregrid.llm.html_extraction import extract_main_text, compute_host_consensus
from caregrid.llm.html_page import Page
from tests.llm.support import with_conflicting_columns
from tests.support import rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = "Words that are no part of the article. " * 5
LINKS = "".join(f"<li><a href='/{n}'>Link {n}</a>" for n in range(4))


def extract_single_page_text(markup):
    page = Page(markup)
    return page.text_of(page.own_article())


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{BOILERPLATE_TEXT}</nav>",
        f"<aside><p>{BOILERPLATE_TEXT}</aside>",
        f"<footer>{BOILERPLATE_TEXT}</footer>",
        f"<form><label>{BOILERPLATE_TEXT}</label><input></form>",
        f'<ul class="more-nav">{LINKS}</ul>',
        f'<div class="box ad">{BOILERPLATE_TEXT}</div>',
        f"<div id=cookieNotice><p>{BOILERPLATE_TEXT}</div>",
        f'<section class="comments"><article>{BOILERPLATE_TEXT}</article></section>',
        f'<p class="share-bar">{BOILERPLATE_TEXT}</p>',
        f'<span style="display: none">{BOILERPLATE_TEXT}</span>',
        f'<div role="complementary">{BOILERPLATE_TEXT}</div>',
        f"<!-- <p>{BOILERPLATE_TEXT} -->",
        f'<SCRIPT>x = "</p></article>{BOILERPLATE_TEXT}"</script >',
        "<style>p > b {}</style>",
        f'<div class="post-comments"><p class="comment-body">{BOILERPLATE_TEXT}</div>',
    ],
)
@pytest.mark.parametrize(
    "container", ["article", "main", "div class='post has-comments'", "div"]
)
def test_removes_boilerplate_inside_and_around_article(furniture, container):
    article = f"<h1>Title</h1><p>First part.</p>{furniture}<p>Second part."
    page = (
        f"<body>{furniture}<{container}>{article}</{container.split()[0]}>{furniture}"
    )
    assert extract_single_page_text(page) == "Title First part. Second part."


@pytest.mark.parametrize(
    "markup, text",
    [
        ("plain  text\n", "plain text"),
        (
            "<p>a&amp;b &lt;p&gt; &eacute;&#233;&#x1F642;&nbsp;&am 1 < 2",
            "a&b <p> éé🙂 &am 1 < 2",
        ),
        (
            "<p>un<b>brok</b>en<br>v<p><i>w<li>x<li><a title='a>b'>y</a>",
            "unbroken v w x y",
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header><div><p>Body",
            "T Body",
        ),
        ("<form><div><h1>All</h1><p>in a form</div></form>", "All in a form"),
        (
            "<article>a<table><tr><td>b<td>c<tr><td>d</table>e</i></div><p class='cut",
            "a b c d e",
        ),
    ],
)
def test_strips_markup_and_decodes_character_references(markup, text):
    assert extract_single_page_text(markup) == text


@pytest.mark.parametrize(
    "inner",
    [
        '<section id="side-effects"><p>Kept text.</section>',
        '<h2 id="related-work">Kept text.</h2>',
        '<section id="discussion"><p>Kept text.</section>',
        '<p class="market-share">Kept text.</p>',
        '<div class="social-history">Kept text.</div>',
        '<a name="top">Kept <b>text.</b>',
        '<pre><code><span class="comment">Kept</span> text.</code></pre>',
        '<ol><li><a href="/a">Kept</a><li><a href="/b">text</a><a href="/c">.</a></ol>',
    ],
)
@pytest.mark.parametrize("after", ["", "<p>End."])
def test_keeps_reference_lists_and_prose_with_boilerplate_like_attributes(inner, after):
    page = (
        f"<body><article><h1>Title</h1><p>Start.</p>{inner}{after}</article><p>Imprint"
    )
    assert (
        extract_single_page_text(page) == f"Title Start. Kept text. {after[3:]}".strip()
    )


@pytest.mark.parametrize(
    "markup",
    [
        '<article class="post comments-open">{}</article>',
        '<div class="content-sidebar-wrap"><article>{}</article></div>',
        '<a name="top"><article>{}</article>',
        f"<article>{{}}</article><article><p>{BOILERPLATE_TEXT * 3}</article>",
        f"<article class=post>{{}}</article><article class=post><p>{BOILERPLATE_TEXT}</article>",
        f"<article>{{}}<article><p>{BOILERPLATE_TEXT}</article></article>",
        f"<div><ul>{LINKS}</ul>{{}}</div>",
    ],
)
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_selects_main_article_over_surrounding_content(markup, heading):
    article = f"<{heading}>Title</{heading}><p>The story, which is told in one short sentence.</p>"
    page = f"<body>{markup.format(article)}<div>Imprint of the site</div>"
    assert (
        extract_single_page_text(page)
        == "Title The story, which is told in one short sentence."
    )


def test_parses_pathological_markup_in_linear_time():
    assert (
        extract_single_page_text(
            "<div>" * 30_000
            + "<b>" * 30_000
            + "deep"
            + "</i>" * 30_000
            + "<a " * 30_000
        )
        == "deep"
    )
    assert extract_single_page_text(f"&#{'9' * 5000};") == "\ufffd"


def test_host_consensus_overrides_misleading_page(scattered):
    def build_page(article, replies):
        return f'<body><div class="x1">{article}</div><div class="x2">{replies}</div>'

    misleading_page = build_page("Short.", BOILERPLATE_TEXT)
    input_rows = [
        *(
            (n, f"https://News.example/{n}", build_page(f"Story number {n}.", "Hm."))
            for n in range(3)
        ),
        (3, "http://user@news.example:80/", misleading_page),
        (4, "https://other.example/", misleading_page),
        (5, "https://news.example/", build_page("", BOILERPLATE_TEXT)),
        (
            6,
            "https://news.example/",
            build_page("Imprint", "") + "<main>Another template</main>",
        ),
        (7, None, f"<p>{'long ' * 300_000}"),
        *[(8, "not a url", None)] * 2,
        (None, "https://news.example/", ""),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(scattered, PAGES_SCHEMA, input_rows))
    )
    assert rows(extracted_df, "page_id text by_consensus") == [
        (None, "", False),
        *((n, f"Story number {n}.", True) for n in range(3)),
        (3, "Short.", True),
        (4, BOILERPLATE_TEXT.strip(), False),
        (5, "", True),
        (6, "Another template", False),
        (7, ("long " * 300_000).strip(), False),
        *[(8, "", False)] * 2,
    ]


def test_ranks_paths_by_win_rate_then_votes_then_page_ranking(spark):
    def build_page(**text_by_class):
        return "".join(
            f"<div class={name}>{text}</div>" for name, text in text_by_class.items()
        )

    training_pages = (
        [build_page(a="Story")] * 5
        + [build_page(a="x", b=BOILERPLATE_TEXT)] * 2
        + [build_page(c="Story")] * 3
    )
    training_pages += [build_page(d="Story")] * 3
    consensus = compute_host_consensus(
        table(
            spark,
            PAGES_SCHEMA,
            [(0, "//a.example", markup) for markup in training_pages],
        )
    )
    eval_pages = [
        build_page(a=BOILERPLATE_TEXT, b="b"),
        build_page(b=BOILERPLATE_TEXT, c="c"),
        build_page(c="c", d="dd"),
        build_page(d="d", c="c"),
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(n, "//a.example", markup) for n, markup in enumerate(eval_pages)],
    )
    actual = rows(extract_main_text(pages_df, consensus), "page_id text")
    assert actual == list(enumerate(["b", "c", "dd", "d"]))


def test_votes_match_reference_and_rare_template_is_detected_at_any_host_size(
    scattered,
):
    rng = random.Random(1)

    def build_nested_page(article, replies):
        """Build two containers sharing a 12-level path suffix, plus ten that outscore a short article."""
        inner = "<div>" * 12 + "{}" + "</div>" * 12
        distractors = "".join(
            f"<div><div><div class=n{n}>{'y' * 30}" + "</div>" * 3 for n in range(10)
        )
        containers = f"<div class=x1>{inner}</div><div class=x2>{inner}</div>"
        return containers.format(article, replies) + distractors

    def build_common_page(n):
        return f"<div class=t{n % 3}>{BOILERPLATE_TEXT}{n}</div><div>{'z' * rng.randrange(180)}</div>"

    rare_pages = [
        build_nested_page(f"{BOILERPLATE_TEXT}{n}", "Hm.") for n in range(10)
    ] + [build_nested_page("Short.", BOILERPLATE_TEXT)]
    pages_by_host = {
        f"h{size}": rare_pages + list(map(build_common_page, range(size)))
        for size in (100, 1000)
    }
    input_rows = [
        (n, f"//{host}", markup)
        for host in pages_by_host
        for n, markup in enumerate(pages_by_host[host])
    ]
    pages_df = table(scattered, PAGES_SCHEMA, input_rows)

    rankings = [
        (host, Page(markup).ranked_paths())
        for host in pages_by_host
        for markup in pages_by_host[host]
    ]
    votes = Counter((host, paths[0]) for host, paths in rankings)
    occurrences = Counter((host, path) for host, paths in rankings for path in paths)
    path_stats = [(*key, n, n / occurrences[key]) for key, n in votes.items()]
    expected = [row for row in path_stats if row[2] >= 2 and row[3] >= 0.5]
    assert len(expected) == 8 and rows(
        compute_host_consensus(pages_df).winners
    ) == sorted(expected)
    assert (
        rows(extract_main_text(pages_df).filter("page_id = 10"), "text")
        == [("Short.",)] * 2
    )


def test_removes_repeated_host_boilerplate_and_keeps_varying_sections(spark):
    def build_page(n):
        return (
            f"<article><h1>Story {n}</h1><p>{BOILERPLATE_TEXT}<p class=notice>Offer {n}</p>"
            f"<section id=side-effects><p>Effect {n}</section><table><td>Yes<td>{n}</table>"
            f"<div class=bio>About <b>us</b></div><ul>{LINKS}</ul></article>"
        )

    def build_versioned_page(n):
        return f"<article><h1>Version {n}</h1><section>{BOILERPLATE_TEXT}</section></article>"

    input_rows = [(n, "//many.example", build_page(n)) for n in range(3)]
    input_rows += [(3, "//copies.example", build_page(0))] * 3
    input_rows += [
        (4 + n, "//versions.example", build_versioned_page(n)) for n in range(3)
    ]
    actual = dict(
        rows(extract_main_text(table(spark, PAGES_SCHEMA, input_rows)), "page_id text")
    )
    assert actual[2] == f"Story 2 {BOILERPLATE_TEXT}Effect 2 Yes 2"
    assert (
        actual[3]
        == f"Story 0 {BOILERPLATE_TEXT}Offer 0 Effect 0 Yes 0 About us Link 0 Link 1 Link 2 Link 3"
    )
    assert actual[4] == f"Version 0 {BOILERPLATE_TEXT}".strip()


def test_extracts_exact_article_text_from_sample_pages(spark, small_tables):
    def extract_article_text(markup):
        inner = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner)).split())

    pages = rows(read_table(spark, small_tables, "pages"))
    assert rows(
        queries.main_texts(spark, small_tables), "page_id url text n_chars"
    ) == [
        (page_id, url, extract_article_text(markup), len(extract_article_text(markup)))
        for page_id, url, markup in pages
    ]


def test_empty_table(spark):
    assert rows(extract_main_text(table(spark, PAGES_SCHEMA, []))) == []
