"""Test main-text extraction from HTML. All pages are synthetic."""

import html
import random
import re
from string import ascii_lowercase

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import row_multiset
from tillwatch.llm import queries
from tillwatch.llm.dom import Page
from tillwatch.llm.page_pruning import main_text
from tillwatch.llm.style_tree import extract_main_text
from tillwatch.operators import joins

PAGE_SCHEMA = "page_id long, url string, html string"

BODY = (
    "<h1>Title</h1><p>The first paragraph of the story.</p><p>And the second one.</p>"
)
TEXT = "Title\nThe first paragraph of the story.\nAnd the second one."
COMMENTS_HTML = "<p>A remark that goes on for much longer than the story does.</p>" * 3


def random_sentence(rng: random.Random) -> str:
    return " ".join("".join(rng.choices(ascii_lowercase, k=5)) for _ in range(12))


def alone(markup: str) -> str:
    return main_text(Page(markup, "example.org"), {}, min_importance=0.3)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp; b&#33; &eacute;&copy; &lt;i&gt;&#" + "9" * 5_000,
            "a & b! é© <i>\ufffd",
        ),
        ("<p> one\n\t<b>tw</b>o <i>three<br>four<p>five", "one two three\nfour\nfive"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->seen',
            "seen",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div>f",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<p>1 < 2 <![odd]> <svg><svg></svg>x</svg><svg/>3", "1 < 2 3"),
        (
            "<p>See <a href=x>this page</a>.</p><p><a href=y>Source</a>",
            "See this page.\nSource",
        ),
        ('<P title="a > b" class=it\'s>one</P><!-- <p>never closed', "one"),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "blocks",
        "unseen",
        "implied ends",
        "broken",
        "links",
        "quotes",
        "deep",
    ],
)
def test_parses_markup_into_text_blocks(markup, text):
    assert alone(markup) == text


@pytest.mark.parametrize(
    "markup",
    [
        f"<header><h1>Site</h1></header><main>{BODY}</main><aside>{COMMENTS_HTML}</aside><footer>c",
        f"<div id=cookie-notice>OK?</div><div class=post>{BODY}</div><div id=comments>{COMMENTS_HTML}",
        f"<article>{BODY}<div class='adSlot'>Buy</div><form><label>Mail</label></form></article>",
        f"<article>{BODY}</article><section><article>{COMMENTS_HTML}</article></section>",
        f"<div><a href=a>Home</a> | <a href=b>News</a></div><div>{BODY}</div><div>Imprint</div>",
        f"<div class=k1>{BODY}</div><div class=k2><div class=k3>{COMMENTS_HTML}</div></div>",
        f"<div class='page has-sidebar'>{BODY}<p hidden>Secret</p></div>",
        f"<form><div class=content-sidebar-wrap><main>{BODY}</main></div></form>",
        f"<table><tr><td><a href=a>Home</a></td><td>{BODY}</td></tr><tr><td>Imprint</td></table>",
        "<article><header>"
        + BODY.replace("</h1>", "</h1></header>")
        + "<footer>Tags</footer>",
    ],
)
def test_single_page_uses_markup_heuristics(markup):
    assert alone(markup) == TEXT


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_detects_unmarked_boilerplate_by_entropy_per_host(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    rng, pages, expected = random.Random(0), [], []
    tagline = random_sentence(rng)
    terms = f"<p>{random_sentence(rng)}</p>" * 9
    shared_sentence = random_sentence(rng)
    for page_id in range(40):
        article = [random_sentence(rng) for _ in range(rng.randrange(2, 5))] + [
            shared_sentence
        ]
        markup = (
            f"<div class=x1>{terms}</div><div class=x2><p>{article[0]}</p>"
            f"<div class=x3>{tagline} {page_id}</div><p>{'</p><p>'.join(article[1:])}</p></div>"
        )
        assert alone(markup) != "\n".join(article)
        pages.append((page_id, f"https://Big.example.org/{page_id}", markup))
        expected.append((page_id, "\n".join(article)))
    pages.append((40, "https://other.example.org/", f"<div class=x3>{tagline}</div>"))
    actual = extract_main_text(table(pages, PAGE_SCHEMA))
    assert row_multiset(actual.drop("url")) == row_multiset([*expected, (40, tagline)])


def test_keeps_article_header_and_drops_site_header(table):
    rng = random.Random(1)
    articles = {
        page_id: [random_sentence(rng) for _ in range(3)] for page_id in range(5)
    }
    template = (
        "<div class=site-header><h1>The Gazette</h1></div>"
        "<div><div class=post-header><h1>{}</h1></div><div class=post-body><p>{}<p>{}</div></div>"
    )
    pages = [
        (page_id, "http://gazette.example/", template.format(*article))
        for page_id, article in articles.items()
    ]
    actual = extract_main_text(table(pages, PAGE_SCHEMA)).drop("url")
    assert row_multiset(actual) == row_multiset(
        (page_id, "\n".join(article)) for page_id, article in articles.items()
    )


def test_edge_case_rows_and_duplicate_articles(table):
    long_text = "word " * 200_000
    pages = {
        (1, None, None): "",
        (2, "no url", ""): "",
        (None, None, BODY): TEXT,
        (3, "http://a.example/", f"<p>{long_text}"): long_text.strip(),
        (4, "http://b.example/1", f"<div>{BODY}</div><div>Monday</div>"): TEXT,
        (4, "http://b.example/2", f"<div>{BODY}</div><div>Friday</div>"): TEXT,
    }
    actual = extract_main_text(
        with_conflicting_columns(table(list(pages) * 2, PAGE_SCHEMA))
    )
    assert row_multiset(actual) == row_multiset(
        [(*page[:2], text) for page, text in pages.items()] * 2
    )


def test_extracts_article_text_from_sample_pages(spark, corpus, corpus_dir):
    expected = []
    for page_id, url, markup in corpus("pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert row_multiset(queries.page_texts(spark, corpus_dir)) == row_multiset(expected)


def test_empty_input(table):
    assert not extract_main_text(table([], PAGE_SCHEMA)).collect()
