"""All pages and comments in this file are made up for the tests."""

import pytest
from pyspark.sql.functions import lit

from barlake.llm.html_blocks import joined, parse_page
from barlake.llm.html_examples import marked_article, generate_random_page
from barlake.llm.html_extraction import (
    extract_main_text,
    fit_labeller,
    self_labelled_pages,
)
from barlake.llm.html_labeller import train_labeller
from tests.llm import hard_pages
from tests.llm.corpus import make_text

MENU = "<ul>" + "".join(f'<li><a href="/{n}">Part {n}</a>' for n in range(5)) + "</ul>"


def plain_page(lines: list[str]) -> str:
    body = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}" for line in lines[1:])
    return f"<body><nav>{MENU}</nav><article>{body}</article><footer>&copy; Nobody</footer>"


def make_pages_df(spark, pages: list[str | None]):
    df = spark.createDataFrame(
        list(enumerate(pages)), "page_id bigint, html string"
    ).coalesce(2)
    return df.withColumns({"TEXT": lit("old"), "row": lit("mine")})


@pytest.fixture(scope="module")
def labeller(spark):
    articles = [
        [make_text(9 * n + k, 5 + 11 * k) for k in range(2 + n % 7)] for n in range(150)
    ]
    return fit_labeller(
        self_labelled_pages(make_pages_df(spark, [*map(plain_page, articles), None]))
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t move<br>on<p>next", ["a bold move on", "next"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<P title='a>b'>1 < 2 &amp;lt; &#233;&#x41;&nbsp;&copy;</P></div>z",
            ["1 < 2 &lt; éA ©", "z"],
        ),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
        ("<div>" * 50_000 + "deep" + "<a href='" * 50_000, ["deep"]),
        ("<p>cut<script>never closed", ["cut"]),
    ],
    ids=range(6),
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


def test_extracts_articles_from_unseen_pages(spark, labeller):
    lines = [make_text(n, 8 + 15 * n) for n in range(5)]
    semantic_html = f"""<div id="masthead"><h1>The Daily</h1>{MENU}</div>
        <div class="cookie-notice"><p>We use cookies on this site.</p><button>Fine</button></div>
        <div class="post-content"><h1>{lines[0]}</h1><p>{lines[1]}</p>
        <div class="advert">Buy this now.</div><p>{lines[2]}</p><p>{lines[3]}</p></div>
        <div id="comments"><h3>Two comments</h3><p>{lines[4]}</p><p>I agree with it.</p></div>
        <aside><p>{lines[4]}</p></aside><form><label>Your name</label></form><footer>Bye</footer>"""
    generic_html = f"<div>{MENU}</div><div>{''.join(f'<p>{line}</p>' for line in lines[1:])}</div>{MENU}"
    long_article = [make_text(n, 12) for n in range(3000)]
    cases = [
        (semantic_html, lines[:4]),
        (generic_html, lines[1:]),
        (plain_page(long_article), long_article),
    ]
    cases += [(None, []), ("", [])]
    cases += [(f"<nav>{MENU}</nav>", []), cases[0]]

    actual = extract_main_text(
        make_pages_df(spark, [page for page, _ in cases]), labeller
    ).collect()
    assert [row.text for row in actual] == ["\n".join(article) for _, article in cases]
    assert actual[0].asDict().keys() == {"page_id", "html", "row", "text"}


def test_generalizes_to_held_out_layouts(labeller):
    texts = [make_text(n, 3 + n % 70) for n in range(5000, 5200)]
    pages, articles = zip(
        *(generate_random_page(texts, seed) for seed in range(10_000, 10_300))
    )
    assert sum(
        map(list.__eq__, extract_lines(labeller, pages), articles)
    ) >= 0.95 * len(pages)


def extract_lines(labeller, html_pages):
    pages = list(map(parse_page, html_pages))
    labelled_pages = zip(pages, labeller.labels(pages))
    return [joined(page.blocks, labels).splitlines() for page, labels in labelled_pages]


@pytest.mark.parametrize("name", hard_pages.PAGES)
def test_extracts_article_from_adversarial_layouts(labeller, name):
    page = hard_pages.PAGES[name]
    assert extract_lines(labeller, [page]) == [hard_pages.ARTICLE]
    assert marked_article(parse_page(page)) in (None, "\n".join(hard_pages.ARTICLE))


def test_trains_on_middle_blocks_of_long_pages():
    boilerplate = "<p>left out</p>" * 100
    page = parse_page(f"{boilerplate}<blockquote>kept</blockquote>{boilerplate}")
    labels = [block.text == "kept" for block in page.blocks]
    assert (
        train_labeller([page] * 3, [labels] * 3, steps=80).labels([page])[0].tolist()
        == labels
    )


def test_trains_on_crawl_without_article_markup(spark):
    crawl = [f"<div>{MENU}</div><p>{make_text(n, 5 + n)}</p>" for n in range(60)]
    labeller = fit_labeller(
        self_labelled_pages(make_pages_df(spark, crawl), layouts=600), steps=150
    )
    lines = [make_text(1, 6), make_text(2, 200_000)]
    assert extract_lines(labeller, [plain_page(lines)]) == [lines]
