"""Handwritten synthetic HTML pages with adversarial layouts, and their expected article text."""

from string import ascii_lowercase

TITLE = "The harbour opens again"
FIRST = "After three winters of repairs the old harbour took in its first ferry on Monday morning."
SECOND = "The town council expects twice as many visitors by the end of the summer, and more trade."
READER_COMMENT = "I was there as a child and I am glad to read that the boats are finally coming back."
ARTICLE = [TITLE, FIRST, SECOND]

MENU = "<ul>" + "".join(f'<li><a href="/{n}">Part {n}</a>' for n in range(5)) + "</ul>"
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY = f"<article>{BODY}</article>"
SIDEBAR = f"<aside><p>{READER_COMMENT}</p></aside>"
MANY_NAMES = " ".join(
    f"x{first}{second}" for first in ascii_lowercase for second in ascii_lowercase[:12]
)


def page(content: str) -> str:
    return f"<body><nav>{MENU}</nav>{content}<footer>&copy; Nobody</footer></body>"


def make_page_with_inline_markup(markup: str) -> str:
    return page(STORY.replace("of repairs ", f"of repairs {markup} "))


PAGES = {
    "layout with sidebar": page(
        f'<div class="layout has-sidebar">{STORY}{SIDEBAR}</div>'
    ),
    "content and sidebar": page(
        f'<div class="content-sidebar-wrap">{STORY}{SIDEBAR}</div>'
    ),
    "form around all": f'<body><form id="aspnetForm">{page(STORY)}</form></body>',
    "article with comments": page(
        f'<article class="post has-comments">{BODY}</article>'
    ),
    "300 names": page(f'<div class="{MANY_NAMES}">{STORY}{SIDEBAR}</div>'),
    "foreign thread": page(
        f'{STORY}<div id="talkback_thread"><p>{READER_COMMENT}</p></div>'
    ),
    "German comments": page(
        f'{STORY}<div class="kommentare"><p>{READER_COMMENT}</p><p>Gut.</p></div>'
    ),
    "unknown notice": page(
        f'<div class="gdpr"><p>We value your privacy a lot.</p></div>{STORY}'
    ),
    "unnamed comments": page(
        f"{STORY}<div><h3>Two replies</h3><p>{READER_COMMENT}</p><p>Yes.</p></div>"
    ),
    "inline ad": make_page_with_inline_markup('<ins class="ad">Buy boats now</ins>'),
    "inline advert": make_page_with_inline_markup(
        '<span class="advert">Cheap <span>ferry</span> trips</span>'
    ),
    "hidden inline": make_page_with_inline_markup("<span hidden>tracking words</span>"),
    "styled words": page(
        STORY.replace("ferry", '<a id="wiki">fer</a><span class="hl">ry</span>')
    ),
    "comments as articles": page(
        f'<main>{STORY}<section id="comments"><article class="comment"><div class="content">'
        f"<p>{READER_COMMENT}</p></div></article></section></main>"
    ),
    "table layout": f"<table><tr><td>{MENU}</td><td>{BODY}</td></tr></table>",
    "long menus": f"<div>{MENU * 20}</div><div>{BODY}</div><div>{MENU * 20}</div>",
    "deep wrappers": page(
        f"{'<div><section>' * 200}{STORY}{SIDEBAR}{'</section></div>' * 200}"
    ),
    "site title first": f"<header><h1>The Daily</h1>{MENU}</header>{STORY}{SIDEBAR}",
    "teasers beside it": page(
        f"<aside><article><h2>Also</h2><p>{READER_COMMENT}</article></aside>{STORY}"
    ),
    "no markup": BODY,
}
