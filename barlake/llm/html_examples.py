"""Generate labelled training pages for the block labeller from unlabelled pages.

Pages with explicit article markup provide their own labels. Their text is also placed in random
layouts with informative, unknown and misleading names, so the model generalizes to pages with less
semantic markup.
"""

import html
import random

from barlake.llm.html_blocks import Element, Page, joined
from barlake.llm.html_outline import ARTICLE_TAGS, enclosing_elements, find_headline

# Tags and class name tokens that commonly identify the article and the surrounding boilerplate.
_ARTICLE_WORDS = (
    "article",
    "body",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
)
_BOILERPLATE_TAGS = (
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "label",
    "menu",
    "nav",
    "select",
)
_BOILERPLATE_WORDS = {
    "links": "breadcrumb breadcrumbs menu nav navbar navigation pagination related share social "
    "tags",
    "prose": "comment comments discussion replies reply responses sidebar side widget "
    "complementary",
    "note": "ad ads advert advertisement alert banner consent contentinfo cookie cookies foot "
    "footer hidden login masthead modal newsletter notice popup promo search sponsor sponsored "
    "subscribe",
}
_INLINE_BOILERPLATE_WORDS = (
    "ad",
    "ads",
    "advert",
    "advertisement",
    "hidden",
    "promo",
    "sponsored",
)
_HEADER_WORDS = ("header", "head", "top")
_NEUTRAL_WORDS = (
    "container",
    "wrapper",
    "page",
    "row",
    "col",
    "inner",
    "box",
    "layout",
    "site",
)

_BOILERPLATE_SELECTORS = frozenset(
    [
        *_BOILERPLATE_TAGS,
        *(
            f".{word}"
            for words in _BOILERPLATE_WORDS.values()
            for word in words.split()
        ),
    ]
)


def marked_article(page: Page) -> str | None:
    """Return the article text identified by the page's markup, or None if it is inconclusive.

    Only boilerplate inside the article is removed. Boilerplate names on the article element or its
    ancestors describe the layout and are ignored.
    """
    headline = find_headline(page)
    ancestors = enclosing_elements(page, headline) if headline else []
    candidates = [element for element in ancestors if element.name in ARTICLE_TAGS]
    if not candidates or headline.name != "h1" and any(map(_is_boilerplate, ancestors)):
        return None
    article = candidates[-1]
    ancestor_ids = set(map(id, ancestors))
    removed_until = 0
    keep_mask = [
        article.first <= block_idx < article.stop
        for block_idx in range(len(page.blocks))
    ]
    for element in page.elements:
        if (
            element.first >= removed_until
            and id(element) not in ancestor_ids
            and _is_boilerplate(element)
        ):
            keep_mask[element.first : element.stop] = [False] * (
                element.stop - element.first
            )
            removed_until = element.stop
    return joined(page.blocks, keep_mask)


def _is_boilerplate(element: Element) -> bool:
    return (
        element.name in _BOILERPLATE_SELECTORS
        or not _BOILERPLATE_SELECTORS.isdisjoint(element.marks)
    )


def generate_random_page(texts: list[str], seed: int) -> tuple[str, list[str]]:
    """Fill a random layout from `texts` and return the page's HTML and its article blocks."""
    generator = _LayoutGenerator(texts, random.Random(seed))
    return generator.page(), generator.article_blocks


class _LayoutGenerator:
    def __init__(self, texts: list[str], draw: random.Random):
        self._texts, self._draw = texts, draw
        self.article_blocks: list[str] = []
        # Without semantic names, sections can only be distinguished by links, length and order.
        self._named = draw.random() < 0.85
        self._has_headline = False

    def page(self) -> str:
        rng = self._draw
        content = self._article() if rng.random() < 0.95 or not self._named else ""
        # When the article is explicitly marked, boilerplate does not need a recognizable name.
        unknown_prob = 0.4 if self._named and content else 0
        above = [
            self._clutter(rng.random() < unknown_prob) for _ in range(rng.randrange(4))
        ]
        if self._named and rng.random() < 0.5:
            title = self._tag(rng.choice(["h1", "div", "p"]), self._words(5))
            above.insert(0, self._box("header", _HEADER_WORDS, title + self._links()))
        below = [
            self._clutter(rng.random() < unknown_prob) for _ in range(rng.randrange(4))
        ]
        if self._named and rng.random() < 0.3:
            content = self._box("main", ["main", "content"], content + self._clutter())
        wrap = self._framed if self._has_headline else self._wrapped
        return wrap("".join([*above, wrap(content + "".join(below[:1])), *below[1:]]))

    def _article(self) -> str:
        rng = self._draw
        title_tag = rng.choice(["h1"] * 6 + ["h2", None])
        header = self._own(title_tag, self._words(12)) if title_tag else ""
        if title_tag and rng.random() < 0.2:
            lead = self._own("p", rng.choice(self._texts)) if rng.random() < 0.6 else ""
            header = self._box("header", _HEADER_WORDS, header + lead)
        parts = []
        for index in range(rng.choice([1, 2, 4, 8, 16, 30])):
            other_tags = ["h2", "h3", "blockquote", "pre", "div", "ul", "ol", "tr"]
            tag = rng.choice(["p"] * 12 + other_tags)
            if index and tag in ("ul", "ol", "tr"):
                item_tag = "td" if tag == "tr" else "li"
                items = (self._own(item_tag, self._words(12)) for _ in range(3))
                list_html = self._tag(tag, "".join(items))
                parts.append(
                    self._tag("table", list_html) if tag == "tr" else list_html
                )
            elif index and tag in ("h2", "h3"):
                parts.append(self._own(tag, self._words(8)))
            else:
                parts.append(self._own(tag if index else "p", rng.choice(self._texts)))
            if self._named and rng.random() < 0.08:
                parts.append(self._clutter())
        use_tag = rng.random() < 0.5
        self._has_headline = title_tag == "h1" or self._named and use_tag
        body = self._wrapped(header + self._wrapped("".join(parts)))
        if not self._named and rng.random() < 0.3:
            return body
        extra_classes = (
            self._misleading() if self._has_headline and rng.random() < 0.2 else ""
        )
        return self._box("article", _ARTICLE_WORDS, body, use_tag, extra_classes)

    def _clutter(self, use_unknown_name: bool = False) -> str:
        rng = self._draw
        category = rng.choice(list(_BOILERPLATE_WORDS) if self._named else ["links"])
        if category == "links":
            tag, inner_html = "nav", self._links()
        elif category == "prose":
            paragraphs = (
                self._tag("p", html.escape(rng.choice(self._texts))) for _ in range(4)
            )
            wrapper_tag = rng.choice(
                ["div", "li", "div" if use_unknown_name else "article"]
            )
            class_name = (
                rng.choice(_ARTICLE_WORDS)
                if rng.random() < 0.2 and not use_unknown_name
                else ""
            )
            entries = [
                rng.choice([paragraph, self._tag(wrapper_tag, paragraph, class_name)])
                for paragraph in paragraphs
            ]
            heading = self._tag(
                rng.choice(["h2", "h3"]), self._words(3)
            ) * rng.randrange(2)
            tag = "aside"
            inner_html = heading + "".join(entries[rng.randrange(4) :])
        else:
            text = html.escape(rng.choice([self._words(20), rng.choice(self._texts)]))
            tag = rng.choice(["footer", *_BOILERPLATE_TAGS])
            inner_html = rng.choice([text, self._tag("p", text)])
        if use_unknown_name:
            return self._tag(rng.choice(["div", "section"]), inner_html, self._noise())
        class_names = _BOILERPLATE_WORDS[category].split()
        return self._box(
            tag, class_names, self._wrapped(inner_html), rng.random() < 0.25
        )

    def _links(self) -> str:
        count = self._draw.randint(1, self._draw.choice([7] * 30 + [50]))
        class_name = self._noise()
        links = [
            self._tag("a", html.escape(self._words(3)), class_name)
            for _ in range(count)
        ]
        list_html = self._tag("ul", "".join(self._tag("li", link) for link in links))
        return self._draw.choice([list_html, list_html, " | ".join(links)])

    def _own(self, tag: str, text: str) -> str:
        self.article_blocks.append(text)
        rng = self._draw
        words = html.escape(text).split(" ")
        position = rng.randrange(len(words))
        inline_tag = rng.choice(["a", "ins", "span", "span", "em"])
        if len(text) > 40 and rng.random() < 0.25:
            words[position] = self._tag(inline_tag, words[position], self._noise())
        elif self._named and tag == "p" and rng.random() < 0.12:
            ad_text = html.escape(self._words(6))
            words.insert(
                position + 1,
                self._tag(inline_tag, ad_text, rng.choice(_INLINE_BOILERPLATE_WORDS)),
            )
        return self._tag(tag, " ".join(words))

    def _framed(self, inner_html: str) -> str:
        """Wrap the article and its siblings, sometimes in an element that looks like boilerplate."""
        roll = self._draw.random()
        if roll < 0.05:
            return self._tag("form", inner_html, self._noise())
        return (
            self._tag("div", inner_html, self._misleading())
            if roll < 0.2
            else self._wrapped(inner_html)
        )

    def _misleading(self) -> str:
        rng = self._draw
        boilerplate_class = rng.choice(
            rng.choice(list(_BOILERPLATE_WORDS.values())).split()
        )
        return f"{self._noise()} {boilerplate_class} {self._noise()}"

    def _box(
        self,
        tag: str,
        class_names,
        inner_html: str,
        use_tag: bool | None = None,
        extra_classes: str = "",
    ) -> str:
        """Wrap a section using a semantic tag or class, or a generic div on non-semantic pages."""
        rng = self._draw
        if not self._named:
            return self._tag("div", inner_html, self._noise())
        if rng.random() < 0.5 if use_tag is None else use_tag:
            return self._tag(tag, inner_html, extra_classes or self._noise())
        neutral_tag = rng.choice(["div", "section"])
        return self._tag(
            neutral_tag,
            inner_html,
            f"{rng.choice(class_names)} {extra_classes or self._noise()}",
        )

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._tag("div", inner_html, self._noise())
            if self._draw.random() < 0.3
            else inner_html
        )

    def _noise(self) -> str:
        random_class = "".join(self._draw.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        return self._draw.choice(
            ["", "", random_class, self._draw.choice(_NEUTRAL_WORDS)]
        )

    def _words(self, max_words: int) -> str:
        return " ".join(
            self._draw.choice(self._texts).split()[: self._draw.randint(1, max_words)]
        )

    @staticmethod
    def _tag(name: str, inner_html: str, classes: str = "") -> str:
        return f'<{name} class="{classes}">{inner_html}</{name}>'
