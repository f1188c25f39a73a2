"""Build tag path features from each element's position relative to the page's headline.

A name means different things on an ancestor of the headline and on other elements: a wrapper with
the class has-sidebar is not a sidebar. Features are therefore prefixed with the element's role,
and the model learns their weights.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from barlake.llm.html_blocks import Element, Page

ARTICLE_TAGS = ("article", "main")

# A heading followed by less unlinked text than this in its own container may be the site's title.
_MIN_PROSE_LENGTH = 80


class SpanFeature(NamedTuple):
    """A feature that applies to the blocks from `first` (inclusive) to `stop` (exclusive)."""

    name: str
    first: int
    stop: int


def find_headline(page: Page) -> Element | None:
    """Return the most likely headline `h1`, falling back to the article element with most prose."""
    prose_offsets = [
        0,
        *accumulate(len(b.text) * (1 - b.linked_share) for b in page.blocks),
    ]
    best = None
    best_rank = ()
    container_stops = [len(page.blocks)]
    article_stop = 0
    next_h1_starts = iter(
        [*(e.first for e in page.elements if e.name == "h1"), len(page.blocks)][1:]
    )
    for element in page.elements:
        while container_stops[-1] <= element.first:
            container_stops.pop()
        rank = ()
        if element.name == "h1":
            prose_length = (
                prose_offsets[min(container_stops[-1], next(next_h1_starts))]
                - prose_offsets[element.stop]
            )
            headline_signals = (
                element.first < article_stop,
                prose_length >= _MIN_PROSE_LENGTH,
            )
            rank = (*headline_signals, False, prose_length)
        elif element.stop - element.first > 1:
            container_stops.append(element.stop)
        if element.name in ARTICLE_TAGS:
            article_stop = max(article_stop, element.stop)
            rank = (
                False,
                False,
                True,
                prose_offsets[element.stop] - prose_offsets[element.first],
            )
        if rank > best_rank:
            best, best_rank = element, rank
    return best


def enclosing_elements(page: Page, headline: Element) -> list[Element]:
    """Return the elements that fully contain the headline, outermost first."""
    return [
        e
        for e in page.elements
        if e.first <= headline.first and headline.stop <= e.stop
    ]


def path_features(page: Page) -> Iterator[SpanFeature]:
    """Yield each path's tags and class words, prefixed by role, deduplicating nested repeats."""
    n_blocks = len(page.blocks)
    headline = find_headline(page)
    ancestors = enclosing_elements(page, headline) if headline else []
    if headline:
        yield SpanFeature(f"from {headline.name} on", headline.first, n_blocks)
        tags = sorted(
            {headline.name, *(e.name for e in ancestors if e.name in ARTICLE_TAGS)}
        )
        yield SpanFeature(f"headed by {tags}", 0, n_blocks)
        spans = [(e.first, e.stop) for e in reversed(ancestors) if e.stop - e.first > 1]
        containers = dict.fromkeys([*spans, (0, n_blocks)])
        yield from (
            SpanFeature(level, *span)
            for level, span in zip(("own box", "next box"), containers)
        )
    ancestor_ids = set(map(id, ancestors))
    feature_stops = {}
    for element in page.elements:
        role = (
            "inline"
            if element.is_inline
            else headline.name if id(element) in ancestor_ids else ""
        )
        for name in (element.name, *element.marks):
            if feature_stops.get(feature := f"{role}:{name}", 0) <= element.first:
                feature_stops[feature] = element.stop
                yield SpanFeature(feature, element.first, element.stop)
