"""Extract the article from web pages, removing menus, adverts, comments and other boilerplate.

A recurrent network classifies each block of text. It is trained on the driver from a bounded
sample of pages, and the executors apply it to whole pages without any shuffle.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barlake.llm.frames import (
    nest_rows,
    apply_arrow_udf,
    materialize_table,
    unnest_rows,
    uniform_sample,
    sanitize_text,
)
from barlake.llm.html_blocks import Block, joined, parse_page
from barlake.llm.html_examples import marked_article, generate_random_page
from barlake.llm.html_labeller import BlockLabeller, train_labeller
from barlake.llm.words import iter_chunks

SAMPLED_PAGES = 500
RANDOM_LAYOUTS = 4500
MAX_EXAMPLES = SAMPLED_PAGES + RANDOM_LAYOUTS
TRAINING_STEPS = 600

_FILLER_LENGTH = 600


def self_labelled_pages(
    pages: DataFrame, sample_size: int = SAMPLED_PAGES, layouts: int = RANDOM_LAYOUTS
) -> DataFrame:
    """Build training examples (`html` and its article `text`) from an unlabelled crawl.

    Samples `sample_size` pages, keeps those whose markup identifies the article, and adds
    `layouts` synthetic pages filled with text from the sample.
    """
    sample = uniform_sample(pages.select(sanitize_text("html")), sample_size, "html")
    examples = sample.coalesce(1).mapInArrow(
        partial(_generate_examples, layouts), "html string, text string"
    )
    return materialize_table(examples, "labelled-pages")


def fit_labeller(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, steps: int = TRAINING_STEPS
) -> BlockLabeller:
    """Collect at most `max_examples` rows of `html` and `text` to the driver and train on them.

    `text` is the page's article with one block per line, or null if the page has no article.
    """
    pairs = examples.select(sanitize_text("html"), sanitize_text("text"))
    sample = uniform_sample(pairs, max_examples, "html", "text").collect()
    pages = [parse_page(row.html) for row in sample]
    labels = [_align_labels(page.blocks, row.text) for page, row in zip(pages, sample)]
    return train_labeller(pages, labels, steps)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a `text` column with the article blocks extracted from `html`, in order, one per line.

    Character references are decoded, and whitespace inside a block is collapsed to a single space.
    A null or empty page, or one without an article, yields an empty string.
    """
    text = apply_arrow_udf(
        partial(_extract_batch_texts, labeller), "string", sanitize_text("html")
    )
    return unnest_rows(nest_rows(pages, text=text), text=col("text"))


def _align_labels(blocks: list[Block], text: str) -> list[bool]:
    """Label blocks by matching each article line, in order, to a subset of one page line's blocks."""
    pending_lines = [
        "".join(line.split()) for line in reversed(text.split("\n")) if line.strip()
    ]
    line_starts = [index for index, block in enumerate(blocks) if block.joint == "\n"]
    labels = []
    for start, stop in itertools.pairwise([*line_starts, len(blocks)]):
        target = "".join(pending_lines[-1:])
        offset = 0
        line_labels = []
        for block_text in (block.text.replace(" ", "") for block in blocks[start:stop]):
            line_labels.append(target.startswith(block_text, offset))
            offset += len(block_text) * line_labels[-1]
        labels += (
            line_labels
            if 0 < offset == len(target) and pending_lines.pop()
            else [False] * len(line_labels)
        )
    return labels


def _generate_examples(
    layouts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sources = [source for batch in batches for source in batch["html"].to_pylist()]
    pages = list(map(parse_page, sources))
    examples = [
        pair for pair in zip(sources, map(marked_article, pages)) if pair[1] is not None
    ]
    prose = (
        block.text
        for page in pages
        for block in page.blocks
        if block.linked_share < 0.5
    )
    if fillers := [text[:_FILLER_LENGTH].rstrip() for text in prose]:
        synthetic_pages = (
            generate_random_page(fillers, seed) for seed in range(layouts)
        )
        examples += ((source, "\n".join(lines)) for source, lines in synthetic_pages)
    columns = [source for source, _ in examples], [text for _, text in examples]
    yield pa.record_batch(
        [pa.array(column, pa.string()) for column in columns], ["html", "text"]
    )


def _extract_batch_texts(labeller: BlockLabeller, sources: pa.Array) -> pa.Array:
    texts = []
    for chunk in iter_chunks(sources, 4 << 20):
        pages = list(map(parse_page, sources[chunk].to_pylist()))
        texts += (
            joined(page.blocks, mask)
            for page, mask in zip(pages, labeller.labels(pages))
        )
    return pa.array(texts, pa.string())
