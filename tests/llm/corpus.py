"""Small synthetic corpora for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "length",
    "number",
    "score",
    "Kept",
    "spans",
    "seed",
    "topic",
    "a.b",
)


def prose(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words, mixing a few common stop words with many rare words."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ter",
        "un",
        "sé",
        "dor",
        "pha",
        "ix",
        "bro",
        "we",
        "ng",
    )

    def make_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choice(["the", "of", "a"]) if rng.random() < 0.3 else rare_word

    return [make_word() + rng.choice([""] * 8 + [",", "."]) for _ in range(n_words)]


def make_text(seed: int, n_words: int) -> str:
    return " ".join(prose(seed, n_words))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, very long and Unicode texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "One",
        make_text(77, 60_000),
        "x" * 70_000,
        "😀 İ é \x00 中文",
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[3], (None, "no id at all here")]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a `doc_id`, `text` DataFrame, with optional columns to test for name collisions."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return docs.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if add_conflicting_columns
        ),
    )
