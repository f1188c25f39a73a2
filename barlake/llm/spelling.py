"""Map rare spellings in a corpus to frequent canonical forms at edit distance one.

Words are compared pairwise in tiles of two blocks; see `edit_tiles`. Blocking limits comparisons to
blocks that can contain a match. An edit falls within one window of the shorter word and leaves the
prefix and suffix unchanged, so each window and its prefix and suffix form a blocking key. Oversized
buckets have their window split again, down to one code point, and any that remain too large are
hash-partitioned into blocks. Every pair is found in exactly one tile, and nothing is capped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from barlake.functions.names import ascii_lower
from barlake.llm.edit_tiles import PAIR_SCHEMA, single_edits
from barlake.llm.frames import (
    select_id_and_text,
    materialize_table,
    materialize_with_total,
    sanitize_text,
    write_table,
)
from barlake.operators.conform import union_all
from barlake.operators.graphs import resolve_chains
from barlake.operators.joins import skew_join
from barlake.storage.scratch import new_scratch_path, scratch_scope

LETTERS = "A-Za-zÀ-ÿ"
BLOCK_SIZE = 512

_NUM_SUBWINDOWS = 3
_WINDOW_COLUMNS = ["shorter", "start", "stop"]
_BLOCKING_KEY = [*_WINDOW_COLUMNS, "surroundings"]

# A word counts towards the block size once per this many code points, so that long words fit too.
_TYPICAL_LENGTH = 1024


@dataclass(frozen=True)
class VariantRules:
    """Thresholds for matching spelling variants.

    A word needs at least `min_length` code points and `min_count` occurrences to be included. Its
    canonical form must be at least `dominance` times as frequent as the word itself.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError("expected a positive length and a dominance above 1")


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return a `doc_id` and `word` row for each maximal run of letters, lowercasing only A-Z.

    `letters` is the body of a regex character class. Null texts and runs shorter than `min_length`
    produce no rows.
    """
    matches = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    exploded = select_id_and_text(docs).select("doc_id", explode(matches).alias("run"))
    # Most matches have no uppercase letters, and checking is much cheaper than translating.
    word = when(col("run").rlike("[A-Z]"), ascii_lower(col("run"))).otherwise(
        col("run")
    )
    return exploded.select("doc_id", word.alias("word"))


def spelling_variants(
    words: DataFrame, rules: VariantRules = VariantRules(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Map each word to its canonical form, given one row per occurrence of a `word`.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`. `n` is the word's frequency, and
    `n_near` counts its neighbours: words that differ by one inserted, deleted or substituted code
    point. `form` is the most frequent neighbour, with ties broken by code point order, if it meets
    the dominance threshold; otherwise `form` and its frequency `form_n` are null. `root` is the end
    of the chain of forms, or the word itself if it has no form. Null words are dropped, and
    duplicate rows count as separate occurrences.
    """
    output_path = new_scratch_path(words.sparkSession, "spelling-variants")
    with scratch_scope():
        counts = (
            words.select(sanitize_text("word"))
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        # A single predicate is not pushed below the aggregation, so it runs once per distinct word.
        is_eligible = when(
            col("n") >= rules.min_count, F.length("word") >= rules.min_length
        )
        vocabulary = materialize_table(
            counts.filter(is_eligible.eqNullSafe(True)), "vocabulary"
        )
        pairs = find_one_edit_pairs(vocabulary, block_size)
        forms = materialize_table(
            _with_canonical_forms(vocabulary, pairs, rules.dominance), "forms"
        )
        chains = resolve_chains(forms.select("word", "form").toDF("node", "successor"))
        resolved = forms.join(
            chains.select("node", "last").toDF("word", "root"), "word"
        )
        return write_table(
            resolved.select("word", "form", "root", "n", "n_near", "form_n"),
            output_path,
        )


def find_one_edit_pairs(
    vocabulary: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each pair of words at edit distance one exactly once.

    The input has `word` and `n`, and its words must be distinct and non-empty. The output has
    `word`, `n`, `other` and `other_n`. A word has at most about 2 * length * alphabet size
    neighbours, so the output is linear in the vocabulary size.
    """
    keyed = _assign_blocking_keys(vocabulary.select("word", "n"), block_size)
    block = pmod(xxhash64("word"), "blocks")
    replicated = keyed.select(
        "*", explode(sequence(lit(0), col("blocks") - 1)).alias("partner")
    )
    replicated = replicated.withColumns(
        {
            "block": block,
            "low": least(block, "partner"),
            "high": greatest(block, "partner"),
        }
    )

    def collect_words(condition: Column) -> Column:
        return collect_list(when(condition, struct("word", "n")))

    is_left = col("block") == col("low")
    is_diagonal = col("low") == col("high")
    tiles = (
        replicated.repartition(*_BLOCKING_KEY, "low", "high")
        .groupBy(*_BLOCKING_KEY, "low", "high")
        .agg(
            collect_words(is_left).alias("left"), collect_words(~is_left).alias("right")
        )
    )
    right = when(is_diagonal, col("left")).otherwise(col("right"))
    tiles = tiles.select(
        *_WINDOW_COLUMNS, is_diagonal.alias("mirrored"), "left", right.alias("right")
    )
    non_empty_tiles = tiles.filter((size("left") > 0) & (size("right") > 0))
    return non_empty_tiles.mapInArrow(single_edits, PAIR_SCHEMA)


def _assign_blocking_keys(vocabulary: DataFrame, block_size: int) -> DataFrame:
    """Return a row per word and bucket where it may match, with the bucket's number of `blocks`."""
    length = F.length("word")
    # A word is either the shorter one of a pair, or the one with an inserted code point.
    entries = vocabulary.withColumn("shorter", explode(array(length, length - 1)))
    entries = entries.withColumns({"start": lit(0), "stop": col("shorter")})
    needs_split = (col("blocks") > 1) & (col("stop") - col("start") > 1)
    finalized = []
    while True:
        entries = _split_windows(entries)
        bucket_stats = entries.groupBy(*_BLOCKING_KEY).agg(
            count("*").alias("words"),
            bool_or(length == col("shorter")).alias("has_shorter"),
            ceil(F.sum(ceil(length / _TYPICAL_LENGTH)) / block_size).alias("blocks"),
        )
        candidates = bucket_stats.filter((col("words") > 1) & col("has_shorter"))
        buckets = materialize_table(
            candidates.select(*_BLOCKING_KEY, "blocks"), "files"
        )
        joined = skew_join(entries, buckets, _BLOCKING_KEY, spread_by=["word"])
        entries, num_pending = materialize_with_total(joined, "entries", needs_split)
        finalized.append(entries.filter(~needs_split))
        if not num_pending:
            return union_all(finalized)
        entries = entries.filter(needs_split)


def _split_windows(entries: DataFrame) -> DataFrame:
    """Split each window into thirds and hash the prefix and suffix around each subwindow.

    Hash collisions only add comparisons and do not affect the result.
    """

    def get_boundary(index: Column) -> Column:
        return col("start") + floor(
            (col("stop") - col("start")) * index / _NUM_SUBWINDOWS
        )

    subwindows = entries.withColumn("third", explode(lit(list(range(_NUM_SUBWINDOWS)))))
    start = get_boundary(col("third")).cast("int")
    stop = get_boundary(col("third") + 1).cast("int")
    prefix = left("word", start)
    suffix = F.right("word", col("shorter") - stop)
    subwindow_cols = [start, stop, xxhash64(prefix, suffix)]
    non_empty = subwindows.filter(start < stop).select(
        "word", "n", "shorter", *subwindow_cols
    )
    return non_empty.toDF("word", "n", *_BLOCKING_KEY)


def _with_canonical_forms(
    vocabulary: DataFrame, pairs: DataFrame, dominance: int
) -> DataFrame:
    def build_edge(word_col: str, neighbour_col: str, count_col: str) -> Column:
        rank = struct(
            (-col(count_col)).alias("rarity"), col(neighbour_col).alias("word")
        )
        return struct(col(word_col).alias("word"), rank.alias("rank"))

    edges = array(
        build_edge("word", "other", "other_n"), build_edge("other", "word", "n")
    )
    neighbours = (
        pairs.select(inline(edges))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("rank").alias("best"))
    )
    best_n = -col("best.rarity")
    is_dominant = best_n >= dominance * col("n")
    return vocabulary.join(neighbours, "word", "left").select(
        "word",
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_dominant, col("best.word")).alias("form"),
        when(is_dominant, best_n).alias("form_n"),
    )
