import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlake.llm.huffman import IDS_PER_BLOCK, HuffmanCode, code_lengths
from barlake.llm.queries import get_default_tokenizer_path
from barlake.llm.token_store import read_token_store, write_token_store
from barlake.llm.tokenizing import BatchTokenizer
from tests.llm.corpus import documents, make_edge_case_rows, make_text


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    candidates = itertools.product(range(1, max_length + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, c) for c in candidates if sum(2.0**-bits for bits in c) <= 1
    )
    lengths = code_lengths(np.array(counts), max_length)
    assert (
        lengths.max() <= max_length and np.dot(counts, lengths.astype(int)) == min_cost
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2]))
    assert code.encode(np.array([1, 4, 0, 3]))[0] == bytes([0b0_10_110_11, 0b1_0000000])
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([2]))
    with pytest.raises(ValueError, match="cannot code"):
        code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize("counts", [[0, 9], 2 ** np.arange(40)])
def test_blocks_decode_independently(counts):
    code = HuffmanCode(code_lengths(np.array(counts), 24))
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 3 * IDS_PER_BLOCK + 5)
    bits, checkpoints = code.encode(ids)
    assert code.decode(bits, checkpoints, len(ids)).tolist() == ids.tolist()
    third_block = code.decode(bits, checkpoints[2:3], IDS_PER_BLOCK)
    assert third_block.tolist() == ids[2 * IDS_PER_BLOCK : 3 * IDS_PER_BLOCK].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_tokenizer_matches_reference_tokenizer(name):
    definition = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
    batch_tokenizer = BatchTokenizer(definition)
    reference = Tokenizer.from_str(definition)
    edge_cases = [
        *" \n\x01.,'<|́ ÉßΣİ",
        "'s",
        "The",
        "cat",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    strategy = st.lists(st.sampled_from(edge_cases) | st.characters(codec="utf-8")).map(
        "".join
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(strategy, min_size=1))
    def assert_ids_match(texts):
        ids, offsets = batch_tokenizer(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_token_store_round_trips_documents_in_order(spark, folder):
    rows = [
        (3 * n % 61 - 9, make_text(n, 7 * n)) for n in range(60)
    ] + make_edge_case_rows()
    write_token_store(
        documents(spark, rows), folder("store"), get_default_tokenizer_path(), end_id=2
    )
    actual = read_token_store(spark, folder("store")).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    texts = [text or "" for _, text in rows]
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.n_tokens for row in actual] == list(map(len, expected))
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(map(len, expected)),
    ][:-1]
    nbytes = (
        spark.read.parquet(folder("store/segments"))
        .selectExpr("sum(length(bits))")
        .first()[0]
    )
    assert nbytes < 1.2 * sum(map(len, expected))
