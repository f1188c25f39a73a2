"""Encode batches of texts as token ids, using a tokenizer file from the `tokenizers` library."""

import itertools
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barlake.llm.words import lengths_to_offsets, iter_chunks

# Used to check that word-by-word encoding gives the same ids as encoding the whole text.
_PROBE_TEXT = " It's  a\ttest, isn't it?\n\nNew York\r\n12 345\v-\f\u0301 Café... Σ (THE end)!! Stop. "

# The letters allowed in a plain word, which may have trailing ASCII punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# A sentinel that rarely occurs in text, inserted between words to mark where each word's ids end.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 256


class BatchTokenizer:
    """Batch equivalent of `Tokenizer.encode` without special tokens, truncation or padding.

    If the tokenizer ignores case and whitespace and splits off punctuation, each distinct
    word in a batch is encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Disable parallelism by default because a Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        expected_ids, self._divider = self._encode([_PROBE_TEXT, _SEPARATOR])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            len(self._divider) == 1
            and all(
                re.fullmatch(r"<\S*[A-Za-z]\S*>", token.content)
                for token in added_tokens
            )
            and expected_ids
            == self._encode_by_word(pa.array([_PROBE_TEXT]))[0].tolist()
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            return self._encode_by_word(texts)
        parts = [
            _flatten_ids(self._encode(texts[chunk].to_pylist()))
            for chunk in iter_chunks(texts)
        ]
        ids, counts = map(np.concatenate, zip(*parts))
        return ids, lengths_to_offsets(counts)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        stems = pc.ascii_rtrim(words.dictionary, string.punctuation)
        is_plain = pc.match_substring_regex(stems, f"^[{_LETTERS}]+$")
        stems = pc.if_else(is_plain, pc.ascii_lower(stems), words.dictionary)
        punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(words.dictionary, _LETTERS), ""
        )
        pieces = pa.concat_arrays([stems, punctuation]).dictionary_encode()

        interleaved_indices = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        ids_by_piece = self._spell(pieces.dictionary).take(interleaved_indices)
        ids_by_word = pa.LargeListArray.from_arrays(
            ids_by_piece.offsets[::2], ids_by_piece.values
        )
        encoded = ids_by_word.take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _spell(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. Pieces of only a-z skip normalization and go straight to the model."""
        is_normalized = pc.match_substring_regex(pieces, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        normalized = pieces.filter(is_normalized).to_pylist()
        raw = pieces.filter(~is_normalized)
        tokenize = self._tokenizer.model.tokenize
        parts = [
            _flatten_ids([[token.id for token in tokenize(piece)] for piece in batch])
            for batch in _batch_words(normalized)
        ]
        parts += map(self._encode_words, _batch_words(raw.to_pylist()))
        ids, counts = map(np.concatenate, zip(*parts))
        indices = (
            np.where(
                is_normalized,
                np.cumsum(is_normalized),
                len(normalized) + np.cumsum(~is_normalized),
            )
            - 1
        )
        return pa.LargeListArray.from_arrays(lengths_to_offsets(counts), ids).take(
            indices
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited string, which is much cheaper than one call per word."""
        ids, _ = _flatten_ids(self._encode([f" {_SEPARATOR} ".join([*words, ""])]))
        separator_positions = np.flatnonzero(ids == self._divider[0])
        if len(separator_positions) != len(words):
            return _flatten_ids(self._encode(words))
        return (
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )


def _batch_words(words: list[str]) -> Iterator[list[str]]:
    return (
        words[i : i + _WORDS_PER_CALL] for i in range(0, len(words), _WORDS_PER_CALL)
    )


def _flatten_ids(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(itertools.chain(*rows), np.uint32), np.fromiter(
        map(len, rows), np.int64
    )
