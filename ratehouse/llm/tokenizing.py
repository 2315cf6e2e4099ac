"""Tokenize text using a `tokenizers` file, with a per-task cache to avoid re-encoding words."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ratehouse.llm.arrays import (
    sizes_to_offsets,
    append_to_rows,
    listed,
    packed,
    unlisted,
    unpack_binary,
)
from ratehouse.llm.frames import Kernel, apply_kernel, valid_text_bytes
from ratehouse.sources import files

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Per-task memory budget for cached words and their token ids.
_MEMO_BYTES = 64 * 1024**2

# Number of words per tokenizer call.
_WORDS_PER_CALL = 1_024

# Detects whether a tokenizer drops whitespace and splits on punctuation.
_PROBE_TEXT = "It's one,  two.\n\n\tThree,four... e.g. 3.5,6 \r\n Über a.b, end. "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return f"{tokenizer_dir if ':/' in tokenizer_dir else 'file:' + os.path.abspath(tokenizer_dir)}/{name}"


def read_encoder(
    spark: SparkSession, path: str, end_id: int | None = None
) -> Callable[[], Kernel]:
    """Read the tokenizer at ``path`` and return a factory that tasks call to create an encoder.

    No special tokens are added, except for ``end_id`` after each text.
    """
    tokenizer_bytes = files.read_bytes(spark, path)
    return lambda: _Encoder(tokenizer_bytes, end_id).encode


def token_ids(
    encoder_factory: Callable[[], Kernel], text: Column | str = "text"
) -> Column:
    """Return the token ids of a text column. Null text is treated as empty."""
    return apply_kernel(valid_text_bytes(text), encoder_factory, "array<int>")


def token_count(
    encoder_factory: Callable[[], Kernel], text: Column | str = "text"
) -> Column:
    """Return the number of `token_ids` without transferring the ids to Spark."""

    def create_counter() -> Kernel:
        encode = encoder_factory()
        return lambda texts: encode(texts).value_lengths()

    return apply_kernel(valid_text_bytes(text), create_counter, "int")


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses."""

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return each text's ids, splitting words at text starts and where ``is_word_start`` is set."""
        is_word_start = np.append(is_word_start, True)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = packed(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return listed(
            ids.values,
            np.asarray(ids.offsets)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        word_indices = np.asarray(pc.index_in(self._words, words).fill_null(-1))
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        encoded_batches = [
            self._encode_words(batch.cast(pa.string()).to_pylist()) for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words, self._ids = words, ids
        return ids


class _Encoder:
    """Encodes word by word, falling back to whole texts if the two disagree on the probe text."""

    def __init__(self, tokenizer_bytes: bytes, end_id: int | None):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = CachedWordEncoder(self._encode_words)
        self._end_id = end_id
        probe = pa.array([_PROBE_TEXT.encode()])
        self._goes_by_words = self._by_words(probe).equals(self._by_texts(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = self._by_words(texts) if self._goes_by_words else self._by_texts(texts)
        return (
            ids
            if self._end_id is None
            else listed(*append_to_rows(*unlisted(ids), self._end_id))
        )

    def _by_texts(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.string()).to_pylist()
        encode = self._tokenizer.encode
        return pa.array(
            (encode(text, add_special_tokens=False).ids for text in strings),
            TOKEN_IDS_TYPE,
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = unpack_binary(texts)
        data = np.where(
            data - ord("\t") <= ord("\r") - ord("\t"), np.uint8(ord(" ")), data
        )
        is_word_start = data == ord(" ")
        is_letter = (data | 0x20) - ord("a") < 26
        is_word_start[1:] |= is_letter[:-1] & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        return self._memo.encode(data, text_offsets, is_word_start)

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return listed(np.array(encoding.ids, np.int32), sizes_to_offsets(token_counts))
