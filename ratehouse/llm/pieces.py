"""Backtracking SentencePiece encoder and decoder for BPE models.

A sequence of pieces is a valid BPE encoding if and only if running BPE on the text of every
adjacent pair reproduces that pair (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). The encoder therefore tries the longest piece compatible with the previous one, and
backtracks if there is none. Each prefix has one valid encoding, so failed positions are never
retried.

The `sentencepiece` package is only used to parse the model file and validate the model type.
"""

import math
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform
from sentencepiece import SentencePieceProcessor

from ratehouse.llm.arrays import (
    sizes_to_offsets,
    to_struct_array,
    listed,
    unlisted,
    unpack_binary,
)
from ratehouse.llm.frames import (
    Kernel,
    apply_kernel,
    valid_text_bytes,
    with_struct_fields,
)
from ratehouse.llm.tokenizing import CachedWordEncoder
from ratehouse.sources import files

# SentencePiece's whitespace marker.
SPACE = "▁"

# Used to detect non-BPE models, which are unlikely to tokenize this text the way BPE does.
_PROBE_TEXT = (
    "Unbelievably overinternationalised thermodynamicists misinterpret thesesentences"
)

# Maximum number of pair compatibility results cached per task.
_PAIR_CACHE_SIZE = 2**18

# Matches the surrogates that the "surrogateescape" handler emits for invalid UTF-8 bytes.
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``ids``, the piece ids of ``text``. Null or empty text yields no ids."""
    model = _read_model(documents, model_path)
    ids = apply_kernel(
        valid_text_bytes(), lambda: PieceEncoder(model).encode, "array<int>"
    )
    return documents.withColumn("ids", ids)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``.

    A null array decodes to an empty string. Null or out-of-vocabulary ids map to the unknown piece.
    """
    model = _read_model(df, model_path)
    ids_or_empty = coalesce(col("ids").cast("array<bigint>"), array())
    ids = transform(ids_or_empty, lambda piece_id: coalesce(piece_id, lit(-1)))
    return df.withColumn("decoded", apply_kernel(ids, lambda: model.decode, "string"))


def round_trip_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in a single pass, like `encode_pieces` followed by `decode_pieces`."""
    model = _read_model(documents, model_path)

    def make_kernel() -> Kernel:
        encoder = PieceEncoder(model)

        def kernel(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return to_struct_array(ids=ids, decoded=model.decode(ids))

        return kernel

    schema = "ids array<int>, decoded string"
    return with_struct_fields(
        documents, apply_kernel(valid_text_bytes(), make_kernel, schema)
    )


class PieceModel:
    """Vocabulary of a BPE model with byte fallback whose only normalization is a leading space.

    ``ids`` and ``scores`` are keyed by the pieces that can match input text, with whitespace
    markers replaced by plain spaces.
    """

    def __init__(self, content: bytes):
        processor = SentencePieceProcessor(model_proto=content)
        if processor.normalize(" Ａ\t  b ") != "  Ａ\t  b ".replace(" ", SPACE):
            raise ValueError("only models that leave the text as it is are supported")
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("only models with byte fallback are supported")

        self.ids = {}
        self.scores = {}
        self._unknown = processor.unk_id()
        surfaces = []
        self._has_space = np.zeros(len(processor), bool)
        for piece_id in range(len(processor)):
            text = processor.id_to_piece(piece_id).replace(SPACE, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([self.byte_ids.index(piece_id)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(text.encode())
                self.ids[text], self.scores[text] = piece_id, processor.get_score(
                    piece_id
                )
                self._has_space[piece_id] = text.startswith(" ")
        self._surfaces = pa.array(surfaces, pa.binary())
        if list(map(self.ids.get, self.merged(f" {_PROBE_TEXT}"))) != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError("only models that merge pairs of pieces are supported")

    def merged(self, text: str) -> list[str]:
        """Apply BPE by repeatedly merging the highest-scoring pair, leftmost first on ties."""
        pieces, get_score = list(text), self.scores.get
        pair_scores = [
            get_score(left + right, -math.inf)
            for left, right in zip(pieces, pieces[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            idx = pair_scores.index(best_score)
            pieces[idx] += pieces.pop(idx + 1)
            del pair_scores[idx]
            if idx:
                pair_scores[idx - 1] = get_score(
                    pieces[idx - 1] + pieces[idx], -math.inf
                )
            if idx < len(pair_scores):
                pair_scores[idx] = get_score(pieces[idx] + pieces[idx + 1], -math.inf)
        return pieces

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids, offsets = unlisted(id_lists)
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = unpack_binary(self._surfaces.take(ids))
        starts = piece_offsets[offsets[:-1]]
        ends = piece_offsets[offsets[1:]]
        non_empty = np.flatnonzero(starts < ends)
        first_visible = np.searchsorted(piece_offsets, starts[non_empty], "right") - 1
        starts[non_empty] += self._has_space[ids[first_visible]]
        # Control pieces produce no output, but a multi-byte character must not span one.
        breaks = piece_offsets[1:][np.diff(piece_offsets) == 0]
        texts = []
        for start, end in zip(starts, ends):
            splits = [
                start,
                *breaks[slice(*np.searchsorted(breaks, [start, end]))],
                end,
            ]
            texts.append(
                "".join(
                    _decode_utf8(data[low:high])
                    for low, high in zip(splits, splits[1:])
                )
            )
        return pa.array(texts, pa.string())


class PieceEncoder:
    """Per-task encoder. Pre-tokenizes text between adjacent bytes that no piece can span."""

    def __init__(self, model: PieceModel):
        self._model, self._memo = model, CachedWordEncoder(self._encode_words)
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        # Match in reverse to find the longest piece that starts, rather than ends, at a position.
        self._matcher = ahocorasick.Automaton()
        for piece in model.ids:
            self._matcher.add_word(piece[::-1], piece)
        self._matcher.make_automaton()

        data, offsets = unpack_binary(pa.array(model.ids, pa.string()))
        interior_idx = np.delete(np.arange(len(data)), offsets[:-1])
        self._is_border = np.ones((256, 256), bool)
        self._is_border[data[interior_idx - 1], data[interior_idx]] = False
        self._is_border[:, 0x80:0xC0] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of piece ids."""
        marker = SPACE.encode()
        normalized = [
            text and b" " + text.replace(marker, b" ") for text in texts.to_pylist()
        ]
        data, offsets = unpack_binary(pa.array(normalized, pa.binary()))
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return self._memo.encode(data, offsets, self._is_border.ravel()[byte_pairs])

    def split(self, word: str) -> list[str]:
        """Split a word into pieces. Characters that match no piece are returned as they are."""
        size, is_compatible = len(word), self._fits
        matches = [[] for _ in word]
        for end, piece in self._matcher.iter(word[::-1]):
            matches[size - 1 - end].append(piece)

        path = [""]
        candidates = []
        pos = 0
        failed_bitset = bytearray(size // 8 + 1)
        while pos < size:
            if len(candidates) < len(path):
                candidates.append(iter(matches[pos] or word[pos]))
            for piece in candidates[-1]:
                end = pos + len(piece)
                if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                    path[-1], piece
                ):
                    path.append(piece)
                    pos = end
                    break
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                candidates.pop()
                pos -= len(path.pop())
        return path[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._model.merged(left + right) == ([left, right] if left else [right])

    def _encode_words(self, words: list[str]) -> pa.Array:
        vocab = self._model.ids
        byte_ids = self._model.byte_ids
        ids = []
        sizes = []
        for word in words:
            start = len(ids)
            for piece in self.split(word):
                if piece in vocab:
                    ids.append(vocab[piece])
                else:
                    ids += [byte_ids[byte] for byte in piece.encode()]
            sizes.append(len(ids) - start)
        return listed(np.array(ids, np.int32), sizes_to_offsets(sizes))


def _read_model(df: DataFrame, path: str) -> PieceModel:
    return PieceModel(files.read_bytes(df.sparkSession, path))


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", str(data, "utf-8", "surrogateescape"))
