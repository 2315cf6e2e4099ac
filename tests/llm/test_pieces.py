"""Tests for SentencePiece encoding and decoding against the reference library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ratehouse.llm import pieces, queries
from ratehouse.llm.tokenizing import TOKEN_IDS_TYPE, get_tokenizer_path
from ratehouse.sources.files import read_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_sorted_tuples

# Synthetic protobuf fields that override a model file's settings when appended to it.
CHANGED_SETTINGS = {
    "unigram": b"\x12\x02\x18\x01",
    "characters": b"\x12\x02\x18\x04",
    "no leading space": b"\x1a\x02\x18\x00",
    "collapsed spaces": b"\x1a\x02\x20\x01",
}


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(spark, path):
    return SentencePieceProcessor(model_proto=read_bytes(spark, path))


@pytest.fixture(scope="module")
def model(spark, path):
    return pieces.PieceModel(read_bytes(spark, path))


@pytest.fixture(scope="module")
def encoder(model):
    return pieces.PieceEncoder(model)


def test_matches_library_on_sample_documents(spark, sample_dir, library):
    expected = []
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = library.encode(text)
        outputs = [",".join(map(str, ids)), library.decode(ids)]
        digests = [hashlib.sha256(output.encode()).hexdigest() for output in outputs]
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_tuples(queries.piece_round_trip(spark, sample_dir)) == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text(" ▁\n\rthe.=-", max_size=80), min_size=1))
def test_encoding_matches_library_on_arbitrary_text(encoder, library, texts):
    actual = encoder.encode(pa.array([text.encode() for text in texts]))
    assert actual.to_pylist() == library.encode(texts)


def test_encodes_concatenated_pieces_that_require_backtracking(model, encoder, library):
    rng, vocab = random.Random(3), list(model.ids)
    texts = ["".join(rng.choices(vocab, k=4)).replace(" ", "") for _ in range(3_000)]
    texts += vocab + [
        char * n + suffix for char in " =a" for n in range(70) for suffix in ["", "t"]
    ]
    actual = encoder.encode(pa.array([text.encode() for text in texts]))
    assert actual.to_pylist() == library.encode(texts)


def test_decoding_matches_library_on_arbitrary_ids(model, library):
    rng = random.Random(4)
    id_pool = [*range(0, 300), *[0, 1, 2, 28705, 259, 229, 153, 132] * 20]
    rows = [rng.choices(id_pool, k=rng.randrange(7)) for _ in range(5_000)]
    assert model.decode(pa.array(rows, TOKEN_IDS_TYPE)).to_pylist() == [
        library.decode(row) for row in rows
    ]


def test_round_trip_matches_library_on_edge_cases(spark, path, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ab" * 30_000),
        *2 * [(50, generate_text(1, 30_000))],
    ]
    docs_df = create_documents_df(spark, rows).withColumnRenamed("node", "ids")
    round_trip_df = pieces.decode_pieces(pieces.encode_pieces(docs_df, path), path)
    assert round_trip_df.columns == [
        *docs_df.columns,
        "decoded",
    ] and round_trip_df.count() == len(rows)
    for text, ids, decoded in collect_sorted_tuples(
        round_trip_df, "text", "ids", "decoded"
    ):
        assert ids == library.encode(text or "") and decoded == library.decode(ids)


@pytest.mark.parametrize("change", CHANGED_SETTINGS)
def test_rejects_unsupported_models(spark, path, change):
    with pytest.raises(ValueError, match="supported"):
        pieces.PieceModel(read_bytes(spark, path) + CHANGED_SETTINGS[change])


def test_handles_null_and_out_of_range_ids(spark, path, library):
    ids_df = spark.createDataFrame([(None,), ([None, -5, 10**6],)], "ids array<int>")
    unknown_text = library.decode([0] * 3)
    assert collect_sorted_tuples(pieces.decode_pieces(ids_df, path), "decoded") == [
        ("",),
        (unknown_text,),
    ]
    assert pieces.round_trip_pieces(create_documents_df(spark, []), path).isEmpty()
