"""Tests for token ID parity with the tokenizers library and for token file round trips."""

import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratehouse.llm import queries, token_files, tokenizing
from ratehouse.llm.token_files import read_token_files, write_token_files
from ratehouse.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    read_encoder,
    token_ids,
    get_tokenizer_path,
)
from ratehouse.sources.files import read_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_sorted_tuples


def load_reference_encoder(spark, name):
    tokenizer = Tokenizer.from_buffer(read_bytes(spark, get_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def write_token_ids(spark, rows, output_dir, **options):
    """Write token files from (doc_id, ids) rows, passing the IDs through as JSON text."""

    def encode(texts):
        return pa.array(
            [json.loads(text or "[]") for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    corpus = create_documents_df(
        spark, [(doc_id, None if ids is None else str(ids)) for doc_id, ids in rows]
    )
    write_token_files(corpus, lambda: encode, str(output_dir), **options)


def test_token_files_match_reference_on_sample_documents(spark, sample_dir):
    encode = load_reference_encoder(spark, queries.WORD_TOKENIZER)
    expected = []
    offset = 0
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_tuples(queries.token_file_contents(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_on_edge_case_texts(spark, name):
    fragments = [*"aZé.,' \n\t1-̸́<Σ ", "'s", "'ll", "<|endoftext|>"]
    random_texts = [
        "".join(row) for row in np.random.default_rng(1).choice(fragments, (3_000, 12))
    ]
    corpus = create_documents_df(
        spark,
        list(enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 30_000)])),
    )
    reference_encode = load_reference_encoder(spark, name)
    encoder = read_encoder(spark, get_tokenizer_path(name))
    for text, ids in corpus.select("text", token_ids(encoder)).collect():
        assert ids == reference_encode(text), text


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 100)
    encoder = tokenizing.CachedWordEncoder(
        lambda words: pa.array([[int(w)] for w in words], TOKEN_IDS_TYPE)
    )
    for numbers in np.random.default_rng(1).integers(30, size=(20, 10)).tolist():
        data = np.frombuffer(" ".join(map(str, numbers)).encode(), np.uint8)
        assert encoder.encode(
            data, np.array([0, len(data)]), data == 32
        ).to_pylist() == [numbers]


@pytest.mark.parametrize("plane_bits, chunk_ids", [(8, 7), (1, 64)])
def test_round_trip_preserves_document_order_across_chunks(
    spark, tmp_path, plane_bits, chunk_ids
):
    random_ints = np.random.default_rng(2).integers
    rows = [
        (None, [5]),
        (-4, None),
        (0, [0] * 14),
        (0, [0] * 14),
        (1, []),
        (2, [2**31 - 1, 1]),
    ]
    rows += [
        (n, random_ints(2 ** (n % 20), size=random_ints(40)).tolist())
        for n in range(3, 90)
    ]
    rows += [(90, list(range(5_000))), (91, [])]
    output_dir = tmp_path / "it's 100% odd"
    write_token_ids(
        spark, rows[::-1], output_dir, plane_bits=plane_bits, chunk_ids=chunk_ids
    )
    offsets = np.cumsum([0, *(len(ids or []) for _, ids in rows)])
    expected = [
        (doc_id, offset, ids or []) for (doc_id, ids), offset in zip(rows, offsets)
    ]
    assert collect_sorted_tuples(read_token_files(spark, str(output_dir))) == [
        *expected[1:],
        expected[0],
    ]
    expected_in_range = [row for row in expected if 300 <= row[1] <= 700]
    assert (
        collect_sorted_tuples(read_token_files(spark, str(output_dir), 300, 700))
        == expected_in_range
    )


def test_unindexed_shards_are_ignored_and_index_is_never_overwritten(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    # Simulate a partial shard left behind by a lost executor.
    (tmp_path / "shards" / "000000-lost.planes").write_bytes(
        token_files.MAGIC + b"cut off"
    )
    write_token_ids(spark, [(1, [7, 8])], tmp_path)
    with pytest.raises(FileExistsError):
        write_token_ids(spark, [(2, [9])], tmp_path)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == [
        (1, 0, [7, 8])
    ]


def test_chunks_are_compressed_and_corruption_is_detected():
    ids = np.random.default_rng(3).zipf(1.2, 50_000) % 50_000
    chunk = bytearray(token_files.encode_chunk(ids, 8))
    assert len(chunk) < 1.3 * len(ids)
    # Deliberately corrupt the checksum.
    chunk[4] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_chunk(pa.BufferReader(chunk))


def test_write_accepts_empty_corpus_and_rejects_out_of_range_ids(spark, tmp_path):
    write_token_ids(spark, [], tmp_path / "none")
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
    with pytest.raises(Exception, match="token ids must lie"):
        write_token_ids(spark, [(1, [-1])], tmp_path / "negative")
