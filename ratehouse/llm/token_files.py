"""Read and write token ids as compressed binary files, with an index for range reads.

The ids of all documents form one stream ordered by ``doc_id``. Each task writes a range of the
stream to a file in ``shards/``, split into chunks with a fixed number of ids. A chunk is transposed
into planes, each holding one byte or one bit of every id. High-order planes have low entropy, so
Zstandard compresses them far better than the interleaved ids. All numbers are little-endian:

    file   = "TOKPLANE", chunk...
    chunk  = ids u32, CRC-32 of the ids as u32, bits per plane u8, planes u8, plane...
    plane  = size u32, Zstandard frame

The Parquet table ``index/`` has one row per chunk: its ``file`` and byte ``offset``, the ``start``
and count (``n_ids``) of its ids in the stream, and the ``documents`` that begin in it. Each task
attempt writes a separate file, and only files referenced by the index are part of the dataset.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size
from pyspark.sql.pandas.types import from_arrow_schema

from ratehouse.llm.arrays import sizes_to_offsets, listed, packed, iter_slices, unlisted
from ratehouse.llm.frames import Kernel, estimate_num_partitions, valid_text_bytes
from ratehouse.operators.ordering import exclusive_prefix_sum
from ratehouse.sources import files
from ratehouse.sources.scratch import materialize

MAGIC = b"TOKPLANE"

_HEADER = "<IIBB"
_SIZE = "<I"
_ID = np.dtype("<u4")

# `skip` is the document's token offset within the chunk.
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "skip": pa.int64(), "n_tokens": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "start": pa.int64(),
        "n_ids": pa.int64(),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)


def write_token_files(
    documents: DataFrame,
    encoder_factory: Callable[[], Kernel],
    output_dir: str,
    chunk_ids: int = 262_144,
    plane_bits: int = 8,
    shard_bytes: int = 160 * 1024**2,
) -> None:
    """Tokenize each document's ``text`` and write the ids to a directory with no existing index.

    Texts are range-partitioned into shards of about ``shard_bytes`` and tokenized by the task that
    writes them. Null text is treated as empty. Rows with a null ``doc_id`` sort first, and ties
    are broken by text. A negative token id fails the write.
    """
    spark = documents.sparkSession
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("planes hold 1 or 8 bits, and chunks at least one id")
    if files.exists(spark, f"{output_dir}/index"):
        raise FileExistsError(f"{output_dir} holds token files already")
    files.make_folder(spark, f"{output_dir}/shards")
    shards_dir = files.qualify_path(spark, f"{output_dir}/shards")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoded_docs = _encode_documents(
                chain([first_batch], batches), encoder_factory()
            )
            index_rows = _write_shard(
                _split_into_chunks(encoded_docs, chunk_ids), shards_dir, plane_bits
            )
            yield from (
                pa.RecordBatch.from_pylist([row], _CHUNK_SCHEMA) for row in index_rows
            )

    doc_id = col("doc_id").cast("bigint")
    chunks_df = materialize(
        documents.repartitionByRange(
            estimate_num_partitions(documents, shard_bytes), doc_id
        )
        .sortWithinPartitions(doc_id, "text")
        .select(doc_id, valid_text_bytes().alias("text"))
        .mapInArrow(write_partition, from_arrow_schema(_CHUNK_SCHEMA))
    )
    shard_sizes_df = chunks_df.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offsets_df = shard_sizes_df.select(
        "shard", exclusive_prefix_sum("size", [], ["shard"]).alias("before")
    )
    index_df = chunks_df.join(shard_offsets_df, "shard").withColumn(
        "start", col("start") + col("before")
    )
    index_df.drop("shard", "before").sortWithinPartitions("start").write.parquet(
        f"{output_dir}/index"
    )


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    min_start: int = 0,
    max_start: int = 2**63 - 1,
    as_bytes: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` for documents starting in ``[min_start, max_start]``.

    ``ids`` is an array, or packed unsigned 32-bit integers if ``as_bytes`` is set. Only the chunks
    containing these documents are read. A checksum mismatch fails the read.
    """
    shards_dir = files.qualify_path(spark, f"{input_dir}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for file_name, chunks in groupby(
            (row.to_pylist()[0] for row in rows), itemgetter("file")
        ):
            file_system, path = _resolve_arrow_path(f"{shards_dir}/{file_name}")
            with file_system.open_input_file(path) as file:
                yield from _read_documents(file, chunks, packed if as_bytes else listed)

    ids_type = "binary" if as_bytes else "array<int>"
    overlaps_range = (col("start") <= max_start) & (
        col("start") + col("n_ids") >= min_start
    )
    chunks_df = spark.read.parquet(f"{input_dir}/index").where(
        overlaps_range & (size("documents") > 0)
    )
    num_partitions = max(
        chunks_df.select("file").distinct().count(),
        spark.sparkContext.defaultParallelism,
    )
    return (
        chunks_df.repartitionByRange(num_partitions, "start")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, f"doc_id bigint, start bigint, ids {ids_type}")
        .where(col("start").between(min_start, max_start))
    )


def encode_chunk(ids: np.ndarray, plane_bits: int) -> bytes:
    """Serialize ids as a chunk, using only as many planes as the largest id requires."""
    ids = ids.astype(_ID)
    shifts = range(0, int(ids.max(initial=0)).bit_length(), plane_bits)
    compressor = zstandard.ZstdCompressor(level=1)
    parts = [struct.pack(_HEADER, len(ids), zlib.crc32(ids), plane_bits, len(shifts))]
    for shift in shifts:
        plane = (ids >> shift).astype(np.uint8)
        frame = compressor.compress(
            np.packbits(plane & 1) if plane_bits == 1 else plane
        )
        parts += [struct.pack(_SIZE, len(frame)), frame]
    return b"".join(parts)


def decode_chunk(file: pa.NativeFile) -> np.ndarray:
    """Decode the chunk at the current file position and return its ids."""
    num_ids, checksum, plane_bits, num_planes = _read_numbers(file, _HEADER)
    ids = np.zeros(num_ids, _ID)
    for plane_index in range(num_planes):
        (frame_size,) = _read_numbers(file, _SIZE)
        plane = np.frombuffer(zstandard.decompress(file.read(frame_size)), np.uint8)
        values = np.unpackbits(plane, count=num_ids) if plane_bits == 1 else plane
        ids |= values.astype(_ID) << plane_index * plane_bits
    if zlib.crc32(ids) != checksum:
        raise ValueError("a chunk of token ids does not match its checksum")
    return ids


def _read_numbers(file: pa.NativeFile, struct_format: str) -> tuple[int, ...]:
    return struct.unpack(struct_format, file.read(struct.calcsize(struct_format)))


def _write_shard(
    chunks: Iterator[tuple], shards_dir: str, plane_bits: int
) -> Iterator[dict]:
    """Write one shard file and yield its index rows, with ``start`` relative to the shard."""
    shard_id = TaskContext.get().partitionId()
    start = 0
    file_name = f"{shard_id:06}-{uuid.uuid4().hex}.planes"
    file_system, path = _resolve_arrow_path(f"{shards_dir}/{file_name}")
    with file_system.open_output_stream(path) as file:
        offset = file.write(MAGIC)
        for ids, documents in chunks:
            yield dict(
                zip(
                    _CHUNK_SCHEMA.names,
                    [shard_id, file_name, offset, start, len(ids), documents],
                )
            )
            offset += file.write(encode_chunk(ids, plane_bits))
            start += len(ids)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encode: Kernel
) -> Iterator[tuple]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for values, offsets in map(unlisted, map(encode, iter_slices(batch["text"]))):
            if not 0 <= values.min(initial=0) <= values.max(initial=0) < 2**31:
                raise ValueError("token ids must lie between 0 and 2**31 - 1")
            yield from ((next(doc_ids), ids) for ids in np.split(values, offsets[1:-1]))


def _split_into_chunks(
    encoded_docs: Iterator[tuple], chunk_size: int
) -> Iterator[tuple[np.ndarray, list]]:
    """Split the id stream into chunks, yielding each with the documents that begin in it."""
    chunk = np.empty(chunk_size, _ID)
    num_buffered = 0
    documents = []
    for doc_id, ids in encoded_docs:
        documents.append((doc_id, num_buffered, len(ids)))
        while num_buffered + len(ids) >= chunk_size:
            chunk[num_buffered:], ids = np.split(ids, [chunk_size - num_buffered])
            yield chunk, documents
            num_buffered, documents = 0, []
        chunk[num_buffered : num_buffered + len(ids)] = ids
        num_buffered += len(ids)
    if num_buffered or documents:
        yield chunk[:num_buffered], documents


def _read_documents(
    file: pa.NativeFile, chunks: Iterator[dict], build_ids_column: Callable
) -> Iterator[pa.RecordBatch]:
    """Read the documents that begin in ``chunks``. A chunk's last document may span later chunks."""
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a file of token planes")
    chunk_offset, ids = None, None
    for chunk in chunks:
        if chunk["offset"] != chunk_offset:
            chunk_offset = file.seek(chunk["offset"])
            ids = decode_chunk(file)
        doc_ids, doc_starts, token_counts = zip(
            *(document.values() for document in chunk["documents"])
        )
        doc_offsets = doc_starts[0] + sizes_to_offsets(token_counts)
        decoded_chunks = [ids]
        while sum(map(len, decoded_chunks)) < doc_offsets[-1]:
            chunk_offset = file.tell()
            ids = decode_chunk(file)
            decoded_chunks.append(ids)
        values = np.concatenate(decoded_chunks)[
            doc_offsets[0] : doc_offsets[-1]
        ].astype("<i4")
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": chunk["start"] + doc_offsets[:-1],
                "ids": build_ids_column(values, doc_offsets - doc_offsets[0]),
            }
        )


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path, mapping s3a and s3n URIs to s3."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, safe="/:@")))
