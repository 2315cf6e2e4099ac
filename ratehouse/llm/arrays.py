"""Ragged data inside a task: values laid end to end, and the bounds that tell the rows apart."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike

# Tasks work on this much text at a time, which keeps their temporary arrays small.
SLICE_BYTES = 4 * 1024**2

# 2**64 divided by the golden ratio, the usual multiplier for hashing integers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Where consecutive rows of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def append_to_rows(
    values: np.ndarray, bounds: np.ndarray, last: int
) -> tuple[np.ndarray, np.ndarray]:
    """The rows with one more value at the end of each."""
    return np.insert(values, bounds[1:], last), bounds + np.arange(len(bounds))


def mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend 64-bit hashes by one more value each."""
    mixed = (hashes + values) * GOLDEN_RATIO_64
    mixed = (mixed ^ (mixed >> np.uint64(32))) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


def unpack_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a binary column without nulls."""
    if not len(rows):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    _, offsets, data = rows.buffers()
    bounds = np.frombuffer(offsets, np.int64)[rows.offset : rows.offset + len(rows) + 1]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def packed(values: np.ndarray, bounds: ArrayLike) -> pa.Array:
    """A binary column whose rows hold the values between the bounds."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    rows = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )
    return rows.cast(pa.binary())


def unlisted(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a column of number lists without nulls."""
    return np.asarray(pc.list_flatten(rows)), sizes_to_offsets(
        np.asarray(pc.list_value_length(rows))
    )


def listed(values: np.ndarray | pa.Array, bounds: ArrayLike) -> pa.Array:
    """A list column whose rows hold the values between the bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_padded_matrix(
    rows: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Number lists as rows of one width, by default the greatest. Zeros fill the short ones."""
    values, bounds = unlisted(rows)
    sizes = np.diff(bounds)
    filled = np.zeros((len(sizes), sizes.max(initial=width or 0)), values.dtype)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = values
    return filled[:, :width]


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.Array:
    """A struct column."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def iter_slices(rows: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a binary or list column into pieces of about ``size`` values. Rows stay whole."""
    length = pc.list_value_length if pa.types.is_nested(rows.type) else pc.binary_length
    cuts = find_run_offsets(sizes_to_offsets(np.asarray(length(rows)))[:-1] // size)
    for start, end in zip(cuts, cuts[1:]):
        yield rows[start:end]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, with A-Z in lower case, and each text's bounds."""
    lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = lists.flatten().cast(pa.binary())
    is_word = np.asarray(pc.binary_length(words)) > 0
    return words.filter(is_word), sizes_to_offsets(is_word)[np.asarray(lists.offsets)]
