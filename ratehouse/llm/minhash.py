"""b-bit MinHash signatures of word shingles, and their keys for multi-index Hamming search.

Based on Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode, xxhash64

from ratehouse.llm.arrays import (
    to_struct_array,
    listed,
    mix_hashes,
    concat_ranges,
    split_words,
)
from ratehouse.llm.frames import apply_kernel

# Scheme selection first tries signatures of at most this many symbols.
_PREFERRED_SYMBOLS = 128

# Number of shingles hashed per block, chosen so the hash matrix fits in the CPU cache.
_SHINGLE_BLOCK = 1_024


@dataclass(frozen=True)
class SignatureScheme:
    """A signature layout of ``chunks`` * ``width`` symbols, each the low ``bits`` of a MinHash.

    Hamming distance is measured in symbols. By the pigeonhole principle, two signatures within
    `max_distance` have a chunk with at most ``errors`` mismatches, and therefore share a key.
    """

    chunks: int
    width: int
    errors: int = 1
    bits: int = 16

    def __post_init__(self):
        if (
            self.chunks < 1
            or not 0 <= self.errors < self.width
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                "a scheme needs chunks wider than their errors, and 1 to 16 bits"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-6
    ) -> "SignatureScheme":
        """Return the scheme with the widest chunks that meets ``miss_rate`` at this similarity."""
        for max_symbols in [_PREFERRED_SYMBOLS, 4 * _PREFERRED_SYMBOLS]:
            for width, errors in [*((width, 1) for width in range(16, 1, -1)), (1, 0)]:
                for chunks in range(1, max_symbols // width + 1):
                    if (scheme := cls(chunks, width, errors)).miss_rate(
                        similarity
                    ) <= miss_rate:
                        return scheme
        raise ValueError(f"a similarity of {similarity} is too low to search for")

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.width

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability of exceeding `max_distance` at the given Jaccard similarity."""
        mismatch_prob = (1 - similarity) * (1 - 0.5**self.bits)
        size = self.symbols
        return sum(
            math.comb(size, distance)
            * mismatch_prob**distance
            * (1 - mismatch_prob) ** (size - distance)
            for distance in range(self.max_distance + 1, size + 1)
        )

    def keyed(self, df: DataFrame) -> DataFrame:
        """Explode ``signature`` into one hash ``key`` per chunk and choice of omitted symbols."""
        key_width = self.width - self.errors
        index_arrays_sql = ", ".join(
            f"array({', '.join(map(str, indices))})"
            for start in range(0, self.symbols, self.width)
            for indices in combinations(range(start, start + self.width), key_width)
        )
        exploded = df.select(
            "*", posexplode(expr(f"array({index_arrays_sql})")).alias("key", "_kept")
        )
        symbols = [col("signature")[col("_kept")[i]] for i in range(key_width)]
        return exploded.withColumn("key", xxhash64("key", *symbols)).drop(
            "signature", "_kept"
        )

    def are_close(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the candidates within `max_distance` of ``signature``."""
        return (candidates != signature).sum(
            axis=1, dtype=np.int16
        ) <= self.max_distance


def compute_minhash_sketch(
    texts: Column, shingle_words: int, scheme: SignatureScheme
) -> Column:
    """Compute ``n_shingles``, a 128-bit ``digest`` and a ``signature`` of each text's shingle set."""
    seeds = np.arange(1, scheme.symbols + 1, dtype=np.uint64)
    multipliers = (mix_hashes(seeds, seeds).astype(np.uint32) | 1)[:, None]

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = _hash_shingle_sets(batch, shingle_words)
        min_hashes = np.full((len(shingle_sets), scheme.symbols), 2**32 - 1, np.uint32)
        for row_min_hashes, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BLOCK):
                block = shingles[start : start + _SHINGLE_BLOCK].astype(np.uint32) | 1
                np.minimum(
                    row_min_hashes,
                    (multipliers * block).min(axis=1),
                    out=row_min_hashes,
                )
        signatures = ((min_hashes >> 1) % 2**scheme.bits).astype(np.int16)
        return to_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            signature=listed(
                signatures.ravel(), np.arange(len(shingle_sets) + 1) * scheme.symbols
            ),
        )

    return_type = "n_shingles bigint, digest binary, signature array<smallint>"
    return apply_kernel(texts, lambda: sketch_batch, return_type)


def extract_shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the exact set of word shingles in a text.

    A text with fewer than ``shingle_words`` words yields one shingle, and a blank text yields none.
    """
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(shingle_words, len(words))))))


def _hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles (see `extract_shingles`)."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    sizes = np.diff(offsets)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    # Zero-pad between texts so that a short text still forms one full shingle.
    starts = offsets[:-1] + np.arange(len(sizes)) * shingle_words
    padded = np.zeros(offsets[-1] + len(sizes) * shingle_words, np.uint64)
    padded[concat_ranges(starts, sizes)] = word_hashes[np.asarray(encoded.indices)]
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        hashes = mix_hashes(hashes, padded[shift : shift + len(hashes)])

    shingle_sets = []
    for start, count in zip(
        starts, np.maximum(sizes - shingle_words + 1, np.minimum(sizes, 1))
    ):
        sorted_hashes = np.sort(hashes[start : start + count])
        is_first = np.ones(count, bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
        shingle_sets.append(sorted_hashes[is_first])
    return shingle_sets
