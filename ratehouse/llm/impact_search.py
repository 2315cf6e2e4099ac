"""Exact top-k inner product search using score-at-a-time evaluation of an impact-ordered index.

Based on Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (2006). Vectors are
quantized to integers and hash-partitioned into shards. Within a shard, each dimension's postings
are split into segments of similar value. A query processes the segments in descending order of
impact and maintains an upper bound on every vector's score. It terminates early once those bounds
have pruned all but a few candidates, which are then scored exactly.
"""

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ratehouse.llm.arrays import (
    sizes_to_offsets,
    to_padded_matrix,
    concat_ranges,
    find_run_offsets,
)
from ratehouse.llm.frames import is_finite_vector
from ratehouse.operators.rows import top_n_per_key
from ratehouse.sources.scratch import materialize

# Number of segments per doubling of a component's magnitude.
_LEVELS_PER_OCTAVE = 3

# Fractions of the postings after which a query checks whether it can terminate early.
_EARLY_STOP_CHECKPOINTS = [0.05, 0.2, 0.5, 0.65, 0.75, 0.85]

# Up to this many candidates per requested result, exact scoring is cheaper than further pruning.
_RESCORED_PER_RESULT = 32

# Components are stored as doubles. Clipping to this magnitude keeps inner products finite.
_MAX_COMPONENT = 2.0**200

_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class ImpactIndex:
    """A materialized table of ``count`` shards, with vectors quantized as ``floor(scale * x)``."""

    shards: DataFrame
    count: int
    scale: float


def build_index(
    embeddings: DataFrame, scale: float = 1_024, shard_size: int = 8_192
) -> ImpactIndex:
    """Index each row's ``embedding`` by its ``vec_id``, including duplicate rows.

    Rows are skipped if their id or vector is null, or if any component is null or non-finite.
    """
    vectors = _filter_valid_vectors(embeddings, "vec_id")
    num_shards = max(1, math.ceil(embeddings.count() / shard_size))

    def build_shard(rows: pa.Table) -> pa.Table:
        shard = Shard.of(
            np.asarray(rows["vec_id"]),
            _quantize(to_padded_matrix(rows["vector"]), scale),
        )
        return pa.table({"shard": rows["shard"][:1], "content": [shard.to_bytes()]})

    vectors_by_shard = vectors.withColumn(
        "shard", _dealt("vec_id", num_shards)
    ).groupBy("shard")
    shards = vectors_by_shard.applyInArrow(build_shard, "shard int, content binary")
    return ImpactIndex(materialize(shards), num_shards, scale)


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_size: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` rows: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``query_id`` and ``embedding`` columns and is run in blocks against every shard.
    Ties go to the smaller id, and ``skip_own`` excludes rows with the same id as the query. Shorter
    vectors are zero-padded, and scores are clamped to the int64 range. Invalid queries return no
    rows. Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    deduped_df = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df = materialize(deduped_df)
    scale = index.scale
    num_blocks = max(1, math.ceil(query_df.count() / block_size))

    def search_tile(query_block: pa.Table, shard_table: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        for content in shard_table["content"].to_pylist():
            shard = Shard.from_bytes(content)
            vectors = _quantize(
                to_padded_matrix(query_block["vector"], shard.vectors.shape[1]), scale
            )
            for query_id, vector in zip(query_block["query_id"].to_pylist(), vectors):
                ids, scores = shard.top(vector, k, query_id if skip_own else None)
                results.append(np.array([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    query_replicas = query_df.withColumns(
        {"block": _dealt("query_id", num_blocks), "shard": _explode_range(index.count)}
    )
    shard_replicas = index.shards.withColumn("block", _explode_range(num_blocks))
    tiles = query_replicas.groupBy("shard", "block").cogroup(
        shard_replicas.groupBy("shard", "block")
    )
    shard_results = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_n_per_key(shard_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class Shard:
    """Vectors and their postings, split into segments at the offsets in ``bounds``.

    Segment i lists the rows whose value in ``dimensions[i]`` is in ``[lows[i], highs[i]]``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    bounds: np.ndarray
    dimensions: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        """Index the non-zero components of integer vectors."""
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions]
        levels = np.sign(values) * (
            1 + np.floor(_LEVELS_PER_OCTAVE * np.log2(np.abs(values)))
        )
        segment_keys = dimensions * (2 * np.abs(levels).max(initial=0) + 1) + levels
        order = np.argsort(segment_keys, kind="stable")
        bounds = find_run_offsets(segment_keys[order])
        lows, highs = (
            op.reduceat(values[order], bounds[:-1]) for op in [np.minimum, np.maximum]
        )
        postings = rows[order].astype(np.min_scalar_type(len(ids)))
        return cls(
            ids, vectors, postings, bounds, dimensions[order][bounds[:-1]], lows, highs
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard written by `to_bytes`."""
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(vectors=arrays.pop("vectors").astype(np.float64), **arrays)

    def to_bytes(self) -> bytes:
        """Serialize to a NumPy archive, storing the vectors in the narrowest dtype that fits."""
        archive = io.BytesIO()
        max_abs = np.abs(self.vectors).max(initial=0)
        dtypes = (
            dtype
            for dtype in [np.int8, np.int16, np.int32]
            if max_abs <= np.iinfo(dtype).max
        )
        np.savez(
            archive,
            **vars(self) | {"vectors": self.vectors.astype(next(dtypes, float))},
        )
        return archive.getvalue()

    def top(
        self, query: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding ``skip_id``."""
        candidates, _ = self.possible_members(
            query, k, np.flatnonzero(self.ids != skip_id)
        )
        scores = self._scores(candidates, query)
        top_k = np.lexsort((self.ids[candidates], ~scores))[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the candidates that may rank in the top ``k``, and the number of postings read."""
        weights = query[self.dimensions]
        impacts = np.maximum(weights * self.lows, weights * self.highs)
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        sizes = np.diff(self.bounds)[order]
        offsets = sizes_to_offsets(sizes)
        checkpoints = [
            *np.searchsorted(
                offsets, np.multiply(_EARLY_STOP_CHECKPOINTS, offsets[-1])
            ),
            len(order),
        ]
        tolerance = 1e-12 * len(query) * np.abs(impacts).max(initial=0)

        sums, cursor = np.zeros(len(self.ids)), 0
        for stop in checkpoints:
            if len(candidates) <= k * _RESCORED_PER_RESULT:
                break
            segments = order[cursor:stop]
            counts = sizes[cursor:stop]
            cursor = stop
            postings = self.postings[concat_ranges(self.bounds[segments], counts)]
            sums += np.bincount(
                postings, np.repeat(impacts[segments], counts), len(sums)
            )

            # A vector is in at most one segment per dimension, so each dimension can add no more
            # than its largest remaining impact.
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining, self.dimensions[order[cursor:]], impacts[order[cursor:]]
            )
            upper_bounds = np.maximum(
                sums[candidates] + max_remaining.sum() + tolerance, _INT64_INFO.min
            )
            top_candidates = candidates[np.argpartition(upper_bounds, -k)[-k:]]
            candidates = candidates[
                upper_bounds >= self._scores(top_candidates, query).min()
            ]
        return candidates, int(offsets[cursor])

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self.vectors[rows]
        if (np.abs(vectors) @ np.abs(query)).max(initial=0) < 2**53:
            return (vectors @ query).astype(np.int64)
        to_int = np.frompyfunc(int, 1, 1)
        return (
            (to_int(vectors) @ to_int(query))
            .clip(_INT64_INFO.min, _INT64_INFO.max)
            .astype(np.int64)
        )


def _filter_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    vector = col("embedding").cast("array<double>").alias("vector")
    vectors = df.select(col(key).cast("bigint"), vector)
    return vectors.filter(isnotnull(key) & is_finite_vector("vector"))


def _quantize(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(scale * vectors.clip(-_MAX_COMPONENT, _MAX_COMPONENT))


def _dealt(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
