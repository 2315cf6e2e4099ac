"""Approximate nearest neighbour search for currency pairs with similar rate movements.

The search uses recursive cluster pruning (Chierichetti et al., "Finding Near Neighbors Through
Cluster Pruning", 2007). Some vectors are sampled as centroids, each vector is assigned to the
cells of its nearest centroids, and only vectors that share a cell are compared. The nearest
centroids are found recursively, until the set of centroids is small enough to broadcast.

Each vector is shuffled to many cells, so it is quantized to a sketch with one byte per date.
The top candidates are then reranked using the full-precision vectors.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ratehouse.learning.profiles import (
    MAX_MATRIX_CELLS,
    Profiles,
    split_batches,
    max_matrix_rows,
    to_dense_matrix,
)
from ratehouse.operators.groups import Groups
from ratehouse.operators.ordering import number_rows
from ratehouse.operators.rows import repartition_for_size, top_n_per_key
from ratehouse.schemas import PAIR_KEY
from ratehouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# A match counts towards recall if its similarity is within TOLERANCE of the true k-th neighbour's.
TOLERANCE = 0.05
GOOD_SHARE = 0.94

# Shuffling a vector to a cell costs as much as thousands of comparisons, so cells are large.
_VECTORS_PER_CENTROID = 128
_INITIAL_PROBES = 8

# Large enough to estimate recall with a standard error below 0.01.
_AUDIT_SAMPLE_SIZE = 1000

# Quantization shifts a similarity by about 0.001. Keep candidates this close to the k-th match.
_SKETCH_MARGIN = 0.01

# Maximum tiles of vectors to broadcast, or to send to one task per side (queries or members).
_TILES_PER_BLOCK = 4

# Size of one rate row in a sort, the unit used to size partitions.
_ROW_BYTES = 64

_SKETCH_SCHEMA = "id bigint, hash bigint, sketch binary"
_MATCH_SCHEMA = "id bigint, other bigint, similarity double"


def find_nearest_neighbours(
    profiles: Profiles, k: int = 5, tile_rows: int = 2048
) -> DataFrame:
    """Find each pair's ``k`` nearest neighbours by cosine similarity.

    Similarities are exact, but the set of neighbours is approximate. Matches accumulate over
    passes until recall, measured against exact search on a sample, reaches `GOOD_SHARE`.
    """
    search = _NeighbourSearch(
        profiles, k, min(tile_rows, max_matrix_rows(profiles.calendar))
    )
    thresholds = materialize(search.audit_bars())
    matches = None
    for new_matches, matches_per_vector in search.passes():
        candidates = (
            new_matches
            if matches is None
            else new_matches.unionByName(matches.drop("place"))
        )
        matches = materialize(
            _select_rerank_candidates(
                search.by_seeker(candidates, matches_per_vector), k
            )
        )
        is_hit = col("similarity") >= col("bar") - TOLERANCE
        sample_matches = matches.filter(col("place") <= k).join(thresholds, "id")
        recall = sample_matches.agg(avg(is_hit.cast("double"))).first()[0]
        log.info("Share of good matches among the audited: %s", recall)
        if recall is None or recall >= GOOD_SHARE:
            break

    pair_keys = profiles.vectors.select("id", *PAIR_KEY)
    return (
        _top_matches(search.measured_exactly(matches), k)
        .join(pair_keys, "id")
        .join(pair_keys.toDF("other", "other_base", "other_target"), "other")
        .select(*PAIR_KEY, "place", "other_base", "other_target", "similarity")
    )


class _NeighbourSearch:
    """Cluster pruning search that samples vectors by ``draw``, a hash scaled to [0, 1]."""

    def __init__(self, profiles: Profiles, k: int, tile_rows: int):
        hashed = profiles.vectors.select(
            "id", "dates", "weights", xxhash64(*PAIR_KEY).alias("hash")
        )
        self._vectors = hashed.withColumn("draw", col("hash") / 2.0**64 + 0.5)
        self._calendar = profiles.calendar
        self._places = k
        self._tile_rows = tile_rows
        num_vectors, min_draw = self._vectors.agg(F.count("*"), F.min("draw")).first()
        self._size = max(num_vectors, 1)
        self._least_draw = min_draw or 0.0
        self._block_rows = tile_rows * _TILES_PER_BLOCK
        self._names = profiles.vectors.select("id", *PAIR_KEY)
        self._sketches = materialize(
            _quantize_vectors(hashed, self._calendar, tile_rows)
        )

    def passes(self) -> Iterator[tuple[DataFrame, int]]:
        """Yield new matches and their estimated count per vector until all cells are probed.

        Vectors become members of the cells they probe in the first pass. Each later pass doubles
        the probe count and compares each vector with the members of its newly probed cells.
        """
        centroid_share = self._leader_share(1.0, self._size)
        num_centroids = self._within(centroid_share).count()
        count = 2 * self._places + 1
        num_probes = max(_INITIAL_PROBES, self._places + 1)
        assignments = probed = self._nearest(centroid_share, num_probes)
        yield self._meet_in_cells(assignments, assignments, count).unionByName(
            assignments
        ), num_probes * count
        while num_probes < num_centroids:
            num_probes *= 2
            new_probes = self._nearest(centroid_share, num_probes).join(
                probed, ["id", "other"], "anti"
            )
            yield self._meet_in_cells(
                new_probes, assignments, count
            ), num_probes // 2 * count
            probed = probed.unionByName(new_probes)

    def by_seeker(self, matches: DataFrame, matches_per_vector: int) -> DataFrame:
        """Repartition matches by query id, sized for about ``matches_per_vector`` rows per id."""
        return repartition_for_size(matches, ["id"], self._size * matches_per_vector)

    def audit_bars(self) -> DataFrame:
        """Compute the exact k-th neighbour similarity for a sample, used to estimate recall."""
        sample_size = min(_AUDIT_SAMPLE_SIZE, self._tile_rows)
        # Sample the highest draws to avoid centroids, whose own cells would inflate recall.
        oversampled = self._vectors.filter(
            col("draw") >= 1 - 2 * sample_size / self._size
        )
        sample = oversampled.orderBy(desc("draw")).limit(sample_size)
        matches = self._meet_broadcast(sample, self._places + 1, they_seek=True)
        return (
            _top_matches_excluding_self(matches, self._places)
            .groupBy("id")
            .agg(F.min("similarity").alias("bar"))
        )

    def measured_exactly(self, matches: DataFrame) -> DataFrame:
        """Recompute each match's similarity from the full-precision vectors.

        Queries are batched, and each required vector is shuffled to a batch once. Pairs with the
        same base currency tend to share candidates, so batches follow pair key order.
        """
        calendar = self._calendar
        batch_size = max(self._tile_rows // 2, 1)
        batch_assignments = number_rows(self._names, PAIR_KEY, "number").select(
            "id", expr(f"number div {batch_size}").alias("bundle")
        )
        candidate_lists = matches.groupBy("id").agg(
            collect_list("other").alias("others")
        )
        queries = candidate_lists.join(batch_assignments, "id").withColumnRenamed(
            "id", "seeker"
        )
        required_ids = materialize(
            queries.withColumn("id", explode(array_append("others", col("seeker"))))
            .groupBy("bundle", "id")
            .agg(F.max(when(col("id") == col("seeker"), col("others"))).alias("others"))
        )

        def score_batch(batch: pa.Table) -> pa.Table:
            return _compute_similarities(batch, calendar)

        vectors = self._vectors.drop("hash", "draw")
        size_factor = 12 * len(calendar) // _ROW_BYTES + 1
        joined = required_ids.join(
            repartition_for_size(vectors, ["id"], self._size * size_factor), "id"
        )
        partitioned = repartition_for_size(
            joined, ["bundle"], required_ids.count() * size_factor
        )
        return partitioned.groupBy("bundle").applyInArrow(score_batch, _MATCH_SCHEMA)

    def _within(self, share: float) -> DataFrame:
        return self._vectors.filter(col("draw") <= share)

    def _leader_share(self, share: float, size: int) -> float:
        return max(share / min(_VECTORS_PER_CENTROID, size**0.5), self._least_draw)

    def _nearest(self, share: float, count: int) -> DataFrame:
        """Find each vector's ``count`` nearest centroids, recursing if too many to broadcast."""
        centroids = self._within(share)
        if (num_centroids := centroids.count()) <= self._block_rows:
            matches = self._meet_broadcast(centroids, count, they_seek=False)
            matches_per_vector = count
        else:
            probes = self._nearest(self._leader_share(share, num_centroids), count)
            members = probes.join(centroids, "id", "semi")
            matches = self._meet_in_cells(probes, members, count).unionByName(probes)
            matches_per_vector = count * count
        return materialize(
            _top_matches(self.by_seeker(matches, matches_per_vector), count).drop(
                "place"
            )
        )

    def _meet_broadcast(
        self, sample: DataFrame, count: int, they_seek: bool
    ) -> DataFrame:
        """Match all vectors against a broadcast ``sample``, which must fit in one block.

        The sample holds the queries if ``they_seek`` is true, and the candidates otherwise.
        """
        calendar = self._calendar
        tile_rows = self._tile_rows
        broadcast = sample.sparkSession.sparkContext.broadcast(sample.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, tile_rows):
                sides = (
                    (broadcast.value, chunk) if they_seek else (chunk, broadcast.value)
                )
                yield from _find_top_k_similar(*sides, calendar, count).to_batches()

        return self._vectors.mapInArrow(search_partition, _MATCH_SCHEMA)

    def _meet_in_cells(
        self, probes: DataFrame, members: DataFrame, count: int
    ) -> DataFrame:
        """Match the queries probing each cell, keyed by ``other``, against the cell's members.

        Large cells are split into disjoint query-by-member tiles that cover every comparison.
        """
        calendar = self._calendar
        is_query = col("visitor")
        is_member = col("member")
        roles = probes.select("id", "other", lit(True).alias("visitor")).union(
            members.select("id", "other", lit(False))
        )
        cell_entries = materialize(
            roles.groupBy("id", "other").agg(
                F.max(is_query).alias("visitor"), F.max(~is_query).alias("member")
            )
        )
        entries_with_counts = Groups(cell_entries, ["other"]).with_totals(
            cell_entries, visitors=count_if(is_query), members=count_if(is_member)
        )
        num_rows, num_columns = (
            ceil(col(name) / self._block_rows) for name in ["visitors", "members"]
        )
        row = pmod(xxhash64("id"), num_rows)
        column = pmod(xxhash64("id"), num_columns)
        query_tiles = transform(
            sequence(lit(0), num_columns - 1), lambda i: _tile_struct(row, i)
        )
        member_tiles = transform(
            sequence(lit(0), num_rows - 1), lambda i: _tile_struct(i, column)
        )
        tiles = (
            when(~is_member, query_tiles)
            .when(~is_query, member_tiles)
            .otherwise(array_union(query_tiles, member_tiles))
        )
        tile_assignments = (
            entries_with_counts.filter(least("visitors", "members") > 0)
            .select("*", inline(tiles))
            .select(
                "id",
                "other",
                "row",
                "column",
                (is_query & (col("row") == row)).alias("seeks"),
                (is_member & (col("column") == column)).alias("offered"),
            )
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            queries = tile.filter(tile["seeks"])
            candidates = tile.filter(tile["offered"])
            return _find_top_k_similar(queries, candidates, calendar, count)

        tile_keys = ["other", "row", "column"]
        num_entries = cell_entries.count()
        joined = repartition_for_size(tile_assignments, ["id"], num_entries).join(
            self._sketches, "id"
        )
        partitioned = repartition_for_size(
            joined, tile_keys, num_entries * (len(calendar) // _ROW_BYTES + 1)
        )
        return partitioned.groupBy(*tile_keys).applyInArrow(search_tile, _MATCH_SCHEMA)


def _tile_struct(row: Column, column: Column) -> Column:
    return struct(row.alias("row"), column.alias("column"))


def _top_matches(matches: DataFrame, count: int) -> DataFrame:
    deduplicated = matches.groupBy("id", "other").agg(
        F.max("similarity").alias("similarity")
    )
    return top_n_per_key(
        deduplicated, ["id"], [desc("similarity"), xxhash64("id", "other")], count
    )


def _top_matches_excluding_self(matches: DataFrame, count: int) -> DataFrame:
    return _top_matches(matches.filter(col("id") != col("other")), count)


def _select_rerank_candidates(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` matches, plus up to ``k`` more within the quantization margin."""
    kth_similarity = F.min(when(col("place") <= k, col("similarity")))
    ranked = _top_matches_excluding_self(matches, 2 * k).withColumn(
        "last", kth_similarity.over(Window.partitionBy("id"))
    )
    return ranked.filter(col("similarity") >= col("last") - _SKETCH_MARGIN).drop("last")


def _quantize_vectors(
    vectors: DataFrame, calendar: pa.Array, tile_rows: int
) -> DataFrame:
    """Quantize each vector to one int8 per date, scaling its largest absolute weight to 127."""

    def quantize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, tile_rows):
            matrix = to_dense_matrix(chunk, calendar)
            quantized = np.rint(
                matrix / np.abs(matrix).max(axis=1, keepdims=True) * 127
            )
            sketches = pa.array([row.tobytes() for row in quantized.astype(np.int8)])
            yield chunk.select(["id", "hash"]).append_column("sketch", sketches)

    return vectors.mapInArrow(quantize_partition, _SKETCH_SCHEMA)


def _to_normalized_matrix(
    vectors: pa.Table | pa.RecordBatch, calendar: pa.Array
) -> np.ndarray:
    """Convert vectors or sketches to a dense matrix with L2-normalised rows."""
    if "sketch" not in vectors.column_names:
        return to_dense_matrix(vectors, calendar)
    quantized = np.frombuffer(b"".join(vectors["sketch"].to_pylist()), np.int8)
    matrix = quantized.reshape(-1, len(calendar)).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_top_k_similar(
    queries: pa.Table, candidates: pa.Table, calendar: pa.Array, count: int
) -> pa.Table:
    """Return the ``count`` most similar candidates for each query vector."""
    candidate_ids = candidates["id"].to_numpy()
    hashes = candidates["hash"].to_numpy()
    matrix, count = _to_normalized_matrix(candidates, calendar), min(
        count, len(candidate_ids)
    )

    def search_batch(batch: pa.Table) -> pa.Table:
        similarity = _to_normalized_matrix(batch, calendar) @ matrix.T
        # Break ties differently for each query so that identical vectors do not skew one cell.
        tie_breaker = np.bitwise_xor.outer(batch["hash"].to_numpy(), hashes) * 1e-31
        top_indices = np.argpartition(tie_breaker - similarity, count - 1, axis=1)[
            :, :count
        ]
        return pa.table(
            {
                "id": np.repeat(batch["id"].to_numpy(), count),
                "other": candidate_ids[top_indices].ravel(),
                "similarity": np.take_along_axis(similarity, top_indices, axis=1)
                .ravel()
                .clip(-1, 1),
            }
        )

    batch_size = max(MAX_MATRIX_CELLS // max(matrix.shape), 1)
    starts = range(0, max(queries.num_rows, 1), batch_size)
    return pa.concat_tables(
        search_batch(queries.slice(start, batch_size)) for start in starts
    )


def _compute_similarities(batch: pa.Table, calendar: pa.Array) -> pa.Table:
    """Compute each vector's similarity to its ``others``, which must all be in the batch."""
    ids = batch["id"].combine_chunks()
    candidate_lists = batch["others"].combine_chunks()
    matrix = to_dense_matrix(batch, calendar)
    candidate_ids = pc.list_flatten(candidate_lists)
    query_rows = pc.list_parent_indices(candidate_lists).to_numpy()
    candidate_rows = pc.index_in(candidate_ids, ids).to_numpy()
    similarity = np.empty(len(query_rows))
    chunk_size = max_matrix_rows(calendar)
    for start in range(0, len(query_rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        similarity[chunk] = np.vecdot(
            matrix[query_rows[chunk]], matrix[candidate_rows[chunk]]
        )
    return pa.table(
        {
            "id": ids.take(query_rows),
            "other": candidate_ids,
            "similarity": similarity.clip(-1, 1),
        }
    )
