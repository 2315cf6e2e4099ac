"""Near-duplicate document detection using a multi-index Hamming join of MinHash signatures.

Documents with identical shingle sets collapse into one node, and nodes that share a key form a
bucket. Two nodes have an edge if their signatures are close and their exact Jaccard similarity
meets the threshold. Only the connected components are needed, so edges are found in two passes
without expanding any bucket into all of its node pairs:

1. Each node is assigned to a block by its hub (``home``), the most central node in its buckets.
   Comparing nodes within each block and against its hub connects nearly all duplicates in linear
   time.
2. Nodes not connected to their hub are reassigned to separate blocks. Buckets that still span
   multiple components determine which block pairs to compare. Signatures are compared first, so
   a text is only shuffled to tiles (block pairs) where it has a candidate match.

The resulting components are exactly those of the graph of all close and similar pairs.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ratehouse.llm.arrays import sizes_to_offsets, to_padded_matrix
from ratehouse.llm.frames import find_connected_components, text_bytes
from ratehouse.llm.minhash import (
    SignatureScheme,
    extract_shingles,
    compute_minhash_sketch,
)
from ratehouse.operators.groups import Groups
from ratehouse.sources.scratch import materialize

# When sizing blocks, a node takes one extra slot per this many shingles.
_SHINGLES_PER_SLOT = 256

# Pair a bucket's blocks directly if this inflates its node and block counts by at most this factor.
_TOLERATED_WASTE = 8


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    scheme: SignatureScheme | None = None,
    block_size: int = 1_024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents have an edge if the Jaccard similarity of their word shingle sets is at least
    ``similarity``. ``component_id`` is the minimum ID in the connected component, and that document
    is marked ``kept``. The default ``scheme`` misses at most one edge in a million at the threshold.

    Null or blank text has no shingles and no edges. A row with a null ID has no edges or component
    and is kept. Rows with the same ID are treated as one document, but each gets an output row.
    """
    scheme = scheme or SignatureScheme.for_similarity(similarity)
    texts = documents.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    sketched = texts.select(
        "doc_id",
        compute_minhash_sketch(col("text"), shingle_words, scheme).alias("sketch"),
    )
    sketches = materialize(sketched.select("doc_id", "sketch.*"))
    is_eligible = isnotnull("doc_id") & (col("n_shingles") > 0)
    sketch_aggs = [F.first(name).alias(name) for name in ["n_shingles", "signature"]]
    digest_groups = sketches.filter(is_eligible).groupBy("digest")
    nodes = materialize(digest_groups.agg(F.min("doc_id").alias("node"), *sketch_aggs))

    members = _build_bucket_members(nodes, scheme)
    buckets = Groups(members, ["bucket"])
    blocks = _assign_blocks(
        _assign_home_buckets(nodes, members, buckets), ["home"], block_size
    )
    candidates = materialize(blocks.join(texts.toDF("node", "text"), "node").distinct())
    verifier = _SimilarityVerifier(
        shingle_words, Fraction(similarity).limit_denominator(10**6), scheme
    )

    singletons = candidates.withColumn("component_id", col("node"))
    edges = _verify_candidates(
        _build_intra_block_tiles(candidates), singletons, verifier
    )
    components = find_connected_components(edges)
    reassigned = _reassign_blocks(candidates.drop("text"), components, block_size)
    block_pairs = _find_cross_block_pairs(
        members, buckets, reassigned, scheme, block_size
    )
    tiles = _build_cross_block_tiles(block_pairs, reassigned, scheme)
    cross_block_edges = _verify_candidates(
        tiles, candidates.select("node", "text"), verifier
    )
    if not cross_block_edges.isEmpty():
        components = find_connected_components(edges.union(cross_block_edges))

    digest_components = _with_components(nodes, components).select(
        "digest", "component_id"
    )
    component = when(is_eligible, col("component_id")).otherwise(col("doc_id"))
    return (
        Groups(sketches, ["digest"])
        .join(sketches, digest_components, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", equal_null("doc_id", "component_id"))
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate documents, retaining those that `find_near_duplicate_groups` marks as kept.

    If several non-blank rows share a kept ID, only the row whose text sorts first is retained.
    """
    groups = find_near_duplicate_groups(documents, **options)
    eligible = groups.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    id_stats = eligible.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_ids = materialize(id_stats.filter(~col("kept") | (col("n") > 1)))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)

    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return filter_by_ids(affected_ids, "anti")
    min_text_row = min_by(struct("*"), "text").alias("row")
    deduplicated = (
        filter_by_ids(repeated_ids, "semi")
        .groupBy("doc_id")
        .agg(min_text_row)
        .select("row.*")
    )
    return filter_by_ids(affected_ids, "anti").union(deduplicated)


@dataclass(frozen=True)
class _SimilarityVerifier:
    shingle_words: int
    similarity: Fraction
    scheme: SignatureScheme

    def forest(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the verified edges between a tile's two blocks."""
        signatures = to_padded_matrix(tile["signature"])
        components = np.asarray(tile["component_id"]).copy()
        is_intra_block = np.equal(tile["first"], tile["second"])
        is_first = np.equal(tile["block"], tile["first"])
        is_probe, is_candidate = sorted(
            [is_intra_block | is_first, is_intra_block | ~is_first], key=np.sum
        )
        shingle_sets, n_distinct = self._numbered_sets(tile["text"])
        shingle_mask = np.zeros(n_distinct, bool)
        edges = []
        for probe in np.flatnonzero(is_probe):
            is_candidate[probe] = False
            candidates = np.flatnonzero(
                is_candidate & (components != components[probe])
            )
            neighbors = candidates[
                self.scheme.are_close(signatures[probe], signatures[candidates])
            ]
            if not len(neighbors):
                continue
            matches = neighbors[
                self._are_similar(
                    shingle_sets[probe],
                    [shingle_sets[i] for i in neighbors],
                    shingle_mask,
                )
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            edges += [(probe, other) for other in matches[first_indices]]
        left, right = np.asarray(tile["node"])[np.array(edges, int).reshape(-1, 2).T]
        return pa.table({"left": left, "right": right})

    def _numbered_sets(self, texts: pa.ChunkedArray) -> tuple[list[np.ndarray], int]:
        shingle_ids = defaultdict(count().__next__)
        shingle_sets = []
        for text in texts.to_pylist():
            shingles = map(b" ".join, extract_shingles(text, self.shingle_words))
            shingle_sets.append(
                np.fromiter(map(shingle_ids.__getitem__, shingles), np.intp)
            )
        return shingle_sets, len(shingle_ids)

    def _are_similar(
        self, own: np.ndarray, candidate_sets: list, shingle_mask: np.ndarray
    ) -> np.ndarray:
        offsets = sizes_to_offsets(list(map(len, candidate_sets)))
        shingle_mask[own] = True
        intersection = np.diff(
            sizes_to_offsets(shingle_mask[np.concatenate(candidate_sets)])[offsets]
        )
        shingle_mask[own] = False
        union = len(own) + np.diff(offsets) - intersection
        threshold = self.similarity
        return (intersection * threshold.denominator >= union * threshold.numerator) & (
            union > 0
        )


def _build_bucket_members(nodes: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return the members of each ``bucket`` with at least two nodes.

    Keys with identical node sets are merged into one bucket. ``weight`` counts a node's key
    collisions with other nodes in that bucket.
    """
    keys = scheme.keyed(nodes.select("node", "signature"))
    aggregates = {"size": F.count("*"), "bucket": bit_xor(xxhash64("node"))}
    shared_keys = (
        Groups(keys, ["key"]).with_totals(keys, **aggregates).filter(col("size") > 1)
    )
    weight = F.sum(col("size") - 1).alias("weight")
    return materialize(shared_keys.groupBy("bucket", "node").agg(weight))


def _assign_home_buckets(
    nodes: DataFrame, members: DataFrame, buckets: Groups
) -> DataFrame:
    """Return each bucketed node with its hub (``home``), the most central node in its buckets.

    An original has more key collisions than any of its modified copies, so it is usually their hub.
    """
    collisions = F.sum("weight").over(Window.partitionBy("node"))
    ranked = members.withColumn("rank", struct(collisions.alias("meetings"), "node"))
    leaders_by_node = buckets.with_totals(ranked, leader=F.max("rank")).groupBy("node")
    return leaders_by_node.agg(F.max("leader")["node"].alias("home")).join(
        nodes.drop("digest"), "node"
    )


def _assign_blocks(nodes: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Add a ``block`` column that hash-partitions each key group into blocks of bounded size."""
    nodes = materialize(nodes)
    total_slots = F.sum(1 + col("n_shingles") / _SHINGLES_PER_SLOT)
    slice_counts = nodes.groupBy(*keys).agg(
        ceil(total_slots / block_size).alias("slices")
    )
    block = xxhash64(*keys, _hash_slice_id(col("slices")))
    return (
        Groups(nodes, keys)
        .join(nodes, slice_counts, "inner")
        .withColumn("block", block)
        .drop("slices")
    )


def _reassign_blocks(
    nodes: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Reassign blocks, separating nodes that are connected to their hub from those that are not.

    ``met_in`` is the previous block, in which all pairs have already been checked.
    """
    labeled = _with_components(nodes, components).withColumnRenamed("block", "met_in")
    with_hub_component = Groups(nodes, ["home"]).join(
        labeled, components.toDF("home", "of_home"), "left"
    )
    flagged = with_hub_component.withColumn(
        "is_home", equal_null("component_id", "of_home")
    )
    blocks = _assign_blocks(flagged, ["home", "is_home"], block_size)
    return materialize(
        blocks.select("node", "block", "met_in", "component_id", "signature")
    )


def _build_intra_block_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block, containing its nodes and their hub."""
    node = explode(array("node", "home")).alias("node")
    return (
        candidates.select("block", "block", node)
        .toDF("first", "second", "node")
        .distinct()
    )


def _find_cross_block_pairs(
    members: DataFrame,
    buckets: Groups,
    nodes: DataFrame,
    scheme: SignatureScheme,
    size: int,
) -> DataFrame:
    """Find block pairs covering each bucket's close node pairs not yet compared or connected.

    A large duplicate cluster fills the same blocks across many buckets, so these dense buckets
    pair their blocks directly. Sparse buckets, which hold only a small fraction of their blocks'
    nodes, are filtered by signature comparison first.
    """
    block_nodes = F.count("*").over(Window.partitionBy("block"))
    block_members = members.join(
        nodes.drop("signature").withColumn("block_nodes", block_nodes), "node"
    )
    cells = _find_unresolved_cells(block_members, buckets, size)
    dense_cells = cells.filter("is_dense").select("bucket", "block", "is_firm")
    cell_pairs = dense_cells.filter("NOT is_firm").join(
        dense_cells.toDF("bucket", "other", "_"), "bucket"
    )
    dense_pairs = cell_pairs.select(least("block", "other"), greatest("block", "other"))
    sparse_members = block_members.join(
        cells.filter("NOT is_dense"), ["bucket", "block"]
    )
    return (
        _find_similar_blocks(sparse_members, nodes, scheme)
        .union(dense_pairs)
        .distinct()
    )


def _find_unresolved_cells(
    block_members: DataFrame, buckets: Groups, size: int
) -> DataFrame:
    """Return one row per (bucket, block) cell for buckets that may have undiscovered edges.

    ``is_firm`` marks cells entirely within the bucket's main component. These need no comparison
    with each other, so the cost is driven by the nodes outside that component. ``firm`` and
    ``loose`` count the slices of ``size`` nodes needed for the bucket's marked and unmarked cells.
    """
    min_max_aggs = [
        agg(name) for name in ["component_id", "met_in"] for agg in [F.min, F.max]
    ]
    cells = materialize(
        block_members.groupBy("bucket", "block", "block_nodes")
        .agg(F.count("*"), *min_max_aggs)
        .toDF(
            "bucket",
            "block",
            "block_nodes",
            "nodes",
            "least",
            "most",
            "first_met",
            "last_met",
        )
    )
    single_component = when(col("least") == col("most"), col("least"))
    node_count = col("nodes")
    unresolved = buckets.with_totals(
        cells,
        main=F.max(
            struct(
                isnotnull(single_component), node_count, single_component.alias("id")
            )
        ),
        **{f"bucket_{name}": F.min(name) for name in ["least", "first_met"]},
        **{f"bucket_{name}": F.max(name) for name in ["most", "last_met"]},
    ).filter("bucket_least < bucket_most AND bucket_first_met < bucket_last_met")
    in_main_component = coalesce(single_component == col("main.id"), lit(False))
    cell_stats = buckets.with_totals(
        unresolved.withColumn("is_firm", in_main_component),
        in_bucket=F.sum(node_count),
        in_firm=F.sum(node_count * col("is_firm").cast("int")),
        in_blocks=F.sum("block_nodes"),
        blocks=F.count("*"),
    )
    bucket_size = col("in_bucket")
    main_size = col("in_firm")
    overhead = greatest(
        col("in_blocks") / bucket_size, col("blocks") / ceil(bucket_size / size)
    )
    return materialize(
        cell_stats.select(
            "bucket",
            "block",
            "is_firm",
            (overhead <= _TOLERATED_WASTE).alias("is_dense"),
            ceil((bucket_size - main_size) / size).alias("loose"),
            ceil(main_size / size).alias("firm"),
        )
    )


def _find_similar_blocks(
    members: DataFrame, nodes: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Compare each ``loose`` slice with all slices in its bucket and return matching block pairs."""
    in_main_component = col("is_firm")
    unresolved_slices = col("loose")
    main_slices = col("firm")
    slice_id = when(
        in_main_component, unresolved_slices + _hash_slice_id(main_slices)
    ).otherwise(_hash_slice_id(unresolved_slices))
    target_slice_ids = sequence(
        lit(0),
        when(in_main_component, unresolved_slices).otherwise(
            unresolved_slices + main_slices
        )
        - 1,
    )
    tile_rows = (
        members.join(nodes.select("node", "signature"), "node")
        .withColumns({"slice": slice_id, "other": explode(target_slice_ids)})
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .select("bucket", "low", "high", "slice", *nodes.columns)
    )

    def find_block_pairs(tile: pa.Table) -> pa.Table:
        row_indices, matched_blocks = _find_matching_blocks(tile, scheme)
        first, second = np.unique(
            np.sort([tile["block"].take(row_indices), matched_blocks], axis=0), axis=1
        )
        return pa.table({"first": first, "second": second})

    tiles = tile_rows.groupBy("bucket", "low", "high")
    return tiles.applyInArrow(find_block_pairs, "first bigint, second bigint")


def _build_cross_block_tiles(
    pairs: DataFrame, nodes: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Build one tile per block pair, containing only nodes with a signature match in that tile."""

    def select_matching_rows(tile: pa.Table) -> pa.Table:
        return tile.take(_find_matching_blocks(tile, scheme)[0])

    block = explode(array_distinct(array("low", "high")))
    pair_nodes = (
        pairs.toDF("low", "high").withColumn("block", block).join(nodes, "block")
    )
    tile_rows = pair_nodes.withColumn("slice", col("block"))
    matched_rows = tile_rows.groupBy("low", "high").applyInArrow(
        select_matching_rows, tile_rows.schema
    )
    return matched_rows.withColumnsRenamed({"low": "first", "high": "second"})


def _find_matching_blocks(
    tile: pa.Table, scheme: SignatureScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Compare slices ``low`` and ``high``; return row indices and the blocks of their matches."""
    signatures = to_padded_matrix(tile["signature"])
    components = np.asarray(tile["component_id"])
    previous_blocks = np.asarray(tile["met_in"])
    blocks, row_to_block = np.unique(tile["block"], return_inverse=True)
    side_masks = [np.equal(tile["slice"], tile[side]) for side in ["low", "high"]]
    is_probe, is_candidate = sorted(side_masks, key=np.sum)
    has_match = np.zeros((len(tile), len(blocks)), bool)
    for probe in np.flatnonzero(is_probe):
        is_candidate[probe] = False
        needs_comparison = (components != components[probe]) & (
            previous_blocks != previous_blocks[probe]
        )
        candidates = np.flatnonzero(is_candidate & needs_comparison)
        neighbors = candidates[
            scheme.are_close(signatures[probe], signatures[candidates])
        ]
        has_match[probe, row_to_block[neighbors]] = has_match[
            neighbors, row_to_block[probe]
        ] = True
    row_indices, block_indices = np.nonzero(has_match)
    return row_indices, blocks[block_indices]


def _verify_candidates(
    tiles: DataFrame, nodes: DataFrame, verifier: _SimilarityVerifier
) -> DataFrame:
    tile_groups = tiles.join(nodes, "node").groupBy("first", "second")
    edges = tile_groups.applyInArrow(
        lambda tile: verifier.forest(tile), "left bigint, right bigint"
    )
    return materialize(edges)


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component_id", coalesce("component_id", "node"))


def _hash_slice_id(n_slices: Column) -> Column:
    return pmod(xxhash64("node"), n_slices)
