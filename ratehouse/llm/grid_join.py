"""Groups of near-duplicate embeddings, by an exact join in epsilon grid order.

After Böhm, Braunmüller, Krebs and Kriegel, "Epsilon Grid Order" (2001). Unit vectors with a
cosine of at least t lie within epsilon = sqrt(2 - 2t) of each other, and projecting them onto
their leading principal axes only brings them closer. The vectors are sorted by their cells in a
grid of that width. Intervals of this sequence are then joined recursively, and a pair of
intervals is dropped as soon as their bounding boxes are further apart than epsilon.

The recursion runs as joins down to blocks that fit a task, and goes on inside the tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    equal_null,
    exists,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from ratehouse.llm.arrays import listed, to_padded_matrix
from ratehouse.llm.frames import (
    apply_kernel,
    is_finite_vector,
    find_connected_components,
    total,
)
from ratehouse.operators.components import find_component_min_nodes
from ratehouse.operators.groups import Groups
from ratehouse.operators.ordering import number_rows
from ratehouse.sources.scratch import materialize

# Into how many intervals each join splits one.
_FAN_OUT = 16

# Intervals up to this length are multiplied out.
_LEAF_SIZE = 256

# The axes are found within this many leading components. Others count in the cosine all the same.
_AXIS_COMPONENTS = 1_024

# Added to epsilon, so that rounding never prunes a pair.
_FLOAT_TOLERANCE = 1e-7

# The two halves of the 128-bit hash that tells distinct vectors apart.
_DIGEST_COLUMNS = ["hash", "check"]


def group_similar_embeddings(
    embeddings: DataFrame, cosine: float = 0.93, axes: int = 8, block_size: int = 4_096
) -> DataFrame:
    """One row per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they agree in ``label`` and in the length of ``embedding``, and their
    cosine is at least ``cosine``. ``component_id`` is the least id reachable by links, and that
    vector is ``kept``. Equal vectors are joined once, and link with each other, also under one id.
    Different vectors under one id count their own links, and share a component.

    A row links with nothing if its id or label is null, or if its vector is null, zero or holds
    a null or non-finite component. A row without an id has no component, and is kept.
    """
    if not -1 <= cosine <= 1:
        raise ValueError("cosine must lie between -1 and 1")
    vector = col("embedding").cast("array<double>")
    is_usable = is_finite_vector(vector) & exists(vector, lambda value: value != 0)
    group = struct("label", F.size(vector).alias("width"))
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        (is_usable & isnotnull("label") & isnotnull("vec_id")).alias("can_link"),
        *(xxhash64(lit(half), group, vector).alias(half) for half in _DIGEST_COLUMNS),
        group.alias("group"),
        vector.alias("vector"),
    )
    members = rows.filter("can_link")
    alike = [F.first(name).alias(name) for name in ["group", "vector"]]
    copies = [F.min("vec_id").alias("node"), F.count("*").alias("copies")]
    nodes = materialize(members.groupBy(*_DIGEST_COLUMNS).agg(*copies, *alike))

    epsilon = math.sqrt(2 - 2 * cosine) + _FLOAT_TOLERANCE
    sequence = _with_grid_order(nodes, epsilon, axes, block_size)
    pairs = find_candidate_block_pairs(sequence, epsilon, axes)
    found = materialize(_join_blocks(sequence, pairs, cosine, epsilon))
    links = (
        found.filter(col("node") != col("root"))
        .select("node", "root")
        .toDF("left", "right")
    )
    results = (
        nodes.join(
            found.groupBy(*_DIGEST_COLUMNS).agg(F.sum("links").alias("links")),
            _DIGEST_COLUMNS,
            "left",
        )
        .join(find_connected_components(links), "node", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .withColumn("component_id", coalesce("component_id", "node"))
        .select(*_DIGEST_COLUMNS, "n_links", "component_id")
    )
    ids = materialize(members.select("vec_id", *_DIGEST_COLUMNS))
    return (
        Groups(ids, _DIGEST_COLUMNS)
        .join(ids, results, "inner")
        .select("vec_id", "n_links", "component_id")
        .union(rows.filter(~col("can_link")).select("vec_id", lit(0), "vec_id"))
        .withColumn("kept", equal_null("vec_id", "component_id"))
    )


def find_candidate_block_pairs(
    sequence: DataFrame, epsilon: float, axes: int
) -> DataFrame:
    """The pairs of blocks, ``first`` up to ``second``, that may hold vectors within epsilon."""
    ends = {"least": col("group"), "most": col("group")}
    corners = {"low": col("point"), "high": col("point")}
    blocks = materialize(
        _merge_bounding_boxes(sequence.withColumns(ends | corners), 1, axes)
    )
    length, count = 1, blocks.count()
    while length < count:
        length *= _FAN_OUT

    first = col("first_box")
    second = col("second_box")
    gaps = [
        greatest(
            first.low[axis] - second.high[axis], second.low[axis] - first.high[axis]
        )
        for axis in range(axes)
    ]
    share_group = (first.least <= second.most) & (second.least <= first.most)
    are_close = share_group & (
        sum(greatest(gap, lit(0)) ** 2 for gap in gaps) <= epsilon**2
    )
    pairs = (
        blocks.filter(col("block") == 0)
        .select("block", "block")
        .toDF("first", "second")
    )
    while length > 1:
        length //= _FAN_OUT
        boxes = _merge_bounding_boxes(blocks, length, axes).select(
            "block", struct(*ends, *corners)
        )
        for side in ["first", "second"]:
            children = F.sequence(col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1)
            split = pairs.withColumn(side, explode(children))
            pairs = split.join(boxes.toDF(side, f"{side}_box"), side)
        pairs = pairs.filter(are_close & (col("first") <= col("second")))
        pairs = materialize(pairs.select("first", "second"))
    return pairs


def find_candidate_interval_pairs(
    points: np.ndarray, epsilon: float, first: slice, second: slice
) -> Iterator[tuple[slice, slice]]:
    """The pairs of short intervals, within two equal or disjoint ones, that cannot be ruled out."""
    one, other = points[first], points[second]
    if not len(one) or not len(other):
        return
    gaps = np.maximum(
        one.min(axis=0) - other.max(axis=0), other.min(axis=0) - one.max(axis=0)
    )
    if np.linalg.norm(gaps.clip(0)) > epsilon:
        return
    if max(len(one), len(other)) <= _LEAF_SIZE:
        yield first, second
        return
    longer, shorter = (first, second) if len(one) >= len(other) else (second, first)
    middle = (longer.start + longer.stop) // 2
    head = slice(longer.start, middle)
    tail = slice(middle, longer.stop)
    within = [(head, head), (head, tail), (tail, tail)]
    for pair in within if first == second else [(head, shorter), (tail, shorter)]:
        yield from find_candidate_interval_pairs(points, epsilon, *pair)


def _with_grid_order(
    nodes: DataFrame, epsilon: float, axes: int, block_size: int
) -> DataFrame:
    """The nodes with their projected ``point``, their ``rank`` in the order and its ``block``."""
    directions = _compute_principal_axes(nodes, axes)

    def project(vectors: pa.Array) -> pa.Array:
        units = _to_unit_vectors(vectors)[:, : len(directions)]
        points = units @ directions[: units.shape[1]]
        return listed(points.ravel(), np.arange(len(points) + 1) * axes)

    point = apply_kernel(col("vector"), lambda: project, "array<double>").alias("point")
    placed = nodes.select(*_DIGEST_COLUMNS, "node", "copies", "group", "vector", point)
    cell = array(*(floor(col("point")[axis] / epsilon) for axis in range(axes)))
    ranked = number_rows(placed, ["group", cell, "point", "node"], "rank")
    return ranked.withColumn("block", expr(f"(rank - 1) div {block_size}"))


def _compute_principal_axes(nodes: DataFrame, axes: int) -> np.ndarray:
    """Orthonormal columns along which the unit vectors vary most; zeros if there are too few."""
    width = min(nodes.agg(F.max("group.width")).first()[0] or 1, _AXIS_COMPONENTS)

    def add(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        rows = np.column_stack(
            [np.ones(len(batch)), _to_unit_vectors(batch["vector"])[:, :width]]
        )
        sums.reshape(width + 1, -1)[: rows.shape[1], : rows.shape[1]] += rows.T @ rows

    moments = total(nodes.select("vector"), (width + 1) ** 2, add).reshape(
        width + 1, -1
    )
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    leading = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :axes]
    return np.pad(leading, [(0, 0), (0, axes - leading.shape[1])])


def _merge_bounding_boxes(boxes: DataFrame, length: int, axes: int) -> DataFrame:
    """The range of groups and the bounding box of each interval of ``length`` blocks."""
    return boxes.groupBy(expr(f"block div {length}").alias("block")).agg(
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        array(*(F.min(col("low")[axis]) for axis in range(axes))).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in range(axes))).alias("high"),
    )


def _join_blocks(
    sequence: DataFrame, pairs: DataFrame, cosine: float, epsilon: float
) -> DataFrame:
    """For each linked ``node`` of each pair of blocks, its ``links`` and a ``root`` it reaches."""

    def join(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        units = _to_unit_vectors(tile["vector"])
        points = to_padded_matrix(tile["point"])
        copies = np.asarray(tile["copies"])
        size = len(tile)
        border = int(np.equal(tile["block"], tile["first"]).sum())
        is_own = tile["first"][0] == tile["second"][0]
        sides = slice(0, border), slice(0 if is_own else border, size)
        links = np.zeros(size, np.int64)
        roots = np.arange(size)
        for one, other in find_candidate_interval_pairs(points, epsilon, *sides):
            is_linked = units[one] @ units[other].T >= cosine
            if one == other:
                is_linked = np.triu(is_linked, 1)
            if is_linked.any():
                links[one] += is_linked @ copies[other]
                links[other] += copies[one] @ is_linked
                left, right = np.nonzero(is_linked & (roots[one, None] != roots[other]))
                roots = find_component_min_nodes(
                    size, roots[one][left], roots[other][right]
                )[roots]
        names = {name: tile[name] for name in [*_DIGEST_COLUMNS, "node"]}
        found = pa.table({**names, "links": links, "root": tile["node"].take(roots)})
        return found.filter(links > 0)

    sides = pairs.withColumn("block", explode(array_distinct(array("first", "second"))))
    tiles = sides.join(sequence, "block").groupBy("first", "second", "group")
    schema = "hash bigint, check bigint, node bigint, links bigint, root bigint"
    return tiles.applyInArrow(join, schema)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = to_padded_matrix(vectors)
    # Scaling first keeps the squares of very large and very small components finite and non-zero.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
