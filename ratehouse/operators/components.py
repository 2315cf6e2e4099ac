"""Connected components by local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions"
(2018). Each pass shrinks the graph by a constant factor in expectation, so even long chains take
a logarithmic number of passes.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ratehouse.operators.groups import Groups, get_max_group_size
from ratehouse.session import get_group_row_limit
from ratehouse.sources.scratch import materialize


def connected_components(edges: DataFrame, graph_col: str) -> DataFrame:
    """Return one row per ``node`` of each graph, with a ``label`` identifying its component.

    ``edges`` holds undirected edges with endpoints ``left`` and ``right``, and a graph ID in
    ``graph_col``. The graphs are contracted with joins until each fits in a single task.
    """
    edges = materialize(edges.select(graph_col, "left", "right").distinct())
    contractions = []
    while get_max_group_size(edges, [graph_col]) > get_group_row_limit(
        edges.sparkSession
    ):
        contractions.append(
            materialize(
                _assign_min_hash_labels(edges, graph_col, seed=len(contractions))
            )
        )
        edges = materialize(_contract_edges(edges, contractions[-1], graph_col))

    schema = edges.toDF(graph_col, "node", "label").schema
    labels = edges.groupBy(graph_col).applyInPandas(_label_small_graph, schema)
    for contraction in reversed(contractions):
        parent_labels = labels.toDF(graph_col, "label", "coarser")
        groups = Groups(contraction, [graph_col, "label"])
        joined = groups.join(contraction, groups.settled(parent_labels), "left")
        labels = joined.select(
            graph_col, "node", coalesce("coarser", "label").alias("label")
        )
    return labels


def _assign_min_hash_labels(edges: DataFrame, graph_col: str, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ["left", "right"]
    ]
    candidates = edges.select(
        graph_col,
        explode(array("left", "right")).alias("node"),
        least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy(graph_col, "node").agg(
        F.min("offer")["node"].alias("label")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame, graph_col: str) -> DataFrame:
    for endpoint in ["left", "right"]:
        groups = Groups(edges, [graph_col, endpoint])
        relabelled = groups.join(
            edges, labels.withColumnRenamed("node", endpoint), "inner"
        )
        edges = relabelled.drop(endpoint).withColumnRenamed("label", endpoint)
        if endpoint == "left":
            edges = materialize(edges)
    non_loop_edges = edges.where(col("left") != col("right"))
    return non_loop_edges.select(
        graph_col,
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    ).distinct()


def find_component_min_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, for IDs in ``range(num_nodes)``."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        labels_differ = labels[left] != labels[right]
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
    return labels


def _label_small_graph(edges: pd.DataFrame) -> pd.DataFrame:
    endpoint_ids, nodes = pd.factorize(pd.concat([edges["left"], edges["right"]]))
    labels = find_component_min_nodes(len(nodes), *endpoint_ids.reshape(2, -1))
    return pd.DataFrame(
        {edges.columns[0]: edges.iat[0, 0], "node": nodes, "label": nodes[labels]}
    )
