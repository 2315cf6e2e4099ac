"""Connected components and shortest conversion routes in the graph of currency quotes."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from ratehouse.functions.dates import is_in_dates
from ratehouse.models.pairs import lowest_rates, filter_valid_rates
from ratehouse.operators.components import connected_components
from ratehouse.operators.groups import Groups, get_max_group_size
from ratehouse.operators.rows import collect_distinct_dates, first_row_per_key
from ratehouse.schemas import PAIR_KEY, RATE_KEY, RATES, REPORTING_CURRENCY
from ratehouse.session import get_group_row_limit
from ratehouse.sources.scratch import materialize


def monthly_networks(rates: DataFrame) -> DataFrame:
    """Label each month's currencies with their connected component's minimum code and size."""
    links = (
        filter_valid_rates(rates)
        .select(trunc("date", "month"), *PAIR_KEY)
        .toDF("month", "left", "right")
    )
    labels = materialize(connected_components(links, "month"))
    components = Groups(labels, ["month", "label"]).with_totals(
        labels, network=F.min("node"), members=count("*")
    )
    return components.select(
        "month", col("node").alias("currency"), "network", "members"
    )


def shortest_routes(rates: DataFrame, reporting: str = REPORTING_CURRENCY) -> DataFrame:
    """Price each currency on each date using the route with the fewest hops from ``reporting``.

    Most currencies are leaf nodes, quoted against a single base, so no route passes through them.
    In large graphs they are excluded from the search and priced afterwards with a single join.
    """
    links = filter_valid_rates(rates)
    counts_by_date = materialize(links.groupBy("date").count())
    source_nodes = counts_by_date.select(
        "date",
        lit(reporting).alias("currency"),
        lit(0).alias("hops"),
        lit(reporting).alias("via"),
        lit(1.0).alias("price"),
    )
    if counts_by_date.filter(
        col("count") > get_group_row_limit(rates.sparkSession)
    ).isEmpty():
        routes = _run_bfs_per_date(links, source_nodes)
    else:
        flagged_links = materialize(_with_leaf_flag(links, reporting))
        non_leaf_links = materialize(
            lowest_rates(flagged_links.filter(~col("dead_end")))
        )
        non_leaf_routes = materialize(_run_bfs(non_leaf_links, source_nodes))
        leaf_routes = _get_leaf_routes(
            flagged_links.filter("dead_end"), non_leaf_routes.unionByName(source_nodes)
        )
        routes = non_leaf_routes.unionByName(leaf_routes)
    return routes.withColumnRenamed("price", f"per_{reporting.lower()}")


def _with_leaf_flag(links: DataFrame, reporting: str) -> DataFrame:
    """Add a ``dead_end`` flag for targets, other than ``reporting``, that occur in no other pair."""
    endpoints = (
        links.select(*PAIR_KEY)
        .distinct()
        .select(explode(array(*PAIR_KEY)).alias("target_currency"))
    )
    is_leaf = (count("*") == 1) & (col("target_currency") != reporting)
    leaf_flags = materialize(
        endpoints.groupBy("target_currency").agg(is_leaf.alias("dead_end"))
    )
    return Groups(links, ["target_currency"]).join(links, leaf_flags, "inner")


def _get_leaf_routes(links: DataFrame, visited: DataFrame) -> DataFrame:
    """Build routes to leaf currencies by extending the route to each base by one hop."""
    base_routes = visited.select(
        "date", col("currency").alias("base_currency"), "hops", "price"
    )
    candidates = Groups(links, ["date", "base_currency"]).join(
        links, base_routes, "inner"
    )
    min_price = F.min(col("price") * col("rate"))
    best_routes = candidates.groupBy(*RATE_KEY, "hops").agg(min_price.alias("price"))
    return best_routes.select(
        "date",
        col("target_currency").alias("currency"),
        (col("hops") + 1).alias("hops"),
        col("base_currency").alias("via"),
        "price",
    )


def _run_bfs(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Run a distributed breadth-first search (BFS) over all dates at once.

    Each hop takes two joins and removes the links incident to the frontier. Once every date's
    remaining links fit in a single task, the search finishes locally for each date.
    """
    frontiers = []
    while get_max_group_size(links, ["date"]) > get_group_row_limit(links.sparkSession):
        links, frontier = _expand_frontier(links, frontier)
        frontiers.append(frontier)
    return reduce(DataFrame.unionByName, frontiers, _run_bfs_per_date(links, frontier))


def _run_bfs_per_date(links: DataFrame, frontier: DataFrame) -> DataFrame:
    by_date = links.groupBy("date").cogroup(frontier.groupBy("date"))
    return by_date.applyInArrow(_run_local_bfs, frontier.schema)


def _expand_frontier(
    links: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Advance the BFS by one hop and return the remaining links and the next frontier."""
    frontier_state = frontier.select("date", "currency", struct("hops", "price"))
    joined = links
    for side in ["base", "target"]:
        join_key = ["date", f"{side}_currency"]
        joined = Groups(links, join_key).join(
            joined, frontier_state.toDF(*join_key, side), "left"
        )
    joined = materialize(joined.filter(isnull("base") | isnull("target")))
    is_reverse = col("backwards")

    def choose_by_direction(forward_value: Column, reverse_value: Column) -> Column:
        return when(is_reverse, reverse_value).otherwise(forward_value)

    parent = coalesce("base", "target")
    base = col("base_currency")
    target = col("target_currency")
    rate = col("rate")
    candidates = (
        joined.filter(parent.isNotNull())
        .withColumn("backwards", isnull("base"))
        .select(
            "date",
            choose_by_direction(target, base).alias("currency"),
            (parent["hops"] + 1).alias("hops"),
            choose_by_direction(base, target).alias("via"),
            choose_by_direction(parent["price"] * rate, parent["price"] / rate).alias(
                "price"
            ),
            "backwards",
            "rate",
        )
    )
    best_routes = first_row_per_key(
        candidates, ["date", "currency"], ["via", "backwards", "rate"]
    )
    next_frontier = materialize(best_routes.drop("backwards", "rate"))
    remaining_links = joined.filter(
        parent.isNull() & is_in_dates("date", collect_distinct_dates(next_frontier))
    )
    return remaining_links.select(*RATES), next_frontier


def _run_local_bfs(key: tuple, links: pa.Table, frontier: pa.Table) -> pa.Table:
    """Finish one date's BFS in memory, with the same tie-breaking as `_expand_frontier`."""
    currency_columns = [
        links["base_currency"],
        links["target_currency"],
        frontier["currency"],
    ]
    codes = (
        pa.concat_arrays([column.combine_chunks() for column in currency_columns])
        .unique()
        .sort()
    )
    base, target, frontier_ids = (
        pc.index_in(column, codes).to_numpy() for column in currency_columns
    )
    src = np.concatenate([base, target])
    dst = np.concatenate([target, base])
    is_reverse = np.repeat([False, True], len(base))
    rate = np.tile(links["rate"].to_numpy(), 2)
    link_order = np.lexsort((rate, is_reverse, src))
    src_offsets = np.searchsorted(src[link_order], np.arange(len(codes) + 1))

    hops, parent = np.full((2, len(codes)), -1, np.int32)
    price = np.zeros(len(codes))
    hops[frontier_ids], price[frontier_ids] = (
        frontier["hops"].to_numpy(),
        frontier["price"].to_numpy(),
    )
    frontier_ids = np.sort(frontier_ids)
    while len(frontier_ids):
        degrees = src_offsets[frontier_ids + 1] - src_offsets[frontier_ids]
        offsets = np.repeat(src_offsets[frontier_ids + 1] - degrees.cumsum(), degrees)
        candidates = link_order[offsets + np.arange(len(offsets))]
        candidates = candidates[hops[dst[candidates]] < 0]
        frontier_ids, first_indices = np.unique(dst[candidates], return_index=True)
        best_links = candidates[first_indices]
        parent[frontier_ids], hops[frontier_ids] = (
            src[best_links],
            hops[src[best_links]] + 1,
        )
        parent_price = price[src[best_links]]
        with np.errstate(over="ignore"):
            price[frontier_ids] = np.where(
                is_reverse[best_links],
                parent_price / rate[best_links],
                parent_price * rate[best_links],
            )

    discovered_ids = np.flatnonzero(parent >= 0)
    return pa.table(
        {
            "date": pa.repeat(key[0], len(discovered_ids)),
            "currency": codes.take(discovered_ids),
            "hops": hops[discovered_ids],
            "via": codes.take(parent[discovered_ids]),
            "price": price[discovered_ids],
        }
    )
