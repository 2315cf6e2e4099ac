"""Test join-based and in-task route and network searches against a pure Python reference."""

import math
import random
from collections import defaultdict

import pytest

from ratehouse.analytics import routes
from ratehouse.schemas import RATES
from ratehouse.session import GROUP_ROWS_SETTING
from ratehouse.sources.inputs import read_rates
from tests.awkward import EDGE_CASE_CODES, EDGE_CASE_RATES
from tests.support import day, create_df, collect_sorted_tuples


def generate_random_quotes():
    rng = random.Random(5)
    codes = ["QZD", *EDGE_CASE_CODES, *"ABCDEFGHIJKL"]
    rates = [0.5, 2.0, 3.0, 7.0, 11.0] * 4 + EDGE_CASE_RATES
    quotes = [
        (day(offset), rng.choice(codes), rng.choice(codes), rng.choice(rates))
        for offset, count in [(0, 60), (1, 25), (40, 14)]
        for _ in range(count)
    ]
    quotes += [(date, target, base, 0.25) for date, base, target, _ in quotes[::4]]
    quotes += [
        (day(offset), code, f"end of {code}", 3.0)
        for offset in [0, 40]
        for code in codes
    ]
    quotes += [(day(0), "ONLY A BASE", "A", 4.0)]
    quotes += [(*quote[:3], 2.5) for quote in quotes[::3]]
    return quotes + [(day(70), "ONLY", "ONLY", 1.0)] * 60


def build_min_rate_graphs(quotes, get_period):
    graphs = defaultdict(dict)
    for date, base, target, rate in quotes:
        if 0 < rate < math.inf:
            graph = graphs[get_period(date)]
            graph[base, target] = min(rate, graph.get((base, target), rate))
    return graphs


def find_routes(graph, source):
    routes_by_code = {source: (0, None, 1.0)}
    frontier = [source]
    while frontier:
        visited = set(routes_by_code)
        for node in sorted(frontier):
            hops, _, path_rate = routes_by_code[node]
            for neighbor in {
                code for edge in graph if node in edge for code in edge
            } - set(routes_by_code):
                direct_rate = graph.get((node, neighbor))
                cross_rate = (
                    path_rate * direct_rate
                    if direct_rate
                    else path_rate / graph[neighbor, node]
                )
                routes_by_code[neighbor] = hops + 1, node, cross_rate
        frontier = set(routes_by_code) - visited
    return routes_by_code


def expected_routes(quotes):
    return sorted(
        (date, code, *route)
        for date, graph in build_min_rate_graphs(quotes, lambda date: date).items()
        for code, route in find_routes(graph, "QZD").items()
        if code != "QZD"
    )


def expected_networks(quotes):
    rows = []
    for month, graph in build_min_rate_graphs(
        quotes, lambda date: date.replace(day=1)
    ).items():
        unvisited = {code for edge in graph for code in edge}
        while unvisited:
            component = set(find_routes(graph, unvisited.pop()))
            rows += [
                (month, code, min(component), len(component)) for code in component
            ]
            unvisited -= component
    return sorted(rows)


@pytest.mark.parametrize("task_rows", [1, 70, 1000])
def test_routes(spark, setting, task_rows):
    setting(GROUP_ROWS_SETTING, task_rows)
    quotes = generate_random_quotes()
    assert max(route[2] for route in expected_routes(quotes)) >= 3
    assert collect_sorted_tuples(
        routes.shortest_routes(create_df(spark, RATES, quotes))
    ) == expected_routes(quotes)


def test_reporting_currency_is_not_pruned_as_leaf(spark, setting):
    setting(GROUP_ROWS_SETTING, 1)
    quotes = [(day(0), "AAA", "QZD", 2.0), (day(0), "AAA", "BBB", 3.0)]
    assert collect_sorted_tuples(
        routes.shortest_routes(create_df(spark, RATES, quotes))
    ) == [
        (day(0), "AAA", 1, "QZD", 0.5),
        (day(0), "BBB", 2, "AAA", 1.5),
    ]


def test_routes_have_no_hop_limit(spark):
    codes = ["QZD", *map(str, range(300))]
    chain = [(day(0), base, target, 1.01) for base, target in zip(codes[1:], codes)]
    assert collect_sorted_tuples(
        routes.shortest_routes(create_df(spark, RATES, chain))
    ) == expected_routes(chain)


@pytest.mark.parametrize("task_rows", [1, 30, 1000])
def test_networks(spark, setting, task_rows):
    setting(GROUP_ROWS_SETTING, task_rows)
    quotes = generate_random_quotes() + [
        (day(100), str(n), str(n + 1), 1.0) for n in range(100)
    ]
    assert collect_sorted_tuples(
        routes.monthly_networks(create_df(spark, RATES, quotes))
    ) == expected_networks(quotes)


def test_matches_reference_on_sample_data(spark, sample_dir):
    rates_df = read_rates(spark, sample_dir)
    quotes = rates_df.collect()
    assert collect_sorted_tuples(routes.shortest_routes(rates_df)) == expected_routes(
        quotes
    )
    assert collect_sorted_tuples(
        routes.monthly_networks(rates_df)
    ) == expected_networks(quotes)


def test_empty_input_returns_no_rows(spark):
    assert routes.shortest_routes(create_df(spark, RATES, [])).isEmpty()
    assert routes.monthly_networks(create_df(spark, RATES, [])).isEmpty()
