"""Tests that joins never shuffle a hot key with a third of the rows to a single task."""

import pytest

from ratehouse.analytics.routes import monthly_networks, shortest_routes
from ratehouse.operators.groups import get_max_group_size
from ratehouse.quality.plausibility import inconsistent_quotes, misspelled_codes
from ratehouse.schemas import RATES
from ratehouse.session import GROUP_ROWS_SETTING
from tests.support import day, create_df, collect_sorted_tuples

SPOKES = 300


@pytest.fixture
def rates(spark):
    """Quote every currency against the reporting currency, and twice from one hot base currency."""
    rows = [(day(0), "HUB", "QZD", 4.0)]
    for code in (f"C{n}" for n in range(SPOKES)):
        rows += [(day(0), code, "QZD", 2.0), *2 * [(day(0), "HUB", code, 3.0)]]
    return create_df(spark, RATES, rows + SPOKES * [(day(0), "C1", "C2", 9.0)])


@pytest.mark.parametrize(
    "job", [shortest_routes, monthly_networks, inconsistent_quotes, misspelled_codes]
)
def test_shuffle_joins_receive_no_hot_keys(rates, setting, monkeypatch, job):
    expected = collect_sorted_tuples(job(rates))
    max_group_sizes = []
    original_join = type(rates).join

    def join_spy(df, other, on, how=None):
        if (
            "strategy=broadcast"
            not in other._jdf.queryExecution().analyzed().simpleString(9)
        ):
            max_group_sizes.append(get_max_group_size(df, on))
        return original_join(df, other, on, how)

    setting("spark.sql.adaptive.skewJoin.enabled", False)
    setting(GROUP_ROWS_SETTING, 20)
    monkeypatch.setattr(type(rates), "join", join_spy)
    assert collect_sorted_tuples(job(rates)) == expected
    assert max(max_group_sizes) <= 20
