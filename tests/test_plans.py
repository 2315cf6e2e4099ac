"""Tests for the physical plan properties that affect performance on large tables."""

import pytest

from ratehouse.analytics import queries as analytics
from ratehouse.ingest import queries as ingest
from ratehouse.models import marts
from ratehouse.models import queries as models
from ratehouse.operators.groups import Groups
from ratehouse.quality import queries as quality
from ratehouse.sources.inputs import read_rates
from tests.support import get_executed_plan

SINGLE_SHUFFLE_QUERIES = [
    models.dashboard_rate_evolution,
    quality.rate_spikes,
    analytics.daily_changes,
    analytics.calendar_week_average,
    analytics.calendar_filled_rates,
    analytics.period_candles,
    analytics.smoothed_rates,
    analytics.rolling_volatility,
    analytics.max_drawdown,
    analytics.yearly_trend_fit,
    analytics.peg_periods,
    analytics.robust_pair_stats,
    analytics.rebased_rates,
]


@pytest.mark.parametrize(
    "query", SINGLE_SHUFFLE_QUERIES, ids=lambda query: query.__name__
)
def test_rates_are_shuffled_once(spark, sample_dir, query):
    assert get_executed_plan(query(spark, sample_dir)).count("Exchange ") == 1


def test_currency_mart_uses_column_pruning_and_partial_aggregation(spark, sample_dir):
    plan = get_executed_plan(
        marts.compute_currency_stats(marts.stage_rates(read_rates(spark, sample_dir)))
    )
    assert "ReadSchema: struct<target_currency:string,rate:double>" in plan
    assert plan.index("Exchange ") < plan.index("partial_avg")


def test_weekends_are_filtered_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(analytics.peg_periods(spark, sample_dir))
    assert plan.index("Exchange ") < plan.index("weekday(")


def test_top_movers_applies_partial_window_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_executed_plan(
        analytics.top_movers(spark, sample_dir)
    )


def test_existing_key_lookup_pushes_down_date_filter(spark, sample_dir):
    assert "PushedFilters: [In(date" in get_executed_plan(
        ingest.existing_key_lookup(spark, sample_dir)
    )


def test_skewed_key_filter_is_pushed_down_to_scan(spark, small_tasks, awkward_dir):
    rates_df = read_rates(spark, awkward_dir)
    _, skewed_df = Groups(rates_df, ["target_currency"]).split(rates_df)
    assert "EqualTo(target_currency,QZD)" in get_executed_plan(skewed_df)
