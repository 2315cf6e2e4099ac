"""Larger tables get more tasks instead of larger ones, and their rows are seldom moved."""

import math
import random
import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ratehouse.analytics import behaviour
from ratehouse.analytics import queries as analytics
from ratehouse.ingest import queries as ingest
from ratehouse.learning import forecast, profiles
from ratehouse.learning import queries as learning
from ratehouse.models import build, marts, refresh
from ratehouse.models import queries as models
from ratehouse.models.marts import DAILY_MART
from ratehouse.models.pairs import get_daily_rates, build_pair_histories
from ratehouse.operators.quarters import QuarterlyGroups
from ratehouse.quality import cleaning
from ratehouse.quality import queries as quality
from ratehouse.schemas import RATES
from ratehouse.session import GROUP_ROWS_SETTING, SPLIT_BYTES_SETTING, TASK_ROWS_SETTING
from ratehouse.sources.inputs import read_rates
from ratehouse.sources.tables import Table
from tests.support import (
    create_arrow_table,
    assert_same_table,
    day,
    get_executed_plan,
    create_df,
)

PER_PAIR_QUERIES = [
    analytics.smoothed_rates,
    analytics.benchmark_beta,
    analytics.period_candles,
    analytics.calendar_week_average,
    analytics.calendar_filled_rates,
    analytics.daily_changes,
    quality.rate_spikes,
    quality.spike_repairs,
    quality.latest_rates_freshness,
    analytics.max_drawdown,
    analytics.base_strength_index,
    analytics.peg_periods,
]


@pytest.fixture
def many_tasks(setting):
    """Make a few hundred rows too many for the session's two shuffle partitions."""
    setting("spark.sql.shuffle.partitions", 2)
    setting(TASK_ROWS_SETTING, 100)
    setting(GROUP_ROWS_SETTING, 100)


@pytest.fixture
def outgrown(spark, sample_dir, setting):
    """Run a query on rates that need six tasks, and check it against a run in the session's two."""

    def run(query):
        setting("spark.sql.shuffle.partitions", 2)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
        expected = query(spark, sample_dir).toArrow()
        size = read_rates(spark, sample_dir).count()
        setting(TASK_ROWS_SETTING, size // 5)
        setting(GROUP_ROWS_SETTING, size // 5)
        result = query(spark, sample_dir)
        assert_same_table(result.toArrow(), expected)
        return result

    return run


@pytest.fixture
def filed_rates(spark, tmp_path, setting):
    """Thirty files of twenty rates. Each counts as 4 MB, so all fit one split of the usual size."""
    for n in range(30):
        rows = [(day(n), "AAA", f"T{k % 10}", 1.0 + n + k) for k in range(20)]
        pq.write_table(create_arrow_table(RATES, rows), tmp_path / f"{n}.parquet")
    setting("spark.sql.files.minPartitionNum", 1)
    setting(GROUP_ROWS_SETTING, 100)
    # Set first, so that whatever a test leaves in it is undone.
    setting(SPLIT_BYTES_SETTING, "128m")
    spark.conf.unset(SPLIT_BYTES_SETTING)
    return spark.read.parquet(str(tmp_path))


def get_max_rows_read_per_task(rows):
    """The most rows that one task reads of a table."""
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_shuffle_partition_counts(rows):
    """The numbers of tasks that the shuffles by key of a DataFrame's plan lead to."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # A subquery has an initial plan of its own, which is indented.
    final = plan.split("\n+- == Initial Plan ==")[0]
    return set(map(int, re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", final)))


def generate_quarter_boundary_rates():
    """Dense, sparse and oversized targets around the turns of quarters, with repeats and a NaN."""
    chance = random.Random(5)
    days = [day(n) for n in [-200, -100, -99, *range(-9, 9), 100]]
    pairs = [("AAA", f"T{n}") for n in range(12)] + [
        (f"B{n}", "HOT") for n in range(15)
    ]
    rows = [(date, *pair, chance.uniform(1, 2)) for date in days for pair in pairs]
    rows += [(date, "AAA", "RARE", chance.uniform(1, 2)) for date in days[::3]]
    return [*rows, *chance.sample(rows, 80), (day(-2), "AAA", "T0", math.nan)]


def test_rates_are_judged_in_one_shuffle_straight_from_their_table(spark, sample_dir):
    rates = read_rates(spark, sample_dir)
    judged = cleaning.classify_rates(rates)
    assert judged.inputFiles() == rates.inputFiles()
    assert get_executed_plan(judged).count("Exchange ") == 1


@pytest.mark.parametrize("copies", [0, 300])
def test_a_large_mart_equals_the_plain_window(spark, warehouse, request, copies):
    rates = create_df(
        spark,
        RATES,
        generate_quarter_boundary_rates() + copies * [(day(0), "AAA", "T1", 3.0)],
    )
    expected = marts.with_rolling_average(rates).toArrow()
    request.getfixturevalue("many_tasks")
    assert QuarterlyGroups(rates, ["target_currency"]).keeps_dates_together == (
        copies == 0
    )
    build.build_daily_mart(warehouse, rates)
    mart = warehouse.read(DAILY_MART)
    assert_same_table(mart.toArrow(), expected)
    stored = pq.read_metadata(urlparse(mart.inputFiles()[0]).path)
    assert stored.row_group(0).column(0).compression == "ZSTD"


def test_a_large_mart_is_shuffled_in_full_only_once(spark, sample_dir, setting):
    setting(TASK_ROWS_SETTING, 500)
    setting(GROUP_ROWS_SETTING, 1000)
    rates = read_rates(spark, sample_dir)
    averaged = marts.with_rolling_average(
        rates, QuarterlyGroups(rates, ["target_currency"])
    )
    plan = get_executed_plan(averaged)
    assert "ReusedExchange" in plan and "hashpartitioning(_quarter" not in plan
    tasks = (
        averaged.select("date", spark_partition_id()).distinct().groupBy("date").count()
    )
    assert tasks.agg(F.max("count")).first()[0] <= 4


@pytest.mark.parametrize("query", PER_PAIR_QUERIES, ids=lambda query: query.__name__)
def test_more_rates_get_more_tasks(outgrown, query):
    assert get_shuffle_partition_counts(outgrown(query)) == {6}


def test_rates_bound_for_hundreds_of_tasks_are_read_in_small_splits(
    filed_rates, setting
):
    expected = get_daily_rates(filed_rates).toArrow()
    assert get_max_rows_read_per_task(filed_rates) == 600
    setting(TASK_ROWS_SETTING, 2)
    assert_same_table(build_pair_histories(filed_rates).toArrow(), expected)
    assert get_max_rows_read_per_task(filed_rates) == 80


@pytest.mark.parametrize("task_rows, own_size", [(100, None), (2, "256m")])
def test_splits_stay_for_few_tasks_or_if_chosen(
    spark, filed_rates, setting, task_rows, own_size
):
    setting(TASK_ROWS_SETTING, task_rows)
    if own_size:
        setting(SPLIT_BYTES_SETTING, own_size)
    build_pair_histories(filed_rates)
    assert spark.conf.get(SPLIT_BYTES_SETTING, None) == own_size


def test_a_larger_layout_is_written_and_listed_by_more_tasks(outgrown):
    contents = outgrown(ingest.partitioned_clustered_layout)
    assert (
        len({re.search(r"part-(\d+)", path)[1] for path in contents.inputFiles()}) == 6
    )
    assert 6 in get_shuffle_partition_counts(contents)


def test_the_dashboards_points_are_shuffled_once_into_enough_tasks(outgrown):
    tiles = outgrown(models.warehouse_dashboard)
    assert 6 in get_shuffle_partition_counts(
        tiles
    ) and "SortMergeJoin" not in get_executed_plan(tiles)


def test_a_large_refresh_does_not_gather_the_mart_again(
    spark, warehouse, request, monkeypatch
):
    late = [(day(-150), "ZZZ", code, 5.0) for code in ["HOT", "RARE", "T2", "NEW"]]
    rates = create_df(spark, RATES, generate_quarter_boundary_rates())
    added = create_df(spark, RATES, late)
    rebuilt = marts.with_rolling_average(rates.union(added))
    is_late = col("target_currency").isin([row[2] for row in late]) & (
        col("date") >= day(-150)
    )
    request.getfixturevalue("many_tasks")
    build.build_daily_mart(warehouse, rates)
    monkeypatch.delattr(Table, "gathered")
    stretch = refresh.refresh_daily_mart(warehouse, rates.union(added), added)
    assert_same_table(stretch.toArrow(), rebuilt.filter(is_late).toArrow())
    assert_same_table(warehouse.read(DAILY_MART).toArrow(), rebuilt.toArrow())


@pytest.mark.parametrize(
    "query, module",
    [
        (analytics.behaviour_profile, behaviour),
        (learning.common_factors, profiles),
        (learning.next_move_forecast, forecast),
    ],
    ids=lambda value: value.__name__,
)
def test_stored_steps_get_more_tasks_too(outgrown, monkeypatch, query, module):
    stored, materialize = [], module.materialize

    def noting(rows):
        stored.append(rows)
        # Approximate percentiles depend on the order of their input, so both runs get the same.
        return materialize(rows.repartition(1).sortWithinPartitions(*rows.columns))

    monkeypatch.setattr(module, "materialize", noting)
    outgrown(query)
    assert get_shuffle_partition_counts(stored[-1]) == {6}
