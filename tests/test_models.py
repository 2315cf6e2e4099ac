"""Tests for the staging view, the marts and their data quality checks."""

import math
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ratehouse.models import build, checks, dashboard, marts, queries, refresh
from ratehouse.models.marts import CURRENCY_MART, DAILY_MART
from ratehouse.schemas import RATES
from ratehouse.sources.inputs import input_identifier
from ratehouse.sources.tables import RATES_TABLE
from ratehouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    day,
    create_df,
    get_file_mtimes,
    collect_sorted_tuples,
    write_inputs,
)

# Ten rates at ten-day intervals.
HISTORY = [(day(10 * n), "AAA", "BBB", n + 1.0) for n in range(10)]


def compute_rolling_averages(spark, rows):
    return [
        row[-1]
        for row in collect_sorted_tuples(
            marts.with_rolling_average(create_df(spark, RATES, rows))
        )
    ]


def test_rolling_average_spans_seven_rows_regardless_of_date_gaps(spark):
    assert compute_rolling_averages(spark, HISTORY) == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
        6,
        7,
    ]


def test_rolling_average_spans_base_currencies_and_includes_duplicates(spark):
    rows = [
        (day(0), "ZZZ", "BBB", 4.0),
        (day(0), "ZZZ", "BBB", 4.0),
        (day(0), "AAA", "BBB", 10.0),
    ]
    assert compute_rolling_averages(spark, rows) == [10, 6, 7]


def test_nan_rate_propagates_to_avg_min_and_max(spark):
    rates_df = create_df(spark, RATES, [*HISTORY, (day(0), "AAA", "BBB", math.nan)])
    _, *statistics, record_count = marts.compute_currency_stats(rates_df).first()
    assert all(map(math.isnan, statistics)) and record_count == 11


def test_appends_appear_in_staging_view_immediately_and_in_marts_after_rebuild(
    spark, new_warehouse
):
    warehouse = new_warehouse(HISTORY[:4])
    build.build_models(warehouse)
    warehouse.append(RATES_TABLE, create_df(spark, RATES, HISTORY[4:]))
    assert (
        collect_sorted_tuples(spark.table(f"{warehouse.database}.stg_exchange_rates"))
        == HISTORY
    )
    assert warehouse.read(DAILY_MART).count() == 4

    build.build_models(warehouse)
    assert (
        collect_sorted_tuples(
            spark.table(f"{warehouse.database}.exchange_rates_daily"), *RATES
        )
        == HISTORY
    )
    assert collect_sorted_tuples(warehouse.read(CURRENCY_MART)) == [
        ("BBB", 5.5, 1, 10, 10)
    ]


def test_mart_queries_return_rows_in_descending_order(spark, sample_dir):
    dates = [row.date for row in queries.daily_mart(spark, sample_dir).collect()]
    avg_rates = [
        row.avg_rate for row in queries.by_currency_mart(spark, sample_dir).collect()
    ]
    assert dates == sorted(dates, reverse=True)
    assert avg_rates == sorted(avg_rates, reverse=True)


def test_null_in_source_fails_checks(spark, warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path, exchange_rates=[*HISTORY, (day(0), None, "BBB", 1.0)]
    )
    source = input_identifier(spark, data_dir, "exchange_rates")
    build.build_models(warehouse, source)
    with pytest.raises(
        checks.CheckFailed, match="exchange_rates_daily.base_currency has 1 nulls"
    ):
        checks.run_checks(warehouse)
    assert warehouse.read(checks.CHECK_RESULTS).filter("NOT passed").count() == 3
    with pytest.raises(
        checks.CheckFailed, match="exchange_rates.base_currency has 1 nulls"
    ):
        checks.check_stored_models(warehouse)


def test_reopening_checking_and_serving_tiles_are_read_only(spark, new_warehouse):
    warehouse = new_warehouse([*HISTORY[:2], (day(0), "AAA", "CCC", 1.0)])
    build.build_models(warehouse)
    warehouse.append(
        RATES_TABLE,
        create_df(spark, RATES, [*HISTORY[1:3], (day(5), "AAA", "NEW", 1.0)]),
    )
    mtimes_before = get_file_mtimes(warehouse)
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
    assert collect_sorted_tuples(checks.check_stored_models(reopened)) == [
        ("BBB", 4, 2, 2, 0, day(10), "stale"),
        ("CCC", 1, 1, 1, 0, None, "current"),
        ("NEW", 1, 0, 0, 0, day(5), "missing"),
    ]
    assert collect_sorted_tuples(
        dashboard.distribution_tile(reopened), "total_records"
    ) == [(1,), (2,)]
    assert dashboard.evolution_tile(reopened).count() == 3
    assert get_file_mtimes(warehouse) == mtimes_before


@pytest.mark.parametrize("tasks", [8, 32])
def test_daily_mart_writes_one_file_per_small_partition_regardless_of_task_count(
    spark, warehouse, setting, tasks
):
    setting("spark.sql.shuffle.partitions", tasks)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rates_df = create_df(
        spark, RATES, [(day(n % 5), "AAA", str(n % 101), n + 0.5) for n in range(2_000)]
    )
    build.build_daily_mart(warehouse, rates_df)
    mart_df = warehouse.read(DAILY_MART)
    assert len(mart_df.inputFiles()) == 5
    assert_same_table(mart_df.toArrow(), marts.with_rolling_average(rates_df).toArrow())


def test_incremental_refresh_reads_and_recomputes_only_required_rows(
    spark, new_warehouse, monkeypatch
):
    warehouse = new_warehouse(
        [(day(n), "AAA", code, n + 1.0) for n in range(24) for code in "XY"]
    )
    build.build_models(warehouse)
    appended_df = create_df(spark, RATES, [(day(22), "ZZZ", "X", 50.0)])
    warehouse.append(RATES_TABLE, appended_df)
    rates_df = warehouse.read(RATES_TABLE)
    expected = marts.with_rolling_average(rates_df).toArrow()
    processed_keys = []
    # Corrupt the oldest date partition so that any read of it fails.
    Path(urlparse(min(rates_df.inputFiles())).path).write_bytes(b"not Parquet")

    def record_processed_keys(df, targets):
        processed_keys.extend(collect_sorted_tuples(df, "target_currency", "date"))
        return marts.with_rolling_average(df, targets)

    monkeypatch.setattr(refresh, "with_rolling_average", record_processed_keys)
    refresh.refresh_daily_mart(warehouse, rates_df, appended_df)
    assert set(processed_keys) == {("X", day(n)) for n in range(16, 24)}
    assert_same_table(warehouse.read(DAILY_MART).toArrow(), expected)


def test_incremental_refresh_matches_full_rebuild(spark, new_warehouse):
    unaffected_rows = [(day(85), "AAA", "CCC", 1.0)]
    warehouse = new_warehouse(HISTORY + unaffected_rows)
    build.build_models(warehouse)
    january_files = {
        path for path in warehouse.read(DAILY_MART).inputFiles() if "2024-01" in path
    }
    appended_df = create_df(
        spark, RATES, [(day(80), "ZZZ", "BBB", 50.0), (day(200), "AAA", "NEW", 2.0)]
    )
    warehouse.append(RATES_TABLE, appended_df)
    rates_df = warehouse.read(RATES_TABLE)
    expected = marts.with_rolling_average(rates_df).toArrow()

    for _ in range(2):
        assert refresh.refresh_daily_mart(warehouse, rates_df, appended_df).count() == 4
        assert_same_table(warehouse.read(DAILY_MART).toArrow(), expected)
    assert january_files < set(warehouse.read(DAILY_MART).inputFiles())
