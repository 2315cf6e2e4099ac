"""Parity tests comparing each SQL-expressible query with its reference SQL, run in DuckDB."""

import random

import pytest

from ratehouse.analytics import plain_sql as analytics_sql
from ratehouse.analytics import queries as analytics
from ratehouse.ingest import plain_sql as ingest_sql
from ratehouse.ingest import queries as ingest
from ratehouse.models import plain_sql as models_sql
from ratehouse.models import queries as models
from ratehouse.plans import plain_sql as plans_sql
from ratehouse.plans import queries as plans
from ratehouse.quality import plain_sql as quality_sql
from ratehouse.quality import queries as quality
from ratehouse.streaming import plain_sql as streaming_sql
from ratehouse.streaming import queries as streaming
from tests.awkward import CSV_CONTENTS
from tests.support import assert_same_table, moment, run_sql, write_inputs

SQL_BY_QUERY = {
    plans.daily_run: plans_sql.MART_AFTER_DAILY_LOAD,
    plans.daily_load_restart: plans_sql.VALID_RESPONSE_QUOTES,
    plans.backfill_run: plans_sql.BACKFILLED_ROWS,
    plans.backfill_metrics: plans_sql.BACKFILL_METRICS,
    plans.backfill_key_collisions: plans_sql.KEY_COLLISIONS,
    models.model_build: models_sql.MARTS_BY_CURRENCY,
    models.staging_view: models_sql.STAGED_RATES,
    models.daily_mart: models_sql.ROLLING_AVERAGES,
    models.by_currency_mart: models_sql.CURRENCY_STATS,
    models.check_gate: models_sql.NULL_COUNTS,
    models.incremental_daily_mart: models_sql.REFRESHED_ROLLING_AVERAGES,
    models.dashboard_currency_distribution: models_sql.CURRENCY_DISTRIBUTION,
    models.dashboard_rate_evolution: models_sql.RATE_EVOLUTION,
    models.warehouse_dashboard: models_sql.TILES_AFTER_LOAD,
    models.warehouse_reopen: models_sql.RELATION_SUMMARIES,
    models.stored_model_checks: models_sql.STATUS_AFTER_BACKFILL,
    ingest.daily_payload_validation: ingest_sql.DAILY_VERDICTS,
    ingest.range_payload_validation: ingest_sql.RANGE_VERDICTS,
    ingest.daily_payload_flatten: ingest_sql.DAILY_QUOTES,
    ingest.range_payload_flatten: ingest_sql.RANGE_QUOTES,
    ingest.raw_daily_landing: ingest_sql.LANDED_DAILY_OBJECTS,
    ingest.raw_range_landing: ingest_sql.LANDED_RANGE_OBJECTS,
    ingest.required_columns_append: ingest_sql.BATCH_COMPLETENESS,
    ingest.existing_key_lookup: ingest_sql.KEYS_ON_INCOMING_DATES,
    ingest.deduplicated_append: ingest_sql.ROWS_WITH_NEW_KEYS,
    ingest.rate_upsert: ingest_sql.MERGED_RATES,
    ingest.rate_version_history: ingest_sql.RATE_VERSIONS,
    ingest.csv_autodetect_load: ingest_sql.DETECTED_COLUMNS,
    ingest.csv_rate_import: ingest_sql.IMPORTED_RATES,
    ingest.lake_replay: ingest_sql.REPLAYED_RATES,
    ingest.lake_table_reconciliation: ingest_sql.UNMATCHED_LAKE_QUOTES,
    ingest.lake_inventory: ingest_sql.LAKE_INVENTORY,
    ingest.lake_rate_revisions: ingest_sql.RATE_REVISIONS,
    ingest.lake_retention: ingest_sql.VERSION_STATUSES,
    ingest.date_range_export: ingest_sql.NUMBERED_DATE_RANGE,
    ingest.partitioned_clustered_layout: ingest_sql.CONTENTS_BY_DATE,
    quality.table_deduplication: quality_sql.DISTINCT_ROWS,
    quality.missing_day_gaps: quality_sql.GAPS,
    quality.backfill_plan: quality_sql.BACKFILL_RANGES,
    quality.latest_rates_freshness: quality_sql.FRESHNESS,
    quality.daily_fetch_health: quality_sql.FETCH_HEALTH,
    quality.carried_forward_answers: quality_sql.CARRIED_FORWARD,
    quality.incoming_jump_check: quality_sql.JUMPS,
    quality.rate_spikes: quality_sql.SPIKES,
    quality.spike_repairs: quality_sql.REPAIRED_SPIKES,
    quality.triangular_consistency: quality_sql.INCONSISTENT_QUOTES,
    analytics.daily_changes: analytics_sql.DAILY_CHANGES,
    analytics.calendar_week_average: analytics_sql.WEEK_AVERAGES,
    analytics.calendar_filled_rates: analytics_sql.FILLED_CALENDAR,
    analytics.period_candles: analytics_sql.CANDLES,
    analytics.smoothed_rates: analytics_sql.SMOOTHED_RATES,
    analytics.rolling_volatility: analytics_sql.VOLATILITY,
    analytics.max_drawdown: analytics_sql.DEEPEST_DRAWDOWNS,
    analytics.yearly_trend_fit: analytics_sql.YEARLY_TRENDS,
    analytics.top_movers: analytics_sql.MONTHLY_MOVERS,
    analytics.behaviour_profile: analytics_sql.MOVE_PROFILES,
    analytics.peg_periods: analytics_sql.PEGS,
    analytics.benchmark_beta: analytics_sql.BETAS,
    analytics.base_strength_index: analytics_sql.STRENGTH_INDEX,
    analytics.change_histogram: analytics_sql.CHANGE_BUCKETS,
    analytics.rebased_rates: analytics_sql.REBASED_RATES,
    streaming.stream_daily_load: streaming_sql.LATEST_RESPONSE_RATES,
    streaming.stream_new_keys: streaming_sql.FIRST_INSERTS_OF_NEW_KEYS,
    streaming.stream_currency_stats: streaming_sql.CURRENCY_STATS_WITH_INSERTS,
    streaming.stream_rolling_average: streaming_sql.LATEST_ROLLING_AVERAGES,
    streaming.stream_latest_rates: streaming_sql.LATEST_CHANGES,
    streaming.stream_hourly_intake: streaming_sql.HOURLY_INTAKE,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


def assert_matches_sql(spark, data_dir, query):
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(data_dir, SQL_BY_QUERY[query])
    )


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(spark, sample_dir, query)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_skewed_groups(
    spark, small_tasks, awkward_dir, query
):
    assert_matches_sql(spark, awkward_dir, query)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(spark, empty_dir, query)


@pytest.mark.parametrize("query", [ingest.csv_autodetect_load, ingest.csv_rate_import])
def test_matches_sql_on_fuzzed_csv_uploads(spark, tmp_path, query):
    # Both the files and the corruption are synthetic.
    rng = random.Random(6)
    files = []
    for file_id in range(1000):
        characters = list(rng.choice(CSV_CONTENTS[:2] * 5 + CSV_CONTENTS))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(characters))
            characters[pos : pos + rng.randint(0, 2)] = rng.choice(
                [*'",\r\n 0e-.x', "", '""']
            )
        files.append((file_id, "damaged.csv", moment(0), "".join(characters)))
    assert_matches_sql(spark, write_inputs(tmp_path, csv_files=files), query)
