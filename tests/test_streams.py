"""Test that streaming results are independent of batching, arrival order and restarts."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratehouse.ingest.plain_sql import DAILY_VERDICTS
from ratehouse.ingest.validation import DAILY_QUARANTINE
from ratehouse.models.build import build_models
from ratehouse.models.checks import run_checks
from ratehouse.schemas import INPUTS, RATES
from ratehouse.sources.inputs import read_rates, stream_input
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming import boards, loads, plain_sql, totals
from tests import awkward
from tests.support import (
    create_arrow_table,
    assert_same_table,
    day,
    create_df,
    moment,
    run_sql,
)


class FailAfterMerge(Warehouse):
    """Warehouse that fails after merging a micro-batch, before the checkpoint commit."""

    def merge(self, *args):
        super().merge(*args)
        raise InterruptedError("stopped by the test")


@pytest.fixture
def rates(spark, awkward_dir):
    return read_rates(spark, awkward_dir)


@pytest.fixture
def run_in_sittings(spark, warehouse, tmp_path):
    """Stream a table across restarts as three files with decreasing modification times.

    The second batch fails partway. The third is fully applied, but its checkpoint commit is lost.
    """

    def run(start_query, table_name, *args):
        rows = awkward.generate_input_tables()[table_name]
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()

        def write_batch(batch_id):
            path = input_dir / f"{batch_id}.parquet"
            pq.write_table(
                create_arrow_table(INPUTS[table_name], rows[batch_id::3]), path
            )
            os.utime(path, (0, 10**9 - batch_id * 10**7))

        def run_stream(warehouse_cls=Warehouse):
            reopened = warehouse_cls(spark, warehouse.root, warehouse.database)
            stream_df = stream_input(spark, str(tmp_path), table_name, batch_bytes=1)
            start_query(reopened, stream_df, *args).awaitTermination()

        write_batch(0)
        run_stream()
        write_batch(1)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream(FailAfterMerge)
        write_batch(2)
        run_stream()
        (commits_dir,) = Path(urlparse(warehouse.root).path).glob(
            "checkpoints/*/commits"
        )
        for filename in ["2", ".2.crc"]:
            (commits_dir / filename).unlink()
        run_stream()

    return run


def assert_matches_sql(df, awkward_dir, query):
    expected = run_sql(awkward_dir, query)
    assert_same_table(df.select(expected.schema.names).toArrow(), expected)


def test_daily_load(warehouse, awkward_dir, run_in_sittings):
    run_in_sittings(loads.start_daily_load, "daily_payloads")
    published_df = warehouse.spark.table(warehouse.identifier(loads.FEED_RATES))
    assert_matches_sql(published_df, awkward_dir, plain_sql.LATEST_RESPONSE_RATES)
    build_models(warehouse, loads.FEED_RATES.name)
    assert run_checks(warehouse).filter("NOT passed").isEmpty()
    rejected_sql = (
        f"SELECT fetch_id, verdict FROM ({DAILY_VERDICTS}) WHERE verdict <> 'ok'"
    )
    assert_matches_sql(warehouse.read(DAILY_QUARANTINE), awkward_dir, rejected_sql)


def test_new_keys(warehouse, awkward_dir, rates, run_in_sittings):
    run_in_sittings(loads.start_new_keys, "rate_inserts", rates)
    assert_matches_sql(
        warehouse.read(loads.NEW_KEYS), awkward_dir, plain_sql.FIRST_INSERTS_OF_NEW_KEYS
    )


def test_currency_stats(warehouse, awkward_dir, rates, run_in_sittings):
    run_in_sittings(totals.start_currency_stats, "rate_inserts", rates)
    mart_df = warehouse.read(totals.LIVE_CURRENCY_MART)
    assert_matches_sql(mart_df, awkward_dir, plain_sql.CURRENCY_STATS_WITH_INSERTS)


def test_hourly_intake(warehouse, awkward_dir, run_in_sittings):
    run_in_sittings(totals.start_hourly_intake, "rate_inserts")
    assert_matches_sql(
        warehouse.read(totals.HOURLY_INTAKE), awkward_dir, plain_sql.HOURLY_INTAKE
    )


def test_rolling_average(warehouse, awkward_dir, rates, run_in_sittings):
    run_in_sittings(boards.start_rolling_average, "rate_inserts", rates)
    rolling_avg_df = warehouse.read(boards.ROLLING_BOARD)
    assert_matches_sql(rolling_avg_df, awkward_dir, plain_sql.LATEST_ROLLING_AVERAGES)


def test_latest_rates(warehouse, awkward_dir, run_in_sittings):
    run_in_sittings(boards.start_latest_rates, "rate_inserts")
    assert_matches_sql(
        warehouse.read(boards.LATEST_BOARD), awkward_dir, plain_sql.LATEST_CHANGES
    )


@pytest.mark.parametrize(
    "start, table, takes_rates",
    [
        (totals.start_currency_stats, totals.LIVE_CURRENCY_MART, True),
        (boards.start_rolling_average, boards.ROLLING_BOARD, True),
        (boards.start_latest_rates, boards.LATEST_BOARD, False),
        (loads.start_new_keys, loads.NEW_KEYS, True),
    ],
)
def test_single_key_batch_rewrites_one_file(
    spark, warehouse, tmp_path, start, table, takes_rates
):
    input_dir = tmp_path / "rate_inserts.parquet"
    extra_args = [create_df(spark, RATES, [])] * takes_rates
    input_dir.mkdir()

    def ingest_batch(ids):
        rows = [
            (n, 1, moment(0), day(n % 12), "AAA", str(n % 12), n + 1.0) for n in ids
        ]
        pq.write_table(
            create_arrow_table(INPUTS["rate_inserts"], rows),
            input_dir / f"{ids[0]}.parquet",
        )
        stream_df = stream_input(spark, str(tmp_path), "rate_inserts")
        start(warehouse, stream_df, *extra_args).awaitTermination()
        return set(warehouse.read(table).inputFiles())

    files_before = ingest_batch(range(12))
    files_after = ingest_batch([12])
    assert (
        len(files_before) > 8
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )


def test_empty_response_clears_date_and_supersedes_late_response(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "daily_payloads.parquet"
    row_counts = []
    input_dir.mkdir()
    # These responses are synthetic test data.
    for hour, rates_json in [(1, '{"BBB":1}'), (3, "{}"), (2, '{"BBB":2}')]:
        row = (
            hour,
            1,
            day(0),
            moment(hour),
            200,
            f'{{"base":"AAA","rates":{rates_json}}}',
        )
        pq.write_table(
            create_arrow_table(INPUTS["daily_payloads"], [row]),
            input_dir / f"{hour}.parquet",
        )
        responses_df = stream_input(spark, str(tmp_path), "daily_payloads")
        loads.start_daily_load(warehouse, responses_df).awaitTermination()
        row_counts.append(warehouse.read(loads.FEED_RATES).count())
    assert row_counts == [1, 0, 0]
