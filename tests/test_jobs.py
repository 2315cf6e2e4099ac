"""Tests for the daily job, the backfill job and the CLI. All API responses are synthetic."""

import datetime
import itertools
import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ratehouse import cli
from ratehouse.ingest.lake import REPLAYED_RATES
from ratehouse.ingest.landing import RAW_ZONE
from ratehouse.ingest.validation import DAILY_QUARANTINE, RANGE_QUARANTINE
from ratehouse.models.marts import CURRENCY_MART, DAILY_MART
from ratehouse.plans.backfill import BACKFILL_LOG, run_backfill
from ratehouse.plans.daily import (
    RATES_BY_RESPONSE,
    DailyRunResult,
    load_new_responses,
    run_daily,
)
from ratehouse.schemas import DAILY_PAYLOADS, RANGE_PAYLOADS
from ratehouse.sources.tables import RATES_TABLE
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.boards import LATEST_BOARD
from tests.awkward import HEADER
from tests.support import day, create_df, moment, collect_sorted_tuples, write_inputs


def make_daily_payload(fetch_id, day_offset, **body):
    return fetch_id, fetch_id, day(day_offset), moment(0), 200, json.dumps(body)


def make_range_payload(
    fetch_id, base, codes_by_offset, start="2024-1-1", end="2024-1-31"
):
    rates = {
        str(day(offset)): dict.fromkeys(codes, fetch_id)
        for offset, codes in codes_by_offset.items()
    }
    body = json.dumps({"base": base, "rates": rates})
    return fetch_id, fetch_id, start, end, moment(fetch_id), 200, body


DAILY_PAYLOAD_ROWS = [
    make_daily_payload(1, 0, base="AAA", rates={"BBB": 1, "CCC": 2}),
    make_daily_payload(2, 0, base="AAA", rates={"BBB": 1, "CCC": None}),
    make_daily_payload(3, 0, message="try later"),
    make_daily_payload(4, 40, base="AAA", rates={"BBB": 3}),
]
RANGE_PAYLOAD_ROWS = [
    make_range_payload(1, "AAA", {0: "XY", 1: "X"}),
    make_range_payload(2, "ZZZ", {1: "XY"}),
    make_range_payload(3, None, {2: "X"}),
    make_range_payload(4, "AAA", {40: "X"}, end="2024-2-29"),
]


def simulate_interrupted_commit(warehouse, table):
    """Move a data file back to _temporary, as if killed mid-commit, and reopen the warehouse."""
    data_file = Path(urlparse(min(warehouse.read(table).inputFiles())).path)
    staging_dir = (
        data_file.parents[1] / "_temporary/0/task_killed" / data_file.parent.name
    )
    staging_dir.mkdir(parents=True)
    data_file.rename(staging_dir / data_file.name)
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.database}_restarted")


def test_daily_run_loads_valid_responses_and_quarantines_invalid_ones(spark, warehouse):
    result = run_daily(
        warehouse, create_df(spark, DAILY_PAYLOADS, DAILY_PAYLOAD_ROWS), "2024-1-1"
    )
    assert result == DailyRunResult(answers_refused=2, rows_appended=2)
    assert collect_sorted_tuples(warehouse.read(RAW_ZONE), "version_id") == [(1,), (2,)]
    quarantined = collect_sorted_tuples(
        warehouse.read(DAILY_QUARANTINE), "fetch_id", "verdict"
    )
    assert quarantined == [(2, "bad_rate"), (3, "no_rates")]
    assert collect_sorted_tuples(warehouse.read(CURRENCY_MART)) == [
        ("BBB", 1, 1, 1, 1),
        ("CCC", 2, 2, 2, 1),
    ]


def test_daily_rerun_appends_duplicate_rows(spark, warehouse):
    for _ in range(2):
        run_daily(
            warehouse,
            create_df(spark, DAILY_PAYLOADS, DAILY_PAYLOAD_ROWS),
            "2024-02-10",
        )
    assert collect_sorted_tuples(warehouse.read(DAILY_MART)) == 2 * [
        (day(40), "AAA", "BBB", 3.0, 3.0)
    ]


def test_restarted_load_appends_only_missing_responses(spark, warehouse, setting):
    setting("spark.sql.files.maxRecordsPerFile", 1)
    responses_df = create_df(spark, DAILY_PAYLOADS, DAILY_PAYLOAD_ROWS)
    assert load_new_responses(warehouse, responses_df) == 3
    expected = collect_sorted_tuples(warehouse.read(RATES_BY_RESPONSE))
    restarted = simulate_interrupted_commit(warehouse, RATES_BY_RESPONSE)
    assert load_new_responses(restarted, responses_df) == 2
    assert load_new_responses(restarted, responses_df) == 0
    assert collect_sorted_tuples(restarted.read(RATES_BY_RESPONSE)) == expected


def test_restarted_load_recovers_partitions_missing_from_catalog(spark, warehouse):
    responses_df = create_df(spark, DAILY_PAYLOADS, DAILY_PAYLOAD_ROWS)
    load_new_responses(warehouse, responses_df)
    table = warehouse.identifier(RATES_BY_RESPONSE)
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (date = '2024-01-01')")
    restarted = Warehouse(spark, warehouse.root, warehouse.database)
    assert load_new_responses(restarted, responses_df) == 0
    assert restarted.read(RATES_BY_RESPONSE).count() == 3


def test_backfill_deduplicates_against_existing_rows_and_earlier_requests(
    spark, new_warehouse
):
    warehouse = new_warehouse(2 * [(day(0), "OLD", "X", 9.0)])
    requests_df = create_df(spark, RANGE_PAYLOADS, RANGE_PAYLOAD_ROWS)
    result = run_backfill(warehouse, requests_df, "2024-01-01", "2024-1-31")
    assert collect_sorted_tuples(result.rows) == [
        (day(0), "AAA", "Y", 1.0, 1),
        (day(1), "AAA", "X", 1.0, 1),
        (day(1), "ZZZ", "Y", 2.0, 2),
    ]
    assert collect_sorted_tuples(result.metrics) == [(1, 3, 1, 2), (2, 2, 1, 1)]
    assert collect_sorted_tuples(
        warehouse.read(BACKFILL_LOG).drop("run_at")
    ) == collect_sorted_tuples(result.metrics)
    assert collect_sorted_tuples(warehouse.read(RAW_ZONE), "version_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(
        warehouse.read(RANGE_QUARANTINE), "fetch_id", "verdict"
    ) == [(3, "no_base")]
    assert warehouse.read(RATES_TABLE).count() == 5
    assert not warehouse.exists(DAILY_MART)


def test_backfill_rerun_recovers_from_interrupted_commit(spark, warehouse):
    requests_df = create_df(spark, RANGE_PAYLOADS, RANGE_PAYLOAD_ROWS)
    run_backfill(warehouse, requests_df)
    expected = collect_sorted_tuples(warehouse.read(RATES_TABLE))
    restarted = simulate_interrupted_commit(warehouse, RATES_TABLE)
    second_run = run_backfill(restarted, requests_df)
    third_run = run_backfill(restarted, requests_df)
    assert second_run.rows.count() == 2
    assert third_run.rows.isEmpty()
    for run, inserted_count in [(second_run, 2), (third_run, 0)]:
        assert collect_sorted_tuples(run.metrics.groupBy().sum("rows_inserted")) == [
            (inserted_count,)
        ]
    assert collect_sorted_tuples(restarted.read(RATES_TABLE)) == expected


def test_backfill_without_end_date_selects_requests_open_ended_or_ending_today(
    spark, warehouse
):
    through_today = make_range_payload(
        5, "AAA", {3: "X"}, end=str(datetime.date.today())
    )
    open_ended = make_range_payload(6, "AAA", {4: "X"}, end=None)
    requests_df = create_df(
        spark, RANGE_PAYLOADS, [*RANGE_PAYLOAD_ROWS, through_today, open_ended]
    )
    assert collect_sorted_tuples(
        run_backfill(warehouse, requests_df, "2024-1-1").rows, "fetch_id"
    ) == [(5,), (6,)]


def test_cli_commands_run_end_to_end_on_shared_warehouse(warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        exchange_rates=[(day(-1), "AAA", "BBB", 5.0)],
        daily_payloads=DAILY_PAYLOAD_ROWS,
        range_payloads=RANGE_PAYLOAD_ROWS,
        rate_inserts=[(1, 1, moment(0), day(-1), "AAA", "BBB", 7.0)],
        csv_files=[(1, "rates.csv", moment(0), f"{HEADER}\n2024-01-02,AAA,CSV,1")],
    )
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    for command in [
        "adopt",
        "daily --ds 2024-2-10",
        "backfill --start 2024-1-1 --end 2024-2-29",
        "upsert",
        "import-csv",
        "load-once",
        "stream latest-rates",
    ]:
        cli.main([*command.split(), *warehouse_args, "--inputs", data_dir])
    cli.main(["build", *warehouse_args])
    cli.main(["replay", *warehouse_args])

    stats = collect_sorted_tuples(warehouse.read(CURRENCY_MART))
    assert stats == [("BBB", 5, 3, 7, 2), ("CSV", 1, 1, 1, 1), ("X", 4, 4, 4, 1)]
    tables = [REPLAYED_RATES, RATES_BY_RESPONSE, LATEST_BOARD]
    assert [warehouse.read(table).count() for table in tables] == [2, 3, 1]
    with pytest.raises(SystemExit, match="already has rates"):
        cli.main(["adopt", *warehouse_args, "--inputs", data_dir])


def test_append_new_command_refreshes_daily_mart(new_warehouse, tmp_path):
    warehouse = new_warehouse([(day(0), "AAA", "BBB", 5.0)])
    inserts = [(n, 1, moment(0), day(n), "AAA", "BBB", 7.0) for n in range(2)]
    warehouse_args = ["--warehouse", warehouse.root, "--database", warehouse.database]
    cli.main(["build", *warehouse_args])
    cli.main(
        [
            "append-new",
            *warehouse_args,
            "--inputs",
            write_inputs(tmp_path, rate_inserts=inserts),
        ]
    )
    assert collect_sorted_tuples(
        warehouse.read(DAILY_MART), "rate", "rate_7day_avg"
    ) == [(5, 5), (7, 6)]


def test_cli_commands_discover_existing_tables_with_empty_catalog(
    spark, warehouse, tmp_path
):
    counter = itertools.count()

    def run_command(*command):
        database = f"{warehouse.database}_{next(counter)}"
        args = [arg.format(database) for arg in command]
        cli.main([*args, "--warehouse", warehouse.root, "--database", database])

    def run_and_read_output(*command):
        output_path = str(tmp_path / f"output_{next(counter)}")
        run_command(*command, "--output", output_path)
        return spark.read.parquet(output_path)

    data_dir = write_inputs(
        tmp_path,
        daily_payloads=DAILY_PAYLOAD_ROWS,
        range_payloads=RANGE_PAYLOAD_ROWS[3:],
    )
    with pytest.raises(SystemExit, match="no marts"):
        run_command("tile", "evolution")
    with pytest.raises(SystemExit, match="nothing to check"):
        run_command("check")
    run_command("daily", "--inputs", data_dir)
    run_command("backfill", "--inputs", data_dir)
    assert collect_sorted_tuples(
        run_and_read_output("check"), "target_currency", "status"
    ) == [("X", "missing")]
    expected_shares = [("BBB", 2, 2 / 3, 1), ("CCC", 1, 1 / 3, 2)]
    assert (
        collect_sorted_tuples(run_and_read_output("tile", "distribution"))
        == expected_shares
    )

    run_command("expire", "--cutoff", "2030-01-01")
    run_command("replay")
    run_command("build", "--source", "{}.replayed_rates")
    assert run_and_read_output("check").isEmpty()
    assert collect_sorted_tuples(
        run_and_read_output("tile", "evolution", "--currency", "X")
    ) == [(day(40), "X", 4.0, 4.0, 1)]
    run_command("clean")
    # Both BBB rates are outliers relative to their median.
    assert collect_sorted_tuples(
        run_and_read_output("tile", "distribution"), "target_currency"
    ) == [("CCC",), ("X",)]


def test_query_command_writes_result_to_parquet(spark, tmp_path):
    data_dir = write_inputs(tmp_path, daily_payloads=DAILY_PAYLOAD_ROWS[:3])
    output_path = str(tmp_path / "health")
    cli.main(
        ["query", "daily_fetch_health", "--inputs", data_dir, "--output", output_path]
    )
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        (day(0), 3, 3, 1, 0, 2)
    ]


def test_cli_rejects_invalid_date_before_running_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["backfill", "--start", "2024-02-30", "--warehouse", "-", "--inputs", "-"]
        )
    assert "not a real date" in capsys.readouterr().err
