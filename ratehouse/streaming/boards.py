"""Continuously updated summary tables (boards) of the latest rates.

Each row's ``recent`` column holds the few inserts its metrics are computed from. No other state
is needed: an evicted insert can never affect the result again, and a redelivered insert is either
deduplicated against ``recent`` or evicted again.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ratehouse.ingest.inserts import SEND_ORDER, filter_valid_inserts
from ratehouse.models.marts import ROLLING_WINDOW_ROWS, MART_ORDER, get_latest_rows
from ratehouse.operators.rows import last_row_per_key, top_n_per_key
from ratehouse.schemas import PAIR_KEY, RATE_KEY, RATES
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.runner import (
    STATE_BUCKETS,
    has_started,
    start_table_stream,
    upsert_summary,
)

ROLLING_BOARD = Table(
    "rolling_average_board",
    {
        **RATES,
        "rate_7day_avg": "double",
        "rows_used": "int",
        "recent": "array<struct<date date, base_currency string, rate double, row_id string>>",
    },
    clustered_by=["target_currency"],
    buckets=STATE_BUCKETS,
)
LATEST_BOARD = Table(
    "latest_rates_board",
    {
        **RATES,
        "previous_date": "date",
        "previous_rate": "double",
        "change": "double",
        "recent": "array<struct<date date, rate double, sent_at timestamp_ntz, insert_id bigint>>",
    },
    clustered_by=PAIR_KEY,
    buckets=STATE_BUCKETS,
)


def start_rolling_average(
    warehouse: Warehouse, inserts: DataFrame, rates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each target currency's latest row and seven-row average in `ROLLING_BOARD`.

    The first run seeds the board from ``rates``; inserts are treated as appended to those rows.
    """
    if not has_started(warehouse, ROLLING_BOARD):
        latest_df = get_latest_rows(rates.select(*RATES), ROLLING_WINDOW_ROWS)
        seed_df = latest_df.withColumn("row_id", concat(lit("stored "), "place"))
        warehouse.replace(ROLLING_BOARD, _compute_rolling_averages(seed_df))

    def aggregate_latest_rows(df: DataFrame) -> DataFrame:
        return _compute_rolling_averages(
            get_latest_rows(df.distinct(), ROLLING_WINDOW_ROWS)
        )

    row_id = concat(lit("insert "), "insert_id")
    stream_df = filter_valid_inserts(inserts).select(*RATES, row_id.alias("row_id"))
    return _start_board_stream(
        warehouse, ROLLING_BOARD, stream_df, aggregate_latest_rows, every
    )


def start_latest_rates(
    warehouse: Warehouse, inserts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the last-sent rates for each currency pair's two latest dates in `LATEST_BOARD`."""
    stream_df = (
        filter_valid_inserts(inserts)
        .filter(col("rate") > 0)
        .select(*RATES, *SEND_ORDER)
    )
    return _start_board_stream(
        warehouse, LATEST_BOARD, stream_df, _compute_latest_changes, every
    )


def read_board(warehouse: Warehouse, board: Table) -> DataFrame:
    """Read a board's metrics without the ``recent`` state column."""
    return warehouse.read(board).drop("recent")


def _start_board_stream(
    warehouse: Warehouse,
    board: Table,
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    def merge_batch(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return aggregate_fn(
            existing_df.select(*board.clustered_by, inline("recent")).unionByName(
                batch_df
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_summary(warehouse, board, batch_df, merge_batch)

    return start_table_stream(warehouse, board, stream_df, process_batch, every)


def _collect_newest_first(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)), asc=False).alias("recent")


def _compute_rolling_averages(latest_df: DataFrame) -> DataFrame:
    board_df = latest_df.groupBy("target_currency").agg(
        _collect_newest_first(*MART_ORDER, "row_id"),
        avg("rate").alias("rate_7day_avg"),
        count("*").alias("rows_used"),
    )
    return board_df.withColumns({name: get("recent", 0)[name] for name in MART_ORDER})


def _compute_latest_changes(inserts: DataFrame) -> DataFrame:
    latest_two_df = top_n_per_key(
        last_row_per_key(inserts, RATE_KEY, SEND_ORDER), PAIR_KEY, [desc("date")], 2
    )
    board_df = latest_two_df.groupBy(*PAIR_KEY).agg(
        _collect_newest_first("date", "rate", *SEND_ORDER)
    )
    latest = get("recent", 0)
    previous = get("recent", 1)
    return board_df.withColumns(
        {
            "date": latest["date"],
            "rate": latest["rate"],
            "previous_date": previous["date"],
            "previous_rate": previous["rate"],
            "change": latest["rate"] / previous["rate"] - 1,
        }
    )
