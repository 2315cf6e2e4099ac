"""Run the warehouse's jobs, streams and queries on a folder of input tables."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratehouse.analytics import queries as analytics_queries
from ratehouse.functions.dates import parse_date
from ratehouse.ingest import inserts, lake, landing, retention, uploads
from ratehouse.ingest import queries as ingest_queries
from ratehouse.learning import queries as learning_queries
from ratehouse.models import dashboard
from ratehouse.models import queries as model_queries
from ratehouse.models.build import STAGING_VIEW, build_models
from ratehouse.models.checks import STATUS_CURRENT, check_stored_models, run_checks
from ratehouse.models.marts import DAILY_MART
from ratehouse.models.refresh import refresh_daily_mart
from ratehouse.plans import queries as plan_queries
from ratehouse.plans.backfill import run_backfill
from ratehouse.plans.daily import load_new_responses, run_daily
from ratehouse.quality import queries as quality_queries
from ratehouse.quality.cleaning import publish_clean_rates
from ratehouse.session import session_builder
from ratehouse.sources.inputs import (
    read_documents,
    read_input,
    read_rates,
    stream_input,
)
from ratehouse.sources.tables import RATES_TABLE
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming import boards, loads, totals
from ratehouse.streaming import queries as streaming_queries

_QUERY_MODULES = [
    plan_queries,
    model_queries,
    ingest_queries,
    quality_queries,
    analytics_queries,
    learning_queries,
    streaming_queries,
]

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Stream name -> (start function, input table, whether it also takes the stored rates).
_STREAMS = {
    "daily-load": (loads.start_daily_load, "daily_payloads", False),
    "new-keys": (loads.start_new_keys, "rate_inserts", True),
    "currency-stats": (totals.start_currency_stats, "rate_inserts", True),
    "hourly-intake": (totals.start_hourly_intake, "rate_inserts", False),
    "rolling-average": (boards.start_rolling_average, "rate_inserts", True),
    "latest-rates": (boards.start_latest_rates, "rate_inserts", False),
}

_TILES = {
    "distribution": dashboard.distribution_tile,
    "evolution": dashboard.evolution_tile,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, then start Spark and run the command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratehouse").setLevel(logging.INFO)
    spark = session_builder(f"ratehouse {options.command}").getOrCreate()
    if options.command == "query":
        _query(spark, options)
    else:
        options.job(Warehouse(spark, options.warehouse, options.database), options)


def _adopt(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Initialize a new warehouse from an existing rates table and raw zone."""
    if not warehouse.read(RATES_TABLE).isEmpty():
        raise SystemExit(f"{warehouse.root} already has rates")
    landing.import_versions(
        warehouse, read_input(warehouse.spark, options.inputs, "lake_objects")
    )
    warehouse.append(RATES_TABLE, read_rates(warehouse.spark, options.inputs))


def _daily(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Land and load daily API responses, then rebuild and validate the models."""
    responses_df = read_documents(warehouse.spark, options.inputs, "daily_payloads")
    run_daily(warehouse, responses_df, options.ds)


def _load_once(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load each daily API response exactly once, even across restarts."""
    load_new_responses(
        warehouse, read_documents(warehouse.spark, options.inputs, "daily_payloads")
    )


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Land date-range API responses and append rates for missing (date, target currency) keys."""
    requests_df = read_documents(warehouse.spark, options.inputs, "range_payloads")
    run_backfill(warehouse, requests_df, options.start, options.end)


def _append_new(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append rows with new (date, target currency) keys and incrementally refresh the daily mart."""
    incoming_df = inserts.filter_valid_inserts(
        read_input(warehouse.spark, options.inputs, "rate_inserts")
    )
    inserts.append_new(warehouse, incoming_df)
    if (
        warehouse.exists(DAILY_MART)
        and warehouse.source_of(STAGING_VIEW) == RATES_TABLE.name
    ):
        # Use all incoming rows, since an interrupted run may have appended some without a refresh.
        refresh_daily_mart(warehouse, warehouse.read(RATES_TABLE), incoming_df)


def _upsert(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Upsert new and corrected rates into the rates table."""
    inserts.upsert(
        warehouse, read_input(warehouse.spark, options.inputs, "rate_inserts")
    )


def _import_csv(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append uploaded CSV files that pass validation to the rates table."""
    files_df = read_documents(warehouse.spark, options.inputs, "csv_files")
    uploads.import_rate_files(warehouse, files_df)


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild and validate the staging view and both marts."""
    build_models(warehouse, options.source)
    run_checks(warehouse)


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Validate the stored models without a rebuild, and list the currencies that are out of date."""
    if not warehouse.exists(RATES_TABLE) and not warehouse.exists(DAILY_MART):
        raise SystemExit(f"{warehouse.root} has nothing to check")
    _write_or_show(
        check_stored_models(warehouse).filter(col("status") != STATUS_CURRENT), options
    )


def _tile(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Query the stored marts for a dashboard tile."""
    if warehouse.source_of(STAGING_VIEW) is None:
        raise SystemExit(f"{warehouse.root} has no marts yet; run the command build")
    tile_df = _TILES[options.name](warehouse)
    if options.currency:
        tile_df = tile_df.filter(col("target_currency").isin(options.currency))
    _write_or_show(tile_df, options)


def _clean(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Publish the clean_rates table, quarantine rejected rows, and build the models from clean_rates."""
    publish_clean_rates(warehouse, warehouse.read(RATES_TABLE))
    run_checks(warehouse)


def _expire(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Delete raw versions superseded before the cutoff, keeping each key's latest loadable version."""
    retention.expire_versions(warehouse, options.cutoff)


def _replay(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild the replayed_rates table from the warehouse's raw zone."""
    lake.replay(warehouse, warehouse.read(landing.RAW_ZONE))


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Start or resume a streaming query over the files that arrive in an input table."""
    start_stream, table_name, requires_rates = _STREAMS[options.name]
    rates_args = [warehouse.read(RATES_TABLE)] if requires_rates else []
    stream_df = stream_input(warehouse.spark, options.inputs, table_name)
    start_stream(
        warehouse, stream_df, *rates_args, every=options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(QUERIES[options.name](spark, options.inputs), options)


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _day(text: str) -> str:
    try:
        return parse_date(text).isoformat()
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    inputs_parser = argparse.ArgumentParser(add_help=False)
    inputs_parser.add_argument(
        "--inputs", required=True, help="folder of <table>.parquet input tables"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the result; default: show the first rows"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse's tables"
    )
    warehouse_parser.add_argument(
        "--database", default="ratehouse", help="its name in the catalog"
    )

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, parents=[warehouse_parser, *parents]
        )
        command_parser.set_defaults(job=job)
        return command_parser

    add_command("adopt", _adopt, inputs_parser)
    add_command("daily", _daily, inputs_parser).add_argument(
        "--ds", type=_day, help="one day; default: all"
    )
    add_command("load-once", _load_once, inputs_parser)
    backfill_parser = add_command("backfill", _backfill, inputs_parser)
    backfill_parser.add_argument(
        "--start", type=_day, help="one range; default: all that are waiting"
    )
    backfill_parser.add_argument("--end", type=_day, help="default: today")
    add_command("append-new", _append_new, inputs_parser)
    add_command("upsert", _upsert, inputs_parser)
    add_command("import-csv", _import_csv, inputs_parser)
    add_command("build", _build).add_argument(
        "--source", help="default: the warehouse's rates table"
    )
    add_command("check", _check, output_parser)
    tile_parser = add_command("tile", _tile, output_parser)
    tile_parser.add_argument("name", choices=_TILES)
    tile_parser.add_argument(
        "--currency", action="append", help="may be repeated; default: all"
    )
    add_command("clean", _clean)
    add_command("replay", _replay)
    add_command("expire", _expire).add_argument(
        "--cutoff",
        required=True,
        type=datetime.datetime.fromisoformat,
        help="a UTC date or time",
    )
    stream_parser = add_command("stream", _stream, inputs_parser)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help='such as "5 minutes"; default: catch up, then stop'
    )

    query_parser = subparsers.add_parser(
        "query",
        help="Run a query on the input tables, leaving every warehouse untouched.",
        parents=[inputs_parser, output_parser],
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {function.__doc__}" for name, function in QUERIES.items()
        ),
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    return parser
