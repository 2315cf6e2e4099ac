"""Build the warehouse models: staging as a view and the marts as tables."""

from pyspark.sql import DataFrame

from ratehouse.models import marts
from ratehouse.models.marts import CURRENCY_MART, DAILY_MART
from ratehouse.operators.quarters import QuarterlyGroups
from ratehouse.sources.tables import RATES_TABLE
from ratehouse.sources.warehouse import Warehouse

STAGING_VIEW = "stg_exchange_rates"


def create_staging_view(
    warehouse: Warehouse, source_table: str | None = None
) -> DataFrame:
    """Create and return the staging view over ``source_table`` (default: the rates table).

    The view is persisted in the warehouse, so its source cannot be a temporary view.
    """
    source_table = source_table or warehouse.identifier(RATES_TABLE)
    return warehouse.create_view(STAGING_VIEW, marts.STAGING_COLUMNS, source_table)


def build_daily_mart(warehouse: Warehouse, staged_rates: DataFrame) -> int:
    """Overwrite the daily mart and return its row count."""
    target_groups = QuarterlyGroups(staged_rates, ["target_currency"])
    daily_df = marts.with_rolling_average(staged_rates, target_groups)
    return warehouse.replace(
        DAILY_MART, daily_df, gather=not target_groups.keeps_dates_together
    )


def build_currency_mart(warehouse: Warehouse, staged_rates: DataFrame) -> int:
    """Overwrite the currency mart and return its row count."""
    return warehouse.replace(
        CURRENCY_MART, marts.compute_currency_stats(staged_rates), gather=False
    )


def build_models(warehouse: Warehouse, source_table: str | None = None) -> None:
    """Create the staging view over ``source_table``, then rebuild both marts from the view."""
    staging_df = create_staging_view(warehouse, source_table)
    build_daily_mart(warehouse, staging_df)
    build_currency_mart(warehouse, staging_df)
