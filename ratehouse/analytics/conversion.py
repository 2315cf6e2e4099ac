"""Convert quotes and amounts to the reporting currency using direct rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratehouse.models.pairs import get_daily_rates, lowest_rates, filter_valid_rates
from ratehouse.operators.as_of import with_rate_as_of
from ratehouse.operators.groups import Groups
from ratehouse.schemas import REPORTING_CURRENCY


def get_anchor_rates(
    rates: DataFrame, reporting: str = REPORTING_CURRENCY
) -> DataFrame:
    """Return daily rates for each ``currency`` quoted as a base against ``reporting``."""
    anchor_rates = get_daily_rates(rates.filter(col("target_currency") == reporting))
    return anchor_rates.select("date", col("base_currency").alias("currency"), "rate")


def rebase(rates: DataFrame, reporting: str = REPORTING_CURRENCY) -> DataFrame:
    """Rebase each daily rate to units of a currency per unit of ``reporting``.

    Quotes are dropped if their base has no rate against ``reporting`` on the same date. The output
    column is named after the reporting currency, such as ``per_qzd``.
    """
    base = col("base_currency")
    target = col("target_currency")
    anchor_rate = when(base == reporting, 1.0).when(target == reporting, col("rate"))
    rates_with_anchor = Groups(rates, ["date", "base_currency"]).with_totals(
        filter_valid_rates(rates).filter(base != target),
        lowest_rates,
        anchor=F.min(anchor_rate),
    )
    units_per_base = when(target == reporting, 1.0).otherwise(col("rate"))
    return rates_with_anchor.filter(col("anchor").isNotNull()).select(
        "date",
        base.alias("via_base"),
        when(target == reporting, base).otherwise(target).alias("currency"),
        (units_per_base / col("anchor")).alias(f"per_{reporting.lower()}"),
    )


def convert_amounts(
    amounts: DataFrame, rates: DataFrame, reporting: str = REPORTING_CURRENCY
) -> DataFrame:
    """Convert each ``amount`` at the latest rate for its ``currency`` on or before its ``date``.

    Adds ``rate_date`` and a column named after the reporting currency, such as ``amount_qzd``.
    Both are null when no rate matches.
    """
    amounts_with_rate = with_rate_as_of(
        amounts, get_anchor_rates(rates, reporting), ["currency"], same_day=True
    )
    return amounts_with_rate.select(
        *amounts.columns,
        col("as_of.date").alias("rate_date"),
        (col("amount") * col("as_of.rate")).alias(f"amount_{reporting.lower()}"),
    )
