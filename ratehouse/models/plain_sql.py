"""DuckDB reference SQL for the models. The tests compare the Spark jobs against these queries."""

from ratehouse.ingest.plain_sql import INSERT_CTES


def rolling_average_sql(relation: str) -> str:
    """Return the SQL that computes the daily mart from a rates relation."""
    return f"""
    SELECT date, base_currency, target_currency, rate, avg(rate) OVER (
        PARTITION BY target_currency ORDER BY date, base_currency, rate ROWS 6 PRECEDING
    ) AS rate_7day_avg
    FROM {relation}"""


def currency_stats_sql(relation: str) -> str:
    """Return the SQL that computes the by-currency mart from a rates relation."""
    return f"""
    SELECT target_currency, avg(rate) AS avg_rate,
        if(bool_or(isnan(rate)), 'NaN'::DOUBLE, min(rate)) AS min_rate, max(rate) AS max_rate,
        count(*) AS total_records
    FROM {relation} GROUP BY target_currency"""


def _history_ctes_sql(predicate: str) -> str:
    return f"""
daily AS (
    SELECT date, base_currency, target_currency, min(rate) AS rate FROM exchange_rates
    WHERE rate > 0 AND isfinite(rate) AND {predicate} GROUP BY ALL),
history AS (
    SELECT *, lag(date) OVER pair AS previous_date, lag(rate) OVER pair AS previous_rate,
        rate / lag(rate) OVER pair - 1 AS change
    FROM daily {PAIR_WINDOW}),
changes AS (
    SELECT *, greatest(-0.05, least(0.05, change)) AS clipped FROM history
    WHERE previous_rate IS NOT NULL)"""


def _null_counts_sql(relation: str, columns: list[str]) -> list[str]:
    return [
        f"""SELECT '{relation}' AS relation, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(*) = count({column}) AS passed
        FROM {relation}"""
        for column in columns
    ]


def _relation_summary_sql(name: str, relation: str, columns: list[str]) -> str:
    return f"""
    SELECT '{name}' AS relation, count(*) AS row_count,
        count(DISTINCT target_currency) AS currencies,
        {"max(date)" if "date" in columns else "NULL::DATE"} AS last_date,
        '{",".join(sorted(columns))}' AS column_names
    FROM {relation}"""


PAIR_WINDOW = (
    "WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY date)"
)
HISTORY_CTES = _history_ctes_sql("true")
WEEKDAY_HISTORY_CTES = _history_ctes_sql("isodow(date) <= 5")

STAGED_RATES = "SELECT * REPLACE (rate::DOUBLE AS rate) FROM exchange_rates"
ROLLING_AVERAGES = rolling_average_sql("exchange_rates")
CURRENCY_STATS = currency_stats_sql("exchange_rates")

MARTS_BY_CURRENCY = f"""
SELECT * FROM ({CURRENCY_STATS}) JOIN (
    SELECT target_currency, count(*) AS daily_rows, avg(rate_7day_avg) AS mean_7day_avg
    FROM ({ROLLING_AVERAGES}) GROUP BY target_currency
) USING (target_currency)"""

_RATE_COLUMNS = ["date", "base_currency", "target_currency", "rate"]
_STATS_COLUMNS = [
    "target_currency",
    "avg_rate",
    "min_rate",
    "max_rate",
    "total_records",
]
_CHECKS = [
    *_null_counts_sql("exchange_rates", _RATE_COLUMNS),
    *_null_counts_sql("stg_exchange_rates", _RATE_COLUMNS),
    *_null_counts_sql("rate_inserts", _RATE_COLUMNS),
    *_null_counts_sql("exchange_rates_daily", [*_RATE_COLUMNS, "rate_7day_avg"]),
    *_null_counts_sql("exchange_rates_by_currency", _STATS_COLUMNS),
]

NULL_COUNTS = f"""
WITH stg_exchange_rates AS ({STAGED_RATES}), exchange_rates_daily AS ({ROLLING_AVERAGES}),
    exchange_rates_by_currency AS ({CURRENCY_STATS})
{" UNION ALL ".join(_CHECKS)}"""

REFRESHED_ROLLING_AVERAGES = f"""
WITH {INSERT_CTES}
SELECT * FROM ({rolling_average_sql("appended")}) mart
WHERE date >= (SELECT min(date) FROM inserts WHERE target_currency = mart.target_currency)"""

CURRENCY_DISTRIBUTION = """
SELECT target_currency, count(*) AS total_records, count(*) / sum(count(*)) OVER () AS share,
    rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM exchange_rates GROUP BY target_currency"""

RATE_EVOLUTION = f"""
SELECT date, target_currency, avg(rate) AS rate, avg(rate_7day_avg) AS rate_7day_avg,
    count(*) AS mart_rows
FROM ({ROLLING_AVERAGES}) GROUP BY date, target_currency"""

TILES_AFTER_LOAD = f"""
WITH {INSERT_CTES}
SELECT date, target_currency, count(*) AS mart_rows, avg(rate) AS rate,
    avg(rate_7day_avg) AS rate_7day_avg,
    (sum(count(*)) OVER (PARTITION BY target_currency))::BIGINT AS total_records,
    total_records / sum(count(*)) OVER () AS share
FROM ({rolling_average_sql("appended")}) GROUP BY date, target_currency"""

_SUMMARY_QUERIES = [
    _relation_summary_sql("exchange_rates", "exchange_rates", _RATE_COLUMNS),
    _relation_summary_sql("incoming_rates", "inserts", _RATE_COLUMNS),
    _relation_summary_sql("stg_exchange_rates", "inserts", _RATE_COLUMNS),
    _relation_summary_sql(
        "exchange_rates_daily", "inserts", [*_RATE_COLUMNS, "rate_7day_avg"]
    ),
    _relation_summary_sql(
        "exchange_rates_by_currency",
        f"({currency_stats_sql('inserts')})",
        _STATS_COLUMNS,
    ),
]

RELATION_SUMMARIES = f"WITH {INSERT_CTES} {' UNION ALL '.join(_SUMMARY_QUERIES)}"

STATUS_AFTER_BACKFILL = f"""
WITH {INSERT_CTES},
stored AS (
    SELECT date, target_currency, true AS built FROM exchange_rates
    UNION ALL
    SELECT date, target_currency, false
    FROM inserts ANTI JOIN exchange_rates USING (date, target_currency))
SELECT target_currency, count(*) AS table_rows, count(*) FILTER (built) AS daily_rows,
    daily_rows AS total_records, 0::BIGINT AS null_values,
    min(date) FILTER (NOT built) AS stale_from,
    CASE daily_rows WHEN 0 THEN 'missing' WHEN table_rows THEN 'current' ELSE 'stale' END AS status
FROM stored GROUP BY target_currency"""
