"""DuckDB reference queries for tests: each stream's expected output after processing all input."""

from ratehouse.ingest.plain_sql import RESPONSE_CTES, INSERT_CTES
from ratehouse.models.plain_sql import PAIR_WINDOW, currency_stats_sql

LATEST_RESPONSE_RATES = f"""
WITH {RESPONSE_CTES},
counting AS (
    SELECT feed_id, fetch_id FROM answers WHERE verdict = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, ds ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT feed_id, date, base_currency, target_currency, rate, fetch_id
FROM counting JOIN answer_quotes USING (fetch_id)"""

FIRST_INSERTS_OF_NEW_KEYS = f"""
WITH {INSERT_CTES}
SELECT insert_id, date, base_currency, target_currency, rate
FROM inserts ANTI JOIN exchange_rates USING (date, target_currency)
QUALIFY row_number() OVER (PARTITION BY date, target_currency ORDER BY sent_at, insert_id) = 1"""

CURRENCY_STATS_WITH_INSERTS = f"WITH {INSERT_CTES} {currency_stats_sql('appended')}"

LATEST_ROLLING_AVERAGES = f"""
WITH {INSERT_CTES},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY target_currency ORDER BY date DESC, base_currency DESC, rate DESC) AS age
    FROM appended)
SELECT date, base_currency, target_currency, rate, avg(rate) OVER target AS rate_7day_avg,
    (count(*) OVER target)::INT AS rows_used
FROM numbered WHERE age <= 7 WINDOW target AS (PARTITION BY target_currency) QUALIFY age = 1"""

LATEST_CHANGES = f"""
WITH {INSERT_CTES},
corrected AS (
    SELECT date, base_currency, target_currency, rate FROM inserts WHERE rate > 0
    QUALIFY row_number() OVER (
        PARTITION BY date, base_currency, target_currency ORDER BY sent_at DESC, insert_id DESC
    ) = 1)
SELECT *, lag(date) OVER pair AS previous_date, lag(rate) OVER pair AS previous_rate,
    rate / lag(rate) OVER pair - 1 AS change
FROM corrected {PAIR_WINDOW} QUALIFY lead(date) OVER pair IS NULL"""

HOURLY_INTAKE = """
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS deliveries,
    count(DISTINCT insert_id) AS inserts,
    count(DISTINCT insert_id) FILTER (
        date IS NULL OR base_currency IS NULL OR target_currency IS NULL OR rate IS NULL
    ) AS incomplete,
    count(DISTINCT insert_id) FILTER (sent_at::DATE - date > 1) AS late
FROM rate_inserts GROUP BY ALL"""
