"""DuckDB reference queries for the job outputs. Tests compare the Spark results against them."""

from ratehouse.ingest.plain_sql import RESPONSE_CTES, REQUEST_CTES
from ratehouse.models.plain_sql import rolling_average_sql

_BACKFILL_CTES = f"""{REQUEST_CTES},
backfilled AS (
    SELECT * FROM request_quotes ANTI JOIN exchange_rates USING (date, target_currency)
    QUALIFY row_number() OVER (
        PARTITION BY date, target_currency ORDER BY fetched_at, fetch_id) = 1)"""

MART_AFTER_DAILY_LOAD = f"""
WITH {RESPONSE_CTES},
loaded AS (FROM exchange_rates UNION ALL SELECT * EXCLUDE (fetch_id) FROM answer_quotes)
{rolling_average_sql("loaded")}"""

VALID_RESPONSE_QUOTES = f"WITH {RESPONSE_CTES} SELECT * FROM answer_quotes"

BACKFILLED_ROWS = f"""
WITH {_BACKFILL_CTES}
SELECT date, base_currency, target_currency, rate, fetch_id FROM backfilled"""

BACKFILL_METRICS = f"""
WITH {_BACKFILL_CTES},
turns AS (
    SELECT fetch_id, row_number() OVER (ORDER BY fetched_at, fetch_id) AS turn FROM requests
    WHERE verdict = 'ok'),
keys_added AS (
    SELECT date, 0 AS added_in, count(DISTINCT target_currency) AS keys FROM exchange_rates
    GROUP BY date
    UNION ALL
    SELECT date, turn, count(*) FROM backfilled JOIN turns USING (fetch_id) GROUP BY date, turn),
keys_found AS (
    SELECT fetch_id, sum(keys) AS keys
    FROM (SELECT DISTINCT fetch_id, date FROM request_quotes)
    JOIN turns USING (fetch_id) JOIN keys_added USING (date)
    WHERE added_in < turn GROUP BY fetch_id)
SELECT fetch_id,
    (SELECT count(*) FROM request_quotes q WHERE q.fetch_id = turns.fetch_id) AS rows_built,
    coalesce(keys, 0)::BIGINT AS existing_keys,
    (SELECT count(*) FROM backfilled b WHERE b.fetch_id = turns.fetch_id) AS rows_inserted
FROM turns LEFT JOIN keys_found USING (fetch_id)"""

KEY_COLLISIONS = f"""
WITH {REQUEST_CTES},
stored AS (
    SELECT date, target_currency, count(DISTINCT base_currency) AS stored_bases
    FROM exchange_rates GROUP BY ALL)
SELECT date, base_currency, target_currency, stored_bases, count(*) AS requests
FROM request_quotes
ANTI JOIN exchange_rates USING (date, base_currency, target_currency)
JOIN stored USING (date, target_currency)
GROUP BY ALL"""
