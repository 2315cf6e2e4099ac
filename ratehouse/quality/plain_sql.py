"""DuckDB reference queries for the quality reports. Tests compare Spark results against them."""

from ratehouse.ingest.plain_sql import RESPONSE_CTES, INSERT_CTES
from ratehouse.models.plain_sql import HISTORY_CTES, PAIR_WINDOW

DISTINCT_ROWS = """
SELECT date, base_currency, target_currency, rate, count(*) AS copies,
    count(*) OVER (PARTITION BY date, base_currency, target_currency) AS rates_for_key
FROM exchange_rates GROUP BY date, base_currency, target_currency, rate"""

GAPS = """
WITH expected AS (
    SELECT date, row_number() OVER (ORDER BY date) AS position
    FROM (SELECT DISTINCT date FROM exchange_rates WHERE isodow(date) <= 5)),
spans AS (
    SELECT base_currency, target_currency, min(date) AS first_date, max(date) AS last_date
    FROM exchange_rates GROUP BY ALL),
missed AS (
    SELECT *,
        position - row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY date)
            AS run
    FROM spans JOIN expected ON date BETWEEN first_date AND last_date
    ANTI JOIN exchange_rates USING (date, base_currency, target_currency))
SELECT base_currency, target_currency, min(date) AS gap_start, max(date) AS gap_end,
    count(*) AS missing_days
FROM missed GROUP BY base_currency, target_currency, run"""

BACKFILL_RANGES = f"""
WITH gaps AS ({GAPS}),
starts AS (
    SELECT DISTINCT base_currency, gap_start FROM gaps later
    WHERE NOT EXISTS (
        FROM gaps WHERE base_currency = later.base_currency AND gap_start < later.gap_start
            AND gap_end + 7 >= later.gap_start))
SELECT base_currency, starts.gap_start AS start_date, max(gap_end) AS end_date, count(*) AS gaps,
    sum(missing_days)::BIGINT AS missing_rates
FROM gaps ASOF JOIN starts USING (base_currency, gap_start) GROUP BY ALL"""

FRESHNESS = f"""
WITH {HISTORY_CTES}
SELECT base_currency, target_currency, max(date) AS last_date, arg_max(rate, date) AS rate,
    ((SELECT max(date) FROM exchange_rates) - max(date))::INT AS days_behind,
    max(date) FILTER (history.rate IS DISTINCT FROM previous_rate) AS unchanged_since
FROM history GROUP BY base_currency, target_currency"""

FETCH_HEALTH = f"""
WITH {RESPONSE_CTES},
runs AS (
    SELECT ds, count(*) AS answers,
        list_position(list(verdict ORDER BY fetched_at, fetch_id), 'ok') AS worked_on
    FROM answers GROUP BY ds, feed_id)
SELECT ds, sum(answers)::BIGINT AS answers, count(*) AS runs,
    count(*) FILTER (worked_on = 1) AS first_try, count(*) FILTER (worked_on > 1) AS recovered,
    count(*) FILTER (worked_on IS NULL) AS failed
FROM runs GROUP BY ds"""

CARRIED_FORWARD = f"""
WITH {RESPONSE_CTES}
SELECT fetch_id, feed_id, ds, published, (ds - published)::INT AS days_carried, quotes
FROM answers WHERE verdict = 'ok' AND quotes > 0 AND published IS DISTINCT FROM ds"""

JUMPS = f"""
WITH {INSERT_CTES}, {HISTORY_CTES}
SELECT insert_id, daily.date AS reference_date, daily.rate AS reference_rate,
    inserts.rate / daily.rate AS ratio, coalesce(ratio > 1.1 OR ratio < 0.9, false) AS suspect
FROM inserts ASOF LEFT JOIN daily ON inserts.base_currency = daily.base_currency
    AND inserts.target_currency = daily.target_currency AND inserts.date > daily.date"""

SPIKES = f"""
WITH {HISTORY_CTES},
surrounded AS (
    SELECT *, list_sort(list(rate) OVER (pair ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS near
    FROM daily {PAIR_WINDOW})
SELECT * EXCLUDE (near),
    near[(len(near) + 1) // 2] / 2 + near[len(near) // 2 + 1] / 2 AS local_median,
    rate / local_median AS ratio
FROM surrounded WHERE ratio > 1.25 OR ratio < 0.8"""

REPAIRED_SPIKES = f"""
WITH attempts AS (
    SELECT *, rate * pow(10, round(log10(local_median / rate))) AS shifted,
        abs(shifted / local_median - 1) <= abs(1 / rate / local_median - 1) AS slipped,
        if(slipped, shifted, 1 / rate) AS best, best / local_median BETWEEN 0.9 AND 1.1 AS fits
    FROM ({SPIKES}))
SELECT * EXCLUDE (shifted, slipped, best, fits),
    CASE WHEN NOT fits THEN 'unexplained' WHEN slipped THEN 'decimal_slip' ELSE 'inverted' END
        AS cause,
    if(fits, best, NULL) AS repaired_rate
FROM attempts"""

INCONSISTENT_QUOTES = f"""
WITH {HISTORY_CTES}, anchors AS (FROM daily WHERE target_currency = 'QZD')
SELECT quote.*, of_base.rate / of_target.rate AS implied_rate, quote.rate / implied_rate AS ratio
FROM daily quote
JOIN anchors of_base ON of_base.date = quote.date AND of_base.base_currency = quote.base_currency
JOIN anchors of_target
    ON of_target.date = quote.date AND of_target.base_currency = quote.target_currency
WHERE quote.base_currency <> quote.target_currency
    AND 'QZD' NOT IN (quote.base_currency, quote.target_currency)
    AND (ratio > 1.001 OR ratio < 0.999)"""
