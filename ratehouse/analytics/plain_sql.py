"""DuckDB reference queries that the tests use to verify the Spark analytics jobs."""

from ratehouse.models.plain_sql import HISTORY_CTES, PAIR_WINDOW, WEEKDAY_HISTORY_CTES

DAILY_CHANGES = f"WITH {HISTORY_CTES} SELECT * FROM history"

WEEK_AVERAGES = f"""
WITH {HISTORY_CTES}
SELECT *, avg(rate) OVER (pair RANGE INTERVAL 6 DAYS PRECEDING) AS week_avg,
    (count(*) OVER (pair RANGE INTERVAL 6 DAYS PRECEDING))::INT AS days_present
FROM daily {PAIR_WINDOW}"""

FILLED_CALENDAR = f"""
WITH {HISTORY_CTES},
days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date,
        base_currency, target_currency
    FROM daily GROUP BY base_currency, target_currency)
SELECT days.*, rate, daily.date AS source_date, daily.date < days.date AS filled
FROM days ASOF JOIN daily USING (base_currency, target_currency, date)"""

CANDLES = f"""
WITH {HISTORY_CTES}
SELECT base_currency, target_currency, grain, date_trunc(grain, date)::DATE AS period_start,
    arg_min(rate, date) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate,
    arg_max(rate, date) AS close_rate, avg(rate) AS avg_rate, count(*) AS days
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM daily)
GROUP BY ALL"""

SMOOTHED_RATES = f"""
WITH RECURSIVE {HISTORY_CTES},
smoothing AS (
    SELECT date, base_currency, target_currency, rate, rate AS smoothed FROM history
    WHERE previous_date IS NULL
    UNION ALL
    SELECT later.date, base_currency, target_currency, later.rate,
        0.25 * later.rate + 0.75 * smoothed
    FROM smoothing JOIN history later USING (base_currency, target_currency)
    WHERE later.previous_date = smoothing.date)
SELECT * FROM smoothing"""

VOLATILITY = f"""
WITH {WEEKDAY_HISTORY_CTES}
SELECT date, base_currency, target_currency,
    stddev_samp(change) OVER (pair ROWS 19 PRECEDING) * sqrt(252) AS volatility
FROM changes {PAIR_WINDOW} QUALIFY row_number() OVER pair >= 20"""

DEEPEST_DRAWDOWNS = f"""
WITH {HISTORY_CTES},
highs AS (SELECT *, max(rate) OVER pair AS high FROM daily {PAIR_WINDOW}),
troughs AS (
    SELECT base_currency, target_currency, date AS trough, high, 1 - rate / high AS drawdown
    FROM highs
    QUALIFY row_number() OVER (
        PARTITION BY base_currency, target_currency ORDER BY rate / high, date) = 1)
SELECT base_currency, target_currency, drawdown,
    min(date) FILTER (drawdown > 0 AND rate = high) AS peak_date,
    min(trough) FILTER (drawdown > 0) AS trough_date,
    min(date) FILTER (drawdown > 0 AND date > trough AND rate >= high) AS recovery_date
FROM troughs JOIN daily USING (base_currency, target_currency) GROUP BY ALL"""

YEARLY_TRENDS = f"""
WITH {HISTORY_CTES}
SELECT base_currency, target_currency, year(date)::INT AS year, count(*) AS days,
    if(min(rate) = max(rate), min(rate), exp(regr_intercept(y, x))) AS start_rate,
    if(min(rate) = max(rate), 1, exp(365 * regr_slope(y, x))) AS yearly_factor,
    if(min(rate) = max(rate), NULL, regr_r2(y, x)) AS r_squared
FROM (SELECT *, ln(rate) AS y, dayofyear(date) - 1 AS x FROM daily)
GROUP BY ALL HAVING count(*) >= 20"""

MONTHLY_MOVERS = f"""
WITH {HISTORY_CTES},
closes AS (
    SELECT base_currency, target_currency, date_trunc('month', date)::DATE AS month,
        arg_max(rate, date) AS rate
    FROM daily GROUP BY ALL)
SELECT base_currency, later.month,
    (row_number() OVER (
        PARTITION BY base_currency, later.month
        ORDER BY greatest(later.rate, earlier.rate) / least(later.rate, earlier.rate) DESC,
            target_currency
    ))::INT AS place,
    target_currency, later.rate / earlier.rate - 1 AS change
FROM closes later JOIN closes earlier USING (base_currency, target_currency)
WHERE later.month = earlier.month + INTERVAL 1 MONTH
QUALIFY place <= 5"""

MOVE_PROFILES = f"""
WITH {WEEKDAY_HISTORY_CTES}
SELECT *, rank() OVER (PARTITION BY base_currency ORDER BY typical_move DESC) AS peer_rank
FROM (
    SELECT base_currency, target_currency, count(*) AS changes,
        avg((change = 0)::INT) AS flat_share,
        list_sort(list(abs(change)))[(count(*) + 1) // 2] AS typical_move,
        max(abs(change)) AS largest_move
    FROM changes GROUP BY base_currency, target_currency)"""

PEGS = f"""
WITH {WEEKDAY_HISTORY_CTES},
runs AS (
    SELECT *, count(*) FILTER (rate <> previous_rate) OVER pair AS run,
        lead(rate) OVER pair AS next_rate
    FROM history {PAIR_WINDOW})
SELECT base_currency, target_currency, min(date) AS start_date, max(date) AS end_date,
    count(*) AS days, rate, any_value(nullif(next_rate, rate)) AS next_rate
FROM runs GROUP BY base_currency, target_currency, run, rate HAVING count(*) >= 20"""

BETAS = f"""
WITH {WEEKDAY_HISTORY_CTES},
matched AS (
    SELECT base_currency, own.target_currency, own.clipped AS y, vehicle.clipped AS x
    FROM changes own JOIN changes vehicle USING (base_currency, date, previous_date)
    WHERE own.target_currency <> 'QZD' AND vehicle.target_currency = 'QZD')
SELECT base_currency, target_currency, count(*) AS matches,
    CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END
        AS beta,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM matched GROUP BY ALL HAVING count(*) >= 20"""

STRENGTH_INDEX = f"""
WITH {WEEKDAY_HISTORY_CTES}
SELECT *, 100 * product(step) OVER (PARTITION BY base_currency ORDER BY date) AS strength
FROM (
    SELECT base_currency, date, count(*) AS pairs, median(rate / previous_rate) AS step
    FROM changes GROUP BY ALL)"""

CHANGE_BUCKETS = f"""
WITH {WEEKDAY_HISTORY_CTES}
SELECT *, changes / sum(changes) OVER (PARTITION BY target_currency) AS share
FROM (
    SELECT target_currency, greatest(-50, least(50, floor(change * 1000)))::INT AS bucket,
        count(*) AS changes
    FROM changes GROUP BY ALL)"""

REBASED_RATES = f"""
WITH {HISTORY_CTES},
anchored AS (
    SELECT quote.*, if(quote.base_currency = 'QZD', 1, anchor.rate) AS anchor
    FROM daily quote
    LEFT JOIN (FROM daily WHERE target_currency = 'QZD') anchor USING (date, base_currency)
    WHERE quote.base_currency <> quote.target_currency)
SELECT date, base_currency AS via_base,
    if(target_currency = 'QZD', base_currency, target_currency) AS currency,
    if(target_currency = 'QZD', 1, rate) / anchor AS per_qzd
FROM anchored WHERE anchor IS NOT NULL"""
