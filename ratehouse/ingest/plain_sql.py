"""Reference queries for the ingestion jobs, written in DuckDB SQL over the input tables.

The tests compare the output of the Spark jobs with these queries. Names that end in ``_CTES`` are
lists of common table expressions shared by several queries.
"""


def _strict_json_sql(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is strictly valid JSON, and null otherwise.

    DuckDB accepts NaN, infinity and trailing commas, so check for those outside string literals.
    """
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[}}\]]')"
    )
    return (
        f"CASE WHEN json_valid({expr}) AND NOT {has_nonstandard_syntax} THEN {expr} END"
    )


def _json_fields_sql(source: str, key_columns: str, json_column: str) -> str:
    """Build SQL that unnests JSON objects into fields, keeping the last of any duplicate keys."""
    return f"""
    SELECT {key_columns}, member.key AS name, member.value AS content, member.type AS kind
    FROM {source},
        json_each(CASE WHEN json_type({json_column}) = 'OBJECT' THEN {json_column} END) member
    QUALIFY row_number() OVER (PARTITION BY {key_columns}, member.key ORDER BY member.id DESC) = 1"""


def _parse_date_sql(expr: str, digits: str = "2") -> str:
    pattern = rf"\d{{4}}-\d{{{digits}}}-\d{{{digits}}}"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
        THEN try_cast({expr} AS DATE) END"""


_FINITE_NUMBER = """CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND isfinite(try_cast(content::VARCHAR AS DOUBLE))
    THEN try_cast(content::VARCHAR AS DOUBLE) END"""


def _document_ctes(source: str, id_column: str) -> str:
    """Build CTEs for each body's top-level ``heads``, rates ``entries`` and nested ``leaves``."""
    return f"""
bodies AS (SELECT {id_column} AS doc, {_strict_json_sql("body")} AS text FROM {source}),
tops AS ({_json_fields_sql("bodies", "doc", "text")}),
heads AS (
    SELECT doc, any_value(json_type(text)) AS body_kind,
        any_value(content ->> '$') FILTER (name = 'base' AND kind = 'VARCHAR') AS base,
        any_value(content ->> '$') FILTER (name = 'date' AND kind = 'VARCHAR') AS dated,
        any_value(kind) FILTER (name = 'rates') AS rates_kind,
        any_value(content) FILTER (name = 'rates') AS rates
    FROM bodies LEFT JOIN tops USING (doc) GROUP BY doc),
entries AS (
    SELECT doc, name AS entry, kind AS entry_kind, content AS nested,
        {_FINITE_NUMBER} AS rate, {_parse_date_sql("name")} AS day
    FROM ({_json_fields_sql("heads", "doc", "rates")})),
leaves AS (
    SELECT doc, day, name AS code, {_FINITE_NUMBER} AS rate
    FROM ({_json_fields_sql("entries", "doc, entry, day", "nested")}))"""


RESPONSE_CTES = f"""{_document_ctes("daily_payloads", "fetch_id")},
answers AS (
    SELECT daily_payloads.*, base, rates_kind, {_parse_date_sql("dated")} AS published,
        (SELECT count(*) FROM entries WHERE doc = fetch_id) AS quotes,
        CASE WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN body_kind IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN rates_kind IS DISTINCT FROM 'OBJECT' THEN 'no_rates'
            WHEN base IS NULL AND doc IN (SELECT doc FROM entries) THEN 'no_base'
            WHEN doc IN (SELECT doc FROM entries WHERE rate IS NULL) THEN 'bad_rate'
            ELSE 'ok' END AS verdict
    FROM daily_payloads JOIN heads ON doc = fetch_id),
answer_quotes AS (
    SELECT fetch_id, ds AS date, base AS base_currency, entry AS target_currency, rate
    FROM answers JOIN entries ON doc = fetch_id WHERE verdict = 'ok')"""

REQUEST_CTES = f"""{_document_ctes("range_payloads", "fetch_id")},
bounded AS (
    SELECT *, {_parse_date_sql("start_arg", "1,2")} AS start_date,
        if(end_arg IS NULL, fetched_at::DATE, {_parse_date_sql("end_arg", "1,2")}) AS end_date
    FROM range_payloads),
requests AS (
    SELECT bounded.*, base, body_kind,
        CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_argument'
            WHEN coalesce(http_status, 0) NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN body_kind IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN base IS NULL THEN 'no_base'
            WHEN rates_kind IS DISTINCT FROM 'OBJECT' THEN 'no_rates'
            WHEN doc IN (SELECT doc FROM entries WHERE day IS NULL) THEN 'bad_date'
            WHEN doc IN (SELECT doc FROM entries WHERE entry_kind <> 'OBJECT') THEN 'bad_day'
            WHEN doc IN (SELECT doc FROM leaves WHERE rate IS NULL) THEN 'bad_rate'
            ELSE 'ok' END AS verdict
    FROM bounded JOIN heads ON doc = fetch_id),
request_quotes AS (
    SELECT fetch_id, fetched_at, day AS date, base AS base_currency, code AS target_currency, rate
    FROM requests JOIN leaves ON doc = fetch_id WHERE verdict = 'ok')"""

INSERT_CTES = """
deliveries AS (
    SELECT * FROM rate_inserts
    WHERE date IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL
        AND isfinite(rate)),
inserts AS (SELECT DISTINCT * FROM deliveries),
appended AS (
    SELECT date, base_currency, target_currency, rate FROM exchange_rates
    UNION ALL SELECT date, base_currency, target_currency, rate FROM inserts)"""

_VERSION_CTES = rf"""
key_texts AS (
    SELECT *, regexp_extract(object_key, '^raw/exchange_rates/(.*)\.json$', 1) AS day_text,
        regexp_extract(object_key, '^raw/exchange_rates/backfill_(.*)_(.*)\.json$', ['a', 'b']) AS t
    FROM lake_objects),
key_dates AS (
    SELECT *, {_parse_date_sql("day_text")} AS key_day, {_parse_date_sql("t.a")} AS a, {_parse_date_sql("t.b")} AS b
    FROM key_texts),
versions AS (
    SELECT *,
        CASE WHEN key_day IS NOT NULL THEN 'daily' WHEN a IS NOT NULL AND b IS NOT NULL THEN 'range'
            ELSE 'other' END AS key_kind,
        row_number() OVER (
            PARTITION BY feed_id, object_key ORDER BY written_at DESC, version_id DESC
        ) = 1 AS is_current
    FROM key_dates)"""

_LAKE_QUOTE_CTES = f"""{_VERSION_CTES}, {_document_ctes("versions WHERE is_current", "version_id")},
objects AS (SELECT * FROM versions JOIN heads ON doc = version_id WHERE base IS NOT NULL),
lake_quotes AS (
    SELECT key_day AS date, base AS base_currency, entry AS target_currency, rate, version_id,
        written_at
    FROM objects JOIN entries USING (doc)
    WHERE key_kind = 'daily' AND doc NOT IN (SELECT doc FROM entries WHERE rate IS NULL)
    UNION ALL
    SELECT day, base, code, rate, version_id, written_at
    FROM objects JOIN leaves USING (doc)
    WHERE key_kind = 'range' AND doc NOT IN (SELECT doc FROM leaves WHERE rate IS NULL)
        AND doc NOT IN (SELECT doc FROM entries WHERE day IS NULL OR entry_kind <> 'OBJECT'))"""

_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"

_CELL_CTES = r"""
token_lists AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', ''), '"(?:[^"]|"")*"|\r?\n|[^",\r\n]+|[",\r]'
    ) || [chr(10)] AS tokens
    FROM csv_files),
tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
    FROM token_lists),
line_tokens AS (
    SELECT *, regexp_full_match(token, ',|\r?\n') AS separates,
        count(*) FILTER (regexp_full_match(token, '\r?\n')) OVER (
            PARTITION BY file_id ORDER BY position ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
        ) AS line
    FROM tokens),
field_tokens AS (
    SELECT *, 1 + count(*) FILTER (token = ',') OVER (
        PARTITION BY file_id, line ORDER BY position ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
    ) AS column_no
    FROM line_tokens QUALIFY count(*) OVER (PARTITION BY file_id, line) > 1),
fields AS (
    SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
        column_no, count(*) OVER (PARTITION BY file_id, line) AS width,
        string_agg(if(separates, '', token), '' ORDER BY position) AS text
    FROM field_tokens GROUP BY file_id, line, column_no),
cells AS (
    SELECT file_id, record_no, column_no,
        nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '') AS cell
    FROM fields
    WHERE file_id IN (
        SELECT file_id FROM fields GROUP BY file_id
        HAVING min(width) = max(width)
            AND bool_and(regexp_full_match(text, '"(?:[^"]|"")*"|[^"]*'))))"""

DAILY_VERDICTS = f"""
WITH {RESPONSE_CTES}
SELECT fetch_id, feed_id, ds, verdict, if(verdict = 'ok', quotes, NULL) AS quotes FROM answers"""

RANGE_VERDICTS = f"""
WITH {REQUEST_CTES}
SELECT fetch_id, start_date, end_date, verdict,
    if(verdict = 'ok', count(date), NULL) AS quotes,
    if(verdict = 'ok', count(*) FILTER (date < start_date OR date > end_date), NULL)
        AS quotes_outside
FROM requests LEFT JOIN request_quotes USING (fetch_id)
GROUP BY fetch_id, start_date, end_date, verdict"""

DAILY_QUOTES = f"WITH {RESPONSE_CTES} SELECT * FROM answer_quotes"

RANGE_QUOTES = f"WITH {REQUEST_CTES} SELECT * EXCLUDE (fetched_at) FROM request_quotes"

KEYS_ON_INCOMING_DATES = f"""
WITH {INSERT_CTES}
SELECT DISTINCT date, target_currency FROM exchange_rates SEMI JOIN deliveries USING (date)"""

LANDED_DAILY_OBJECTS = f"""
WITH {RESPONSE_CTES},
landing AS (
    SELECT *, 'raw/exchange_rates/' || ds || '.json' AS object_key FROM answers
    WHERE verdict <> 'http_error' AND rates_kind IS NOT NULL)
SELECT feed_id, object_key, fetch_id, body,
    count(*) OVER (PARTITION BY feed_id, object_key) AS answers,
    EXISTS (
        FROM lake_objects o WHERE o.feed_id = landing.feed_id AND o.object_key = landing.object_key
    ) AS replaced
FROM landing
QUALIFY row_number() OVER (
    PARTITION BY feed_id, object_key ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

LANDED_RANGE_OBJECTS = f"""
WITH {REQUEST_CTES},
landing AS (
    SELECT *, 'raw/exchange_rates/backfill_' || start_date || '_' || end_date || '.json'
        AS object_key
    FROM requests WHERE verdict NOT IN ('bad_argument', 'http_error') AND body_kind IS NOT NULL)
SELECT feed_id, object_key, fetch_id, body,
    count(*) OVER (PARTITION BY feed_id, object_key) AS answers
FROM landing
QUALIFY row_number() OVER (
    PARTITION BY feed_id, object_key ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

BATCH_COMPLETENESS = """
SELECT *, null_dates + null_bases + null_targets + null_rates = 0 AS accepted,
    if(accepted, row_count, 0) AS rows_appended
FROM (
    SELECT batch_id, count(*) AS row_count, count(*) - count(date) AS null_dates,
        count(*) - count(base_currency) AS null_bases,
        count(*) - count(target_currency) AS null_targets, count(*) - count(rate) AS null_rates
    FROM (SELECT DISTINCT * FROM rate_inserts) GROUP BY batch_id)"""

ROWS_WITH_NEW_KEYS = f"""
WITH {INSERT_CTES}
SELECT insert_id, date, base_currency, target_currency, rate
FROM deliveries ANTI JOIN exchange_rates USING (date, target_currency)"""

MERGED_RATES = f"""
WITH {INSERT_CTES},
winners AS (
    SELECT date, base_currency, target_currency, rate FROM inserts
    QUALIFY row_number() OVER (
        PARTITION BY date, base_currency, target_currency ORDER BY sent_at DESC, insert_id DESC
    ) = 1)
SELECT *, 'updated' AS origin
FROM winners SEMI JOIN exchange_rates USING (date, base_currency, target_currency)
UNION ALL SELECT *, 'inserted'
FROM winners ANTI JOIN exchange_rates USING (date, base_currency, target_currency)
UNION ALL SELECT *, 'kept'
FROM exchange_rates ANTI JOIN winners USING (date, base_currency, target_currency)"""

RATE_VERSIONS = f"""
WITH {INSERT_CTES},
openers AS (
    SELECT * FROM inserts
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER (
        PARTITION BY date, base_currency, target_currency ORDER BY sent_at, insert_id))
SELECT date, base_currency, target_currency, (row_number() OVER sent)::INT AS version, rate,
    sent_at AS valid_from, lead(sent_at) OVER sent AS valid_to
FROM openers
WINDOW sent AS (PARTITION BY date, base_currency, target_currency ORDER BY sent_at, insert_id)"""

DETECTED_COLUMNS = rf"""
WITH {_CELL_CTES},
fits AS (
    SELECT *, regexp_full_match(cell, '{_NUMBER_PATTERN}') AS is_double,
        is_double AND regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
            AS is_bigint,
        {_parse_date_sql("cell")} IS NOT NULL AS is_date, lower(cell) IN ('true', 'false') AS is_boolean
    FROM cells),
typed AS (
    SELECT file_id, column_no, skipped, count(*) AS filled,
        CASE WHEN bool_and(is_bigint) THEN 'bigint' WHEN bool_and(is_double) THEN 'double'
            WHEN bool_and(is_date) THEN 'date' WHEN bool_and(is_boolean) THEN 'boolean' END AS kind
    FROM (SELECT *, unnest([0, 1]) AS skipped FROM fits WHERE cell IS NOT NULL)
    WHERE record_no >= skipped GROUP BY file_id, column_no, skipped),
headers AS (
    SELECT file_id, (
        bool_and(cell IS NOT NULL AND NOT (is_double OR is_date OR is_boolean))
        AND file_id IN (SELECT file_id FROM typed WHERE skipped = 1 AND kind IS NOT NULL)
    )::INT AS skipped
    FROM fits WHERE record_no = 0 GROUP BY file_id)
SELECT file_id, column_no::INT AS column_no,
    if(skipped = 1, cell, '_c' || (column_no - 1)) AS column_name,
    coalesce(kind, 'string') AS column_type, coalesce(filled, 0) AS filled
FROM cells JOIN headers USING (file_id) LEFT JOIN typed USING (file_id, column_no, skipped)
WHERE record_no = 0"""

IMPORTED_RATES = f"""
WITH {_CELL_CTES},
names AS (
    SELECT file_id, column_no, lower(cell) AS name FROM cells WHERE record_no = 0
    QUALIFY count(*) OVER (PARTITION BY file_id, name) = 1),
records AS (
    SELECT file_id, record_no,
        any_value({_parse_date_sql("cell")}) FILTER (name = 'date') AS date,
        any_value(cell) FILTER (name = 'base_currency') AS base_currency,
        any_value(cell) FILTER (name = 'target_currency') AS target_currency,
        any_value(try_cast(cell AS DOUBLE))
            FILTER (name = 'rate' AND regexp_full_match(cell, '{_NUMBER_PATTERN}')) AS rate
    FROM cells LEFT JOIN names USING (file_id, column_no)
    WHERE record_no > 0 GROUP BY file_id, record_no)
SELECT * FROM records
WHERE file_id NOT IN (
    SELECT file_id FROM records
    WHERE date IS NULL OR base_currency IS NULL OR target_currency IS NULL
        OR isfinite(rate) IS NOT TRUE)"""

REPLAYED_RATES = f"""
WITH {_LAKE_QUOTE_CTES}
SELECT date, base_currency, target_currency, rate, version_id FROM lake_quotes
QUALIFY row_number() OVER (
    PARTITION BY date, base_currency, target_currency ORDER BY written_at DESC, version_id DESC
) = 1"""

UNMATCHED_LAKE_QUOTES = f"""
WITH {_LAKE_QUOTE_CTES},
stored AS (
    SELECT DISTINCT date, base_currency, target_currency, 'differs' AS finding FROM exchange_rates)
SELECT date, base_currency, target_currency, rate, coalesce(finding, 'missing') AS finding,
    count(*) AS objects
FROM lake_quotes
ANTI JOIN exchange_rates USING (date, base_currency, target_currency, rate)
LEFT JOIN stored USING (date, base_currency, target_currency)
GROUP BY ALL"""

LAKE_INVENTORY = f"""
WITH {_VERSION_CTES}
SELECT feed_id, key_kind AS kind, count(DISTINCT object_key) AS objects, count(*) AS versions,
    sum(if(is_current, strlen(body), 0))::BIGINT AS current_bytes,
    sum(if(is_current, 0, strlen(body)))::BIGINT AS superseded_bytes,
    min(least(key_day, a, b)) FILTER (key_kind <> 'other') AS first_date,
    max(greatest(key_day, a, b)) FILTER (key_kind <> 'other') AS last_date
FROM versions GROUP BY feed_id, key_kind"""

RATE_REVISIONS = f"""
WITH {_VERSION_CTES}, {_document_ctes("versions WHERE key_kind = 'daily'", "version_id")},
rewrites AS (
    SELECT version_id, feed_id, key_day, lag(version_id) OVER (
        PARTITION BY feed_id, object_key ORDER BY written_at, version_id) AS earlier
    FROM versions JOIN heads ON doc = version_id
    WHERE rates_kind = 'OBJECT' AND doc NOT IN (SELECT doc FROM entries WHERE rate IS NULL)
    QUALIFY earlier IS NOT NULL)
SELECT version_id, entry AS target_currency, feed_id, key_day AS date,
    any_value(rate) FILTER (doc = earlier) AS old_rate,
    any_value(rate) FILTER (doc = version_id) AS new_rate
FROM (SELECT *, unnest([earlier, version_id]) AS doc FROM rewrites) JOIN entries USING (doc)
GROUP BY version_id, entry, feed_id, key_day
HAVING old_rate IS DISTINCT FROM new_rate"""

NUMBERED_DATE_RANGE = """
SELECT row_number() OVER (ORDER BY date DESC, target_currency, base_currency, rate) AS row_no, *
FROM exchange_rates WHERE date BETWEEN DATE '2024-01-05' AND DATE '2024-09-30'"""

CONTENTS_BY_DATE = """
SELECT date, count(*) AS row_count, count(DISTINCT target_currency) AS currencies,
    min(target_currency) AS first_currency, max(target_currency) AS last_currency
FROM exchange_rates GROUP BY date"""

VERSION_STATUSES = f"""
WITH {_VERSION_CTES}, {_document_ctes("versions", "version_id")},
judged AS (
    SELECT *, coalesce(base IS NOT NULL AND rates_kind = 'OBJECT' AND CASE key_kind
        WHEN 'daily' THEN doc NOT IN (SELECT doc FROM entries WHERE rate IS NULL)
        WHEN 'range' THEN doc NOT IN (SELECT doc FROM leaves WHERE rate IS NULL)
            AND doc NOT IN (SELECT doc FROM entries WHERE day IS NULL OR entry_kind <> 'OBJECT')
        END, false) AS loadable
    FROM versions JOIN heads ON doc = version_id)
SELECT version_id, feed_id, object_key, strlen(body) AS bytes,
    lag(written_at) OVER newer AS superseded_at,
    CASE WHEN is_current THEN 'current'
        WHEN loadable AND count(*) FILTER (loadable) OVER newer = 1 THEN 'fallback'
        WHEN lag(written_at) OVER newer >= TIMESTAMP '2024-10-01' THEN 'recent'
        ELSE 'expired' END AS status
FROM judged
WINDOW newer AS (PARTITION BY feed_id, object_key ORDER BY written_at DESC, version_id DESC)"""
