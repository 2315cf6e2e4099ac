"""Parse, validate and flatten responses from the rates API.

Each body is parsed in the task that reads it, so no transformation here causes a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    exists,
    explode,
    inline,
    isnotnull,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)

from ratehouse.functions.dates import iso_date, typed_date
from ratehouse.functions.strict_json import JsonField, has_null_value, with_json_fields
from ratehouse.operators.rows import evaluate_once

OK = "ok"

_BASE = JsonField("base", "string")
_DAILY_RATES = JsonField("rates", "map<string, double>")
_RANGE_RATES = JsonField("rates", "map<string, map<string, double>>")


def is_ok() -> Column:
    """Return whether a decoded response passed validation."""
    return col("verdict") == OK


def decode_daily_bodies(df: DataFrame) -> DataFrame:
    """Parse ``body`` as ``{"base": ..., "date": ..., "rates": {code: number}}``.

    Adds ``base_currency``, ``published``, ``rates``, ``names_rates`` (whether the field is present,
    regardless of its value) and ``verdict``. The base is optional if there are no quotes.
    """
    parsed = with_json_fields(
        df,
        "body",
        base_currency=_BASE,
        published=JsonField("date", "string"),
        rates=_DAILY_RATES,
        names_rates=JsonField("rates", "boolean"),
    )
    verdict = (
        when(~col("is_object"), "not_json_object")
        .when(col("rates").isNull(), "no_rates")
        .when((size("rates") > 0) & col("base_currency").isNull(), "no_base")
        .when(has_null_value(col("rates")), "bad_rate")
        .otherwise(OK)
    )
    validated = parsed.withColumns(
        {"published": iso_date(col("published")), "verdict": verdict}
    )
    return validated.drop("is_json", "is_object")


def decode_range_bodies(df: DataFrame, single_day: Column | None = None) -> DataFrame:
    """Parse ``body`` as ``{"base": ..., "rates": {date: {code: number}}}``.

    Adds ``base_currency``, ``days`` (an array of date and rates), ``is_json`` and ``verdict``.
    Where ``single_day`` is not null, the body is a daily payload, treated as a range of that day.
    """
    json_fields = {"base_currency": _BASE, "_by_day": _RANGE_RATES}
    rates_by_day = col("_by_day")
    if single_day is not None:
        json_fields["_of_day"] = _DAILY_RATES
        single_day_map = create_map(single_day.cast("string"), "_of_day")
        rates_by_day = when(single_day.isNull(), rates_by_day).when(
            isnotnull("_of_day"), single_day_map
        )

    def to_day_struct(entry: Column) -> Column:
        return struct(
            iso_date(entry["key"]).alias("date"), entry["value"].alias("rates")
        )

    days = transform(map_entries(rates_by_day), to_day_struct)
    parsed = evaluate_once(with_json_fields(df, "body", **json_fields), days=days)
    verdict = (
        when(~col("is_object"), "not_json_object")
        .when(col("base_currency").isNull(), "no_base")
        .when(col("days").isNull(), "no_rates")
        .when(exists("days", lambda day: day["date"].isNull()), "bad_date")
        .when(exists("days", lambda day: day["rates"].isNull()), "bad_day")
        .when(exists("days", lambda day: has_null_value(day["rates"])), "bad_rate")
        .otherwise(OK)
    )
    return parsed.withColumn("verdict", verdict).drop("is_object", "_by_day", "_of_day")


def decode_daily_responses(responses: DataFrame) -> DataFrame:
    """Decode daily responses. An HTTP error takes precedence over body validation."""
    verdict = when(~fetch_succeeded(), "http_error").otherwise(col("verdict"))
    return decode_daily_bodies(responses).withColumn("verdict", verdict)


def with_date_bounds(requests: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date``, null if malformed. The end defaults to the fetch date."""
    end_arg = col("end_arg")
    end_date = when(end_arg.isNull(), col("fetched_at").cast("date")).otherwise(
        typed_date(end_arg)
    )
    start_date = typed_date(col("start_arg"))
    return requests.withColumns({"start_date": start_date, "end_date": end_date})


def decode_range_requests(requests: DataFrame) -> DataFrame:
    """Decode backfill requests, validating the date bounds, HTTP status and body in that order."""
    verdict = (
        when(col("start_date").isNull() | col("end_date").isNull(), "bad_argument")
        .when(~fetch_succeeded(), "http_error")
        .otherwise(col("verdict"))
    )
    return decode_range_bodies(with_date_bounds(requests)).withColumn(
        "verdict", verdict
    )


def fetch_succeeded() -> Column:
    """Return whether the HTTP status is 2xx. A null status (timeout) counts as a failure."""
    return coalesce(col("http_status").between(200, 299), lit(False))


def explode_rates() -> Column:
    """Explode the ``rates`` map into one ``target_currency`` and ``rate`` row per entry."""
    return explode("rates").alias("target_currency", "rate")


def extract_daily_quotes(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten valid daily responses into rate rows, using ``ds`` instead of the body's date."""
    valid = decoded.filter(is_ok())
    return valid.select(
        *passthrough_cols, col("ds").alias("date"), "base_currency", explode_rates()
    )


def explode_range_days(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per day of each valid range response, including out-of-range days."""
    return decoded.filter(is_ok()).select(
        *passthrough_cols, "base_currency", inline("days")
    )


def extract_range_quotes(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten valid range responses into rate rows, using the dates in the body."""
    return explode_range_days(decoded, *passthrough_cols).select(
        *passthrough_cols, "date", "base_currency", explode_rates()
    )
