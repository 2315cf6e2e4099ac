"""Tests for column expressions and job argument parsing."""

import csv
import datetime
import io
import random

import pytest
from pyspark.sql.functions import col, date_sub

from ratehouse.functions import dates, delimited, object_keys
from tests.support import day, create_df


def evaluate(spark, function, values, dtype="string"):
    df = create_df(spark, {"value": dtype}, [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


INVALID_DATES = [
    "",
    "24-01-05",
    "2024-02-30",
    "2024-01-05 ",
    "2024-01-05\n",
    "２０２４-01-05",
    "0000-1-1",
]


def test_zero_padding_is_optional_for_typed_date_and_required_for_iso_date(spark):
    texts = ["2024-01-05", "2024-1-5", *INVALID_DATES]
    assert evaluate(spark, dates.typed_date, texts) == [day(4), day(4)] + [None] * len(
        INVALID_DATES
    )
    assert evaluate(spark, dates.iso_date, texts) == [day(4), None] + [None] * len(
        INVALID_DATES
    )


@pytest.mark.parametrize("text", INVALID_DATES)
def test_parse_date_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        dates.parse_date(text)


def test_date_range_end_defaults_to_today():
    assert dates.parse_date_range("2024-1-5", None) == (day(4), datetime.date.today())


def test_hour_start_ignores_dst_gap_in_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Europe/Lisbon")
    dst_gap_timestamp = datetime.datetime(2024, 3, 31, 1, 59, 59)
    hours = evaluate(spark, dates.hour_start, [dst_gap_timestamp], "timestamp_ntz")
    assert hours == [datetime.datetime(2024, 3, 31, 1)]


def test_dates_round_trip_through_object_keys(spark):
    def round_trip_range_key(value):
        return object_keys.parse_key(object_keys.range_key(value, date_sub(value, 1)))

    (key,) = evaluate(spark, object_keys.daily_key, [day(4)], "date")
    assert key == "raw/exchange_rates/2024-01-05.json"
    assert evaluate(spark, round_trip_range_key, [day(4)], "date") == [
        ("range", day(4), day(3))
    ]
    invalid_keys = [
        f"old/{key}",
        f"{key}.tmp",
        key.replace(".", "x"),
        key.replace("05", "32"),
    ]
    parsed = evaluate(spark, object_keys.parse_key, [key, *invalid_keys])
    assert parsed == [("daily", day(4), day(4))] + [("other", None, None)] * len(
        invalid_keys
    )


def test_records_round_trip_through_csv_module(spark):
    rng = random.Random(1)

    def generate_field():
        return "".join(rng.choices('a ,"\r\né😀', k=rng.randint(0, 4))) or None

    tables = [
        [[generate_field(), generate_field(), generate_field()] for _ in range(4)]
        for _ in range(200)
    ]
    texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(table)
        texts.append(buffer.getvalue())
    assert all(evaluate(spark, delimited.is_well_quoted, texts))
    assert evaluate(spark, delimited.split_records, texts) == tables


def test_long_files_and_fields_are_parsed_without_truncation(spark):
    text = "a,b\n" * 100_000 + '"' + 'x""' * 100_000 + '",end'
    assert evaluate(spark, delimited.is_well_quoted, [text, text + '"']) == [
        True,
        False,
    ]
    (records,) = evaluate(spark, delimited.split_records, [text])
    assert len(records) == 100_001
    assert records[-1] == ['x"' * 100_000, "end"]
