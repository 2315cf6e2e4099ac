"""Build and parse the object keys of API responses in a feed's raw zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, regexp_extract, struct, when

from ratehouse.functions.dates import ISO_DATE

# Key formats for daily and range objects; each %s is a YYYY-MM-DD date.
DAILY_KEY_FORMAT = "raw/exchange_rates/%s.json"
RANGE_KEY_FORMAT = "raw/exchange_rates/backfill_%s_%s.json"


def daily_key(day: Column) -> Column:
    """Build the object key for a daily response from its logical date."""
    return format_string(DAILY_KEY_FORMAT, day.cast("string"))


def range_key(start: Column, end: Column) -> Column:
    """Build the object key for a backfill response from its date range."""
    return format_string(RANGE_KEY_FORMAT, start.cast("string"), end.cast("string"))


def parse_key(key: Column) -> Column:
    """Parse a key into a struct of ``kind`` (daily, range or other), ``start`` and ``end``."""
    day = _extract_key_date(key, DAILY_KEY_FORMAT, 1)
    start = _extract_key_date(key, RANGE_KEY_FORMAT, 1)
    end = _extract_key_date(key, RANGE_KEY_FORMAT, 2)
    null_date = lit(None).cast("date")
    return (
        when(day.isNotNull(), _key_parts_struct("daily", day, day))
        .when(
            start.isNotNull() & end.isNotNull(), _key_parts_struct("range", start, end)
        )
        .otherwise(_key_parts_struct("other", null_date, null_date))
    )


def _extract_key_date(key: Column, key_format: str, group_index: int) -> Column:
    pattern = f"({ISO_DATE})".join(map(re.escape, key_format.split("%s")))
    return regexp_extract(key, rf"\A{pattern}\z", group_index).try_cast("date")


def _key_parts_struct(kind: str, start: Column, end: Column) -> Column:
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
