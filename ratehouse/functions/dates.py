"""Strict date parsing for columns and job arguments, plus calendar predicates."""

import datetime
import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, make_dt_interval, weekday, when

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
LENIENT_DATE = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

_GREGORIAN_START = datetime.date(1582, 10, 15)


def iso_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date, returning null for any other string."""
    return when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def typed_date(text: Column) -> Column:
    """Parse a user-entered date like `iso_date`, but allow an unpadded month and day."""
    return when(text.rlike(rf"\A{LENIENT_DATE}\z"), text.try_cast("date"))


def parse_date(text: str) -> datetime.date:
    """Parse a job argument in the `typed_date` format, raising ValueError if it is invalid."""
    if not re.fullmatch(LENIENT_DATE, text):
        raise ValueError(f"{text!r} is not written as year-month-day")
    try:
        return datetime.date(*map(int, text.split("-")))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date") from error


def parse_date_range(
    start: str, end: str | None
) -> tuple[datetime.date, datetime.date]:
    """Parse the bounds of an inclusive date range, using today if ``end`` is None."""
    return parse_date(start), datetime.date.today() if end is None else parse_date(end)


def date_literal(day: datetime.date | None) -> Column:
    """Build a date literal via a string: `lit` fails on years below 1000, which typos can cause."""
    return lit(day and day.isoformat()).cast("date")


def is_weekday(day: Column | str) -> Column:
    """Return whether a date falls on Monday through Friday."""
    return weekday(day) < 5


def is_in_dates(column: str, dates: Collection[datetime.date]) -> Column:
    """Build an IN predicate that Spark can push down to prune partitions and row groups."""
    if not dates:
        return lit(False)
    if min(dates) < _GREGORIAN_START:
        # Spark's pushed-down date filters miss the ten days skipped at the Gregorian cutover.
        return col(column).cast("string").isin([day.isoformat() for day in dates])
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return expr(f"`{column}` IN ({literals})")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp_ntz to the hour, regardless of the session time zone."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(moment))
