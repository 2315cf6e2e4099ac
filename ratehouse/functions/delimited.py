"""Parse RFC 4180 CSV text stored in a column.

Spark's CSV reader uses one schema for all files and silently repairs malformed quoting. Each
upload needs its own schema and validation result, so uploads are parsed with regular expressions
instead. Every quantifier is possessive, which keeps matching linear and avoids stack overflows
for files of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

from ratehouse.functions.dates import iso_date
from ratehouse.functions.numbers import is_finite

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_JSON_INTEGER = r"-?+(?:0|[1-9][0-9]*+)"
_JSON_NUMBER = rf"{_JSON_INTEGER}(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# Inferable types, narrowest first, mapped to their bit in `compatible_type_mask`.
TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "boolean": 8}


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark."""
    return regexp_replace(text, r"\A\x{FEFF}", "")


def is_well_quoted(text: Column) -> Column:
    """Return whether every quote opens a field, closes it or is escaped by doubling inside it."""
    return text.rlike(rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z")


def split_records(text: Column) -> Column:
    """Split correctly quoted CSV text into one array of values per record, skipping empty lines."""
    lines = regexp_extract_all(text, lit(rf"\G({_RECORD})(?:\r?\n|\z)"))
    return transform(array_remove(lines, ""), _split_fields)


def _split_fields(line: Column) -> Column:
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"))
    return transform(fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_finite_number(value: Column) -> Column:
    """Parse a field as a double, returning null unless it is a finite JSON number."""
    number = value.try_cast("double")
    return when(value.rlike(rf"\A{_JSON_NUMBER}\z") & is_finite(number), number)


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types a field parses as: 0 for plain text, null for null."""
    is_integer = (
        value.rlike(rf"\A{_JSON_INTEGER}\z") & value.try_cast("bigint").isNotNull()
    )
    return (
        when(is_integer, TYPE_BITS["bigint"] | TYPE_BITS["double"])
        .when(value.rlike(rf"\A{_JSON_NUMBER}\z"), TYPE_BITS["double"])
        .when(iso_date(value).isNotNull(), TYPE_BITS["date"])
        .when(value.rlike(r"\A(?i:true|false)\z"), TYPE_BITS["boolean"])
        .when(value.isNotNull(), 0)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in a bitmask, or "string" if it is 0 or null."""
    candidates = [
        when(mask.bitwiseAND(bit) > 0, name) for name, bit in TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))
