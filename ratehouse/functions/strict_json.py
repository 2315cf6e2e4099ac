"""Extract fields from strictly parsed JSON objects without failing the job on any input.

``from_json`` is too lenient for validation: it accepts trailing text, keeps duplicate keys
and cannot distinguish a missing field from a null one. Spark's variant parser is strict, but it
also rejects duplicate keys, deep nesting and very long keys, strings and numbers, and it corrupts
unpaired surrogates. It therefore handles the common case, with a Python UDF as the fallback.
"""

import json
import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    exists,
    lit,
    map_values,
    schema_of_variant,
    substring_index,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructType,
)

from ratehouse.functions.numbers import is_finite
from ratehouse.operators.rows import evaluate_once
from ratehouse.schemas import to_ddl

_SURROGATE = r"\\u[dD][89a-fA-F]"
_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]', re.DOTALL)

# Values nested deeper than this are validated, then discarded.
_MAX_RETAINED_DEPTH = 8


@dataclass(frozen=True)
class JsonField:
    """A JSON field's name and target type: string, double or maps of those.

    Type mismatches and non-finite numbers are read as null. The boolean type instead reports
    whether the field is present.
    """

    name: str
    kind: str


def with_json_fields(rows: DataFrame, text: str, **members: JsonField) -> DataFrame:
    """Parse the ``text`` column, adding ``is_json``, ``is_object`` and each requested field.

    For duplicate keys, the last value is used. Unpaired surrogates are kept as escape sequences.
    """
    column_types = {column: field.kind for column, field in members.items()}
    schema = StructType.fromDDL(
        to_ddl({"is_json": "boolean", "is_object": "boolean", **column_types})
    )
    field_specs = [
        (field.name, schema[column].dataType) for column, field in members.items()
    ]

    # The parser stops after the first value. Parsing `[text, hash of text]` and finding the hash
    # as the second element confirms that the text is a single value with no trailing content.
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    variant_input = when(~col(text).rlike(_SURROGATE), wrapped)
    is_parsed = try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(checksum)
    is_object = try_variant_get("_sealed", "$[0]", "struct<`?`: variant>").isNotNull()
    values = [
        lit(True),
        is_object,
        *(_extract_json_field(*spec) for spec in field_specs),
    ]

    def parse_in_python(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_json_fields(data, field_specs) for data in texts.to_pylist()],
            to_arrow_type(schema),
        )

    fallback_input = when(~is_parsed, col(text).cast("binary"))
    parsed = evaluate_once(rows, _sealed=try_parse_json(variant_input))
    with_fallback = parsed.withColumn(
        "_other", arrow_udf(parse_in_python, schema)(fallback_input)
    )
    output_columns = {
        name: when(is_parsed, value).otherwise(col("_other")[name])
        for name, value in zip(schema.names, values)
    }
    return evaluate_once(with_fallback, **output_columns).drop("_sealed", "_other")


def has_null_value(members: Column) -> Column:
    """Return whether a map contains a null value."""
    return exists(map_values(members), lambda value: value.isNull())


def _extract_json_field(name: str, kind: DataType) -> Column:
    # Leaves stay variants until their JSON type is known, as a cast coerces "1" and true to numbers.
    leaf_type, ddl = kind, "variant"
    while isinstance(leaf_type, MapType):
        leaf_type = leaf_type.valueType
        ddl = f"map<string, {ddl}>"
    return _cast_variant(try_variant_get("_sealed", f"$[0]['{name}']", ddl), kind)


def _cast_variant(value: Column, kind: DataType) -> Column:
    if isinstance(kind, MapType):
        return transform_values(
            value, lambda _, inner: _cast_variant(inner, kind.valueType)
        )
    if isinstance(kind, BooleanType):
        return value.isNotNull()
    actual_type = substring_index(schema_of_variant(value), "(", 1)
    if isinstance(kind, StringType):
        return when(actual_type == "STRING", value.cast("string"))
    number = value.try_cast("double")
    return when(
        is_finite(number), when(actual_type.isin("DECIMAL", "BIGINT", "DOUBLE"), number)
    )


def _parse_json_fields(data: bytes | None, wanted: list[tuple[str, DataType]]) -> tuple:
    try:
        is_json, document = bool(data), data and _loads(
            _flattened(data.decode(errors="replace"))
        )
    except ValueError:
        is_json, document = False, None
    fields = document if isinstance(document, dict) else {}
    values = [
        (
            name in fields
            if isinstance(kind, BooleanType)
            else _coerce_value(fields.get(name), kind)
        )
        for name, kind in wanted
    ]
    return is_json, fields is document, *values


def _coerce_value(value: object, kind: DataType) -> object:
    if isinstance(value, dict) and isinstance(kind, MapType):
        return {
            _escape_surrogates(name): _coerce_value(inner, kind.valueType)
            for name, inner in value.items()
        }
    if isinstance(value, str) and isinstance(kind, StringType):
        return _escape_surrogates(value)
    is_number = (
        isinstance(value, float)
        and isinstance(kind, DoubleType)
        and math.isfinite(value)
    )
    return value if is_number else None


def _escape_surrogates(text: str) -> str:
    return text.encode(errors="backslashreplace").decode()


def _loads(text: str) -> object:
    # `int` rejects NaN and +/-Infinity, which `json` would otherwise accept.
    return json.loads(text, parse_int=float, parse_constant=int)


def _flattened(text: str) -> str:
    """Validate deeply nested values, innermost first, and replace them with empty arrays."""
    stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        is_opening = token[0] in ("[", "{")
        is_closing = token[0] in ("]", "}")
        depth += is_opening
        if is_opening and depth > _MAX_RETAINED_DEPTH:
            stack[-1].append(text[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif is_closing and depth > _MAX_RETAINED_DEPTH:
            _loads("".join(stack.pop()) + text[offset : token.end()])
            stack[-1].append("[]")
            offset = token.end()
        depth -= is_closing
    if depth:
        raise ValueError("unbalanced brackets")
    return "".join(stack[0]) + text[offset:]
