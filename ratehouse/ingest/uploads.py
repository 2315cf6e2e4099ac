"""Load uploaded CSV files with an inferred schema, or import them as rates."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    exists,
    forall,
    format_string,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ratehouse.functions import delimited
from ratehouse.functions.dates import iso_date
from ratehouse.operators.rows import evaluate_once
from ratehouse.schemas import RATES
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import RATES_TABLE, Table
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPLOADED_RECORDS = Table(
    "uploaded_records",
    {"file_id": "bigint", "record_no": "bigint", "fields": "array<string>"},
    clustered_by=["file_id", "record_no"],
)
UPLOADED_COLUMNS = Table(
    "uploaded_columns",
    {
        "file_id": "bigint",
        "column_no": "int",
        "column_name": "string",
        "column_type": "string",
        "filled": "bigint",
    },
)
REJECTED_FILES = Table(
    "rejected_files", {"file_id": "bigint", "file_name": "string", "reason": "string"}
)


def split_csv_records(files: DataFrame) -> DataFrame:
    """Split each file into ``records``, with a rejection ``reason`` if the CSV is malformed."""
    text = delimited.strip_bom(col("content"))
    tokenized = evaluate_once(
        files,
        records=when(delimited.is_well_quoted(text), delimited.split_records(text)),
    )
    field_counts = array_distinct(transform("records", lambda record: size(record)))
    reason = when(isnull("records"), "broken_quoting").when(
        size(field_counts) > 1, "unequal_field_counts"
    )
    return tokenized.select("file_id", "file_name", "records", reason.alias("reason"))


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return each file's inferred ``columns`` and data ``records``, or a rejection ``reason``.

    The first record is treated as a header if all its fields are strings and at least one column
    in the remaining records has a non-string type.
    """
    tokenized = split_csv_records(files).withColumn(
        "records", when(isnull("reason"), col("records"))
    )
    first_record = get("records", 0)
    remaining_records = _drop_header("records")
    initial_profiles = transform(
        first_record,
        lambda _: _column_profile_struct(lit(None).cast("int"), lit(0).cast("long")),
    )
    profiled = evaluate_once(
        tokenized,
        below=aggregate(remaining_records, initial_profiles, _update_column_profiles),
    )
    is_header = forall(
        first_record, lambda field: delimited.compatible_type_mask(field).eqNullSafe(0)
    ) & exists("below", lambda profile: coalesce(profile["types"], lit(0)) > 0)
    has_header = col("has_header")

    def describe_column(profile: Column, index: Column) -> Column:
        name = when(has_header, get(first_record, index)).otherwise(
            format_string("_c%d", index)
        )
        return struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            delimited.narrowest_type(profile["types"]).alias("column_type"),
            profile["filled"].alias("filled"),
        )

    profiles = when(has_header, col("below")).otherwise(
        _update_column_profiles(col("below"), first_record)
    )
    return evaluate_once(profiled, has_header=is_header).select(
        "file_id",
        "file_name",
        "reason",
        transform(profiles, describe_column).alias("columns"),
        when(has_header, remaining_records).otherwise(col("records")).alias("records"),
    )


def load_with_inferred_schemas(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Store each file's records and columns, report rejected files, and return the columns."""
    inferred = materialize(infer_schemas(files))
    columns = inferred.select("file_id", inline("columns"))
    warehouse.append(
        UPLOADED_RECORDS, _explode_numbered_records(inferred, "fields"), gather=False
    )
    warehouse.append(UPLOADED_COLUMNS, columns)
    _report_rejected(warehouse, inferred)
    return columns


def parse_rate_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``records`` as rate rows, or reject the whole file with a ``reason``."""
    tokenized = split_csv_records(files)
    header = get("records", 0)
    with_header_indexes = evaluate_once(
        tokenized, **{name: _find_header_index(header, name) for name in RATES}
    )

    def parse_record(record: Column) -> Column:
        return struct(
            iso_date(get(record, "date")).alias("date"),
            get(record, "base_currency").alias("base_currency"),
            get(record, "target_currency").alias("target_currency"),
            delimited.parse_finite_number(get(record, "rate")).alias("rate"),
        )

    parsed = evaluate_once(
        with_header_indexes, rows=transform(_drop_header("records"), parse_record)
    )
    reason = coalesce(
        col("reason"),
        when(size("records") == 0, "empty"),
        *(when(isnull(name), f"no_single_{name}_column") for name in RATES),
        *(when(exists(col("rows")[name], isnull), f"bad_{name}") for name in RATES),
    )
    validated = parsed.select("file_id", "file_name", "rows", reason.alias("reason"))
    return validated.withColumn("records", when(isnull("reason"), col("rows"))).drop(
        "rows"
    )


def import_rate_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append records from valid files to the rates table and return them with record numbers."""
    parsed = materialize(parse_rate_files(files))
    rates = _explode_numbered_records(parsed, "record").select(
        "file_id", "record_no", "record.*"
    )
    warehouse.append(RATES_TABLE, rates)
    _report_rejected(warehouse, parsed)
    return rates


def _drop_header(records_col: str) -> Column:
    return F.slice(records_col, 2, size(records_col))


def _column_profile_struct(type_mask: Column, non_null_count: Column) -> Column:
    return struct(type_mask.alias("types"), non_null_count.alias("filled"))


def _update_column_profiles(profiles: Column, record: Column) -> Column:
    """Update each column's candidate types and non-null count with one record."""

    def update_profile(profile: Column, value: Column) -> Column:
        type_mask = delimited.compatible_type_mask(value).bitwiseAND(
            coalesce(profile["types"], lit(-1))
        )
        return when(value.isNull(), profile).otherwise(
            _column_profile_struct(type_mask, profile["filled"] + 1)
        )

    return zip_with(profiles, record, update_profile)


def _find_header_index(header: Column, name: str) -> Column:
    """Return the index of ``name``, ignoring ASCII case, or null if it is missing or duplicated."""
    pattern = rf"\A(?i:{name})\z"
    matches = array_compact(
        transform(header, lambda field, index: when(field.rlike(pattern), index))
    )
    return when(size(matches) == 1, get(matches, 0))


def _explode_numbered_records(files: DataFrame, output_col: str) -> DataFrame:
    records = files.select("file_id", posexplode("records").alias("index", output_col))
    return records.select(
        "file_id", (col("index") + 1).cast("bigint").alias("record_no"), output_col
    )


def _report_rejected(warehouse: Warehouse, files: DataFrame) -> None:
    rejected = files.filter(col("reason").isNotNull())
    if rejected_count := warehouse.append_missing(
        REJECTED_FILES, rejected, ["file_id"]
    ):
        log.warning(
            "Rejected %d files; see %s",
            rejected_count,
            warehouse.identifier(REJECTED_FILES),
        )
