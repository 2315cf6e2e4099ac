"""The raw zone: unmodified API responses, retrievable by feed and object key.

It works like a versioned bucket: writing a key adds a version, and the latest version is the
current object. Versions are rows of a Parquet table rather than files, since billions of small
files could be neither listed nor replayed. Landing is append-only and never rewrites old data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, lit, sha2

from ratehouse.functions.object_keys import daily_key, parse_key, range_key
from ratehouse.ingest.payloads import fetch_succeeded
from ratehouse.operators.rows import last_row_per_key
from ratehouse.schemas import LAKE_OBJECTS
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Warehouse

OBJECT_KEY_COLUMNS = ["feed_id", "object_key"]
VERSION_ORDER = ["written_at", "version_id"]
FETCH_ORDER = ["fetched_at", "fetch_id"]

RAW_ZONE = Table(
    "raw",
    {**LAKE_OBJECTS, "key_date": "date"},
    required=[*OBJECT_KEY_COLUMNS, *VERSION_ORDER, "body"],
    dated_by="key_date",
    clustered_by=OBJECT_KEY_COLUMNS,
)


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each feed and object key."""
    return last_row_per_key(versions, OBJECT_KEY_COLUMNS, VERSION_ORDER)


def import_versions(warehouse: Warehouse, versions: DataFrame) -> int:
    """Import versions from another raw zone unchanged and return the number imported."""
    key_date = parse_key(col("object_key"))["start"]
    return warehouse.append(RAW_ZONE, versions.withColumn("key_date", key_date))


def read_object(warehouse: Warehouse, feed_id: int, object_key: str) -> str | None:
    """Return an object's current body, or None. For dated keys, only one partition is read."""
    key_date = (
        warehouse.spark.range(1).select(parse_key(lit(object_key))["start"]).first()[0]
    )
    versions = warehouse.read(RAW_ZONE, [key_date] if key_date else None).filter(
        (col("feed_id") == feed_id) & (col("object_key") == object_key)
    )
    current = get_current_versions(versions).first()
    return current["body"] if current else None


def build_daily_objects(decoded: DataFrame) -> DataFrame:
    """Select successful daily responses with a ``rates`` field and key them by logical date."""
    key_columns = {"object_key": daily_key(col("ds")), "key_date": col("ds")}
    return decoded.filter(fetch_succeeded() & col("names_rates")).withColumns(
        key_columns
    )


def build_range_objects(decoded: DataFrame) -> DataFrame:
    """Select successful range responses that are valid JSON and key them by date range."""
    start = col("start_date")
    end = col("end_date")
    should_land = (
        start.isNotNull() & end.isNotNull() & fetch_succeeded() & col("is_json")
    )
    key_columns = {"object_key": range_key(start, end), "key_date": start}
    return decoded.filter(should_land).withColumns(key_columns)


def land_objects(warehouse: Warehouse, objects: DataFrame) -> int:
    """Write the most recently fetched body for each feed and key as its current version.

    A body that matches the current version is skipped, so landing is idempotent. Returns the
    number of versions written.
    """
    return _write_changed(warehouse, _join_current_versions(warehouse, objects))


def land_objects_with_summary(warehouse: Warehouse, objects: DataFrame) -> DataFrame:
    """Land objects like `land_objects` and return one summary row per object.

    ``answers`` is the response count, and ``replaced`` is whether the key already had a version.
    """
    joined = materialize(_join_current_versions(warehouse, objects))
    _write_changed(warehouse, joined)
    replaced = col("digest").isNotNull()
    return joined.select(
        *OBJECT_KEY_COLUMNS, "fetch_id", "body", "answers", replaced.alias("replaced")
    )


def _join_current_versions(warehouse: Warehouse, objects: DataFrame) -> DataFrame:
    """Join each key's latest response to the write time and ``digest`` of its current version."""
    candidates = objects.select(*OBJECT_KEY_COLUMNS, "key_date", *FETCH_ORDER, "body")
    latest_responses = last_row_per_key(
        candidates, OBJECT_KEY_COLUMNS, FETCH_ORDER, answers=count("*")
    )
    stored = warehouse.read_dates_of(RAW_ZONE, candidates).select(
        *OBJECT_KEY_COLUMNS, *VERSION_ORDER, sha2("body", 256).alias("digest")
    )
    return latest_responses.join(
        get_current_versions(stored), OBJECT_KEY_COLUMNS, "left"
    )


def _write_changed(warehouse: Warehouse, joined: DataFrame) -> int:
    min_written_at = col("written_at") + expr("INTERVAL 1 MICROSECOND")
    version_columns = {
        "version_id": col("fetch_id"),
        "written_at": greatest("fetched_at", min_written_at),
        "content_type": lit("application/json"),
    }
    changed = joined.filter(~sha2("body", 256).eqNullSafe(col("digest")))
    return warehouse.append(RAW_ZONE, changed.withColumns(version_columns))
