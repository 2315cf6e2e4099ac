"""Raw zone replay, reconciliation, inventory and revision tracking."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_zip_with,
    octet_length,
    struct,
    when,
)

from ratehouse.functions.object_keys import parse_key
from ratehouse.functions.strict_json import has_null_value
from ratehouse.ingest.landing import (
    OBJECT_KEY_COLUMNS,
    VERSION_ORDER,
    get_current_versions,
)
from ratehouse.ingest.payloads import (
    decode_daily_bodies,
    decode_range_bodies,
    is_ok,
    explode_range_days,
    extract_range_quotes,
)
from ratehouse.operators.groups import Groups
from ratehouse.operators.rows import cached, last_row_per_key, filter_to_matching_dates
from ratehouse.schemas import RATE_KEY, RATES
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPLAYED_RATES = Table(
    "replayed_rates",
    {**RATES, "version_id": "bigint"},
    required=RATES,
    dated_by="date",
    clustered_by=["target_currency"],
)
SKIPPED_OBJECTS = Table(
    "skipped_objects",
    {
        "feed_id": "bigint",
        "object_key": "string",
        "version_id": "bigint",
        "verdict": "string",
    },
)


def decode_versions(versions: DataFrame) -> DataFrame:
    """Decode each version's body, adding ``verdict``, ``base_currency`` and ``days``.

    The object key determines the payload format. A daily object is treated as a one-day range.
    """
    kind = col("kind")
    single_day = when(kind == "daily", col("start"))
    status = when(kind == "other", "stray_key").otherwise(col("verdict"))
    return decode_range_bodies(_with_key_parts(versions), single_day).withColumn(
        "verdict", status
    )


def decode_current_objects(versions: DataFrame) -> DataFrame:
    """Apply `decode_versions` to the current version of each object and drop the body."""
    current = get_current_versions(
        versions.select(*OBJECT_KEY_COLUMNS, *VERSION_ORDER, "body")
    )
    decoded = decode_versions(current)
    return decoded.select(
        *OBJECT_KEY_COLUMNS, *VERSION_ORDER, "verdict", "base_currency", "days"
    )


def get_latest_quotes(decoded: DataFrame) -> DataFrame:
    """Return the most recently written rate and its ``version_id`` per date and currency pair."""
    quotes = extract_range_quotes(decoded, *VERSION_ORDER)
    return last_row_per_key(quotes, RATE_KEY, VERSION_ORDER).select(
        *RATES, "version_id"
    )


def replay(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    """Rebuild `REPLAYED_RATES` from raw objects alone, and record the skipped objects."""
    with cached(decode_current_objects(versions)) as decoded:
        warehouse.replace(REPLAYED_RATES, get_latest_quotes(decoded))
        if count := warehouse.replace(SKIPPED_OBJECTS, decoded.filter(~is_ok())):
            log.warning(
                "Skipped %d objects; see %s",
                count,
                warehouse.identifier(SKIPPED_OBJECTS),
            )
    return warehouse.read(REPLAYED_RATES)


def find_unmatched_quotes(versions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return quotes in current objects that are missing from or differ from the rates table."""
    decoded = materialize(decode_current_objects(versions).filter(is_ok()))
    stored = filter_to_matching_dates(rates, explode_range_days(decoded))
    raw_quotes = extract_range_quotes(decoded).withColumn("stored", lit(False))
    combined = raw_quotes.unionByName(stored.select(*RATES, lit(True).alias("stored")))

    def aggregate_by_rate(df: DataFrame) -> DataFrame:
        return df.groupBy(*RATES).agg(
            count_if(~col("stored")).alias("objects"), bool_or("stored").alias("stored")
        )

    flagged = Groups(combined, RATE_KEY).with_totals(
        combined, aggregate_by_rate, key_stored=F.max("stored")
    )
    finding = when(col("key_stored"), "differs").otherwise("missing")
    return flagged.filter(~col("stored")).select(
        *RATES, finding.alias("finding"), "objects"
    )


def build_inventory(versions: DataFrame) -> DataFrame:
    """Summarize object counts, version counts, sizes and key date ranges by feed and key type."""
    sizes = versions.select(
        *OBJECT_KEY_COLUMNS, *VERSION_ORDER, octet_length("body").alias("bytes")
    )
    objects = last_row_per_key(
        sizes,
        OBJECT_KEY_COLUMNS,
        VERSION_ORDER,
        versions=F.count("*"),
        kept=F.sum("bytes"),
    )
    return (
        _with_key_parts(objects)
        .groupBy("feed_id", "kind")
        .agg(
            F.count("*").alias("objects"),
            F.sum("versions").alias("versions"),
            F.sum("bytes").alias("current_bytes"),
            F.sum(col("kept") - col("bytes")).alias("superseded_bytes"),
            F.min(least("start", "end")).alias("first_date"),
            F.max(greatest("start", "end")).alias("last_date"),
        )
    )


def find_rate_revisions(versions: DataFrame) -> DataFrame:
    """Return rates changed, added or removed between parseable versions of a daily object."""
    daily = decode_daily_bodies(
        _with_key_parts(versions).filter(col("kind") == "daily")
    )
    parseable = daily.filter(~has_null_value(col("rates"))).select(
        *OBJECT_KEY_COLUMNS, *VERSION_ORDER, col("start").alias("date"), "rates"
    )
    with_previous = Groups(versions, OBJECT_KEY_COLUMNS).with_trailing(
        parseable, VERSION_ORDER, 1, before=lag("rates").over
    )
    zipped_rates = map_zip_with(
        "before",
        "rates",
        lambda _, old, new: struct(old.alias("old_rate"), new.alias("new_rate")),
    )
    return (
        with_previous.select(
            "*", explode(zipped_rates).alias("target_currency", "both")
        )
        .select("version_id", "target_currency", "feed_id", "date", "both.*")
        .filter(~col("old_rate").eqNullSafe(col("new_rate")))
    )


def _with_key_parts(objects: DataFrame) -> DataFrame:
    return objects.select("*", inline(array(parse_key(col("object_key")))))
