"""Raw zone retention: expire old versions while keeping those needed for replay or fallback."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lag,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from ratehouse.ingest.lake import decode_versions
from ratehouse.ingest.landing import OBJECT_KEY_COLUMNS, RAW_ZONE, VERSION_ORDER
from ratehouse.ingest.payloads import is_ok
from ratehouse.operators.groups import Groups
from ratehouse.sources.scratch import materialize
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_VERSION_KEY = [*OBJECT_KEY_COLUMNS, *VERSION_ORDER]


@dataclass(frozen=True)
class ExpiryResult:
    """The output of `classify_versions` before deletion, and the version and byte counts freed."""

    statuses: DataFrame
    versions_freed: int
    bytes_freed: int


def classify_versions(versions: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Return each version's size in ``bytes``, ``superseded_at`` time and retention ``status``.

    The status is the first that applies: current (the key's latest version), fallback (its latest
    loadable version), recent (superseded at or after the cutoff) or expired. Bodies are not
    shuffled.
    """
    size_bytes = octet_length("body").cast("bigint").alias("bytes")
    version = struct(*VERSION_ORDER)
    loadable_version = when(is_ok(), version).alias("loadable")
    metadata = materialize(
        decode_versions(versions).select(
            *_VERSION_KEY, "key_date", size_bytes, loadable_version
        )
    )
    object_groups = Groups(metadata, OBJECT_KEY_COLUMNS)
    newest_first = [desc(name) for name in VERSION_ORDER]
    with_superseded_at = object_groups.with_trailing(
        metadata, newest_first, 1, superseded_at=lag("written_at").over
    )
    with_last_loadable = object_groups.with_totals(
        object_groups.settled(with_superseded_at), last_loadable=F.max("loadable")
    )
    status = (
        when(isnull("superseded_at"), "current")
        .when(version == col("last_loadable"), "fallback")
        .when(
            col("superseded_at") >= lit(cutoff.isoformat()).cast("timestamp_ntz"),
            "recent",
        )
        .otherwise("expired")
    )
    return with_last_loadable.select(
        *_VERSION_KEY, "key_date", "bytes", "superseded_at", status.alias("status")
    )


def expire_versions(warehouse: Warehouse, cutoff: datetime.datetime) -> ExpiryResult:
    """Delete expired versions from the raw zone, rewriting only the affected dates.

    Idempotent: a rerun completes an interrupted run and otherwise deletes nothing.
    """
    statuses = materialize(classify_versions(warehouse.read(RAW_ZONE), cutoff))
    expired = statuses.filter(col("status") == "expired")
    expired_count, expired_bytes = expired.agg(
        count("*"), zeroifnull(F.sum("bytes"))
    ).first()
    if expired_count:
        warehouse.merge(RAW_ZONE, expired, _exclude_expired)
    log.info("Freed %d versions with %d bytes", expired_count, expired_bytes)
    return ExpiryResult(statuses, expired_count, expired_bytes)


def _exclude_expired(stored: DataFrame, expired: DataFrame) -> DataFrame:
    return stored.join(expired, _VERSION_KEY, "anti")
