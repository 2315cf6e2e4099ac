"""Spark session setup and library-specific configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

GROUP_ROWS_SETTING = "spark.ratehouse.groupRows"
DEFAULT_GROUP_ROWS = 200_000

TASK_ROWS_SETTING = "spark.ratehouse.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def session_builder(app_name: str = "ratehouse") -> SparkSession.Builder:
    """Return a session builder tuned for the jobs. Resource sizing is left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
    )


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the row count up to which a group can always be processed by a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of narrow rows per sort or aggregation task, at any table size."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def set_default_conf(spark: SparkSession, name: str, value: int | str) -> None:
    """Set a config value unless it is already set on the session."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


@contextmanager
def default_within(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Apply `set_default_conf` for the duration of a ``with`` block."""
    was_unset = spark.conf.get(name, None) is None
    set_default_conf(spark, name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)
