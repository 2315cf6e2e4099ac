"""Health reports for the daily API fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    min_by,
    size,
    struct,
)

from ratehouse.ingest.landing import FETCH_ORDER
from ratehouse.ingest.payloads import is_ok


def summarize_fetch_health(decoded: DataFrame) -> DataFrame:
    """Count feeds per logical date that succeeded first try, recovered on retry, or failed."""
    runs = decoded.groupBy("ds", "feed_id").agg(
        count("*").alias("answers"),
        min_by(is_ok(), struct(*FETCH_ORDER)).alias("at_once"),
        bool_or(is_ok()).alias("ever"),
    )
    return runs.groupBy("ds").agg(
        F.sum("answers").alias("answers"),
        count("*").alias("runs"),
        count_if("at_once").alias("first_try"),
        count_if(col("ever") & ~col("at_once")).alias("recovered"),
        count_if(~col("ever")).alias("failed"),
    )


def find_carried_forward_responses(decoded: DataFrame) -> DataFrame:
    """Find valid, non-empty responses whose published date is null or differs from ``ds``."""
    is_carried_forward = ~col("published").eqNullSafe(col("ds"))
    return decoded.filter(is_ok() & (size("rates") > 0) & is_carried_forward).select(
        "fetch_id",
        "feed_id",
        "ds",
        "published",
        datediff("ds", "published").alias("days_carried"),
        size("rates").cast("bigint").alias("quotes"),
    )
