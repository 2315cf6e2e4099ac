"""Distribution statistics for rates and rate changes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    map_from_arrays,
    pandas_udf,
    percentile_approx,
)

from ratehouse.functions.numbers import clip, is_finite
from ratehouse.models.pairs import compute_changes
from ratehouse.schemas import PAIR_KEY, to_ddl

PERCENTILES = [1, 25, 50, 75, 99]

_TRIMMED_STATS_SCHEMA = {
    "days": "bigint",
    "kept": "bigint",
    "rounds": "int",
    "avg_rate": "double",
    "min_rate": "double",
    "max_rate": "double",
}


def compute_change_histogram(histories: DataFrame) -> DataFrame:
    """Count changes per target in 0.1% buckets. Changes beyond +/-5% go in the outer buckets."""
    bucket = floor(clip(col("change") * 1000, 50.0)).cast("int")
    counts = (
        compute_changes(histories)
        .groupBy("target_currency", bucket.alias("bucket"))
        .agg(count("*").alias("changes"))
    )
    total = F.sum("changes").over(Window.partitionBy("target_currency"))
    return counts.withColumn("share", col("changes") / total)


def compute_rate_percentiles(rates: DataFrame, accuracy: int = 500) -> DataFrame:
    """Approximate percentiles of each target's n finite rates (rank error <= n / ``accuracy``)."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    approx_percentiles = (
        rates.where(is_finite("rate"))
        .groupBy("target_currency")
        .agg(
            count("*").alias("rate_count"),
            percentile_approx("rate", fractions, accuracy).alias("rates"),
        )
    )
    percentile_entries = explode(map_from_arrays(lit(PERCENTILES), "rates"))
    return approx_percentiles.select(
        "*", percentile_entries.alias("percentile", "rate")
    ).select("target_currency", "percentile", "rate_count", "rate")


def compute_trimmed_stats(histories: DataFrame, max_stddevs: float = 3.5) -> DataFrame:
    """Compute rate statistics per pair after iterative sigma clipping at ``max_stddevs``.

    Pairs are independent and converge after different numbers of iterations, so each is clipped
    within its task to avoid rescanning all pairs on every iteration.
    """

    @pandas_udf(to_ddl(_TRIMMED_STATS_SCHEMA))
    def sigma_clip_udf(rate_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip_stats(rates, max_stddevs) for rates in rate_arrays],
            columns=list(_TRIMMED_STATS_SCHEMA),
        )

    pair_rates = histories.groupBy(*PAIR_KEY).agg(collect_list("rate").alias("rates"))
    return pair_rates.select(*PAIR_KEY, sigma_clip_udf("rates").alias("stats")).select(
        *PAIR_KEY, "stats.*"
    )


def _sigma_clip_stats(rates: np.ndarray, max_stddevs: float) -> tuple:
    inliers, iterations = np.sort(rates), 0
    while True:
        # Scale by the maximum so squares cannot overflow and a constant series is exactly 1.
        scaled = inliers / inliers[-1]
        is_inlier = np.abs(scaled - scaled.mean()) <= max_stddevs * scaled.std()
        if is_inlier.all():
            return (
                len(rates),
                len(inliers),
                iterations,
                scaled.mean() * inliers[-1],
                inliers[0],
                inliers[-1],
            )
        inliers = inliers[is_inlier]
        iterations = iterations + 1
