"""Currency behaviour metrics, per pair and relative to other pairs with the same base."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    desc,
    first,
    get,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    map_from_entries,
    map_values,
    map_zip_with,
    max_by,
    product,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    struct,
    trunc,
    unix_date,
    var_pop,
    when,
)

from ratehouse.models.pairs import (
    pair_date_window,
    compute_changes,
    compute_clipped_changes,
    build_weekday_histories,
)
from ratehouse.operators.groups import Groups
from ratehouse.operators.rows import repartition_for_size, top_n_per_key
from ratehouse.schemas import PAIR_KEY, REPORTING_CURRENCY
from ratehouse.sources.scratch import materialize


def compute_movement_stats(histories: DataFrame) -> DataFrame:
    """Compute change frequency and size per pair, ranked per base by median absolute change."""
    sorted_abs_changes = sort_array(collect_list(F.abs("change")))
    pair_stats = materialize(
        compute_changes(histories)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("changes"),
            (count_if(col("change") == 0) / count("*")).alias("flat_share"),
            get(sorted_abs_changes, shiftright(count("*") - 1, 1).cast("int")).alias(
                "typical_move"
            ),
            F.max(F.abs("change")).alias("largest_move"),
        )
    )
    return Groups(pair_stats, ["base_currency"]).with_rank(
        pair_stats, "typical_move", "peer_rank"
    )


def detect_pegs(histories: DataFrame, min_days: int = 20) -> DataFrame:
    """Find runs of at least ``min_days`` equal rates per pair, with the rate following each run."""
    numbered = histories.withColumns(
        {
            "position": row_number().over(pair_date_window()),
            "first_date": first("date").over(pair_date_window()),
            "next_date": lead("date").over(pair_date_window()),
            "next_rate": lead("rate").over(pair_date_window()),
        }
    )
    run_ends = numbered.filter(~col("rate").eqNullSafe(col("next_rate")))
    run_length = col("position") - lag("position", default=0).over(pair_date_window())
    return run_ends.select(
        *PAIR_KEY,
        coalesce(lag("next_date").over(pair_date_window()), "first_date").alias(
            "start_date"
        ),
        col("date").alias("end_date"),
        run_length.cast("bigint").alias("days"),
        "rate",
        "next_rate",
    ).filter(col("days") >= min_days)


def get_top_monthly_movers(histories: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top targets per base and month by month-over-month move in closing rate."""
    monthly_closes = histories.groupBy(
        *PAIR_KEY, trunc("date", "month").alias("month")
    ).agg(max_by("rate", "date").alias("rate"))
    monthly_changes = compute_changes(
        monthly_closes.withColumnRenamed("month", "date")
    ).filter(col("previous_date") == add_months("date", -1))
    move_ratio = greatest("rate", "previous_rate") / least("rate", "previous_rate")
    moves = monthly_changes.select(
        *PAIR_KEY, col("date").alias("month"), "change", move_ratio.alias("move")
    )
    top_movers = top_n_per_key(
        moves, ["base_currency", "month"], [desc("move"), "target_currency"], top_n
    )
    return top_movers.select(
        "base_currency", "month", "place", "target_currency", "change"
    )


def compute_betas(
    rates: DataFrame, benchmark: str = REPORTING_CURRENCY, min_observations: int = 20
) -> DataFrame:
    """Compute beta and correlation of weekday changes against the same-base ``benchmark`` pair."""
    moments = (
        _join_benchmark_changes(rates, benchmark)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("matches"),
            covar_pop("change", "lead").alias("covariance"),
            when(F.min("lead") < F.max("lead"), var_pop("lead")).alias("lead_variance"),
            when(F.min("change") < F.max("change"), var_pop("change")).alias(
                "variance"
            ),
        )
    )
    covariance = when(isnull("variance"), 0.0).otherwise(col("covariance"))
    return moments.filter(col("matches") >= min_observations).select(
        *PAIR_KEY,
        "matches",
        (covariance / col("lead_variance")).alias("beta"),
        (covariance / sqrt(col("lead_variance") * col("variance"))).alias(
            "correlation"
        ),
    )


def compute_strength_index(rates: DataFrame) -> DataFrame:
    """Compute an index per base by compounding its pairs' median weekday rate ratio from 100."""
    ratio = col("rate") / col("previous_rate")
    by_pair, by_base_date = Groups.by_each(rates, PAIR_KEY, ["base_currency", "date"])
    ratios = compute_changes(build_weekday_histories(rates, by_pair)).withColumn(
        "ratio", ratio
    )
    median_ratios = by_base_date.median(ratios, "ratio").withColumnsRenamed(
        {"size": "pairs", "median": "step"}
    )
    cumulative_window = Window.partitionBy("base_currency").orderBy("date")
    repartitioned = repartition_for_size(
        median_ratios, ["base_currency"], by_base_date.size
    )
    return repartitioned.withColumn(
        "strength", 100 * product("step").over(cumulative_window)
    )


def _join_benchmark_changes(rates: DataFrame, benchmark: str) -> DataFrame:
    """Join each pair's ``change`` to the benchmark's change (``lead``) between the same two dates.

    Each history is collected into a single row before the join, so a pair's matched changes stay
    in one partition and can be aggregated without shuffling every change again.
    """
    interval_key = unix_date("date") * 2**32 + unix_date("previous_date")
    change_map = map_from_entries(collect_list(struct(interval_key, "change")))
    by_pair, by_base = Groups.by_each(rates, PAIR_KEY, ["base_currency"])
    histories = build_weekday_histories(rates, by_pair)
    pair_changes = (
        compute_clipped_changes(histories)
        .groupBy(*PAIR_KEY)
        .agg(change_map.alias("moves"))
    )
    is_benchmark = col("target_currency") == benchmark
    benchmark_changes = pair_changes.filter(is_benchmark).select(
        "base_currency", col("moves").alias("leads")
    )
    aligned_changes = map_zip_with(
        "moves",
        "leads",
        lambda _, left, right: struct(left.alias("change"), right.alias("lead")),
    )
    joined = by_base.join(
        pair_changes.filter(~is_benchmark), benchmark_changes, "inner", spread=True
    )
    return joined.select(*PAIR_KEY, inline(map_values(aligned_changes))).dropna()
