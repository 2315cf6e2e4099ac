"""Tests that skew-aware group operations match plain windows and joins and balance task load."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    lit,
    median,
    spark_partition_id,
    when,
)

from ratehouse.operators.groups import Groups
from ratehouse.operators.ordering import number_rows
from ratehouse.session import GROUP_ROWS_SETTING
from tests.support import assert_same_table, create_df, collect_sorted_tuples

COLUMNS = {"key": "string", "id": "bigint", "value": "double"}


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 100 + [f"cold {n % 20}" for n in range(100)]
    values = [1.0, 1.0, 1.0, 2.5, -3.0, 8.0]
    records = [
        (key, n, rng.choice([*values, rng.random()])) for n, key in enumerate(keys)
    ]
    return create_df(
        spark, COLUMNS, rng.sample(records, len(records)) + [("hot", -1, math.nan)]
    )


@pytest.fixture
def groups(small_tasks, rows):
    return Groups(rows, ["key"])


def window(*order_by):
    return Window.partitionBy("key").orderBy(*order_by)


def assert_adds_result_column(actual_df, rows, expected_col):
    assert_same_table(
        actual_df.toArrow(), rows.withColumn("result", expected_col).toArrow()
    )


def test_only_keys_above_row_threshold_are_skewed(groups, rows):
    regular_df, skewed_df = groups.split(rows)
    assert collect_sorted_tuples(skewed_df.select("key").distinct()) == [
        ("hot",),
        (None,),
    ]
    assert regular_df.count() == 100


def test_multiple_groupings_are_sized_in_one_scan(spark, small_tasks, rows):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    key_lists = [["key"], ["value", "key"]]
    groupings = Groups.by_each(rows.mapInArrow(count_rows, rows.schema), *key_lists)
    assert rows_scanned.value == rows.count()
    for keys, groups in zip(key_lists, groupings):
        expected = Groups(rows, keys).split(rows)[1]
        assert collect_sorted_tuples(
            groups.split(rows)[1], "id"
        ) == collect_sorted_tuples(expected, "id")


def test_small_tables_have_no_skewed_groups(rows):
    assert Groups(rows, ["key"]).split(rows) == (rows, None)


@pytest.mark.parametrize("reach", [1, 6, 40])
def test_trailing_windows_span_block_boundaries(groups, rows, reach):
    def rolling_mean(window_spec):
        return avg("value").over(window_spec.rowsBetween(-reach, 0))

    values_df = rows.drop("id")
    result_df = groups.with_trailing(values_df, ["value"], reach, result=rolling_mean)
    assert_adds_result_column(result_df, values_df, rolling_mean(window("value")))


def test_row_numbers_match_plain_window(groups, rows):
    row_number = F.row_number().over(window(desc("id"))).cast("bigint")
    assert_adds_result_column(
        groups.with_number(rows, [desc("id")], "result"), rows, row_number
    )


def test_ranks_with_ties_match_plain_window(groups, rows):
    rank = F.rank().over(window(desc("value"))).cast("bigint")
    assert_adds_result_column(groups.with_rank(rows, "value", "result"), rows, rank)


def test_running_totals_match_plain_window(groups, rows):
    total = F.sum("id").over(window("value", "id")) - col("id")
    assert_adds_result_column(
        groups.with_total_before(rows, ["value", "id"], "id", "result"), rows, total
    )


def test_group_totals_match_plain_window(groups, rows):
    total = F.sum("id").over(Window.partitionBy("key"))
    assert_adds_result_column(groups.with_totals(rows, result=F.sum("id")), rows, total)


def test_medians_match_plain_aggregation(groups, rows):
    expected = rows.groupBy("key").agg(
        count("*").alias("size"), median("id").alias("median")
    )
    assert_same_table(groups.median(rows, "id").toArrow(), expected.toArrow())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("listed", [["hot", "cold 1", None], ["cold 2"]])
def test_skew_join_matches_plain_join(spark, groups, rows, how, listed):
    lookup_df = create_df(
        spark, {"key": "string", "found": "int"}, [(key, 1) for key in listed]
    )
    expected = rows.join(lookup_df, "key", how)
    assert_same_table(groups.join(rows, lookup_df, how).toArrow(), expected.toArrow())


def test_number_rows_assigns_global_row_numbers_and_sorts_output(rows):
    numbered_rows = number_rows(rows, [desc("id")], "number").collect()
    assert [row.number for row in numbered_rows] == list(range(1, 352))
    assert [row.id for row in numbered_rows] == list(range(349, -2, -1))


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark, setting):
    setting(GROUP_ROWS_SETTING, 1000)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(0, 90_000, 1, 32).select(key.alias("key"), lit(1).alias("value"))
    result_df = Groups(df, ["key"]).with_trailing(
        df, ["value"], 1, before=lag("value").over
    )
    partitions = (
        result_df.groupBy(spark_partition_id())
        .agg(count("before").alias("rows"))
        .collect()
    )
    assert sum(partition.rows for partition in partitions) == 90_000 - 1001
    assert max(partition.rows for partition in partitions) < 90_000 / 10
