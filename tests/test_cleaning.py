"""Tests for cleaning and deduplicating the rates table."""

import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest

from ratehouse.models.build import STAGING_VIEW
from ratehouse.models.marts import CURRENCY_MART
from ratehouse.quality import cleaning, coverage, queries
from ratehouse.schemas import RATES
from ratehouse.sources.inputs import read_rates
from ratehouse.sources.tables import RATES_TABLE
from tests.support import day, create_df, collect_sorted_tuples, write_inputs


def normalize_currency_code(code):
    match = re.search("[A-Za-z]+", unicodedata.normalize("NFKC", code))
    return match and match[0].upper()


def compute_expected_outcomes(rows):
    histories = defaultdict(lambda: defaultdict(list))
    for date, base, target, rate in rows:
        pair = normalize_currency_code(base), normalize_currency_code(target)
        if None in pair or not 0 < rate < math.inf:
            yield date, *pair, rate, "bad_code" if None in pair else "bad_rate"
        else:
            histories[pair][date].append(rate)
    for pair, history in histories.items():
        min_rates = [min(history[date]) for date in sorted(history)]
        for i, date in enumerate(sorted(history)):
            ratio = min_rates[i] / statistics.median(min_rates[max(i - 5, 0) : i + 6])
            yield date, *pair, min_rates[i], "kept" if 0.8 <= ratio <= 1.25 else "spike"
            yield from (
                (date, *pair, rate, "surplus") for rate in sorted(history[date])[1:]
            )


@pytest.mark.parametrize(
    "fixtures", [["larger_sample_dir"], ["awkward_dir", "small_tasks"]]
)
def test_classify_rates_assigns_expected_outcome_to_every_row(spark, request, fixtures):
    data_dir, *_ = map(request.getfixturevalue, fixtures)
    rates = read_rates(spark, data_dir)
    classified_rows = collect_sorted_tuples(
        cleaning.classify_rates(rates).drop("original")
    )
    assert Counter(map(repr, classified_rows)) == Counter(
        map(repr, compute_expected_outcomes(rates.collect()))
    )


def test_republishing_overwrites_clean_table_quarantine_and_marts(new_warehouse):
    rejected_rows = [
        (day(0), "aaa", "BBB", 3.0),
        (day(1), "AAA", "12", 2.0),
        (day(2), "AAA", "b", -1.0),
    ]
    rows = [
        (day(0), " aaa", "ＢＢＢ", 2.0),
        (day(1), "AAA", "BBB (old)", 2.0),
        *rejected_rows,
    ]
    warehouse = new_warehouse(rows)
    for _ in range(2):
        cleaning.publish_clean_rates(warehouse, warehouse.read(RATES_TABLE))
    assert collect_sorted_tuples(warehouse.named(STAGING_VIEW)) == [
        (day(n), "AAA", "BBB", 2.0) for n in range(2)
    ]
    assert collect_sorted_tuples(warehouse.read(CURRENCY_MART)) == [("BBB", 2, 2, 2, 2)]
    rejections = zip(rejected_rows, ["surplus", "bad_code", "bad_rate"])
    assert collect_sorted_tuples(warehouse.read(cleaning.RATE_QUARANTINE)) == [
        (*row, reason) for row, reason in rejections
    ]
    assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == sorted(rows)


def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path):
    result_df = queries.clean_rates_build(spark, write_inputs(tmp_path))
    assert (
        result_df.dtypes == [*RATES.items(), ("outcome", "string")]
        and result_df.isEmpty()
    )


def test_deduplication_stores_each_distinct_row_once(spark, new_warehouse):
    distinct_rows = [
        (day(0), "AAA", "BBB", 1.0),
        (day(0), "AAA", "BBB", 2.0),
        (day(1), "A", "B", 1.0),
    ]
    warehouse = new_warehouse([(day(9), "OLD", "OLD", 1.0)])
    coverage.deduplicate(
        warehouse, create_df(spark, RATES, distinct_rows + 2 * distinct_rows[:1])
    )
    assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == distinct_rows
