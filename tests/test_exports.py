"""Tests for JSON document exports, date-range extracts and the clustered table layout."""

import json
import math
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ratehouse.ingest import exports, queries
from ratehouse.schemas import RATES
from ratehouse.sources.tables import RATES_TABLE
from tests.awkward import EDGE_CASE_CODES
from tests.support import day, create_df, run_sql, collect_sorted_tuples


def parse_quotes(bodies):
    documents = [json.loads(body, parse_constant=pytest.fail) for body in bodies]
    assert all(set(document) == {"base", "date", "rates"} for document in documents)
    return sorted(
        (document["date"], document["base"], target, rate)
        for document in documents
        for target, rate in document["rates"].items()
    )


def test_exported_documents_decode_to_exact_minimum_finite_rates(spark, tmp_path):
    values = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, -1.0, 0.0, 1e21, 2e-3]
    retained_rows = [
        (day(n), EDGE_CASE_CODES[n], *quote)
        for n in [0, 5]
        for quote in zip(EDGE_CASE_CODES, values)
    ]
    dropped_rows = [
        (*retained_rows[0][:3], 1.0),
        (*retained_rows[1][:3], -math.inf),
        (day(2), "AAA", "BBB", math.nan),
    ]
    output_dir = tmp_path / "documents"
    documents = exports.export_daily_documents(
        create_df(spark, RATES, retained_rows * 2 + dropped_rows), str(output_dir)
    )

    expected = sorted((str(date), *rest) for date, *rest in retained_rows)
    assert parse_quotes(row.body for row in documents.collect()) == expected
    assert collect_sorted_tuples(documents, "quotes") == [(7,), (7,)]
    partition_rows = spark.read.text(str(output_dir / "date=2024-01-06")).collect()
    assert parse_quotes(row.value for row in partition_rows) == expected[7:]


def test_sample_rates_round_trip_through_json_export(spark, sample_dir):
    min_rates_sql = """SELECT date::VARCHAR, base_currency, target_currency, min(rate) FROM exchange_rates
        WHERE isfinite(rate) GROUP BY ALL"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(sample_dir, min_rates_sql).to_pylist()
    )
    documents = queries.daily_payload_export(spark, sample_dir).collect()
    assert parse_quotes(row.body for row in documents) == expected


def test_extract_has_inclusive_bounds_and_sorts_by_date_descending(spark):
    rates = create_df(
        spark, RATES, [(day(n), "AAA", "BBB", 1.0) for n in [0, 1, 2, 3, 1_000_000]]
    )

    def collect_extract(*bounds):
        return (
            exports.build_numbered_extract(rates, *bounds)
            .select("row_no", "date")
            .collect()
        )

    assert collect_extract("2024-1-2", "2024-01-03") == [(1, day(2)), (2, day(1))]
    assert collect_extract("2024-1-2", "2024-1-2") == [(1, day(1))]
    assert collect_extract("2024-1-4") == [(1, day(3))]
    assert collect_extract("2024-1-3", "2024-1-2") == []
    with pytest.raises(ValueError):
        collect_extract("2024-02-30")


def test_large_date_partition_is_split_into_files_by_currency_range(
    spark, new_warehouse, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(day(0), "AAA", f"{n * 37 % 200:03}", 1.0) for n in range(400)]
    rows.append((day(1), "AAA", "BBB", 1.0))
    warehouse = new_warehouse()
    for _ in range(2):
        exports.rewrite_clustered(warehouse, create_df(spark, RATES, rows))
        assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == sorted(rows)

    paths = [
        path
        for path in warehouse.read(RATES_TABLE).inputFiles()
        if "date=2024-01-01" in path
    ]
    currency_columns = [
        pq.ParquetFile(urlparse(path).path).read()["target_currency"] for path in paths
    ]
    codes_per_file = sorted(codes.to_pylist() for codes in currency_columns)
    assert len(codes_per_file) > 1
    assert all(codes == sorted(codes) for codes in codes_per_file)
    assert all(
        previous[-1] <= current[0] for previous, current in pairwise(codes_per_file)
    )
