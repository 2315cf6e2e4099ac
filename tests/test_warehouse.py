"""Test warehouse table operations, partitioning and failure recovery."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ratehouse.models.build import STAGING_VIEW, build_models
from ratehouse.models.marts import DAILY_MART
from ratehouse.schemas import RATES
from ratehouse.sources import scratch
from ratehouse.sources.tables import RATES_TABLE, Table
from ratehouse.sources.warehouse import Warehouse
from tests.support import day, get_executed_plan, create_df, collect_sorted_tuples

JANUARY_ROWS = [
    (day(0), "AAA", "CCC", 1.0),
    (day(0), "AAA", "BBB", 2.0),
    (day(1), "AAA", "BBB", 3.0),
]
MARCH_ROWS = [(day(70), "AAA", "BBB", 4.0)]
LATER_MARCH_ROWS = [(day(70), "AAA", "CCC", 6.0), (day(71), "AAA", "BBB", 5.0)]


def list_data_files(warehouse):
    return set(Path(urlparse(warehouse.root).path, RATES_TABLE.name).rglob("*.parquet"))


def test_missing_table_reads_as_empty_and_is_not_created(warehouse):
    assert warehouse.read(RATES_TABLE).dtypes == list(RATES.items())
    assert warehouse.read(RATES_TABLE).isEmpty()
    assert not warehouse.exists(RATES_TABLE)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_append_adds_rows_and_replace_overwrites_table(
    spark, new_warehouse, setting, session_mode
):
    setting("spark.sql.sources.partitionOverwriteMode", session_mode)
    warehouse = new_warehouse(JANUARY_ROWS)
    assert (
        warehouse.append(
            RATES_TABLE, create_df(spark, RATES, JANUARY_ROWS + MARCH_ROWS)
        )
        == 4
    )
    assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == sorted(
        2 * JANUARY_ROWS + MARCH_ROWS
    )
    assert (
        collect_sorted_tuples(warehouse.read(RATES_TABLE, [day(1)]))
        == 2 * JANUARY_ROWS[2:]
    )
    assert warehouse.replace(RATES_TABLE, create_df(spark, RATES, MARCH_ROWS)) == 1
    assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == MARCH_ROWS
    assert len(list_data_files(warehouse)) == 1


@pytest.mark.parametrize("dated_by", ["date", None])
def test_failed_replace_preserves_rows_and_empty_replace_truncates(
    spark, warehouse, dated_by
):
    table = Table(RATES_TABLE.name, RATES, required=["rate"], dated_by=dated_by)
    existing_rows = [*MARCH_ROWS, (None, "AAA", "BBB", 1.0)]
    warehouse.replace(table, create_df(spark, RATES, existing_rows))
    with pytest.raises(Exception, match="rate is required"):
        warehouse.replace(
            table, create_df(spark, RATES, [(*MARCH_ROWS[0][:3], None)]).repartition(2)
        )
    assert collect_sorted_tuples(warehouse.read(table)) == existing_rows
    assert warehouse.replace(table, create_df(spark, RATES, [])) == 0
    assert (
        Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
        .read(table)
        .isEmpty()
    )


@pytest.mark.parametrize("column", RATES)
def test_null_in_required_column_fails_entire_write(spark, warehouse, column):
    invalid_row = tuple(
        None if name == column else value for name, value in zip(RATES, MARCH_ROWS[0])
    )
    with pytest.raises(Exception, match=f"exchange_rates.{column} is required"):
        warehouse.append(
            RATES_TABLE, create_df(spark, RATES, [*JANUARY_ROWS, invalid_row])
        )
    assert warehouse.read(RATES_TABLE).isEmpty()


def test_read_by_date_prunes_other_partitions(new_warehouse):
    warehouse = new_warehouse(JANUARY_ROWS + MARCH_ROWS)
    (january_file,) = (
        path for path in list_data_files(warehouse) if "2024-01-01" in path.parent.name
    )
    assert pq.read_table(january_file)["target_currency"].to_pylist() == ["BBB", "CCC"]
    # Corrupt the file so that any attempt to read it fails.
    january_file.write_bytes(b"not Parquet")
    assert collect_sorted_tuples(warehouse.read(RATES_TABLE, [day(70)])) == MARCH_ROWS


def test_new_catalog_discovers_existing_tables(spark, tmp_path):
    root = str(tmp_path / "it's a 100% odd name")
    Warehouse(spark, root, "first_catalog").append(
        RATES_TABLE, create_df(spark, RATES, JANUARY_ROWS)
    )
    assert collect_sorted_tuples(
        Warehouse(spark, root, "second_catalog").read(RATES_TABLE)
    ) == sorted(JANUARY_ROWS)
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, str(tmp_path / "elsewhere"), "first_catalog")


def test_tables_and_views_expose_declared_schema_and_prune_by_date(
    spark, new_warehouse
):
    warehouse = new_warehouse(JANUARY_ROWS + MARCH_ROWS)
    build_models(warehouse)
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
    expected_schemas = {
        RATES_TABLE.name: RATES,
        STAGING_VIEW: RATES,
        DAILY_MART.name: DAILY_MART.columns,
    }
    for name, schema in expected_schemas.items():
        df = spark.table(f"{reopened.database}.{name}")
        assert dict(df.dtypes) == schema
        for operator in ["=", ">="]:
            plan = get_executed_plan(df.filter(f"date {operator} DATE'2024-03-11'"))
            assert re.search(
                rf"PartitionFilters: \[[^]]*date#\d+ {operator} 2024-03-11", plan
            )


def test_view_is_restored_only_while_external_source_exists(
    spark, warehouse, new_warehouse
):
    source_table = new_warehouse(MARCH_ROWS).identifier(RATES_TABLE)
    warehouse.create_view("rates", ["rate"], source_table)
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
    assert collect_sorted_tuples(reopened.named("rates")) == [(4.0,)]
    spark.sql(f"DROP TABLE {source_table}")
    reopened_after_drop = Warehouse(
        spark, warehouse.root, f"{warehouse.database}_later"
    )
    assert not spark.catalog.tableExists(f"{reopened_after_drop.database}.rates")


def test_replace_clears_selected_partitions_without_new_rows(spark, new_warehouse):
    warehouse = new_warehouse(JANUARY_ROWS + MARCH_ROWS)
    partition_dates = [day(0), day(70), day(71)]
    warehouse.replace(
        RATES_TABLE,
        create_df(spark, RATES, LATER_MARCH_ROWS),
        partitions=partition_dates,
    )
    assert (
        collect_sorted_tuples(warehouse.read(RATES_TABLE))
        == JANUARY_ROWS[2:] + LATER_MARCH_ROWS
    )


def test_merge_rewrites_only_affected_partitions(spark, new_warehouse):
    warehouse = new_warehouse(JANUARY_ROWS + MARCH_ROWS)
    files_before = list_data_files(warehouse)
    warehouse.merge(
        RATES_TABLE, create_df(spark, RATES, LATER_MARCH_ROWS), DataFrame.unionByName
    )
    assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == sorted(
        JANUARY_ROWS + MARCH_ROWS + LATER_MARCH_ROWS
    )
    assert [path.parent.name for path in files_before - list_data_files(warehouse)] == [
        "date=2024-03-11"
    ]


def test_merge_interrupted_during_commit_is_applied_exactly_once(
    spark, new_warehouse, monkeypatch
):
    warehouse = new_warehouse(MARCH_ROWS)

    def simulate_interrupted_commit(*_):
        for path in list_data_files(warehouse):
            path.unlink()
        raise InterruptedError

    monkeypatch.setattr(warehouse, "_publish", simulate_interrupted_commit)
    with pytest.raises(InterruptedError):
        warehouse.merge(
            RATES_TABLE,
            create_df(spark, RATES, LATER_MARCH_ROWS),
            DataFrame.unionByName,
        )

    restarted = Warehouse(spark, warehouse.root, warehouse.database)
    restarted.append(RATES_TABLE, create_df(spark, RATES, MARCH_ROWS))
    assert (
        collect_sorted_tuples(restarted.read(RATES_TABLE))
        == 2 * MARCH_ROWS + LATER_MARCH_ROWS
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert urlparse(path).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
