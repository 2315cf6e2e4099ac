"""Test helpers for building small tables and comparing results."""

import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ratehouse.schemas import INPUTS, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset):
    """Return the date `offset` days after Monday, 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=offset)


def moment(hours):
    """Return the timestamp `hours` hours after the start of 1 March 2024."""
    return datetime.datetime(2024, 3, 1) + datetime.timedelta(hours=hours)


def create_arrow_table(columns, rows):
    """Create an Arrow table from tuples with the given column names and types."""
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_df(spark, columns, rows):
    """Create a DataFrame from tuples with the given column names and types."""
    return spark.createDataFrame(create_arrow_table(columns, rows), to_ddl(columns))


def write_inputs(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, columns in INPUTS.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the input tables in a directory."""
    with duckdb.connect(config={"memory_limit": "2GB"}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def get_file_mtimes(warehouse):
    """Return the modification time of every file in a warehouse, keyed by path."""
    paths = Path(urlparse(warehouse.root).path).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
