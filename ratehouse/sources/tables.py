"""Warehouse table definitions: schema, partitioning and file layout."""

import datetime
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, raise_error, xxhash64

from ratehouse.functions.dates import is_in_dates
from ratehouse.schemas import RATES

BUCKET = "bucket"

# A partition value: a date or a bucket number. None is the partition for null dates.
Partition = datetime.date | int | None


@dataclass(frozen=True)
class Table:
    """A table's name, schema and layout. The layout does not depend on data volume.

    ``required`` columns are non-nullable, and each file is sorted by ``clustered_by``. The table
    is partitioned by the date column ``dated_by``. A table that is upserted by key sets
    ``buckets`` instead and is hash-partitioned on the clustering columns.
    """

    name: str
    columns: Mapping[str, str]
    required: Collection[str] = ()
    dated_by: str | None = None
    clustered_by: Sequence[str] = ()
    buckets: int = 0

    @property
    def partition(self) -> str | None:
        """The name of the partition column."""
        return BUCKET if self.buckets else self.dated_by

    @property
    def stored_columns(self) -> dict[str, str]:
        """The stored schema in catalog order, with the partition column last."""
        data_cols = {
            name: dtype
            for name, dtype in self.columns.items()
            if name != self.partition
        }
        if self.partition is None:
            return data_cols
        return {**data_cols, self.partition: "int" if self.buckets else "date"}

    def partition_of_row(self) -> Column:
        """Return an expression for each row's partition value."""
        if not self.buckets:
            return col(self.dated_by)
        key_cols = (col(name).cast(self.columns[name]) for name in self.clustered_by)
        return pmod(xxhash64(*key_cols), lit(self.buckets)).cast("int")

    def holds(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate on the partition column that matches the given partitions."""
        values = set(partitions) - {None}
        column = col(self.partition)
        predicate = (
            column.isin(*values)
            if self.buckets
            else is_in_dates(self.partition, values)
        )
        return predicate | column.isNull() if None in partitions else predicate

    def conformed(self, df: DataFrame) -> DataFrame:
        """Cast to the stored schema. Parquet tables ignore NOT NULL, so the plan enforces it."""
        exprs = {name: col(name).cast(dtype) for name, dtype in self.columns.items()}
        for name in self.required:
            null_error = raise_error(f"{self.name}.{name} is required but null")
            exprs[name] = coalesce(exprs[name], null_error)
        if self.buckets:
            exprs[BUCKET] = self.partition_of_row()
        return df.select(*(exprs[name].alias(name) for name in self.stored_columns))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Apply `conformed` and rebalance, coalescing small partitions and splitting large ones.

        A partition's file count then depends on its size, not on the number of upstream tasks.
        Rows stay together if they share both an upstream task and a table partition.
        """
        return self.conformed(df).hint("rebalance", *filter(None, [self.partition]))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Sort `conformed` rows within each task by the partition and clustering columns."""
        sort_cols = [*filter(None, [self.partition]), *self.clustered_by]
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df


def rates_table(name: str) -> Table:
    """Define a rates table with all four columns required."""
    return Table(
        name, RATES, required=RATES, dated_by="date", clustered_by=["target_currency"]
    )


RATES_TABLE = rates_table("exchange_rates")
