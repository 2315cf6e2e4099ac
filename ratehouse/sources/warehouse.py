"""A catalog database of Parquet tables under one root directory."""

import json
import logging
import re
import secrets
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from ratehouse.schemas import to_ddl
from ratehouse.session import default_within, set_default_conf
from ratehouse.sources import files
from ratehouse.sources.tables import Partition, Table

log = logging.getLogger(__name__)

# Spark defaults to one task per partition directory, whose overhead exceeds the listing itself.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Each table partition needs its own file, so even small writes benefit from using all cores.
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# The catalog's partition name for null dates.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class Warehouse:
    """Reads and writes warehouse tables. Only one job may use a table at a time.

    Tables are external tables of ``database`` in directories under ``root``, which also stores
    the table and view definitions. Opening a warehouse registers all of them in the catalog
    without modifying any files, so no persistent metastore is needed.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "ratehouse"):
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"{database!r} is not a database name")
        self.spark, self.database = spark, database
        self.root = files.qualify_path(spark, root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(self.root)}"
        )
        location = unquote(spark.catalog.getDatabase(database).locationUri)
        if files.qualify_path(spark, location) != self.root:
            raise ValueError(
                f"Database {database} lies in {location}, not in {self.root}"
            )
        set_default_conf(
            spark,
            _LISTING_TASKS_SETTING,
            max(spark.sparkContext.defaultParallelism, 16),
        )

        self._tables, self._views = map(self._stored_definitions, ["tables", "views"])
        for name in self._tables:
            self._register_table(name)
        for name, view in self._views.items():
            try:
                self._register_view(name, **view)
            except AnalysisException:
                log.warning("The view %s lacks its source %s", name, view["source"])

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, f"{self.root}/{table.name}")

    def identifier(self, table: Table) -> str:
        """Register the table, recover any interrupted merge and return its SQL identifier."""
        self._prepare(table)
        return self._name(table)

    def create_view(self, name: str, columns: Sequence[str], source: str) -> DataFrame:
        """Create or replace a view that selects expressions from ``source``, and return it.

        ``source`` names a warehouse table or any other table the catalog can resolve. A view on a
        table outside the warehouse is restored only in sessions that can also resolve that table.
        """
        table_name = source.removeprefix(f"{self.database}.")
        view = {
            "columns": list(columns),
            "source": table_name if table_name in self._tables else source,
        }
        self._register_view(name, **view)
        self._views[name] = view
        self._store_definition("views", name, view)
        return self.spark.table(f"{self.database}.{name}")

    def source_of(self, view_name: str) -> str | None:
        """Return the name of a view's source table, or None if the view does not exist."""
        return self._views.get(view_name, {}).get("source")

    def named(self, name: str) -> DataFrame:
        """Read a table or view by name from the warehouse, falling back to the catalog."""
        return self.spark.table(self._resolved(name))

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. A missing table is treated as empty."""
        if not self.exists(table):
            return self._no_rows(table)
        df = self.spark.table(self.identifier(table))
        if partitions is not None:
            df = df.filter(table.holds(partitions))
        return df.select(*table.columns)

    def read_dates_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the partitions whose dates appear in the same-named column of ``df``."""
        return self.read(
            table, collect_partition_values(table, df) if self.exists(table) else None
        )

    def append(self, table: Table, df: DataFrame, gather: bool = True) -> int:
        """Append rows and return the row count. A null in a required column fails the whole write.

        ``gather=False`` skips the rebalance shuffle, for data that is already colocated by
        table partition.
        """
        self._prepare(table)
        observed_df, observation = _observe_row_count(table, df, gather)
        self._insert("INTO", table, observed_df)
        return observation.get["rows"]

    def append_missing(self, table: Table, df: DataFrame, keys: Sequence[str]) -> int:
        """Append the rows whose unique key is not yet in the table, and return the row count."""
        return self.append(
            table, df.join(self.read_dates_of(table, df), list(keys), "anti")
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        gather: bool = True,
        partitions: Collection[Partition] | None = None,
    ) -> int:
        """Like `append`, but overwrite the whole table or the given ``partitions``.

        Existing data is preserved if computing ``df`` fails.
        """
        is_new = not self.exists(table)
        self._prepare(table)
        observed_df, observation = _observe_row_count(table, df, gather)
        if is_new:
            self._insert("INTO", table, observed_df)
        elif table.partition is None:
            self._stage_and_publish(table, observed_df)
        else:
            self._overwrite(table, observed_df, partitions)
        return observation.get["rows"]

    def merge(self, table: Table, updates_df: DataFrame, merge_fn: Combine) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        ``merge_fn`` must return at least one row per affected partition. The result is fully
        staged before the table is modified, so an interrupted merge is completed the next time
        the table is accessed.
        """
        if not self.exists(table):
            self.append(table, merge_fn(self._no_rows(table), updates_df))
        elif (affected_partitions := collect_partition_values(table, updates_df)) != []:
            merged_df = merge_fn(self.read(table, affected_partitions), updates_df)
            self._stage_and_publish(table, table.gathered(merged_df))

    def _prepare(self, table: Table) -> None:
        if table.name not in self._tables:
            definition = {"columns": table.stored_columns, "partition": table.partition}
            self._tables[table.name] = definition
            self._register_table(table.name)
            self._store_definition("tables", table.name, definition)
        self._finish_stopped_merges(table)

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _insert(self, mode: str, table: Table, df: DataFrame) -> None:
        """Run INSERT INTO, or INSERT OVERWRITE with dynamic partition overwrite."""
        statement = f"INSERT {mode} {self._name(table)} {_write_options()} SELECT * FROM {{rows}}"
        with default_within(df.sparkSession, _MIN_PARTITION_SIZE_SETTING, "1k"):
            df.sparkSession.sql(statement, rows=table.clustered(df))
        self.spark.catalog.refreshTable(self._name(table))

    def _overwrite(
        self, table: Table, df: DataFrame, partitions: Collection[Partition] | None
    ) -> None:
        """Overwrite partitions dynamically, then empty and drop the stale ones.

        A static overwrite would truncate the table before any new rows are computed.
        """
        name = self._name(table)
        observation = Observation()
        partition_name = coalesce(
            col(table.partition).cast("string"), lit(_NULL_PARTITION)
        )
        self._insert(
            "OVERWRITE",
            table,
            df.observe(observation, collect_set(partition_name).alias("all")),
        )
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        stale = {row[0].split("=")[1] for row in partition_rows} - set(
            observation.get["all"]
        )
        if partitions is not None:
            stale &= {
                _NULL_PARTITION if value is None else str(value) for value in partitions
            }
        empty_df = table.conformed(self._no_rows(table)).drop(table.partition)
        for value in stale:
            literal = "NULL" if value == _NULL_PARTITION else _quote_sql_string(value)
            partition_spec = f"PARTITION (`{table.partition}` = {literal})"
            self.spark.sql(
                f"INSERT OVERWRITE {name} {_write_options()} {partition_spec} SELECT * FROM {{rows}}",
                rows=empty_df,
            )
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition_spec}")

    def _stage_and_publish(self, table: Table, df: DataFrame) -> None:
        staging_dir = files.OwnedFolder(self.spark, self._merges_folder(table))
        table.clustered(df).write.parquet(f"{staging_dir.path}/rows")
        # The ready marker is a separate directory so it can be deleted before any staged data.
        ready_marker = files.OwnedFolder(self.spark, f"{staging_dir.path}/ready")
        self._publish(table, staging_dir.path)
        ready_marker.remove()
        staging_dir.remove()

    def _publish(self, table: Table, staging_path: str) -> None:
        reader = self.spark.read.schema(to_ddl(table.stored_columns))
        self._insert("OVERWRITE", table, reader.parquet(f"{staging_path}/rows"))

    def _finish_stopped_merges(self, table: Table) -> None:
        merges_dir = self._merges_folder(table)
        for name in files.list_folder(self.spark, merges_dir):
            staging_path = f"{merges_dir}/{name}"
            is_ready = files.list_folder(self.spark, f"{staging_path}/ready")
            if is_ready and not files.exists(self.spark, f"{staging_path}/published"):
                self._publish(table, staging_path)
                files.touch(self.spark, f"{staging_path}/published")

    def _register_table(self, name: str) -> None:
        columns = self._tables[name]["columns"]
        partition_col = self._tables[name]["partition"]
        table_dir = f"{self.root}/{name}"
        has_files = files.exists(self.spark, table_dir)
        files.make_folder(self.spark, table_dir)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._resolved(name)} ({to_ddl(columns)}) USING parquet "
            + (f"PARTITIONED BY (`{partition_col}`) " if partition_col else "")
            + f"LOCATION {_quote_sql_string(table_dir)}"
        )
        if has_files and partition_col:
            # The catalog may be new, or a job may have been killed before registering partitions.
            self.spark.catalog.recoverPartitions(self._resolved(name))

    def _register_view(self, name: str, columns: Sequence[str], source: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{name} "
            f"AS SELECT {', '.join(columns)} FROM {self._resolved(source)}"
        )

    def _store_definition(self, object_type: str, name: str, definition: dict) -> None:
        path = f"{self.root}/definitions/{object_type}/{name}"
        files.write_bytes(self.spark, path, json.dumps(definition).encode())

    def _stored_definitions(self, object_type: str) -> dict[str, dict]:
        """Load definitions, skipping empty files left by killed jobs (a rerun rewrites them)."""
        definitions_dir = f"{self.root}/definitions/{object_type}"
        return {
            name: json.loads(content)
            for name in files.list_folder(self.spark, definitions_dir)
            if (content := files.read_bytes(self.spark, f"{definitions_dir}/{name}"))
        }

    def _resolved(self, name: str) -> str:
        return f"{self.database}.{name}" if name in self._tables | self._views else name

    def _name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def _merges_folder(self, table: Table) -> str:
        return f"{self.root}/merges/{table.name}"


def collect_partition_values(table: Table, df: DataFrame) -> list[Partition] | None:
    """Return the distinct partition values in ``df``, or None if the table is unpartitioned.

    Their cardinality is low enough to collect to the driver.
    """
    if table.partition is None:
        return None
    return [row[0] for row in df.select(table.partition_of_row()).distinct().collect()]


def _observe_row_count(
    table: Table, df: DataFrame, gather: bool
) -> tuple[DataFrame, Observation]:
    prepared_df = table.gathered(df) if gather else table.conformed(df)
    observation = Observation()
    return prepared_df.observe(observation, count("*").alias("rows")), observation


def _write_options() -> str:
    options = {
        "partitionOverwriteMode": "dynamic",
        "compression": files.COMPRESSION,
        # Write one file per task and partition so that its rows become visible atomically.
        "maxRecordsPerFile": 0,
        # By default writes share a temp directory and would commit a killed job's leftover files.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
        # Parquet has its own checksums, so skip the .crc sidecar files on mounted file systems.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    options_sql = ", ".join(f"'{name}' = '{value}'" for name, value in options.items())
    return f"WITH ({options_sql})"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
