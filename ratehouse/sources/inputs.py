"""Readers for input tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import INPUTS, to_ddl
from ratehouse.sources import files

_BATCH_BYTES_PER_CORE = 256 * 1024**2

# Files are split at row group boundaries. Below this size per core, some cores would sit idle.
_MIN_BYTES_PER_CORE = 32 * 1024**2


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_identifier(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the SQL identifier of an input table."""
    path = files.qualify_path(spark, input_path(data_dir, name))
    return f"parquet.`{path.replace('`', '``')}`"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUTS[name])).parquet(input_path(data_dir, name))


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rates table."""
    return read_input(spark, data_dir, "exchange_rates")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON or CSV documents, which cost far more to parse than to read.

    A table too small to use all cores is repartitioned by its ID. Larger ones are not shuffled.
    """
    documents_df = read_input(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if files.size(spark, input_path(data_dir, name)) >= num_cores * _MIN_BYTES_PER_CORE:
        return documents_df
    return documents_df.repartition(num_cores, documents_df.columns[0])


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream. The default batch size scales with the core count."""
    path = input_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = input_path(data_dir, f"{{{name}}}")
    batch_bytes = (
        batch_bytes or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    reader = spark.readStream.schema(to_ddl(INPUTS[name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default a file is ignored if it was last modified a week before the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)
