"""DataFrame transformations shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    octet_length,
)

from ratehouse.llm.arrays import SLICE_BYTES, packed, iter_slices, unpack_binary
from ratehouse.operators.components import connected_components
from ratehouse.operators.groups import Groups
from ratehouse.sources import files
from ratehouse.sources.inputs import input_path
from ratehouse.sources.scratch import materialize

# Spark's minimum file split size. Less input than this per core would leave cores idle.
_MIN_BYTES_PER_CORE = 4 * 1024**2

# Number of elements of each task's partial sums that one reducer aggregates.
_STRIPE_SIZE = 16_384

Kernel = Callable[[pa.Array], pa.Array]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` using its stored schema."""
    return spark.read.parquet(input_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning by its first column if it is too small to use all cores."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if files.size(spark, input_path(data_dir, name)) >= num_cores * _MIN_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, df[0])


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def valid_text_bytes(text: Column | str = "text") -> Column:
    """Like `text_bytes`, but replace invalid UTF-8 sequences with U+FFFD."""
    return text_bytes(make_valid_utf8(text))


def is_finite_vector(vector: Column | str) -> Column:
    """Check that an array of doubles is non-null and has no null, NaN or infinite elements."""
    return coalesce(forall(vector, lambda value: F.abs(value) < math.inf), lit(False))


def apply_kernel(
    column: Column,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to a binary or array column in slices of ``slice_size``.

    The kernel is created once per task.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            yield from map(kernel, iter_slices(batch, slice_size))

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def total(
    df: DataFrame, size: int, accumulate: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Sum a vector of ``size`` statistics over all rows.

    ``accumulate`` adds a batch's contribution to its task's partial sums in place. The partial
    sums are merged on the executors, so only the final result is collected to the driver.
    """
    offsets = np.append(np.arange(0, size, _STRIPE_SIZE), size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            accumulate(sums, batch)
        if sums.any():
            yield pa.record_batch(
                {"start": offsets[:-1], "sums": packed(sums, offsets)}
            )

    def sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            sums += (
                unpack_binary(batch["sums"], np.float64)[0]
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield pa.record_batch({"start": batch["start"][:1], "sums": [sums.tobytes()]})

    schema = "start bigint, sums binary"
    result = np.zeros(size)
    stripes = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_stripe, schema)
    )
    for start, sums in stripes.collect():
        result[start : start + _STRIPE_SIZE] = np.frombuffer(sums)
    return result


def estimate_num_partitions(df: DataFrame, target_bytes: int) -> int:
    """Estimate the partition count needed for at most about ``target_bytes`` of text in each."""
    num_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(num_bytes / target_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``component_id``.

    ``edges`` holds the endpoints of each edge in ``left`` and ``right``.
    """
    labels = materialize(
        connected_components(edges.withColumn("graph", lit(0)), "graph")
    )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    components = Groups(labels, ["label"]).join(labels, component_ids, "inner")
    return materialize(components.select("node", "component_id"))
