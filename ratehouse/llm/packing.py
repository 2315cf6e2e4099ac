"""Length-bucketed sequence batching, with bucket limits chosen to minimize padding."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    equal_null,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ratehouse.llm.arrays import sizes_to_offsets
from ratehouse.operators.ordering import number_large_groups
from ratehouse.sources.scratch import materialize


def plan_batches(
    documents: DataFrame,
    max_length: int = 4_096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens to batches, given each document's ``doc_id`` and ``n_tokens``.

    Documents are split into sequences of at most ``max_length`` tokens, each padded to its bucket's
    limit. A batch holds as many sequences from one bucket as ``token_budget`` allows, in seeded
    random order. Returns one row per sequence: ``doc_id``, its ``start`` and ``n_tokens`` in the
    document, ``bucket``, ``padded_length``, ``batch_id`` (consecutive from 0) and ``slot``.

    Documents with null or non-positive ``n_tokens`` produce no sequences. Rows with null or
    duplicate IDs are batched like any other row.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    doc_length = col("n_tokens").cast("bigint")
    starts = explode(sequence(lit(0), doc_length - 1, lit(max_length))).alias("start")
    sequences = materialize(
        documents.select("doc_id", "n_tokens")
        .filter(doc_length > 0)
        .select("doc_id", starts, "n_tokens")
        .withColumn("n_tokens", least(doc_length - col("start"), lit(max_length)))
    )
    histogram = sorted(sequences.groupBy("n_tokens").count().collect()) or [
        (max_length, 0)
    ]
    lengths, counts = np.array(histogram, np.int64).T
    limits = compute_optimal_bucket_limits(lengths, counts, buckets)
    batch_sizes = token_budget // limits
    bucket_sizes = np.diff(
        sizes_to_offsets(counts)[np.searchsorted(lengths, [0, *limits], "right")]
    )
    batch_offsets = sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    bucket_index = size(F.filter(lit(limits), lambda limit: limit < col("n_tokens")))
    sort_keys = [xxhash64(lit(seed), "doc_id", "start"), "doc_id", "start", "n_tokens"]
    bucketed = sequences.withColumn("bucket", bucket_index)
    numbered = number_large_groups(bucketed, ["bucket"], sort_keys, "place")
    bucket = col("bucket")
    position = col("place") - 1
    batch_size = lit(batch_sizes)[bucket]
    return numbered.select(
        *sequences.columns,
        bucket,
        lit(limits)[bucket].alias("padded_length"),
        (lit(batch_offsets)[bucket] + floor(position / batch_size)).alias("batch_id"),
        (position % batch_size).cast("int").alias("slot"),
    )


def fill_batches(plan: DataFrame, documents: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build the planned batches from token ``ids``, which ``doc_id`` must uniquely identify.

    Returns one row per ``batch_id``, with the ``doc_ids``, unpadded ``lengths`` and padded
    ``input_ids`` of its sequences, ordered by slot.
    """
    sequences_by_doc = plan.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("sequences")
    )
    token_ids = documents.select(col("doc_id").alias("owner"), "ids").dropDuplicates(
        ["owner"]
    )
    joined = sequences_by_doc.join(token_ids, equal_null("doc_id", "owner"))
    tokens = F.slice("ids", (col("start") + 1).cast("int"), col("n_tokens").cast("int"))
    padding = array_repeat(lit(pad_id), expr("int(padded_length - n_tokens)"))
    row = struct("slot", "doc_id", "n_tokens", concat(tokens, padding).alias("ids"))
    return (
        joined.select(inline("sequences"), "ids")
        .groupBy("batch_id")
        .agg(sort_array(collect_list(row)).alias("rows"))
        .select("batch_id", "rows.doc_id", "rows.n_tokens", "rows.ids")
        .toDF("batch_id", "doc_ids", "lengths", "input_ids")
    )


def compute_optimal_bucket_limits(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return up to ``buckets`` limits that minimize padding for a histogram of ascending lengths.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded token count for the first ``j``
    lengths in ``k`` buckets, where the last bucket pads its sequences to the ``j``-th length.
    """
    buckets = min(buckets, len(lengths))
    cumulative_counts = sizes_to_offsets(counts)
    cost = np.full((buckets + 1, len(lengths) + 1), 2**62)
    cost[0, 0] = 0
    split_points = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        split_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        split_points[1:, end], cost[1:, end] = split_costs.argmin(
            axis=1
        ), split_costs.min(axis=1).clip(max=2**62)

    limits, end = [], len(lengths)
    for remaining_buckets in range(buckets, 0, -1):
        limits.append(lengths[end - 1])
        end = split_points[remaining_buckets, end]
    return np.array(limits[::-1], np.int64)
