"""Each pair's changes as a date-indexed unit vector, for similarity search and factor analysis."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    sqrt,
    struct,
    transform,
)

from ratehouse.models.pairs import compute_clipped_changes
from ratehouse.operators.rows import collect_distinct_dates
from ratehouse.schemas import PAIR_KEY
from ratehouse.sources.scratch import materialize

# Maximum number of elements in a dense matrix that is built in a task or broadcast (32 MB).
MAX_MATRIX_CELLS = 4 * 1024**2


@dataclass(frozen=True)
class Profiles:
    """Materialized sparse ``vectors`` and the ``calendar`` of dates that form their dimensions.

    Each vector has a unique ``id``, a pair key, and the parallel arrays ``dates`` and ``weights``.
    """

    vectors: DataFrame
    calendar: pa.Array


def build_change_profiles(histories: DataFrame) -> Profiles:
    """Build an L2-normalised vector of clipped changes per pair, skipping constant pairs."""
    pairs = (
        compute_clipped_changes(histories)
        .groupBy(*PAIR_KEY)
        .agg(
            collect_list(struct("date", "change")).alias("moves"),
            sqrt(F.sum(col("change") * col("change"))).alias("length"),
        )
    )
    vectors = materialize(
        pairs.filter(col("length") > 0).select(
            monotonically_increasing_id().alias("id"),
            *PAIR_KEY,
            col("moves.date").alias("dates"),
            transform("moves.change", lambda change: change / col("length")).alias(
                "weights"
            ),
        )
    )
    return Profiles(
        vectors,
        pa.array(collect_distinct_dates(vectors, explode("dates")), pa.date32()),
    )


def max_matrix_rows(calendar: pa.Array) -> int:
    """Return the maximum number of vectors per dense matrix."""
    return max(MAX_MATRIX_CELLS // max(len(calendar), 1), 64)


def to_dense_matrix(
    vectors: pa.Table | pa.RecordBatch, calendar: pa.Array
) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one row per vector and one column per date."""
    matrix = np.zeros((vectors.num_rows, len(calendar)))
    rows = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["dates"])
    )
    columns = pc.index_in(pc.list_flatten(vectors["dates"]), calendar)
    matrix[rows, columns.to_numpy()] = pc.list_flatten(vectors["weights"]).to_numpy()
    return matrix


def split_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
