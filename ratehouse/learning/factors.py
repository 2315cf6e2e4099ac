"""Common factors across currency pairs, computed as the top singular vectors of their profiles."""

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from ratehouse.learning.profiles import (
    Profiles,
    split_batches,
    max_matrix_rows,
    to_dense_matrix,
)
from ratehouse.schemas import PAIR_KEY, to_ddl
from ratehouse.sources.tables import Table

FACTORS = ["factor_1", "factor_2", "factor_3"]
LOADINGS = ["loading_1", "loading_2", "loading_3"]

FACTOR_SERIES = Table(
    "factor_series", {"date": "date", **dict.fromkeys(FACTORS, "double")}
)

_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class FactorModel:
    """The orthonormal factor ``series`` by date, and each pair's ``loadings`` on them."""

    series: DataFrame
    loadings: DataFrame


def fit_factors(profiles: Profiles, subspace_dim: int = 32) -> FactorModel:
    """Fit the three factors that explain the most variance in the profiles.

    Runs subspace iteration with ``subspace_dim`` vectors until the explained variance converges.
    Tasks return only matrices of shape (dates, ``subspace_dim``).
    """
    calendar = profiles.calendar
    factors = _compute_principal_components(profiles, min(subspace_dim, len(calendar)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_matrix_rows(calendar)):
            loadings = to_dense_matrix(chunk, calendar) @ factors
            yield pa.record_batch(
                [*chunk.select(PAIR_KEY).columns, *loadings.T], [*PAIR_KEY, *LOADINGS]
            )

    schema = to_ddl(
        {**dict.fromkeys(PAIR_KEY, "string"), **dict.fromkeys(LOADINGS, "double")}
    )
    explained_ratio = least(sum(col(name) ** 2 for name in LOADINGS), lit(1.0))
    series = pa.table([calendar, *factors.T], list(FACTOR_SERIES.columns))
    return FactorModel(
        series=profiles.vectors.sparkSession.createDataFrame(series),
        loadings=profiles.vectors.mapInArrow(project, schema).withColumn(
            "explained", explained_ratio
        ),
    )


def _compute_principal_components(profiles: Profiles, subspace_dim: int) -> np.ndarray:
    """Return a (dates, factors) matrix, zero-padded if there are fewer dates than factors."""
    num_dates = len(profiles.calendar)
    num_components = min(len(FACTORS), subspace_dim)
    factors = np.zeros((num_dates, len(FACTORS)))
    subspace = np.random.default_rng(0).standard_normal((num_dates, subspace_dim))
    explained_variance = 0.0
    while num_dates:
        basis = np.linalg.qr(subspace).Q
        subspace = _gram_product(profiles, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
        factors[:, :num_components] = basis @ eigenvectors[:, ::-1][:, :num_components]
        previous_variance = explained_variance
        explained_variance = eigenvalues[-num_components:].sum()
        if (
            explained_variance - previous_variance
            <= _CONVERGENCE_TOLERANCE * explained_variance
        ):
            break
    return factors


def _gram_product(profiles: Profiles, basis: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where X is the matrix of all profiles."""
    calendar = profiles.calendar

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for chunk in split_batches(batches, max_matrix_rows(calendar)):
            matrix = to_dense_matrix(chunk, calendar)
            total += matrix.T @ (matrix @ basis)
        yield pa.record_batch([[total.tobytes()]], ["total"])

    partial_sums = profiles.vectors.select("dates", "weights").mapInArrow(
        compute_partial_sum, "total binary"
    )
    # Use treeReduce so that no single process receives the matrices from all tasks.
    total = partial_sums.rdd.map(lambda row: np.frombuffer(row.total)).treeReduce(
        operator.add, depth=4
    )
    return total.reshape(len(calendar), -1)
