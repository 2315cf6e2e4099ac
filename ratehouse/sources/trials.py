"""Temporary output locations for trial runs, which must not modify the input tables.

Each trial gets a new directory on shared storage, which is deleted when the application exits.
"""

import logging
import uuid

from pyspark.sql import SparkSession

from ratehouse.sources.inputs import read_rates
from ratehouse.sources.scratch import scratch_path
from ratehouse.sources.tables import RATES_TABLE
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def trial_folder(spark: SparkSession) -> str:
    """Return a unique output path for a trial run."""
    path = scratch_path(spark, "trial")
    log.info("Writing to %s", path)
    return path


def trial_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open an empty warehouse, or the one at ``root``, under a unique database name."""
    return Warehouse(spark, root or trial_folder(spark), f"trial_{uuid.uuid4().hex}")


def trial_warehouse_with_rates(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a `trial_warehouse` seeded with a copy of the input rates table."""
    warehouse = trial_warehouse(spark)
    warehouse.append(RATES_TABLE, read_rates(spark, data_dir))
    return warehouse
