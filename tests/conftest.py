"""Shared fixtures for the Spark session, warehouses and input data directories."""

import os
import uuid

import pytest

from ratehouse.schemas import RATES
from ratehouse.session import GROUP_ROWS_SETTING, session_builder
from ratehouse.sources.tables import RATES_TABLE
from ratehouse.sources.warehouse import Warehouse
from tests import awkward
from tests.support import create_df, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("ratehouse tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "2g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def new_warehouse(spark, tmp_path_factory):
    """Return a factory that creates a warehouse and optionally seeds its rates table."""

    def create_warehouse(rates=None):
        root = str(tmp_path_factory.mktemp("warehouse"))
        instance = Warehouse(spark, root, f"test_{uuid.uuid4().hex}")
        if rates:
            instance.append(RATES_TABLE, create_df(spark, RATES, rates))
        return instance

    return create_warehouse


@pytest.fixture
def warehouse(new_warehouse):
    return new_warehouse()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_tasks(setting):
    """Lower the per-task row limit so that a few rows exceed it, as millions would on a cluster."""
    setting(GROUP_ROWS_SETTING, 4)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_input_tables()
    )
