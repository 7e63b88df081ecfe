import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.compare import data_root, duck


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tierlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tierlens-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck(odd_dir)
