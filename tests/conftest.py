import os
from functools import cache

import pytest

from cohortflow import build_session
from tests.brute_force.dataset import Dataset
from tests.odd_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark():
    # Tests run many query plans on small inputs, so JIT-optimizing generated code never pays off.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, tiny_dir):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_data(data_dir, schemas_from=tiny_dir)
    return data_dir


@pytest.fixture(scope="session")
def brute_force():
    """Return a cached loader for a data directory's plain-Python reference dataset."""
    return cache(Dataset)
