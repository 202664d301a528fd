import os

import pytest

from barspark.operators.timeline import CHUNK_ROWS_CONF_KEY
from barspark.session import build_session, get_shared_dir
from barspark.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        # A time zone with DST and a half-hour offset exposes unintended conversions of exchange timestamps.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    get_shared_dir(session)
    return session


@pytest.fixture(scope="session")
def chunking_spark(spark):
    """Return a session with a 40-row chunk size, so small inputs exercise chunked processing."""
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_CONF_KEY, "40")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
