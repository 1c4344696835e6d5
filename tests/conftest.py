import os

import duckdb
import pytest

from transitkit.session import build_session

TABLES = ("koi_cumulative", "koi_deliveries", "koi_scores", "koi_open_scores", "note_lines")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    yield build_session("local[*]", shuffle_partitions=8, config={"spark.sql.warehouse.dir": warehouse})


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
