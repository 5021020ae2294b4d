import os

import pytest

from drillyard.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "drillyard-tests", 4)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    import duckdb
    from drillyard.sources.tables import SCHEMAS_DDL
    con = duckdb.connect()
    for t in SCHEMAS_DDL:
        con.execute(f"create view {t} as select * from '{data_dir}/{t}.parquet'")
    return con
