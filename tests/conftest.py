import datetime
import math
import os
import tempfile

import duckdb
import pytest

from cytoframe.session import build_session

TABLES = ["experiments", "measurements", "measurement_lines", "acquisition_files", "saved_models", "panel_markers",
          "scatter_heights", "spillover"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="cytoframe-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cytoframe-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of `root`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return round(v.timestamp(), 6)
    return v


def normalized(rows):
    """Rows as a sorted list of tuples, floats rounded, timestamps as epoch seconds."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
