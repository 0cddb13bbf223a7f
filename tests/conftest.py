import math
import os
import tempfile

import duckdb
import pytest

from lumbung.session import build_session
from lumbung.sources.schemas import SOURCE_TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="lumbung-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{DATA_DIR}/sf0.001"


def data_dirs():
    """The sample folders compared against SQL: one scale factor and the odd-rows copy."""
    dirs = [f"{DATA_DIR}/sf0.01"]
    odd = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd")
    for candidate in (f"{DATA_DIR}/odd", odd):
        if os.path.isdir(candidate):
            dirs.append(candidate)
            break
    return dirs


def duck(source_dir: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{source_dir}/{t}.parquet')")
    return con


def _sort_key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def assert_same_rows(actual, expected):
    """Equal as multisets of rows, doubles compared with a relative tolerance."""
    a = sorted((tuple(r) for r in actual), key=lambda r: _sort_key(_rounded(r)))
    b = sorted((tuple(r) for r in expected), key=lambda r: _sort_key(_rounded(r)))
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
