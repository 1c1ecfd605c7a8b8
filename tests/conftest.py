import datetime
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from clickcast.session import build_session

TABLES = ["ad_clicks", "click_text", "segment_weights", "tracked_properties", "weekday_divisors"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickcast-tests-")
    session = build_session("local[4]", "clickcast-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": scratch,
                                        "spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                        rel: float = 1e-9, abs_tol: float = 1e-9):
    """Equal as multisets of rows (sorted by key or all columns), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    order = key or list(actual.columns)
    a = actual.sort_values(order, na_position="first").reset_index(drop=True)
    e = expected.sort_values(order, na_position="first").reset_index(drop=True)
    bad = []
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad.append((col, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, f"mismatches (column, row, actual, expected): {bad[:10]}"
