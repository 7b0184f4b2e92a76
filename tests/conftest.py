"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from aisle.sources.tables import SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Folder of one test data set: ``odd``, ``sf0.001``, ``sf0.01`` or ``sf0.1``."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="aisle-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("aisle-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else "",
                  x if isinstance(x, (int, float)) and not isinstance(x, bool) else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, columns=None, key=None, label=""):
    """Compare a Spark result with rows from DuckDB, ignoring order.

    Rows are matched after sorting on ``key`` (default all columns); floats must
    agree to 1e-9, decimals are compared by value.
    """
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in duck_rows]
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    def ksort(r):
        return _sort_key([r[i] for i in idx] + list(r))
    got.sort(key=ksort)
    exp.sort(key=ksort)
    assert len(got) == len(exp), f"{label}: {len(got)} rows from Spark, {len(exp)} expected"
    for g, e in zip(got, exp):
        assert len(g) == len(e), f"{label}: column count {len(g)} != {len(e)}"
        assert all(_close(x, y) for x, y in zip(g, e)), f"{label}: row differs\n spark  {g}\n oracle {e}"
