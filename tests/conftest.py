"""Shared fixtures: one local Spark session and DuckDB comparisons over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = [
    "deliveries",
    "delivery_intake",
    "delivery_export_lines",
    "press_runs",
    "press_export_lines",
    "documents",
]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tabula-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tabula-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_result(sql: str, directory: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (bool, int)):
            out.append((1, v, ""))
        elif isinstance(v, float):
            out.append((1, float("inf") if math.isnan(v) else float(f"{v:.9g}"), ""))
        elif hasattr(v, "isoformat"):
            out.append((2, 0.0, (v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v).isoformat()))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def assert_same_rows(left, right, rel=1e-9, abs_tol=1e-12):
    """Two lists of rows are equal as multisets, floats within a tolerance."""
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} rows"
    a = sorted((tuple(r) for r in left), key=_key)
    b = sorted((tuple(r) for r in right), key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                elif math.isnan(u) or math.isnan(v):
                    assert math.isnan(u) and math.isnan(v), (x, y)
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), (x, y)
            elif hasattr(u, "tzinfo") and hasattr(v, "tzinfo"):
                assert u.replace(tzinfo=None) == v.replace(tzinfo=None), (x, y)
            else:
                assert u == v, (x, y)


def assert_matches_sql(df, sql: str, directory: str, rel=1e-9):
    """A Spark result equals the SQL's result in DuckDB: same columns and rows."""
    names, expected = duckdb_result(sql, directory)
    assert df.columns == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, rel=rel)
