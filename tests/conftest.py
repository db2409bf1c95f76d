"""Shared fixtures: a local Spark session, the landed test tables and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import math
import os
import tempfile

import duckdb
import pytest

from wordtide.session import build_session

TABLES = ["feed_lines", "search_posts", "filter_rules", "post_records", "word_records"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "wordtide-tests", {"spark.sql.shuffle.partitions": "8",
                                                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), (round(x, 3) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(root).sql(sql)
    return list(rel.columns), sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)


def assert_same_rows(df, root: str, sql: str) -> None:
    cols, got = rows_of_spark(df)
    ref_cols, want = rows_of_sql(root, sql)
    assert cols == ref_cols
    if len(got) != len(want) or not all(_close(a, b) for a, b in zip(got, want)):
        g, w = Counter(got), Counter(want)
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
