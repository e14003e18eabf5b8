"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``tables_dir`` as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, str(type(v)), repr(v)) for v in row)


def assert_same(spark_df, sql: str, tables_dir: str, ordered: bool = False, places: int = 6) -> int:
    """Spark rows equal the SQL rows as multisets (or as sequences with ``ordered``)."""
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    want = normalise(duck(tables_dir).sql(sql).fetchall(), places)
    assert len(got) == len(want), f"{len(got)} rows, the SQL gives {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark {g}\n   sql {w}"
    return len(got)
