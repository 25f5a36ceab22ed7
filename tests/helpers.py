"""Multiset comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["deep_coadd", "ccd_exposure", "deep_source", "run_forced_source", "deep_forced_source",
          "object_dump_lines"]


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is not None, str(round(v, 6)) if isinstance(v, float) else str(v))
                                           for v in r))


def assert_same(spark_df, sql: str, sf_dir: str, rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duck(sf_dir).execute(sql).df()
    cols = list(got.columns)
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=1e-300), (a, b)
            else:
                assert x == y, (a, b)
