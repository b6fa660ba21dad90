"""Compare a Spark result with a DuckDB reference query over the same raw tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("stations", "plots", "weather_daily", "weather_payloads", "crop_cycles",
              "market_quotes", "scenarios")


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.isoformat(sep=" ") if (v.hour or v.minute or v.second or v.microsecond) else v.date().isoformat()
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ") if (v.hour or v.minute or v.second or v.microsecond) else v.date().isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def diff_frames(spark_df, duck_pdf: pd.DataFrame, rel_tol: float = 1e-9, abs_tol: float = 1e-9,
                max_report: int = 5):
    """Return a list of human-readable differences (empty when equal as multisets)."""
    spdf = spark_df.toPandas()
    cols = list(spdf.columns)
    problems = []
    if list(duck_pdf.columns) != cols:
        problems.append(f"columns differ: spark={cols} duck={list(duck_pdf.columns)}")
        common = [c for c in cols if c in duck_pdf.columns]
        cols = common
    a = sorted(_rows(spdf, cols), key=_key)
    b = sorted(_rows(duck_pdf, cols), key=_key)
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duck={len(b)}")
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if va is None and vb is None:
                continue
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None or not math.isclose(float(va), float(vb), rel_tol=rel_tol, abs_tol=abs_tol):
                    problems.append(f"{c}: spark={va!r} duck={vb!r} row={ra[:4]}")
            elif va != vb:
                problems.append(f"{c}: spark={va!r} duck={vb!r} row={ra[:4]}")
            if len(problems) >= max_report:
                return problems
    return problems
