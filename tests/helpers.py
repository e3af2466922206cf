"""Comparison helpers: order-insensitive equality of result tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd

RAW = ("tax_registry", "civil_registry", "watchlist", "companies", "partners", "employments",
       "vehicles", "fines", "legal_cases", "case_parties", "party_people", "case_lookups")


def _cell(v):
    if v is None:
        return "<null>"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(sorted(_cell(x) for x in v)) + "]"
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _cell(list(v.tolist()))
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(round(v, 9))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    return str(v)


def canon(df: pd.DataFrame, columns=None) -> pd.DataFrame:
    cols = list(columns or df.columns)
    out = df[cols].astype(object).map(_cell)
    return out.sort_values(cols).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns=None) -> None:
    cols = list(columns or expected.columns)
    g, e = canon(got, cols), canon(expected, cols)
    if not g.equals(e):
        merged = g.merge(e, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; differences:\n{diff.head(20).to_string()}")


def duck(source_dir: str, tables=RAW) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con
