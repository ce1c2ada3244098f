"""Comparison helpers for tests: DataFrames against DuckDB results, as multisets."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, expected_pdf: pd.DataFrame, rel_tol: float = 1e-9):
    """Same multiset of rows; doubles compared with a relative tolerance."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected_pdf.columns) == cols, (list(expected_pdf.columns), cols)
    a, b = rows_of(got, cols), rows_of(expected_pdf, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
