"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from demographix.schemas import SCHEMAS


def duck_query(root: str, sql: str, pattern: str = "{root}/{name}.parquet") -> pd.DataFrame:
    """Runs ``sql`` with every input table as a view; ``pattern`` locates a
    table's Parquet files (a glob works for folders written by Spark)."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = pattern.format(root=root, name=name)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 5) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat().removesuffix("T00:00:00")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    columns = spark_df.columns
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck_df, columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2e-6)
    return a == b
