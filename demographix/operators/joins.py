"""Join helpers: size-checked broadcasts and per-user feature joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side that is broadcast to every executor, in rows and in bytes of its
# values. The app catalog (tens of thousands of apps) and the code dictionaries
# are far below; beyond it the join falls back to a shuffle join, where adaptive
# execution can still split skewed keys.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it is small enough.

    Its size is measured by one job that stops after ``max_rows`` rows, so the
    hint never ships a side that grew with the data. Nothing is cached: the join
    reads the side anew and sees its present rows.
    """
    size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))).first()
    return F.broadcast(df) if size[0] <= max_rows and size[1] <= max_bytes else df


def left_join_features(base: DataFrame, tables: Sequence[DataFrame], key: str = "uid") -> DataFrame:
    """Attach per-key tables to ``base`` with left joins, keeping every base row.

    Each table must already hold at most one row per key, so the joins never
    multiply rows.
    """
    out = base
    for t in tables:
        out = out.join(t, key, "left")
    return out
