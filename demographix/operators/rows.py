"""Choosing one row per key from tables that promise no uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.functions.columns import nulls_last_key


def smallest_row_per_key(df: DataFrame, key: str = "uid") -> DataFrame:
    """One row per key: exact repeats count once, otherwise the smallest row.

    Rows are compared column by column in table order with nulls last. The
    choice is one aggregation with map-side combining, so a key with many rows
    never gathers them in one place.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    packed = nulls_last_key(*others)
    best = df.groupBy(key).agg(F.min(packed).alias("_row"))
    return best.select(key, *[F.col(f"_row.v{i}").alias(c) for i, c in enumerate(others)])


def user_labels(age_train: DataFrame, keep_unlabelled: bool = True) -> DataFrame:
    """(uid, age_group): each distinct training uid with its smallest label.

    A uid whose labels are all null keeps a null label unless
    ``keep_unlabelled`` is false, in which case it is left out.
    """
    labels = age_train.where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.min("age_group").alias("age_group"))
    if not keep_unlabelled:
        labels = labels.where(F.col("age_group").isNotNull())
    return labels


def distinct_keys(df: DataFrame, key: str = "uid") -> DataFrame:
    """The distinct non-null keys of a table."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; a column missing
    from one table is null in its rows."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
