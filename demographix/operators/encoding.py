"""Dictionary encoding of categorical text columns.

A dictionary is a table (column_name, value, code): for each column, its
distinct texts numbered in code-point order from a base. It is fitted on one
set of rows (the training users) and applied to others, where an unseen text
gets ``base - 1``. Codes are plain numbers, as the models use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.operators.joins import broadcast_if_small
from demographix.operators.ranking import group_row_number


def long_values(df: DataFrame, columns: Sequence[str], key: str = "uid") -> DataFrame:
    """(key, column_name, value) for every row and listed column."""
    return df.unpivot([key], list(columns), "column_name", "value")


def dictionary_fit(df: DataFrame, columns: Sequence[str], base: int = 1, key: str = "uid") -> DataFrame:
    """(column_name, value, code): each column's distinct texts coded from ``base``."""
    values = long_values(df, columns, key).select("column_name", "value").distinct()
    return group_row_number(values, ["column_name"], ["value"], out_col="code", base=base).select(
        "column_name", "value", F.col("code").cast("int").alias("code"))


def dictionary_encode(df: DataFrame, dictionary: DataFrame, columns: Sequence[str],
                      unseen: int = 0) -> DataFrame:
    """Replace each listed text column by its code; unseen texts get ``unseen``.

    The dictionary holds one row per distinct value, so its size is checked
    once and then broadcast to every join.
    """
    small = broadcast_if_small(dictionary)
    out = df
    for c in columns:
        codes = small.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").alias("_code"))
        out = (out.join(codes, c, "left")
               .withColumn(c, F.coalesce(F.col("_code"), F.lit(unseen)).cast("int"))
               .drop("_code"))
    return out.select(*df.columns)


def dictionary_decode(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each listed code column by its text; a code not in the
    dictionary (the unseen code) gives null."""
    small = broadcast_if_small(dictionary)
    out = df
    for c in columns:
        texts = small.where(F.col("column_name") == c).select(
            F.col("code").alias(c), F.col("value").alias("_text"))
        out = out.join(texts, c, "left").withColumn(c, F.col("_text")).drop("_text")
    return out.select(*df.columns)
