"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demographix.session import work_root
from demographix.sources.storage import new_version_folder


def staging_folder(spark, name: str) -> str:
    """A folder for ``name`` that no earlier run has used."""
    return new_version_folder(f"{work_root(spark)}/corpus/{name}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from the written files: nothing is computed twice,
    and a lost executor costs only its own running tasks.
    """
    path = staging_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``table`` has."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
