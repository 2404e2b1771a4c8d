"""Saved tables that are written once per version and never edited in place.

Every write goes to a new version folder under a base folder, and only after
the data is fully written is a one-row commit record appended to the base's
``commits`` table. Readers take the newest committed version, so a crashed or
partial write is simply never seen, and nothing ever has to be deleted to
replace a table: a rerun writes a newer version.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.session import work_root

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def input_key(*parts: str) -> str:
    """A short stable key for a set of inputs, used to name saved tables."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return digest[:16]


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """A digest of the library's own code, so that a saved table is only
    reused by the code that wrote it."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*")):
        if path.suffix == ".py":
            digest.update(str(path.relative_to(root)).encode("utf-8"))
            digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def files_digest(spark: SparkSession, folder: str) -> str:
    """A digest of the names, lengths and times of all Parquet files in ``folder``.

    Only the file listing is read, and only two numbers reach the driver.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(folder))
    return str(tuple(files.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()))


def saved_table_base(spark: SparkSession, name: str, root: str, *settings: str) -> str:
    """Base folder for the table ``name`` built from the input tables under
    ``root``: another one once an input file, the settings or the code change."""
    key = input_key(root, files_digest(spark, root), *settings, code_fingerprint())
    return f"{work_root(spark)}/demographix/{name}/{key}"


def stream_base(spark: SparkSession, name: str, root: str) -> str:
    """Base folder for the progress and output of a stream over ``root``. It
    stays the same while files arrive and code changes, so streams resume."""
    return f"{work_root(spark)}/demographix/{name}/{input_key(root)}"


def _new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_version_folder(base: str) -> str:
    """A folder under ``base`` that no earlier run has used."""
    return f"{base}/v={_new_version()}"


def latest_version(spark: SparkSession, base: str) -> tuple[str, str] | None:
    """(path, format) of the newest committed version, or None."""
    try:
        rows = (spark.read.schema(_COMMIT_SCHEMA).parquet(f"{base}/commits")
                .orderBy(F.col("committed_at").desc(), F.col("version").desc())
                .limit(1).collect())
    except AnalysisException:
        return None
    if not rows:
        return None
    return rows[0]["path"], rows[0]["format"]


def write_version(
    df: DataFrame,
    base: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version under ``base`` and commit it."""
    spark = df.sparkSession
    version = _new_version()
    path = f"{base}/data/v={version}"
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    record = spark.createDataFrame(
        [(version, path, fmt, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
        _COMMIT_SCHEMA,
    )
    record.coalesce(1).write.mode("append").parquet(f"{base}/commits")
    return path


def materialize_table(
    spark: SparkSession,
    base: str,
    build: Callable[[], DataFrame],
    reuse: bool = True,
) -> DataFrame:
    """Reuse the newest complete saved table, or build, save and read it back.

    Reading the saved copy back cuts the lineage, so later stages start from
    the written files instead of recomputing ``build``. A partial earlier
    write has no commit record and is rebuilt.
    """
    if reuse:
        found = latest_version(spark, base)
        if found is not None:
            return spark.read.parquet(found[0])
    path = write_version(build(), base)
    return spark.read.parquet(path)
