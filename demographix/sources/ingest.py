"""Typed ingestion of raw tables, with invalid usage records set aside.

The usage log is classified in one pass: every record gets a status
('valid', 'missing_app' or 'bad_date') and the whole log is written once,
partitioned by status. Valid records and the quarantine are then two
partition-pruned reads of the same table, and the counts come from it too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.functions.columns import blank_to_null, calendar_date, is_missing_text, nan_to_null
from demographix.sources.storage import write_version


def typed_basic_info(basic: DataFrame) -> DataFrame:
    """The device table with empty text and NaN numbers as null; nothing else
    changes (case, spaces and Unicode are kept)."""
    out = []
    for field in basic.schema.fields:
        c = field.name
        if isinstance(field.dataType, T.StringType):
            out.append(blank_to_null(c).alias(c))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return basic.select(*out)


def ingest_basic_info(basic: DataFrame, base: str) -> DataFrame:
    """Write the typed device table as a new version under ``base`` and
    return it read back."""
    path = write_version(typed_basic_info(basic), base)
    return basic.sparkSession.read.parquet(path)


def usage_status(usage: DataFrame) -> DataFrame:
    """The raw usage columns plus ``day`` (the parsed date) and ``status``."""
    day = calendar_date("use_date")
    status = (F.when(is_missing_text("appId"), F.lit("missing_app"))
              .when(day.isNull(), F.lit("bad_date"))
              .otherwise(F.lit("valid")))
    return usage.select("uid", "appId", "duration", "times", "use_date",
                        day.alias("day"), status.alias("status"))


def valid_usage(classified: DataFrame) -> DataFrame:
    """Valid records: use_date as DATE and a NaN duration as null."""
    return (classified.where(F.col("status") == "valid")
            .select("uid", "appId", nan_to_null("duration").alias("duration"), "times",
                    F.col("day").alias("use_date")))


def quarantined_usage(classified: DataFrame) -> DataFrame:
    """Invalid records as read, with the reason they were set aside."""
    return (classified.where(F.col("status") != "valid")
            .select("uid", "appId", "duration", "times", "use_date",
                    F.col("status").alias("reason")))


@dataclass
class UsageIngest:
    path: str
    read: int
    kept: int
    quarantined: int
    valid: DataFrame
    quarantine: DataFrame


def ingest_usage_log(usage: DataFrame, base: str) -> UsageIngest:
    """Classify, write once partitioned by status, and report the counts."""
    spark: SparkSession = usage.sparkSession
    path = write_version(usage_status(usage), base, partition_by=["status"])
    classified = spark.read.parquet(path)
    counts = {r["status"]: r["n"] for r in
              classified.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = counts.get("valid", 0)
    read = sum(counts.values())
    return UsageIngest(path, read, kept, read - kept, valid_usage(classified),
                       quarantined_usage(classified))


@dataclass
class Dedup:
    path: str
    read: int
    removed: int
    table: DataFrame


def dedup_usage_log(usage: DataFrame, base: str) -> Dedup:
    """Write the log without exact repeats as a new version under ``base``;
    returns the written table with the rows read and removed."""
    spark: SparkSession = usage.sparkSession
    path = write_version(usage.dropDuplicates(), base)
    table = spark.read.parquet(path)
    read = usage.count()
    return Dedup(path, read, read - table.count(), table)
