"""Loading raw, headerless CSV exports into typed tables.

Each export holds one table's records with their fields in table order. A record
with another number of fields, or with a value that doesn't fit its column's
type, is set aside whole with a reason; all other records are saved as a typed
table. The saved tables lie in one folder under their own names, so that every
job can read them like any other input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.schemas import SCHEMAS, TABLES
from demographix.sources.csv_io import EXACT_TEXT, spans_lines
from demographix.sources.storage import new_version_folder
from demographix.sources.tables import read_table, table_path

#: Fields that stand for a missing value.
MISSING = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

_NUMBERS = {T.IntegerType(): r"^[+-]?\d+$", T.LongType(): r"^[+-]?\d+$",
            T.DoubleType(): r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"}
_BROKEN = "_broken_record"


@dataclass
class LoadedTables:
    """``folder`` holds the typed tables, and under ``set_aside`` the records left
    out, as (record, reason); ``rejected`` counts these per table."""

    folder: str
    rejected: dict[str, int]


def _typed(field: T.StructField) -> tuple[Column, Column]:
    """A text field as its column's type, and the reason if it doesn't fit."""
    text = F.when(~F.col(field.name).isin(*MISSING), F.col(field.name))
    if field.dataType not in _NUMBERS:
        return text, F.lit(None).cast("string")
    value = F.when(text.rlike(_NUMBERS[field.dataType]), text).try_cast(field.dataType)
    wrong = text.isNotNull() & value.isNull()
    return value, F.when(wrong, f"{field.name} is no {field.dataType.simpleString()}")


def load_export(spark: SparkSession, path: str, schema: T.StructType, table: str, set_aside: str) -> int:
    """Save the records of the CSV file or folder ``path`` as the Parquet table
    ``table``, and broken ones under ``set_aside``; returns their number."""
    texts = T.StructType([*(T.StructField(name, T.StringType()) for name in schema.names), T.StructField(_BROKEN, T.StringType())])
    records = (spark.read.schema(texts).options(**EXACT_TEXT, multiLine=spans_lines(spark, path))
               .option("columnNameOfCorruptRecord", _BROKEN).csv(path))
    columns = {field.name: _typed(field) for field in schema}
    reason = F.coalesce(F.when(F.col(_BROKEN).isNotNull(), f"not {len(schema)} fields"), *[wrong for _, wrong in columns.values()])
    judged = records.withColumn("reason", reason)
    judged.where("reason IS NULL").select(*[value.alias(name) for name, (value, _) in columns.items()]).write.parquet(table)
    record = F.coalesce(F.col(_BROKEN), F.to_csv(F.struct(*schema.names), dict(EXACT_TEXT)))
    judged.where("reason IS NOT NULL").select(record.alias("record"), "reason").write.parquet(set_aside)
    return spark.read.schema("record STRING, reason STRING").parquet(set_aside).count()


def load_exports(spark: SparkSession, exports: str, base: str) -> LoadedTables:
    """Load ``exports/<table>.csv`` for each of the seven tables into a new folder
    under ``base``."""
    folder = new_version_folder(base)
    return LoadedTables(folder, {name: load_export(spark, f"{exports}/{name}.csv", SCHEMAS[name], table_path(folder, name),
                                                   f"{folder}/set_aside/{name}") for name in TABLES})


def _total(field: T.StructField) -> Column:
    """The sum of a number column. Sums of 64-bit ids don't fit 64 bits."""
    if field.dataType not in _NUMBERS:
        return F.lit(None)
    return F.sum(field.name if field.dataType == T.DoubleType() else F.col(field.name).cast("decimal(20,0)"))


def column_summary(spark: SparkSession, loaded: LoadedTables) -> DataFrame:
    """(table_name, column_name, position, loaded, rejected, non_null,
    distinct_values, total): what each column of the loaded tables holds.

    ``total`` is the sum of a number column, null without values and for text.
    """
    parts = []
    for name, rejected in loaded.rejected.items():
        table, schema = read_table(spark, loaded.folder, name), SCHEMAS[name]
        counts = table.agg(F.count("*").alias("loaded"), F.array(*[F.struct(
            F.lit(field.name).alias("column_name"), F.lit(i).alias("position"), F.count(field.name).alias("non_null"),
            F.count_distinct(field.name).alias("distinct_values"),
            _total(field).cast("double").alias("total"))
            for i, field in enumerate(schema, 1)]).alias("columns"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "loaded", F.lit(rejected).cast("long").alias("rejected"),
                                   F.inline("columns")))
    return reduce(DataFrame.union, parts).select("table_name", "column_name", "position", "loaded", "rejected", "non_null",
                                                 "distinct_values", "total")
