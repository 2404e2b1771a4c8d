"""Data-quality profiles of the raw tables: shapes, gaps, dates, coverage,
orphans and repeated keys or records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demographix.functions.columns import calendar_date, date_form
from demographix.operators.rows import union_all


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count) for each table as stored."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).alias("column_count"))
             for name, df in tables.items()]
    return union_all(parts)


def _present(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, T.StringType):
        return col.isNotNull() & (col != "")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def non_null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, position, non_null, gap) for one table.

    A text is present unless null or empty, a number unless null or NaN. The
    gap is the column's count minus the first column's. One aggregation
    computes every count.
    """
    cols = df.columns
    counts = df.agg(*[F.count(F.when(_present(df, c), 1)).alias(c) for c in cols])
    first = cols[0]
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"),
                              F.lit(c).alias("column_name"),
                              F.lit(i + 1).alias("position"),
                              F.col(c).alias("non_null"),
                              (F.col(c) - F.col(first)).alias("gap"))
                     for i, c in enumerate(cols)])
    return counts.select(F.inline(rows))


def missing_value_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-missing counts and gaps for every column of the given raw tables."""
    return union_all([non_null_counts(df, name) for name, df in tables.items()])


def first_rows_by_key(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column in table order, nulls
    first, numbered from 1. Spark plans it as a per-partition top-n and a
    final merge of at most ``n`` rows per partition."""
    keys = [F.col(c).asc_nulls_first() for c in df.columns]
    head = df.orderBy(*keys).limit(n)
    # The window runs over the n rows left after the limit.
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*keys)))
    return ranked.select("rank", *df.columns)


def usage_date_quality(usage: DataFrame) -> DataFrame:
    """Per distinct use_date text (null included): its form, the calendar day
    it names, records and distinct users."""
    counts = usage.groupBy("use_date").agg(F.count(F.lit(1)).alias("records"),
                                           F.count_distinct("uid").alias("users"))
    return counts.select("use_date", date_form("use_date").alias("form"),
                         calendar_date("use_date").alias("day"), "records", "users")


_SIDE_BITS = {"user_basic_info": 4, "user_behavior_info": 8, "user_app_actived": 16, "user_app_usage": 32}


def split_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For the train and test splits: users, and how many of them have rows in
    each side table or in the other split.

    Every table contributes (uid, bit) rows; one aggregation ORs the bits per
    uid (combined map-side, so the usage log ships one row per user per task),
    and a second one counts the flags.
    """
    bits = {"age_train": 1, "age_test": 2, **_SIDE_BITS}
    flagged = None
    for name, bit in bits.items():
        part = tables[name].select("uid", F.lit(bit).alias("bit"))
        flagged = part if flagged is None else flagged.unionByName(part)
    per_user = flagged.groupBy("uid").agg(F.bit_or("bit").alias("bits"))

    def has(bit: int):
        return (F.col("bits").bitwiseAND(bit)) != 0

    def count_where(cond):
        return F.count(F.when(cond, 1))

    aggs = []
    for split, own, other in (("train", 1, 2), ("test", 2, 1)):
        aggs += [count_where(has(own)).alias(f"{split}_users"),
                 count_where(has(own) & has(4)).alias(f"{split}_with_basic"),
                 count_where(has(own) & has(8)).alias(f"{split}_with_behavior"),
                 count_where(has(own) & has(16)).alias(f"{split}_with_installed"),
                 count_where(has(own) & has(32)).alias(f"{split}_with_usage"),
                 count_where(has(own) & has(other)).alias(f"{split}_in_other_split")]
    totals = per_user.agg(*aggs)
    fields = ["users", "with_basic", "with_behavior", "with_installed", "with_usage", "in_other_split"]
    rows = F.array(*[F.struct(F.lit(s).alias("split"), *[F.col(f"{s}_{f}").alias(f) for f in fields])
                     for s in ("train", "test")])
    return totals.select(F.inline(rows))


def orphan_user_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, uid, rows) for side-table users in neither split.

    One aggregation counts every user's rows in all tables, the splits included,
    so that no task has to sort or join users.
    """
    names = [*_SIDE_BITS, "age_train", "age_test"]
    listed = union_all([tables[name].select("uid", F.lit(i).alias("table")) for i, name in enumerate(names)])
    counts = listed.groupBy("uid").agg(*[F.count(F.when(F.col("table") == i, 1)).alias(name) for i, name in enumerate(names)])
    # A missing uid is no user of a split.
    orphans = counts.where("uid IS NULL OR age_train + age_test = 0")
    rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(name).alias("rows")) for name in _SIDE_BITS])
    return orphans.select("uid", F.inline(rows)).where("rows > 0").select("table_name", "uid", "rows")


def duplicate_user_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, uid, rows, distinct_rows) for uids with two or more rows.

    Rows are first counted per distinct row (nulls equal), then per uid, so
    both steps combine map-side.
    """
    out = None
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        part = (per_row.groupBy("uid").agg(F.sum("_n").alias("rows"),
                                            F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("rows") >= 2)
                .select(F.lit(name).alias("table_name"), "uid", "rows", "distinct_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def usage_duplicate_report(usage: DataFrame) -> DataFrame:
    """Groups of identical usage records (nulls equal) with their copies."""
    return (usage.groupBy(*usage.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def dedup_records(df: DataFrame) -> DataFrame:
    """One row per distinct record over all columns, nulls equal."""
    return df.dropDuplicates()
